"""Documents packed into as few training sequences of a fixed length as can be shown needed.

Token ids are cut into pieces; only documents longer than a sequence are cut. Pieces are dealt
into groups of bounded size, and each group is packed by best fit, longest pieces first. Dual
feasible functions give a number of sequences that no packing of a group can beat. A group
that needs more than that gives up all its sequences with room left, one that meets it only
its emptiest; what they give up is dealt anew and packed again, in ever fewer groups, until all
sequences together meet the bound or a round saves none.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs, words
from skylag.llm.token_store import encoder

GROUP_PIECES = 1 << 15
PLACED = "piece_key long, length int, sequence_id long, offset long, loose boolean"


def pieces(docs: DataFrame, path: str, end_id: int, size: int) -> DataFrame:
    """Token ids of each document and ``end_id`` after them, in pieces of ``size`` tokens.

    Returns piece_key (unique), doc_id, piece (from 0), start (ids of the document before it),
    length, ids (little-endian 32-bit numbers). The first piece takes what does not fill a
    whole one. A null text is empty.
    """

    def cut(batches):
        tool, key = encoder(path), TaskContext.get().partitionId() << 40
        for batch in batches:
            names = batch.column("doc_id")
            for block in words.blocks(batch.column("text")):
                rows, numbers, starts, parts = [], [], [], []
                for row, ids in enumerate(tool.block(block), block.first):
                    ids = np.append(ids, end_id).astype("<u4")
                    first = (len(ids) - 1) % size + 1
                    cuts = [0, *range(first, len(ids) + 1, size)]
                    rows += [row] * (len(cuts) - 1)
                    numbers += range(len(cuts) - 1)
                    starts += cuts[:-1]
                    parts += [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "piece_key": key + np.arange(len(rows)), "doc_id": names.take(pa.array(rows, pa.int64())).cast(pa.int64()),
                    "piece": pa.array(numbers, pa.int32()), "start": pa.array(starts, pa.int64()),
                    "length": pa.array([len(x) // 4 for x in parts], pa.int32()), "ids": pa.array(parts, pa.binary())})
                key += len(rows)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "piece_key long, doc_id long, piece int, start long, length int, ids binary")


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the room left in each sequence.

    Longest pieces first, each goes where the least room is left that holds it. Sequences
    stand in lists by their room, and the bits of one number tell which lists are in use.
    """
    where, offset = np.zeros((2, len(lengths)), np.int64)
    holding: list[list[int]] = [[] for _ in range(size + 1)]
    used, room = 0, []
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = used >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            sequence = holding[left].pop()
            if not holding[left]:
                used ^= 1 << left
        else:
            left, sequence = size, len(room)
            room.append(size)
        where[at], offset[at] = sequence, size - left
        left = room[sequence] = left - length
        if left:
            holding[left].append(sequence)
            used |= 1 << left
    return where, offset, np.array(room, np.int64)


def least_sequences(counts: np.ndarray) -> int:
    """Sequences that any packing needs, for ``counts`` of pieces by length, 0 to the size.

    A dual feasible function turns lengths into shares of which no sequence holds more than
    one; here those that round lengths near 0 and 1, and those that round to k-ths.
    """
    size = len(counts) - 1
    length = np.arange(size + 1)
    found = 0
    for least in range(size // 2 + 1):
        shares = np.where(length > size - least, size, np.where(length < least, 0, length))
        found = max(found, -(-int((shares * counts).sum()) // size))
    for k in range(1, 101):
        whole, rest = np.divmod(length * (k + 1), size)
        shares = np.where(rest == 0, length * k, whole * size)
        found = max(found, -(-int((shares * counts).sum()) // (size * k)))
    return found


def _packed(items: DataFrame, size: int, turn: int, group: int) -> DataFrame:
    """Pack ``items`` (piece_key, length) in groups of about ``group``, dealt by a hash."""

    def pack(batches):
        parts = [np.zeros((2, 0), np.int64), *(np.array([column.to_numpy() for column in batch.columns]) for batch in batches)]
        keys, lengths = np.concatenate(parts, 1)
        where, offset, room = best_fit(lengths, size)
        if len(room) > least_sequences(np.bincount(lengths, minlength=size + 1)):
            loose = room > 0
        else:
            loose = np.arange(len(room)) == (np.argmax(room) if room.any() else -1)
        name = turn << 56 | TaskContext.get().partitionId() << 32
        yield pa.RecordBatch.from_pydict({
            "piece_key": keys, "length": pa.array(lengths, pa.int32()), "sequence_id": name + where, "offset": offset,
            "loose": loose[where]})

    groups = max(1, -(-items.count() // group))
    dealt = items.select("piece_key", "length").repartition(groups, F.xxhash64("piece_key", F.lit(turn)))
    return inputs.stored(dealt.mapInArrow(pack, PLACED), "placed")


def placed(items: DataFrame, size: int, group: int = GROUP_PIECES) -> DataFrame:
    """Place of each of ``items`` (piece_key, length, none over ``size``): piece_key,
    sequence_id (from 0 up, with gaps), offset."""
    counts = np.zeros(size + 1, np.int64)
    for length, count in items.groupBy("length").count().collect():
        counts[length] = count
    bound = least_sequences(counts)
    heads = F.count_if(F.col("offset") == 0), F.count_if((F.col("offset") == 0) & F.col("loose"))
    now = _packed(items, size, 0, group)
    total, loose = now.agg(*heads).first()
    done = []
    for turn in range(1, 1 << 7):
        if total <= bound or not loose:
            break
        again = _packed(now.where("loose"), size, turn, group)
        made, left = again.agg(*heads).first()
        if made >= loose:
            break
        done.append(now.where("not loose"))
        total, loose, now = total - loose + made, left, again
    return reduce(DataFrame.unionByName, done, now).select("piece_key", "sequence_id", "offset")


def packed(cut: DataFrame, size: int, group: int = GROUP_PIECES) -> DataFrame:
    """``cut`` (piece_key, length and any other columns, read from storage) with sequence_id
    and offset. Whole sequences need no packing; their numbers are below 0."""
    places = placed(cut.where(F.col("length") < size), size, group)
    return cut.join(places, "piece_key", "left").withColumns({
        "sequence_id": F.coalesce("sequence_id", -1 - F.col("piece_key")), "offset": F.coalesce("offset", F.lit(0).cast("long"))})


def report(spark: SparkSession, base: str) -> DataFrame:
    """Every document in sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = inputs.read(spark, base, "documents")
    cut = inputs.stored(pieces(docs, inputs.tokenizer_file("byte_bpe_50k.json"), 2, 1024), "pieces")
    summed = cut.select("piece_key", "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return packed(summed, 1024).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
