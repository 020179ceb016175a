"""Token ids of a corpus as wavelet matrices, one compressed shard after another.

A shard holds the token ids of consecutive documents as bit planes: each plane has one bit
of every id, and the ids with a 0 go before those with a 1 in the next plane. Planes are
cut into compressed blocks with the number of ones before each, so a token can be read, a
token's occurrences counted or looked up, without unpacking the rest.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skylag.llm import inputs, words
from skylag.session import work_path

BLOCK_BITS = 1 << 18
SHARD_TOKENS = 8_000_000
_HEAD = struct.Struct("<4sQQB")
_MARK = b"WMX1"
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK_BYTE = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))


class ShardWriter:
    """Packs the ids of some documents into the bytes of one shard."""

    @staticmethod
    def pack(ids: np.ndarray, doc_ids: list[int | None], sizes: np.ndarray) -> bytes:
        planes = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        squeeze = zstandard.ZstdCompressor(level=1).compress
        docs = pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "size": pa.array(sizes, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema) as stream:
            stream.write_batch(docs)
        parts, ranks, zeros = [squeeze(sink.getvalue().to_pybytes())], [], []
        for plane in reversed(range(planes)):
            bits = ((ids >> ids.dtype.type(plane)) & ids.dtype.type(1)).astype(bool)
            ones = 0
            for at in range(0, len(ids), BLOCK_BITS):
                block = bits[at: at + BLOCK_BITS]
                parts.append(squeeze(np.packbits(block, bitorder="little").tobytes()))
                ranks.append(ones)
                ones += int(np.count_nonzero(block))
            zeros.append(len(ids) - ones)
            ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
        ends = np.cumsum([len(part) for part in parts], dtype=np.uint64)
        head = _HEAD.pack(_MARK, len(ids), len(parts), planes)
        return b"".join([head, np.array(zeros, np.uint64).tobytes(), ends.tobytes(),
                         np.array(ranks, np.uint64).tobytes(), *parts])


class Shard:
    """Reads one shard from its bytes."""

    def __init__(self, data: bytes) -> None:
        mark, self.size, parts, self.planes = _HEAD.unpack_from(data)
        if mark != _MARK:
            raise ValueError("not a token shard")
        numbers = np.frombuffer(data, np.uint64, self.planes + 2 * parts - 1, _HEAD.size).astype(np.int64)
        self.zeros = numbers[: self.planes]
        self._ends = numbers[self.planes: self.planes + parts]
        self._ranks = numbers[self.planes + parts:]
        self._blocks = (parts - 1) // self.planes
        self._first = _HEAD.size + 8 * len(numbers)
        self._data = data
        self._block = lru_cache(maxsize=64)(self._unpacked)

    def _part(self, number: int) -> bytes:
        begin = self._first + (int(self._ends[number - 1]) if number else 0)
        return zstandard.ZstdDecompressor().decompress(self._data[begin: self._first + int(self._ends[number])])

    def _unpacked(self, number: int) -> np.ndarray:
        return np.frombuffer(self._part(number + 1), np.uint8)

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """Ids of the documents in order, and the number of tokens of each."""
        table = pa.ipc.open_stream(self._part(0)).read_all()
        return table["doc_id"].to_pylist(), table["size"].to_numpy()

    def _ones(self, plane: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        if at >= self.size:
            return self.size - int(self.zeros[plane])
        number, within = plane * self._blocks + at // BLOCK_BITS, at % BLOCK_BITS
        block = self._block(number)
        ones = int(self._ranks[number]) + int(np.bitwise_count(block[: within // 8]).sum())
        return ones + (int(block[within // 8]) & ((1 << within % 8) - 1)).bit_count()

    def _bit(self, plane: int, at: int) -> int:
        block = self._block(plane * self._blocks + at // BLOCK_BITS)
        return int(block[at % BLOCK_BITS // 8]) >> at % 8 & 1

    def token(self, at: int) -> int:
        """The id at position ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        found = 0
        for plane in range(self.planes):
            bit, ones = self._bit(plane, at), self._ones(plane, at)
            found = found << 1 | bit
            at = int(self.zeros[plane]) + ones if bit else at - ones
        return found

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        if token >> self.planes:
            return 0, 0
        for plane in range(self.planes):
            low, high = self._ones(plane, begin), self._ones(plane, end)
            if token >> (self.planes - 1 - plane) & 1:
                begin, end = int(self.zeros[plane]) + low, int(self.zeros[plane]) + high
            else:
                begin, end = begin - low, end - high
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` from ``begin`` up to ``end``."""
        low, high = self._range(token, begin, self.size if end is None else end)
        return high - low

    def _select(self, plane: int, bit: int, rank: int) -> int:
        """Position of the bit that has ``rank`` equal bits before it in the plane."""
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(plane, middle + 1)
            if (ones if bit else middle + 1 - ones) > rank:
                high = middle
            else:
                low = middle + 1
        return low

    def positions(self, token: int) -> Iterator[int]:
        """Places of ``token`` in ascending order."""
        for at in range(*self._range(token, 0, self.size)):
            for plane in reversed(range(self.planes)):
                bit = token >> (self.planes - 1 - plane) & 1
                at = self._select(plane, bit, at - int(self.zeros[plane]) if bit else at)
            yield at

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if self.planes <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for plane in reversed(range(self.planes)):
            packed = [self._unpacked(plane * self._blocks + k) for k in range(self._blocks)]
            bits = np.unpackbits(np.concatenate(packed), count=self.size, bitorder="little").view(bool) if packed else ids > 0
            above, zeros = np.empty_like(ids), int(self.zeros[plane])
            above[np.flatnonzero(~bits)] = ids[:zeros]
            above[np.flatnonzero(bits)] = ids[zeros:] | kind(1 << (self.planes - 1 - plane))
            ids = above
        return ids


class Encoder:
    """Ids of whole texts by the tokenizers library, which sees each recent piece once.

    A byte-level split never spans the last blank before a word, nor a letter and the mark
    after it. Texts are cut there; pieces are told apart by 64-bit hashes of their bytes, which
    only long pieces could be built to share. Texts with a longer piece, a special token's
    string or blanks beyond ASCII are encoded whole.
    """

    PIECES, LONGEST = 600_000, 256

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tool = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tool.get_vocab_size() <= 1 << 16 else np.uint32
        special = [token.content for token in self.tool.get_added_tokens_decoder().values()]
        wide = [x for x in map(chr, range(128, 0x3001)) if x.isspace()]
        self.whole = re.compile(b"|".join(re.escape(x.encode()) for x in (*special, *wide)))
        self._forget()

    def _forget(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begins, self.flat = np.zeros(1, np.int64), np.zeros(0, self.kind)

    def _packed(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tool.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Remember the ids of new pieces."""
        found = self._packed(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), self.kind, int(sizes.sum()))])
        place = np.arange(len(keys)) + len(self.begins) - 1
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.place = keys[order], np.concatenate([self.place, place])[order]

    def _known(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def block(self, block: words.Block) -> list[np.ndarray]:
        """The ids of each row of a block."""
        data = block.data
        if not len(data):
            return [np.zeros(0, self.kind)] * block.rows
        blank = words.SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[:-1] = blank[:-1] & ~blank[1:]
        cut[1:] |= _LETTER[data[:-1]] & _MARK_BYTE[data[1:]]
        cut[block.bounds[:-1][block.bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        keys, first, inverse = np.unique(words.byte_hashes(data, starts), return_index=True, return_inverse=True)
        _, hit = self._known(keys)
        if len(self.keys) + np.count_nonzero(~hit) > self.PIECES:
            self._forget()
            hit[:] = False
        new = np.flatnonzero(~hit)
        if len(new):
            text, ends = data.tobytes(), np.append(starts[1:], len(data))
            self._learn(keys[new], [text[starts[i]: ends[i]].decode() for i in first[new]])
        place = self.place[self._known(keys)[0]][inverse]
        sizes = self.begins[place + 1] - self.begins[place]
        ends = np.cumsum(sizes)
        ids = self.flat[np.repeat(self.begins[place] - ends + sizes, sizes) + np.arange(int(ends[-1]))]
        cuts = np.append(0, ends)[np.searchsorted(starts, block.bounds)]
        found = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        long = starts[np.diff(starts, append=len(data)) > self.LONGEST]
        odd = {int(row) for row in np.searchsorted(block.bounds, long, "right") - 1} | {int(np.searchsorted(block.bounds, x.start(), "right")) - 1 for x in self.whole.finditer(data)}
        for row in odd:
            text = data[block.bounds[row]: block.bounds[row + 1]].tobytes().decode()
            found[row] = np.array(self._packed([text])[0], self.kind)
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null is empty."""
        return [ids for block in words.blocks(texts, 4 * words.BLOCK_BYTES) for ids in self.block(block)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def shards(docs: DataFrame, path: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per shard of the documents in ascending ``doc_id`` order: shard (ascending
    in that order), n_docs, n_tokens, data.

    ``end_id`` follows each document. A null text is empty; a null id comes first; equal
    ids stand in the order of a hash of their texts. A task closes a shard once it holds
    ``shard_tokens``, so memory stays bounded however many rows a task gets.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def packed(batches):
        tool, task = encoder(path), TaskContext.get().partitionId() << 24
        end = np.array([end_id], tool.kind)
        parts: list[np.ndarray] = []
        names: list[int | None] = []
        held = 0

        def close():
            sizes = np.array([len(part) + 1 for part in parts])
            ids = np.concatenate([x for part in parts for x in (part, end)])
            data = ShardWriter.pack(ids, names, sizes)
            return pa.RecordBatch.from_pydict({
                "shard": [task], "n_docs": [len(names)], "n_tokens": [len(ids)], "data": pa.array([data], pa.binary())})

        for batch in batches:
            ids_of = batch.column("doc_id").to_pylist()
            for block in words.blocks(batch.column("text"), 4 * words.BLOCK_BYTES):
                for name, ids in zip(ids_of[block.first:], tool.block(block)):
                    parts.append(ids)
                    names.append(name)
                    held += len(ids) + 1
                    if held >= shard_tokens:
                        yield close()
                        parts, names, held, task = [], [], 0, task + 1
        if names:
            yield close()

    return rows.mapInArrow(packed, "shard long, n_docs long, n_tokens long, data binary")


def write(docs: DataFrame, folder: str, path: str, end_id: int = 0) -> DataFrame:
    """Write the shards of ``docs`` to ``folder`` and return them as read from there."""
    rows = shards(docs, path, end_id)
    rows.write.option("compression", "none").parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def documents(stored: DataFrame) -> DataFrame:
    """Per document as read from the shards: doc_id, start (tokens of all documents before
    it), n_tokens, ids_crc32 (checksum of its ids as little-endian 32-bit numbers)."""

    def read(batches):
        for batch in batches:
            for number, data in zip(batch.column("shard").to_pylist(), batch.column("data")):
                shard = Shard(data.as_py())
                names, sizes = shard.documents()
                ids = shard.tokens()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - size: end].astype("<u4")) for end, size in zip(ends, sizes)]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([number] * len(names), pa.int64()), "doc_id": pa.array(names, pa.int64()),
                    "within": ends - sizes, "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())})

    found = stored.select("shard", "data").mapInArrow(
        read, "shard long, doc_id long, within long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast(LongType()).alias("before"))
    return found.join(starts, "shard").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def report(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document, write the shards, and check them by reading them back."""
    docs = inputs.read(spark, base, "documents")
    return documents(write(docs, work_path(spark, "tokens"), inputs.tokenizer_file("byte_bpe_50k.json")))
