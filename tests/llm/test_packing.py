"""Packing of documents: ids against the tokenizers library, sequences against their bound."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skylag.llm import inputs, packing


def fewest(lengths, size):
    """Sequences of the best packing, by trying every one."""
    best = len(lengths)

    def put(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if lengths[at] <= room:
                put(at + 1, (*rooms[:i], room - lengths[at], *rooms[i + 1:]))
        put(at + 1, (*rooms, size - lengths[at]))

    put(0, ())
    return best


def test_bound_is_never_above_the_best():
    rng = random.Random(4)
    tight = 0
    for _ in range(200):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 8))]
        bound = packing.least_sequences(np.bincount(lengths, minlength=21))
        best = fewest(lengths, 20)
        assert bound <= best <= len(packing.best_fit(np.array(lengths), 20)[2])
        tight += bound == best
    assert tight > 180


def laid_out(rows, size):
    """Checks that pieces fill their sequences from 0 without gaps; returns the sequences."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for held in sequences.values():
        held.sort()
        assert [offset for offset, _ in held] == [0, *itertools.accumulate(length for _, length in held)][:-1]
        assert sum(length for _, length in held) <= size
    return len(sequences)


def test_groups_exchange_pieces(spark):
    items = spark.range(6000).select(F.col("id").alias("piece_key"), (1 + F.pmod(F.xxhash64("id"), F.lit(700))).cast("int").alias("length"))
    items = inputs.stored(items, "items")
    alone = items.count()
    found = packing.packed(items, 1000, group=400).collect()
    bound = packing.least_sequences(np.bincount([row.length for row in found], minlength=1001))
    assert len(found) == alone and laid_out(found, 1000) <= 1.002 * bound
    parts = [np.array([row.length for row in found[i::15]]) for i in range(15)]
    assert sum(len(packing.best_fit(part, 1000)[2]) for part in parts) > 1.002 * bound


def test_pieces_hold_the_ids(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a", "b c " * 40, "same words", "same words", "x" * 63]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    cut = inputs.stored(packing.pieces(docs, path, 2, 16), "pieces")
    found = packing.packed(cut, 16).withColumn("sum", F.crc32("ids")).orderBy("doc_id", "piece").collect()
    laid_out(found, 16)
    library = Tokenizer.from_file(path)
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range((len(ids) - 1) % 16 + 1, len(ids) + 1, 16)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert [(row.doc_id, row.piece, row.start, row.length, row.sum) for row in found] == want
    assert packing.packed(inputs.stored(packing.pieces(docs.limit(0), path, 2, 16), "none"), 16).count() == 0
