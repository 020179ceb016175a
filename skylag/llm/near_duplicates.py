"""Near-duplicate groups of texts by SuperMinHash signatures.

A text is the set of its distinct runs of five words. Signatures hold, for each slot, the
least rank that any element takes in its own random permutation, so one or two steps of
the permutations fill them for all but short texts. Slots in bands give buckets; within a
bucket signatures are compared, and what they connect is checked on the full sets.

Texts with equal sets are one class throughout. A bucket or group is a table of signatures
or sets in one task up to a fixed number of members; beyond it, its members are dealt into
blocks and each pair of blocks is a task of its own, so that no pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs, words
from skylag.llm.components import components

SHINGLE = 5
SIMILARITY = 0.75
SLOTS = 128
BANDS = 32
#: Signatures that agree in fewer slots are over four standard deviations below SIMILARITY.
LEAST_AGREEMENT = 0.58
CELL = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RANKS = np.arange(1, SLOTS + 1, dtype=np.uint64) * _STEP


def shingles(block: words.Block) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, letters A-Z taken as a-z.

    A row of one to four words has one shingle, all of them; one without words has none.
    """
    found = words.words(block, fold=True)
    grams, at = words.windows(found, SHINGLE)
    cuts = np.searchsorted(at, found.bounds)
    for row, size in enumerate(np.diff(found.bounds)):
        if size >= SHINGLE:
            yield np.unique(grams[cuts[row]: cuts[row + 1]])
        elif size:
            total = np.array([size], np.uint64)
            for at in range(found.bounds[row], found.bounds[row + 1]):
                total = words.mix((total + found.hashes[at: at + 1]) * _STEP)
            yield total
        else:
            yield np.zeros(0, np.uint64)


def signature(elements: np.ndarray) -> np.ndarray:
    """SuperMinHash of a set of hashes: per slot the least rank and, in the low 24 bits, a
    random fraction. Stops once no later rank can be least anywhere."""
    least = np.full(SLOTS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(elements), 1 << 14):
        part = elements[at: at + (1 << 14)]
        rows = np.arange(len(part))
        order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(part), 1))
        for rank in range(SLOTS):
            if int(least.max()) >> 24 < rank:
                break
            drawn = words.mix(part + _RANKS[rank])
            other = rank + ((drawn & np.uint64(0xFFFFFF)) * np.uint64(SLOTS - rank) >> np.uint64(24)).astype(np.int64)
            slots = order[rows, other]
            order[rows, other] = order[:, rank]
            np.minimum.at(least, slots, (drawn >> np.uint64(40)).astype(np.uint32) | np.uint32(rank << 24))
    return least


def buckets(least: np.ndarray) -> np.ndarray:
    """One key for each band of a signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, -1).T.astype(np.uint64):
        keys = words.mix(keys * _STEP + column)
    return keys.view(np.int64)


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, signature (a byte a slot), buckets."""

    def sign(batches):
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                sizes, first, second, marks, keys = [], [], [], [], []
                for found in shingles(block):
                    sizes.append(len(found))
                    first.append(int(found.sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
                    second.append(int(words.mix(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
                    least = signature(found)
                    marks.append(words.mix(least.astype(np.uint64)).astype(np.uint8).tobytes())
                    keys.append(buckets(least) if len(found) else np.zeros(0, np.int64))
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.rows).cast(pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(marks, pa.binary()),
                     pa.ListArray.from_arrays(ends, np.concatenate(keys))],
                    ["doc_id", "n_shingles", "first", "second", "signature", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, first long, second long, signature binary, buckets array<long>")


def _cells(rows: DataFrame, key: str, member: str, size: Column) -> DataFrame:
    """``rows`` dealt into cells of about CELL members: a small key is one cell, a large one
    has a cell for each pair of its blocks."""
    blocks = F.ceil(size / CELL).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        F.col(key), F.least(own, other), F.greatest(own, other)))
    return rows.withColumn("cell", F.explode(F.when(blocks > 1, pairs).otherwise(F.array(F.xxhash64(key)))))


def _by_cell(rows: DataFrame, columns: list[str], linked: Callable[[dict[str, list]], list[tuple[int, int]]]) -> DataFrame:
    """Edges that ``linked`` finds in each cell, one cell in memory at a time."""
    rows = rows.select("cell", *columns).repartition("cell").sortWithinPartitions("cell")

    def walk(batches):
        held: dict[str, list] = {name: [] for name in columns}
        current = None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            values = {name: batch.column(name).to_pylist() for name in columns}
            edges: list[tuple[int, int]] = []
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                if cells[low] != current:
                    edges += linked(held)
                    held, current = {name: [] for name in columns}, cells[low]
                for name in columns:
                    held[name] += values[name][low:high]
            yield _edges(edges)
        yield _edges(linked(held))

    return rows.mapInArrow(walk, "a long, b long")


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def _spread(names: list[int], near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges from the members that ``near`` reaches to the one the search began at."""
    left, found = np.arange(len(names)), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            close = near(queue.pop(), left)
            reached, left = left[close], left[~close]
            queue += reached.tolist()
            found += [(names[i], names[root]) for i in reached]
    return found


def _alike(held: dict[str, list]) -> list[tuple[int, int]]:
    """Members of a bucket connected by signatures that agree in enough slots."""
    names = held["class"]
    if len(names) < 2:
        return []
    marks = np.frombuffer(b"".join(held["signature"]), np.uint8).reshape(-1, SLOTS)
    sizes = np.array(held["n_shingles"])
    return _spread(names, lambda i, others: (
        (np.minimum(sizes[others], sizes[i]) >= SIMILARITY * np.maximum(sizes[others], sizes[i]))
        & ((marks[others] == marks[i]).sum(1) >= LEAST_AGREEMENT * SLOTS)))


def _similar(held: dict[str, list]) -> list[tuple[int, int]]:
    """Members of a group connected by sets that share three quarters of their union."""
    names = held["class"]
    if len(names) < 2:
        return []
    sets = [found for block in words.blocks(pa.array(held["text"], pa.large_string())) for found in shingles(block)]
    sizes = np.array([len(found) for found in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(int(flat.max()) + 1, bool)
    part: tuple[int, np.ndarray, np.ndarray] = (-1, flat, starts)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        nonlocal part
        if part[0] != len(others):
            some = np.concatenate([flat[starts[j]: starts[j] + sizes[j]] for j in others])
            part = len(others), some, np.cumsum(sizes[others]) - sizes[others]
        own = flat[starts[i]: starts[i] + sizes[i]]
        mark[own] = True
        shared = np.add.reduceat(mark[part[1]], part[2], dtype=np.int64)
        mark[own] = False
        return 100 * shared >= 75 * (sizes[others] + sizes[i] - shared)

    return _spread(names, near)


def groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links between sets that share at least 75 of 100 elements of their union), kept.

    Null and blank texts have no shingles and no links. Rows without an id are placed but
    never kept. Of rows with equal ids each is placed by its own text.
    """
    signs = inputs.stored(signed(docs), "signatures")
    whole = ["n_shingles", "first", "second"]
    classes = inputs.stored(
        signs.where("n_shingles > 0 and doc_id is not null").groupBy(*whole)
        .agg(F.min("doc_id").alias("class"), F.first("signature").alias("signature"), F.first("buckets").alias("buckets")), "classes")
    rows = classes.select("class", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = rows.join(shared, "bucket").join(
        classes.select("class", "n_shingles", "signature").hint("merge"), "class")
    candidates = _by_cell(_cells(members, "bucket", "class", F.col("size")), ["class", "n_shingles", "signature"], _alike)
    near = components(candidates)
    near = near.union(near.select("root", "root").distinct())
    sized = near.join(near.groupBy("root").agg(F.count("*").alias("size")), "root")
    texts = docs.select(F.col("doc_id").alias("node"), "text").where("text is not null")
    full = _cells(sized.join(texts.hint("merge"), "node").withColumnRenamed("node", "class"), "root", "class", F.col("size"))
    roots = components(_by_cell(full, ["class", "text"], _similar))
    placed = classes.select(*whole, "class").join(roots, F.col("class") == F.col("node"), "left").select(
        *whole, F.coalesce("root", "class").alias("component_id"))
    found = signs.select("doc_id", *whole).join(placed, whole, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def report(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return groups(inputs.read(spark, base, "documents"))
