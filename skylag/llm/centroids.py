"""Clusters of vectors around centroids, exact in integers, over subvector dictionaries.

Vectors are cut into blocks of a few dimensions. In each shard of vectors, a block keeps the
distinct subvectors that occur and one code per vector, without loss. A round finds the
squared distance of every distinct subvector to the same block of every centroid once; the
distance of a vector is then the sum over its codes. Shards are written once and read in every
round, and each task sends back only a count and sums per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs

BLOCK = 2
SHARD_VECTORS = 1 << 15
#: Vectors whose distances are summed at a time.
_PART = 1 << 12
Centroids = list[tuple[int, ...]]


def scaled(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and the integers floor(scale * x) of each vector with ``dimensions`` components.

    Vectors with another number of components or with one that is null or not finite are left
    out. So are those with a component of 2**27 or more once scaled, whose squared distances
    need not fit in 64 bits.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float(1 << 27)))
    return vectors.where((F.size("embedding") == dimensions) & fits).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("whole"))


def seeds(kept: DataFrame, count: int, salt: str) -> Centroids:
    """The ``count`` vectors with the smallest sha256 of salt and vec_id, fewer if there are
    fewer. Those that share an id go by their components; a null id counts as empty."""
    rank = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [tuple(row.whole) for row in kept.select("whole", rank.alias("rank")).orderBy("rank", "whole").limit(count).collect()]


def shards(kept: DataFrame, dimensions: int) -> DataFrame:
    """Dictionary-encoded vectors: ids, and per block its distinct subvectors (32-bit) and the
    code of each vector (16-bit)."""

    def pack(ids: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        known, codes = [], []
        for at in range(0, dimensions, BLOCK):
            part = vectors[:, at: at + BLOCK].astype(np.int64)
            key = part[:, 0] << 32 | part[:, -1] & 0xFFFFFFFF
            _, first, code = np.unique(key, return_index=True, return_inverse=True)
            known.append(part[first].astype("<i4").tobytes())
            codes.append(code.astype("<u2").tobytes())
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([ids], pa.list_(pa.int64())), "known": pa.array([known], pa.list_(pa.binary())),
            "codes": pa.array([codes], pa.list_(pa.binary()))})

    def encode(batches):
        held: list[pa.RecordBatch] = []
        count = 0
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_VECTORS):
                part = batch.slice(at, SHARD_VECTORS)
                if count + part.num_rows > SHARD_VECTORS:
                    yield pack(*joined(held))
                    held, count = [], 0
                held.append(part)
                count += part.num_rows
        if count:
            yield pack(*joined(held))

    def joined(held):
        table = pa.Table.from_batches(held).combine_chunks()
        values = table["whole"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].combine_chunks().cast(pa.int64()), values.reshape(-1, dimensions)

    return kept.mapInArrow(encode, "ids array<long>, known array<binary>, codes array<binary>")


def _nearest(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple]:
    """Per shard: ids, the nearest centroid of each vector, its squared distance, and the
    blocks. Of equally near centroids the first is taken."""
    centres = np.array(centroids, np.int64)
    for batch in batches:
        for ids, known, codes in zip(batch.column("ids"), batch.column("known"), batch.column("codes")):
            known = [np.frombuffer(x.as_py(), "<i4").reshape(-1, min(BLOCK, centres.shape[1] - BLOCK * b)).astype(np.int64)
                     for b, x in enumerate(known)]
            codes = [np.frombuffer(x.as_py(), "<u2") for x in codes]
            tables = [sum((part[:, j, None] - centres[:, BLOCK * b + j]) ** 2 for j in range(part.shape[1]))
                      for b, part in enumerate(known)]
            near, far = np.zeros((2, len(ids)), np.int64)
            for at in range(0, len(ids), _PART):
                total = sum(table.take(code[at: at + _PART], 0) for table, code in zip(tables, codes))
                near[at: at + _PART] = total.argmin(1)
                far[at: at + _PART] = total.min(1)
            yield ids.values, near, far, known, codes


def moved(stored: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    dimensions = len(centroids[0])

    def add(batches):
        sizes = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), dimensions), np.int64)
        for _, near, _, known, codes in _nearest(batches, centroids):
            sizes += np.bincount(near, minlength=len(centroids))
            for b, (part, code) in enumerate(zip(known, codes)):
                for j in range(part.shape[1]):
                    # under 2**15 integers below 2**27, so the sums are exact in doubles
                    sums[:, BLOCK * b + j] += np.bincount(near, part[code, j], len(centroids)).astype(np.int64)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "size": sizes[used],
                                          "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = stored.mapInArrow(add, "cluster int, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("size"), *[F.sum(F.col("sums")[i]) for i in range(dimensions)]).collect()
    found = {row[0]: tuple(total // row[1] for total in row[2:]) for row in totals}
    return [found.get(number, old) for number, old in enumerate(centroids)]


def assigned(stored: DataFrame, centroids: Centroids) -> DataFrame:
    """vec_id, its cluster and squared distance."""

    def place(batches):
        for ids, near, far, *_ in _nearest(batches, centroids):
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": pa.array(near, pa.int32()), "distance": far})

    return stored.mapInArrow(place, "vec_id long, cluster int, distance long")


def clusters(vectors: DataFrame, count: int, rounds: int, dimensions: int = 64, scale: int = 256, salt: str = "") -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) around at most ``count`` centroids.

    Returns for each vector that ``scaled`` keeps: vec_id, cluster, distance, cluster_inertia
    and inertia (distances summed over its cluster and over all), centroid_sha256 (of the
    centroid's integers, joined by commas). No kept vectors give no rows.
    """
    spark = vectors.sparkSession
    kept = scaled(vectors, dimensions, scale)
    centroids = seeds(kept, count, salt)
    stored = inputs.stored(shards(kept, dimensions), "vectors")
    for _ in range(rounds if centroids else 0):
        centroids = moved(stored, centroids)
    found = inputs.stored(assigned(stored, centroids), "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids]
    rows = [(number, total, sum(sums.values()), names[number]) for number, total in sums.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def report(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds."""
    return clusters(inputs.read(spark, base, "embeddings"), 40, 5, salt="2:")
