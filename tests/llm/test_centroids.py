"""Clusters of vectors against a plain walk over all distances."""

import hashlib
import math

import numpy as np

from skylag.llm import centroids


def walked(rows, count, rounds, salt):
    """vec_id, cluster and distance by comparing every vector with every centroid."""
    vectors = [(name, [math.floor(256 * x) for x in row]) for name, row in rows]
    first = sorted(vectors, key=lambda v: (hashlib.sha256(f"{salt}{v[0]}".encode()).hexdigest(), v[1]))
    centres = [row for _, row in first[:count]]

    def nearest(row):
        return min((sum((a - b) ** 2 for a, b in zip(row, centre)), k) for k, centre in enumerate(centres))

    for _ in range(rounds):
        members = [[row for _, row in vectors if nearest(row)[1] == k] for k in range(len(centres))]
        centres = [[sum(x) // len(rows) for x in zip(*rows)] if rows else old for rows, old in zip(members, centres)]
    return sorted((name, *reversed(nearest(row))) for name, row in vectors), centres


def test_clusters_equal_plain_walk(spark):
    values = np.random.default_rng(2).normal(0, 0.2, (300, 8)).astype(np.float32).tolist()
    rows = [(i, row) for i, row in enumerate(values)] + [(300 + i, values[0]) for i in range(50)] + [(7, values[9])]
    odd = [(900, None), (901, []), (902, values[0][:7]), (903, [None] * 8), (904, [math.nan] * 8), (905, [math.inf] * 8), (906, [1e30] * 8)]
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<float>, cluster string").repartition(4)
    found = centroids.clusters(frame, 6, 3, dimensions=8, salt="2:").collect()
    want, centres = walked(rows, 6, 3, "2:")
    assert sorted((row.vec_id, row.cluster, row.distance) for row in found) == want
    total = sum(distance for *_, distance in want)
    for row in found:
        assert row.inertia == total
        assert row.cluster_inertia == sum(distance for _, cluster, distance in want if cluster == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[row.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.25, -0.1]), (None, [0.5, 0.25, -0.1])], "vec_id long, embedding array<double>")
    found = centroids.clusters(frame, 5, 2, dimensions=3).collect()
    assert sorted((row.vec_id or 0, row.cluster, row.distance) for row in found) == [(0, 0, 0), (1, 0, 0)]
    assert centroids.clusters(frame.limit(0), 5, 2, dimensions=3).count() == 0
