"""Connected components of an edge table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm import inputs


def _stars(edges: DataFrame, up: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of them.

    With ``up`` the larger neighbours of every node move, else the smaller ones and the
    node itself. Both keep components as they are and never add edges.
    """
    links = edges.union(edges.select("b", "a")) if up else edges.select(F.greatest("a", "b"), F.least("a", "b"))
    links = links.toDF("node", "near")
    least = links.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    moved = links.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"), "node")
    if up:
        moved = moved.where(F.col("a") > F.col("node")).select("a", "b")
    else:
        moved = moved.select("a", "b").union(least.select("node", "least"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each node that has an edge
    (``a``, ``b``) to a larger or smaller one; roots themselves are left out.

    Every round is written to shared storage. The edges form stars after a number of
    rounds that grows with the logarithm of the longest path.
    """
    edges = inputs.stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    seen = None
    while True:
        edges = inputs.stored(_stars(_stars(edges, up=True), up=False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
