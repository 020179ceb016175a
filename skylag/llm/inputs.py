"""Readers and table helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.session import work_path


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One Parquet table of the folder ``base``, by any path that Spark can read."""
    return spark.read.parquet(f"{base}/{table}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder in shared storage and read it back.

    Later steps then read files instead of repeating the work, and a lost
    executor costs only its own unfinished tasks.
    """
    spark = frame.sparkSession
    path = work_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names.

    The folder must exist on every machine; only its path travels with the tasks.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bounded_sample(frame: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows and never more: those whose hash of ``key`` is least, wherever
    they are stored. Rows with equal keys are taken or left together."""
    rank = F.xxhash64(key)
    share = min(1.0, (limit + 6 * limit ** 0.5) / max(1, frame.count()))
    near = frame.where(rank <= min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))
    least = near.select(rank.alias("rank")).orderBy("rank").limit(limit + 1)
    found, last = least.agg(F.count("*"), F.max("rank")).first()
    return near.where(rank < last) if found > limit else near
