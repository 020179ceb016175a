"""Readers for the landed tables.

Every table is one Parquet dataset below a base folder, ``<base>/<name>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
FLIGHT_FEED_LINES = "flight_feed_lines"
FLIGHT_UPDATES = "flight_updates"
SCORE_REQUESTS = "score_requests"
CARRIERS = "carriers"
AIRPORTS = "airports"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def flight_records(spark: SparkSession, base: str) -> DataFrame:
    """Landed on-time records, one row per flight per delivery."""
    return read_table(spark, base, FLIGHT_RECORDS)


def flight_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw delivered CSV text, one row per physical line."""
    return read_table(spark, base, FLIGHT_FEED_LINES)


def flight_updates(spark: SparkSession, base: str) -> DataFrame:
    """Carrier corrections to landed flights, one row per change."""
    return read_table(spark, base, FLIGHT_UPDATES)


def score_requests(spark: SparkSession, base: str) -> DataFrame:
    """New flights to be scored for late arrival."""
    return read_table(spark, base, SCORE_REQUESTS)
