"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The flight key of the landed table: a flight is one (date, marketing carrier,
# flight number, origin); nulls in it match each other.
FLIGHT_KEY = ["flight_date", "marketing_carrier", "flight_number", "origin"]

# Identity of one delivered row: rows equal in these two columns are copies.
ROW_ID = ["source_file", "source_line"]


def is_late(arr_del15: str = "arr_del15") -> Column:
    """True where the arrival-delay flag is 1, null for a null flag; for filters and counts.

    Kept plain so that a filter on it reaches the Parquet scan.
    """
    return F.col(arr_del15) == F.lit(1.0)


def label(arr_del15: str = "arr_del15") -> Column:
    """0/1 integer label: 1 when the flag is >= 1, else 0 (null gives 0)."""
    return F.when(F.col(arr_del15) >= F.lit(1.0), F.lit(1)).otherwise(F.lit(0)).cast("int")


def month_of(date_col: str = "flight_date") -> Column:
    """Calendar month (1-12) of a date; null for a null date."""
    return F.month(F.col(date_col)).cast("int")


def hash_bucket(cols: list[str], first_hex: int, modulus: int) -> Column:
    """A repeatable bucket in [0, modulus) from the row's own values.

    Seven hex digits of md5 over the values joined with '-' are read as a number,
    so the bucket depends on nothing but the values (not partitioning, order or
    run). Different ``first_hex`` offsets read disjoint digits, giving independent
    buckets from one digest (the split and the folds).
    """
    text = F.concat_ws("-", *[F.col(c).cast("string") for c in cols])
    digits = F.substring(F.md5(text), first_hex, 7)
    return (F.conv(digits, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def null_safe_join_condition(left, right, cols: list[str]) -> Column:
    """Equi-join condition on ``cols`` where nulls match nulls."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
