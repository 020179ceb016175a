"""Exploration of the raw landed table.

These answer the first questions asked of the data: how many flights arrive 15 or
more minutes late, in which months, and which airline names carry the most late
November flights. They run on the uncleaned table: repeated and restated rows
each count, a null arrival flag is not late, and the month comes from the flight
date (not the stored month column), so rows without a date have no month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.columns import is_late, month_of

DELIVERY_ORDER = ["loaded_at", "source_file", "source_line"]


def preview_rows(records: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in delivery order, all columns as stored.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (TakeOrderedAndProject):
    each task keeps n rows, no full sort.
    """
    return records.orderBy(*DELIVERY_ORDER).limit(n)


def table_shape(records: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns of the table."""
    return records.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(records.columns)).cast("int").alias("column_count"))


def late_count(records: DataFrame) -> DataFrame:
    """One row: number of rows flagged late (arr_del15 = 1)."""
    return records.agg(F.count_if(is_late()).alias("late_flights"))


def month_of_date(records: DataFrame) -> DataFrame:
    """Each row's month recomputed from its flight date, replacing the stored month."""
    return records.select("source_file", "source_line", "flight_date",
                          month_of("flight_date").alias("month"))


def late_by_month(records: DataFrame) -> DataFrame:
    """Late rows per calendar month of flight_date, months ascending.

    Rows with a null date have no month and are left out. The aggregate is
    partial per task before the shuffle, so it holds at most 12 groups per task.
    """
    return (records
            .where(is_late() & F.col("flight_date").isNotNull())
            .groupBy(month_of("flight_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("late_flights"))
            .orderBy("month"))


def november_late(records: DataFrame) -> DataFrame:
    """Rows of late flights flown in November, as stored (repeats stay)."""
    return (records
            .where(is_late() & (month_of("flight_date") == 11))
            .select("source_file", "source_line", "flight_date", "airline"))


def november_late_by_airline(records: DataFrame) -> DataFrame:
    """Late November rows per airline name exactly as stored; null names left out."""
    return (november_late(records)
            .where(F.col("airline").isNotNull())
            .groupBy("airline")
            .agg(F.count(F.lit(1)).alias("late_flights")))


def top_airlines(by_airline: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airline names with most late flights, ranked from 1.

    Ties go to the name first in binary string order. The top-k runs
    distributed; only the k survivors are numbered, on one task.
    """
    order = [F.col("late_flights").desc(), F.col("airline").asc()]
    top = by_airline.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "airline", "late_flights")


def top10_november_airlines(records: DataFrame) -> DataFrame:
    return top_airlines(november_late_by_airline(records), 10)


def exploration_summary(records: DataFrame) -> DataFrame:
    """One pass over the table that carries every exploration figure.

    Grouping by (month of date, airline of a late November row) gives a table of
    at most 13 x airline-names rows with the row count and late count of each
    group. Row count, late count, late flights per month and late November flights
    per airline all follow from it, so the raw table is scanned once.
    """
    month = month_of("flight_date")
    late = is_late()
    nov_airline = F.when(late & (month == 11), F.col("airline"))
    return (records
            .groupBy(month.alias("month"), nov_airline.alias("nov_late_airline"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late")))


def summary_late_count(summary: DataFrame) -> DataFrame:
    return summary.agg(F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_flights"))


def summary_row_count(summary: DataFrame, column_count: int) -> DataFrame:
    return summary.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count")).select(
        "row_count", F.lit(column_count).cast("int").alias("column_count"))


def summary_late_by_month(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("month").isNotNull())
            .groupBy("month").agg(F.sum("late").cast("bigint").alias("late_flights"))
            .where(F.col("late_flights") > 0)
            .orderBy("month"))


def summary_november_by_airline(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("nov_late_airline").isNotNull())
            .groupBy(F.col("nov_late_airline").alias("airline"))
            .agg(F.sum("late").cast("bigint").alias("late_flights")))


# DuckDB statements of what the exploration queries return, over a view named
# flight_records; tests compare the operators with them.
LATE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE arr_del15 = 1) AS late_flights FROM flight_records
"""

LATE_BY_MONTH_SQL = """
SELECT CAST(month(flight_date) AS INTEGER) AS month, count(*) AS late_flights
FROM flight_records
WHERE arr_del15 = 1 AND flight_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

NOVEMBER_LATE_SQL = """
SELECT source_file, source_line, flight_date, airline
FROM flight_records
WHERE arr_del15 = 1 AND month(flight_date) = 11
"""

NOVEMBER_LATE_BY_AIRLINE_SQL = """
SELECT airline, count(*) AS late_flights
FROM flight_records
WHERE arr_del15 = 1 AND month(flight_date) = 11 AND airline IS NOT NULL
GROUP BY airline
"""

TOP10_NOVEMBER_AIRLINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY late_flights DESC, airline) AS INTEGER) AS rank,
       airline, late_flights
FROM ({NOVEMBER_LATE_BY_AIRLINE_SQL})
ORDER BY rank LIMIT 10
"""

MONTH_OF_DATE_SQL = """
SELECT source_file, source_line, flight_date, CAST(month(flight_date) AS INTEGER) AS month
FROM flight_records
"""

TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM flight_records) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
        WHERE table_name = 'flight_records') AS column_count
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM flight_records ORDER BY loaded_at, source_file, source_line LIMIT 5
"""
