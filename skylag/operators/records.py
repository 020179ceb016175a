"""Maintenance of the landed flight table: repeats, restatements and corrections.

A flight is identified by (flight_date, marketing_carrier, flight_number,
origin); nulls in the key match each other and text is compared as stored.

All three operators are aggregations keyed by the flight (or the whole row), so
Spark combines rows inside each task before the shuffle: a flight delivered a
million times still moves one row per task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import FLIGHT_KEY, ROW_ID, null_safe_join_condition

DELIVERY_ORDER = ["loaded_at", "source_file", "source_line"]

# The fields a correction may change.
UPDATABLE = ["dep_delay_minutes", "arr_delay_minutes", "arr_del15", "cancelled", "diverted"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Exactly repeated rows removed; restated and late rows differ and stay.

    Rows equal in (source_file, source_line) are copies of one delivered line, so
    that pair identifies a row: deduplicating on it drops exactly the repeats,
    hashes two columns instead of all of them, and keeps every value as stored
    (grouping on a double would turn -0.0 into 0.0). The streaming load uses the
    same key.
    """
    return records.dropDuplicates(ROW_ID)


def current_flights(records: DataFrame) -> DataFrame:
    """One row per flight: the one loaded last (loaded_at, then source_file, source_line).

    ``max`` of a struct led by the delivery order picks the whole last row per key;
    it is a partial aggregate, so hot keys are reduced inside each task before
    the shuffle. Copies tie on the order and are identical, so they give one row.
    """
    rest = [c for c in records.columns if c not in FLIGHT_KEY + DELIVERY_ORDER]
    latest = F.max(F.struct(*DELIVERY_ORDER, *rest)).alias("r")
    picked = records.groupBy(*FLIGHT_KEY).agg(latest)
    return picked.select(*[F.col(c) if c in FLIGHT_KEY else F.col(f"r.{c}").alias(c)
                           for c in records.columns])


def restatement_delta(records: DataFrame) -> DataFrame:
    """Per restated flight: its arrival delay as first delivered and as last delivered.

    A delivery is one source file (loaded at one time). A flight's first delivery
    is its earliest (loaded_at, source_file); within a file its last line stands,
    as in ``current_flights``. The last delivery's row is the current row. A
    flight is restated when the two come from different files; a flight whose
    key repeats only inside one file is not. ``arr_delay_change`` is last minus
    first (null when either is null) and ``late_flag_changed`` says whether
    arr_del15 differs, nulls compared as values.

    Both ends are a ``min``/``max`` of a struct led by the delivery order (the
    line negated for the first, so its last line wins), which Spark combines
    inside each task before the one shuffle on the flight key.
    """
    values = [F.col("source_file"), F.col("loaded_at"), F.col("source_line"),
              F.col("arr_delay_minutes"), F.col("arr_del15")]
    first = F.min(F.struct(F.col("loaded_at").alias("o1"), F.col("source_file").alias("o2"),
                           (-F.col("source_line")).alias("o3"), *values)).alias("first")
    last = F.max(F.struct(F.col("loaded_at").alias("o1"), F.col("source_file").alias("o2"),
                          F.col("source_line").alias("o3"), *values)).alias("last")
    ends = records.groupBy(*FLIGHT_KEY).agg(first, last)
    restated = ends.where((F.col("first.loaded_at") != F.col("last.loaded_at"))
                          | (F.col("first.source_file") != F.col("last.source_file")))
    out = [F.col(k) for k in FLIGHT_KEY]
    for end in ("first", "last"):
        out += [F.col(f"{end}.{c}").alias(f"{end}_{c}")
                for c in ("source_file", "loaded_at", "source_line", "arr_delay_minutes",
                          "arr_del15")]
    out += [(F.col("last.arr_delay_minutes") - F.col("first.arr_delay_minutes"))
            .alias("arr_delay_change"),
            (~F.col("last.arr_del15").eqNullSafe(F.col("first.arr_del15")))
            .alias("late_flag_changed")]
    return restated.select(*out)


def restatement_summary(deltas: DataFrame) -> DataFrame:
    """Per month of the flight: restated flights, late-flag flips, mean and largest change.

    ``deltas`` is the output of ``restatement_delta``. A flight without a date
    falls in the null month. Means and maxima skip flights whose change is null.
    The grouping is partial per task, so the shuffle moves at most 13 rows per task.
    """
    month = F.month(F.col("flight_date")).cast("int").alias("month")
    return deltas.groupBy(month).agg(
        F.count(F.lit(1)).alias("restated_flights"),
        F.count_if(F.col("late_flag_changed")).alias("late_flag_changes"),
        F.avg("arr_delay_change").alias("mean_arr_delay_change"),
        F.max(F.abs(F.col("arr_delay_change"))).alias("max_abs_arr_delay_change"))


def change_summary(updates: DataFrame) -> DataFrame:
    """Per flight key: whether any delete arrived, and per field the last non-null update.

    Changes apply in order of (updated_at, change_id). A delete removes the flight
    and ignores later changes, so a flight with any delete is gone; otherwise each
    field takes the value of its last update that gave it a non-null value. Both
    are maxima, so the summary does not depend on arrival order, identical rows
    count once, and applying it twice changes nothing.
    """
    kind = F.upper(F.col("change_type"))
    order = [F.col("updated_at"), F.col("change_id")]
    aggs = [F.max(kind == F.lit("D")).alias("deleted")]
    for f in UPDATABLE:
        aggs.append(F.max(F.when((kind == F.lit("U")) & F.col(f).isNotNull(),
                                 F.struct(*order, F.col(f).alias("v")))).alias(f"last_{f}"))
    return updates.groupBy(*FLIGHT_KEY).agg(*aggs)


def _joined_by_key(left: DataFrame, right: DataFrame, how: str) -> list[DataFrame]:
    """``left`` as l joined with ``right`` as r by flight key, nulls matching nulls, in two parts.

    Whole keys are matched by plain equality, which leaves rows that already lie by flight key
    where they are. Only keys with a null take the null-safe join.
    """
    whole = reduce(and_, [F.col(k).isNotNull() for k in FLIGHT_KEY])
    equal = reduce(and_, [F.col(f"l.{k}") == F.col(f"r.{k}") for k in FLIGHT_KEY])
    some_null = left.where(~whole).alias("l"), right.where(~whole).alias("r")
    return [left.where(whole).alias("l").join(right.where(whole).alias("r"), equal, how),
            some_null[0].join(some_null[1], null_safe_join_condition(*some_null, FLIGHT_KEY), how)]


def apply_change_summary(current: DataFrame, summary: DataFrame) -> DataFrame:
    """Current rows with summarised changes applied; deleted flights removed.

    Changes naming no flight find no row and are ignored. Other columns are kept.
    """
    out = []
    for col in current.columns:
        if col in UPDATABLE:
            out.append(F.coalesce(F.col(f"r.last_{col}.v"), F.col(f"l.{col}")).alias(col))
        else:
            out.append(F.col(f"l.{col}").alias(col))
    return reduce(DataFrame.union, [part.where(~F.coalesce(F.col("r.deleted"), F.lit(False))).select(*out)
                                    for part in _joined_by_key(current, summary, "left")])


def apply_flight_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge corrections into the current flight table (one row per surviving flight)."""
    return apply_change_summary(current, change_summary(updates))


def unmatched_updates(updates: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct change rows whose flight key matches no landed row (nulls match nulls)."""
    unmatched = reduce(DataFrame.union, _joined_by_key(updates.distinct(), records.select(*FLIGHT_KEY), "left_anti"))
    return unmatched.select("change_id", "updated_at", "change_type", *FLIGHT_KEY)


# DuckDB statements of the record-maintenance queries (views flight_records,
# flight_updates).
DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM flight_records"

CURRENT_FLIGHTS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(FLIGHT_KEY)}
                               ORDER BY loaded_at DESC, source_file DESC, source_line DESC) AS _rn
  FROM flight_records) WHERE _rn = 1
"""

_KEY_MATCH = " AND ".join(f"c.{k} IS NOT DISTINCT FROM s.{k}" for k in FLIGHT_KEY)

APPLY_FLIGHT_UPDATES_SQL = f"""
WITH cur AS ({CURRENT_FLIGHTS_SQL}),
ch AS (SELECT DISTINCT * FROM flight_updates),
s AS (
  SELECT {', '.join(FLIGHT_KEY)}, bool_or(upper(change_type) = 'D') AS deleted,
         {', '.join(f"arg_max({f}, {{'t': updated_at, 'i': change_id}}) FILTER "
                    f"(WHERE upper(change_type) = 'U' AND {f} IS NOT NULL) AS {f}" for f in UPDATABLE)}
  FROM ch GROUP BY {', '.join(FLIGHT_KEY)})
SELECT c.* REPLACE ({', '.join(f'coalesce(s.{f}, c.{f}) AS {f}' for f in UPDATABLE)})
FROM cur c LEFT JOIN s ON {_KEY_MATCH}
WHERE NOT coalesce(s.deleted, false)
"""

_END_COLS = ["source_file", "loaded_at", "source_line", "arr_delay_minutes", "arr_del15"]

RESTATEMENT_DELTA_SQL = f"""
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY {', '.join(FLIGHT_KEY)}
                            ORDER BY loaded_at, source_file, source_line DESC) AS first_rank,
         row_number() OVER (PARTITION BY {', '.join(FLIGHT_KEY)}
                            ORDER BY loaded_at DESC, source_file DESC, source_line DESC) AS last_rank
  FROM flight_records)
SELECT {', '.join(f"c.{k}" for k in FLIGHT_KEY)},
       {', '.join(f"c.{c} AS first_{c}" for c in _END_COLS)},
       {', '.join(f"s.{c} AS last_{c}" for c in _END_COLS)},
       s.arr_delay_minutes - c.arr_delay_minutes AS arr_delay_change,
       s.arr_del15 IS DISTINCT FROM c.arr_del15 AS late_flag_changed
FROM ranked c JOIN ranked s ON {_KEY_MATCH}
WHERE c.first_rank = 1 AND s.last_rank = 1
  AND (c.source_file <> s.source_file OR c.loaded_at <> s.loaded_at)
"""

RESTATEMENT_SUMMARY_SQL = f"""
SELECT CAST(month(flight_date) AS INTEGER) AS month, count(*) AS restated_flights,
       count(*) FILTER (WHERE late_flag_changed) AS late_flag_changes,
       avg(arr_delay_change) AS mean_arr_delay_change,
       max(abs(arr_delay_change)) AS max_abs_arr_delay_change
FROM ({RESTATEMENT_DELTA_SQL}) GROUP BY 1
"""

UNMATCHED_UPDATES_SQL = f"""
SELECT DISTINCT change_id, updated_at, change_type, {', '.join(FLIGHT_KEY)}
FROM (SELECT DISTINCT * FROM flight_updates) c
WHERE NOT EXISTS (SELECT 1 FROM flight_records s WHERE {_KEY_MATCH})
"""
