"""Gaps in landed flights filled with what their other columns and the code tables determine.

Nothing is estimated: a null is filled only where the value follows from values that are
there, and a value that is there stays as it is. The steps run in order, each one using what
those before it filled; running them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_MINUTES = 15
GROUP_RANGE = (-2, 12)


def _names(table: DataFrame, code: str, name: str) -> DataFrame:
    """One row per code, so that no flight is repeated by looking its code up."""
    return table.where(F.col(name).isNotNull()).groupBy(F.col(code).alias("_code")).agg(F.min(name).alias("_name"))


def _looked_up(records: DataFrame, code: str, target: str, names: DataFrame) -> DataFrame:
    joined = records.join(names, F.col(code) == F.col("_code"), "left")
    return joined.withColumn(target, F.coalesce(target, "_name")).drop("_code", "_name")


def _delay_group(delay: str) -> Column:
    low, high = GROUP_RANGE
    group = F.least(F.greatest(F.floor(F.col(delay) / GROUP_MINUTES), F.lit(low)), F.lit(high))
    return F.when(F.col(delay).isNotNull(), group).cast("int")


def repair_records(records: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """``records`` with the gaps filled, one row for each, columns and types unchanged.

    Filled in this order: the flight date from its parts; airline and states from their codes;
    elapsed time from its three parts, or else from the schedule and both delays; one missing
    part from the elapsed time; one missing delay from the other; delay minutes, delay groups
    and the late flag from the delays. A cancelled flight without times gains none.
    """
    columns = records.columns
    out = _looked_up(records, "operating_carrier", "airline", _names(carriers, "carrier_code", "carrier_name"))
    states = _names(airports, "airport_code", "state_code")
    out = _looked_up(_looked_up(out, "origin", "origin_state", states), "dest", "dest_state", states)

    col = F.col
    parts = F.format_string("%04d-%02d-%02d", "year", "month", "day_of_month")
    complete = col("year").isNotNull() & col("month").isNotNull() & col("day_of_month").isNotNull()
    beyond_schedule = col("actual_elapsed_time") - col("crs_elapsed_time")
    steps = {
        "flight_date": F.when(complete, F.try_to_date(parts, "yyyy-MM-dd")),
        "actual_elapsed_time": F.coalesce(col("taxi_out") + col("air_time") + col("taxi_in"),
                                          col("crs_elapsed_time") + col("arr_delay") - col("dep_delay")),
        "taxi_out": col("actual_elapsed_time") - col("air_time") - col("taxi_in"),
        "air_time": col("actual_elapsed_time") - col("taxi_out") - col("taxi_in"),
        "taxi_in": col("actual_elapsed_time") - col("taxi_out") - col("air_time"),
        "dep_delay": col("arr_delay") - beyond_schedule,
        "arr_delay": col("dep_delay") + beyond_schedule,
        "dep_delay_minutes": F.when(col("dep_delay") > 0, col("dep_delay")).when(col("dep_delay") <= 0, 0.0),
        "arr_delay_minutes": F.when(col("arr_delay") > 0, col("arr_delay")).when(col("arr_delay") <= 0, 0.0),
        "departure_delay_groups": _delay_group("dep_delay"),
        "arrival_delay_groups": _delay_group("arr_delay"),
        "arr_del15": F.when(col("arr_delay_minutes") >= GROUP_MINUTES, 1.0).when(col("arr_delay_minutes") < GROUP_MINUTES, 0.0),
    }
    for target, value in steps.items():
        out = out.withColumn(target, F.coalesce(target, value.cast(records.schema[target].dataType)))
    return out.select(*columns)


def _group_sql(delay: str) -> str:
    low, high = GROUP_RANGE
    return f"CAST(least(greatest(floor({delay} / {GROUP_MINUTES}), {low}), {high}) AS INTEGER)"


# Each step reads what the one before it filled (views flight_records, carriers, airports).
_STEPS_SQL = [
    "coalesce(flight_date, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE)) AS flight_date, "
    "coalesce(airline, (SELECT min(carrier_name) FROM carriers WHERE carrier_code = operating_carrier)) AS airline, "
    "coalesce(origin_state, (SELECT min(state_code) FROM airports WHERE airport_code = origin)) AS origin_state, "
    "coalesce(dest_state, (SELECT min(state_code) FROM airports WHERE airport_code = dest)) AS dest_state, "
    "coalesce(actual_elapsed_time, taxi_out + air_time + taxi_in, crs_elapsed_time + arr_delay - dep_delay) AS actual_elapsed_time",
    "coalesce(taxi_out, actual_elapsed_time - air_time - taxi_in) AS taxi_out, "
    "coalesce(air_time, actual_elapsed_time - taxi_out - taxi_in) AS air_time, "
    "coalesce(taxi_in, actual_elapsed_time - taxi_out - air_time) AS taxi_in, "
    "coalesce(dep_delay, arr_delay - actual_elapsed_time + crs_elapsed_time) AS dep_delay, "
    "coalesce(arr_delay, dep_delay + actual_elapsed_time - crs_elapsed_time) AS arr_delay",
    "coalesce(dep_delay_minutes, CASE WHEN dep_delay IS NOT NULL THEN greatest(dep_delay, 0) END) AS dep_delay_minutes, "
    "coalesce(arr_delay_minutes, CASE WHEN arr_delay IS NOT NULL THEN greatest(arr_delay, 0) END) AS arr_delay_minutes, "
    f"coalesce(departure_delay_groups, CASE WHEN dep_delay IS NOT NULL THEN {_group_sql('dep_delay')} END) AS departure_delay_groups, "
    f"coalesce(arrival_delay_groups, CASE WHEN arr_delay IS NOT NULL THEN {_group_sql('arr_delay')} END) AS arrival_delay_groups",
    f"coalesce(arr_del15, CAST(arr_delay_minutes >= {GROUP_MINUTES} AS INTEGER)) AS arr_del15",
]
REPAIR_RECORDS_SQL = "flight_records"
for _step in _STEPS_SQL:
    REPAIR_RECORDS_SQL = f"(SELECT * REPLACE ({_step}) FROM {REPAIR_RECORDS_SQL})"
REPAIR_RECORDS_SQL = f"SELECT * FROM {REPAIR_RECORDS_SQL}"
