"""Late-arrival shares by carrier code and by origin airport.

Airline names vary in spelling across deliveries, so carriers are grouped by
their two-letter marketing code and named from the carriers table. Both reports
count each flight once (its current row) among flights with a known arrival
flag. Counting happens before the join: the aggregate is at most one row per
code or airport, so the joins never touch the flight rows and a hub airport's
share of traffic does not matter. The join strategy is left to the planner and
AQE, which broadcast a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import is_late


def _late_counts(current: DataFrame, key: str) -> DataFrame:
    return (current.where(F.col("arr_del15").isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_late()).alias("late_flights"))
            .withColumn("late_share", F.col("late_flights") / F.col("flights")))


def late_rate_by_carrier(current: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per marketing carrier code: flights, late flights, late share and carrier name."""
    counts = _late_counts(current, "marketing_carrier")
    names = carriers.select(F.col("carrier_code").alias("marketing_carrier"), "carrier_name")
    return (counts.join(names, "marketing_carrier", "left")
            .select(F.col("marketing_carrier").alias("carrier_code"), "carrier_name",
                    "flights", "late_flights", "late_share"))


def late_rate_by_origin_airport(current: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin airport id: flights, late flights, late share, airport code and city."""
    counts = _late_counts(current, "origin_airport_id")
    names = airports.select(F.col("airport_id").alias("origin_airport_id"), "airport_code",
                            "city_name")
    return (counts.join(names, "origin_airport_id", "left")
            .select("origin_airport_id", "airport_code", "city_name", "flights",
                    "late_flights", "late_share"))


def _sql(key: str, dim: str) -> str:
    from skylag.operators.records import CURRENT_FLIGHTS_SQL
    return f"""
WITH c AS (SELECT {key}, count(*) AS flights, count(*) FILTER (WHERE arr_del15 = 1) AS late_flights
           FROM ({CURRENT_FLIGHTS_SQL}) WHERE arr_del15 IS NOT NULL GROUP BY {key})
{dim}
"""


# DuckDB statements of the two reports (views flight_records, carriers, airports).
LATE_RATE_BY_CARRIER_SQL = _sql("marketing_carrier", """
SELECT c.marketing_carrier AS carrier_code, k.carrier_name, c.flights, c.late_flights,
       CAST(c.late_flights AS DOUBLE) / c.flights AS late_share
FROM c LEFT JOIN carriers k ON k.carrier_code = c.marketing_carrier
""")

LATE_RATE_BY_ORIGIN_AIRPORT_SQL = _sql("origin_airport_id", """
SELECT c.origin_airport_id, a.airport_code, a.city_name, c.flights, c.late_flights,
       CAST(c.late_flights AS DOUBLE) / c.flights AS late_share
FROM c LEFT JOIN airports a ON a.airport_id = c.origin_airport_id
""")
