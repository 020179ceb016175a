"""What carriers, airports, months and hours each add to a flight's arrival delay.

Plain means mix these up: a carrier looks late if it flies from late airports. Here the
expected delay is a common base plus one effect per factor, all fitted together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 10.0
FACTORS = ["carrier", "origin", "dest", "month", "hour"]


def adjusted_delay_effects(current: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per factor and value: flights, their mean arrival delay, and the value's own effect.

    ``current`` has one row per flight; flights without arr_delay, flight_date or crs_dep_time
    are left out. Base and effects have the least sum of squared differences from arr_delay
    plus ``penalty`` times the sum of squared effects. A null code is a value of its own.

    The solution depends on the flights only through the number of flights that each two values
    share and the delay total of each value. Spark sums these over all flights; they are at
    most one row for each two codes, and the equations in them are solved exactly.
    """
    spark = current.sparkSession
    hour = (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int")
    values = {"carrier": F.col("operating_carrier"), "origin": F.col("origin"), "dest": F.col("dest"),
              "month": F.month("flight_date").cast("string"), "hour": hour.cast("string")}
    flights = current.where(F.col("arr_delay").isNotNull() & F.col("flight_date").isNotNull() & F.col("crs_dep_time").isNotNull())
    cells = (flights.groupBy(*[values[name].alias(name) for name in FACTORS])
             .agg(F.count("*").alias("flights"), F.sum("arr_delay").alias("delay")))
    levels = F.array(*[F.struct(F.lit(i).alias("factor"), F.col(name).alias("value")) for i, name in enumerate(FACTORS)])
    pairs = (cells.select("flights", "delay", levels.alias("levels"), F.explode(levels).alias("a"))
             .select("a", "flights", "delay", F.explode("levels").alias("b")).where(F.col("b.factor") >= F.col("a.factor"))
             .groupBy("a.factor", "a.value", F.col("b.factor").alias("other"), F.col("b.value").alias("other_value"))
             .agg(F.sum("flights").alias("flights"), F.sum("delay").alias("delay"))).collect()

    own = sorted((r for r in pairs if r.factor == r.other and r.value == r.other_value),
                 key=lambda r: (r.factor, r.value is not None, r.value))
    schema = "factor string, value string, flights bigint, mean_delay double, effect double"
    if not own:
        return spark.createDataFrame([], schema)
    place = {(r.factor, r.value): i for i, r in enumerate(own)}
    shared = np.zeros((len(own) + 1, len(own) + 1))  # the last row and column are the base's
    for r in pairs:
        i, j = place[r.factor, r.value], place[r.other, r.other_value]
        shared[i, j] = shared[j, i] = r.flights
    counts, delays = np.array([r.flights for r in own], float), np.array([r.delay for r in own], float)
    shared[-1, :-1] = shared[:-1, -1] = counts
    first = [i for i, r in enumerate(own) if r.factor == 0]
    shared[-1, -1] = counts[first].sum()
    shared[np.arange(len(own)), np.arange(len(own))] += penalty
    effects = np.linalg.solve(shared, np.append(delays, delays[first].sum()))
    return spark.createDataFrame([(FACTORS[r.factor], r.value, r.flights, r.delay / r.flights, float(effects[i]))
                                  for i, r in enumerate(own)], schema)
