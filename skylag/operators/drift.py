"""Whether flights sent for scoring still look like the flights a model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skylag.operators.prepare import CATEGORICAL, NUMERIC, PREPARED_SQL


def _values(rows: DataFrame, side: str) -> DataFrame:
    """One row per row and feature: feature, its value as text or number, and the side."""
    empty_text, empty_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"), empty_number.alias("number")) for c in CATEGORICAL]
    pairs += [F.struct(F.lit(c).alias("feature"), empty_text.alias("text"), F.col(c).cast("double").alias("number")) for c in NUMERIC]
    return rows.select(F.inline(F.array(*pairs)), F.lit(side).alias("side"))


def request_drift(prepared: DataFrame, requests: DataFrame) -> DataFrame:
    """Per model feature: requests without a value, requests with a value that no prepared
    row has, and the gap between the two distributions (0 equal, 1 apart; null if a side has
    no value). For text the gap is half the summed difference of shares, for numbers the
    largest difference of the cumulated shares.

    Rows are counted per distinct value first. The sums in order of value then run over
    whole minutes, miles, months and days, whose number the units bound.
    """
    both = _values(prepared, "prepared").union(_values(requests, "requests"))
    counts = both.groupBy("feature", "text", "number").agg(
        F.count_if(F.col("side") == "prepared").alias("p"), F.count_if(F.col("side") == "requests").alias("r"))
    counts = counts.withColumn("known", F.col("text").isNotNull() | F.col("number").isNotNull())
    whole = Window.partitionBy("feature", "known")
    upto = whole.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def difference(window: WindowSpec | None) -> Column:
        """Share of prepared rows less share of requests, of one value or of all in ``window``."""
        shares = []
        for side in ("p", "r"):
            total = F.sum(side).over(whole)
            rows = F.sum(side).over(window) if window else F.col(side)
            shares.append(rows / F.when(total > 0, total))
        return F.abs(shares[0] - shares[1])

    shares = counts.select("*", difference(None).alias("apart"), difference(upto).alias("below"))
    figures = shares.groupBy("feature").agg(
        F.sum(F.when(~F.col("known"), F.col("r")).otherwise(0)).alias("null_requests"),
        F.sum(F.when(F.col("known") & (F.col("p") == 0), F.col("r")).otherwise(0)).alias("new_requests"),
        F.when(F.col("feature").isin(CATEGORICAL), F.sum(F.when(F.col("known"), F.col("apart"))) / 2)
        .otherwise(F.max(F.when(F.col("known"), F.col("below")))).alias("gap"))
    features = prepared.sparkSession.createDataFrame([(c,) for c in CATEGORICAL + NUMERIC], "feature string")
    return features.join(figures, "feature", "left").select(
        "feature", F.coalesce("null_requests", F.lit(0)).alias("null_requests"),
        F.coalesce("new_requests", F.lit(0)).alias("new_requests"), "gap")


# The same figures one feature at a time (views flight_records and score_requests).
def _feature_sql(c: str) -> str:
    gap = ("sum(abs(p / nullif(ps, 0) - r / nullif(rs, 0))) / 2" if c in CATEGORICAL else
           "max(abs(pb / nullif(ps, 0) - rb / nullif(rs, 0)))")
    return f"""
SELECT '{c}' AS feature, (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM score_requests) AS null_requests,
       CAST(coalesce(sum(r) FILTER (WHERE p = 0), 0) AS BIGINT) AS new_requests, {gap} AS gap
FROM (SELECT *, sum(p) OVER () AS ps, sum(r) OVER () AS rs, sum(p) OVER (ORDER BY v) AS pb, sum(r) OVER (ORDER BY v) AS rb
      FROM (SELECT v, CAST(sum(p) AS DOUBLE) AS p, CAST(sum(1 - p) AS DOUBLE) AS r
            FROM (SELECT {c} AS v, 1 AS p FROM ({PREPARED_SQL}) UNION ALL SELECT {c}, 0 FROM score_requests)
            WHERE v IS NOT NULL GROUP BY v))
"""


REQUEST_DRIFT_SQL = " UNION ALL ".join(map(_feature_sql, CATEGORICAL + NUMERIC))
