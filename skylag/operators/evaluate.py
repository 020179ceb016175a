"""Evaluation of scored rows.

Input is any table of scored rows with an integer ``label`` (0/1), a numeric score
(higher means more likely late) and an integer ``predicted`` (0/1). The
classification figures all derive from the four confusion cells, computed in one
aggregate; the report's "Precision" and "Recall" are those of class 0 (on time)
and its "F1 Score" is the support-weighted mean over both classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.session import work_path


@contextmanager
def _held(frame: DataFrame) -> Iterator[DataFrame]:
    """``frame`` kept for the jobs of one figure and released after them."""
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


def _computed(figures: DataFrame) -> DataFrame:
    """A few rows of figures, computed now, so that they depend on nothing any more."""
    return figures.sparkSession.createDataFrame(figures.collect(), figures.schema)


def rule_scores(prepared: DataFrame) -> DataFrame:
    """Scores of the departure-delay rule: score = dep_delay_minutes, late when >= 15."""
    predicted = (F.col("dep_delay_minutes") >= F.lit(15.0)).cast("int")
    return prepared.select(
        "source_file", "source_line", "label",
        F.col("dep_delay_minutes").cast("double").alias("score"),
        predicted.alias("predicted"),
        predicted.cast("double").alias("predicted_double"))


def scored_preview(scored: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` scored rows by file and line."""
    return scored.orderBy("source_file", "source_line").limit(n)


def confusion_cells(scored: DataFrame, predicted: str = "predicted") -> DataFrame:
    """One row with the four cells n_<label><predicted> as bigint."""
    lab, pred = F.col("label"), F.col(predicted)
    return scored.agg(
        F.count_if((lab == 0) & (pred == 0)).alias("n00"),
        F.count_if((lab == 0) & (pred == 1)).alias("n01"),
        F.count_if((lab == 1) & (pred == 0)).alias("n10"),
        F.count_if((lab == 1) & (pred == 1)).alias("n11"))


def confusion_matrix(scored: DataFrame, predicted: str = "predicted") -> DataFrame:
    """One row per label present; a count column for each predicted class, 0 when absent."""
    pred = F.col(predicted)
    return (scored.groupBy(F.col("label").cast("int").alias("label"))
            .agg(F.count_if(pred == 0).alias("predicted_0"),
                 F.count_if(pred == 1).alias("predicted_1"))
            .orderBy("label"))


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _per_label(cells: DataFrame) -> DataFrame:
    """Cells reshaped to one row per label c: tp (c as c), predicted as c, actual c."""
    n00, n01, n10, n11 = (F.col(c) for c in ("n00", "n01", "n10", "n11"))
    rows = F.array(
        F.struct(F.lit(0).alias("label"), n00.alias("tp"), (n00 + n10).alias("pred"),
                 (n00 + n01).alias("actual")),
        F.struct(F.lit(1).alias("label"), n11.alias("tp"), (n01 + n11).alias("pred"),
                 (n10 + n11).alias("actual")))
    return (cells.select(F.inline(rows), (n00 + n01 + n10 + n11).alias("total"))
            .withColumn("precision", _ratio(F.col("tp"), F.col("pred")))
            .withColumn("recall", _ratio(F.col("tp"), F.col("actual")))
            .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                     2 * F.col("precision") * F.col("recall")
                                     / (F.col("precision") + F.col("recall")))
                        .otherwise(F.lit(0.0))))


def precision_by_label(scored: DataFrame, predicted: str = "predicted") -> DataFrame:
    return _per_label(confusion_cells(scored, predicted)).select("label", "precision")


def recall_by_label(scored: DataFrame, predicted: str = "predicted") -> DataFrame:
    return _per_label(confusion_cells(scored, predicted)).select("label", "recall")


def f1_by_label(scored: DataFrame, predicted: str = "predicted") -> DataFrame:
    return _per_label(confusion_cells(scored, predicted)).select("label", "f1")


def _weighted_f1(per_label: DataFrame) -> DataFrame:
    return per_label.agg(
        F.sum(_ratio(F.col("actual"), F.col("total")) * F.col("f1")).alias("weighted_f1"))


def weighted_f1(scored: DataFrame, predicted: str = "predicted") -> DataFrame:
    return _weighted_f1(_per_label(confusion_cells(scored, predicted)))


def accuracy(scored: DataFrame, predicted: str = "predicted") -> DataFrame:
    cells = confusion_cells(scored, predicted)
    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    return cells.select(_ratio(F.col("n00") + F.col("n11"), total).alias("accuracy"))


def score_counts(scored: DataFrame, score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score (partial aggregate before the shuffle).

    A score shared by a third of all rows is one row here, so nothing below
    depends on how often a score repeats. Rows without a score are left out.
    """
    return (scored.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score"))
            .agg(F.count_if(F.col("label") == 1).alias("pos"),
                 F.count_if(F.col("label") == 0).alias("neg")))


def auc_exact(scored: DataFrame, score: str = "score") -> DataFrame:
    """Exact area under the ROC curve; one row, null when a class is absent.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    "neg below s" is a prefix sum over scores in order (see ``running_counts``). Rows
    without a score have no rank and are left out. ``scored`` is read once, and nothing
    stays persisted.
    """
    with _held(score_counts(scored, score)) as counts:
        return _computed(_auc_from_counts(counts))


def running_counts(counts: DataFrame) -> DataFrame:
    """``pos_below`` and ``neg_below`` each distinct score, from (score, pos, neg) rows.

    Scores are cut at approximate quantiles into as many ranges as the session has shuffle
    partitions; each range is summed on its own task, and the totals of the ranges, one row
    each, give every range its offset. ``counts`` is read more than once, so it should be
    persisted or stored.
    """
    ranges = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = counts.agg(F.percentile_approx("score", probs, 10000).alias("q")).first()["q"] or []
    inner = sorted({c for c in cuts if math.isfinite(c)}) or [0.0]  # at least two ranges
    ranged = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="score",
                        outputCol="range", handleInvalid="keep").transform(counts)

    def before(order: str, *keys: str):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    totals = ranged.groupBy("range").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    offsets = totals.select("range", *[F.coalesce(F.sum(c).over(before("range")), F.lit(0)).alias(f"{c}_offset")
                                       for c in ("pos", "neg")])
    return ranged.join(F.broadcast(offsets), "range").select("score", "pos", "neg", *[
        (F.coalesce(F.sum(c).over(before("score", "range")), F.lit(0)) + F.col(f"{c}_offset")).alias(f"{c}_below")
        for c in ("pos", "neg")])


def _auc_from_counts(counts: DataFrame) -> DataFrame:
    """Exact AUC from (score, pos, neg) rows, one per distinct score."""
    contrib = F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))
    agg = running_counts(counts).agg(F.sum(contrib).alias("num"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return agg.select(F.when((F.col("p") > 0) & (F.col("n") > 0),
                             F.col("num") / (F.col("p").cast("double") * F.col("n")))
                      .cast("double").alias("auc"))


def threshold_curve(scored: DataFrame, score: str = "score") -> DataFrame:
    """What each possible cut-off catches: a row is called late from ``threshold`` upwards.

    One row per distinct score: late_caught, false_alarms, and precision, recall and
    false_alarm_rate of the late class, null where nothing is divided by. The counts per
    score are written to the shared work folder first.
    """
    spark = scored.sparkSession
    path = work_path(spark, "score_counts")
    score_counts(scored, score).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    caught, alarms = F.col("p") - F.col("pos_below"), F.col("n") - F.col("neg_below")
    return running_counts(counts).crossJoin(F.broadcast(total)).select(
        F.col("score").alias("threshold"), caught.alias("late_caught"), alarms.alias("false_alarms"),
        F.try_divide(caught, caught + alarms).alias("precision"), F.try_divide(caught, F.col("p")).alias("recall"),
        F.try_divide(alarms, F.col("n")).alias("false_alarm_rate"))


def auc_exact_value(scored: DataFrame, score: str = "score") -> float | None:
    """Exact AUC as a number, by MLlib's un-binned ROC (numBins=0).

    MLlib groups equal scores and sweeps them in order across partitions, so the
    trapezoid over grouped points counts ties as one half: the same figure as
    ``auc_exact``, in fewer jobs. Used inside the grid search.
    """
    data = scored.select(F.col("label").cast("double").alias("label"),
                         F.col(score).cast("double").alias("raw"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def auc_binned(scored: DataFrame, score: str = "score", num_bins: int = 1000) -> DataFrame:
    """AUC as MLlib's evaluator computes it by default: ROC down-sampled to ``num_bins``.

    With at most ``num_bins`` distinct scores the curve is exact. One row; null
    when a class is absent.
    """
    spark = scored.sparkSession
    data = scored.select(F.col("label").cast("double").alias("label"),
                         F.col(score).cast("double").alias("raw"))
    classes = data.agg(F.count_if(F.col("label") == 1).alias("p"),
                       F.count_if(F.col("label") == 0).alias("n")).first()
    value = None
    if classes["p"] > 0 and classes["n"] > 0:
        evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw",
                                                  metricName="areaUnderROC", numBins=num_bins)
        value = float(evaluator.evaluate(data))
    return spark.createDataFrame([(value,)], "auc double")


def metrics_table(scored: DataFrame, score: str = "score",
                  predicted: str = "predicted") -> DataFrame:
    """The five-row report: AUC, Accuracy, Precision (class 0), Recall (class 0), F1 Score.

    One aggregate reads the scored rows: positives and negatives per (score, predicted).
    The confusion cells are sums over it and the AUC regroups it by score. The figures are
    computed at once, so nothing stays persisted.
    """
    counts = (scored.groupBy(F.col(score).cast("double").alias("score"), F.col(predicted).alias("predicted"))
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    with _held(counts):
        return _computed(_metrics(counts))


def _metrics(counts: DataFrame) -> DataFrame:
    """The report from (score, predicted, pos, neg) rows."""
    pred = F.col("predicted")

    def cell(side: str, value: int):
        return F.coalesce(F.sum(F.when(pred == value, F.col(side))), F.lit(0)).cast("bigint")

    def named(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("metric"), value.alias("value"))

    cells = counts.agg(cell("neg", 0).alias("n00"), cell("neg", 1).alias("n01"),
                       cell("pos", 0).alias("n10"), cell("pos", 1).alias("n11"))
    both = _per_label(cells)
    on_time = F.col("label") == 0
    figures = both.agg(
        _ratio(F.sum("tp"), F.max("total")).alias("accuracy"), F.max(F.when(on_time, F.col("precision"))).alias("precision"),
        F.max(F.when(on_time, F.col("recall"))).alias("recall"),
        F.sum(_ratio(F.col("actual"), F.col("total")) * F.col("f1")).alias("f1"))
    rows = figures.select(F.inline(F.array(named("Accuracy", F.col("accuracy")), named("Precision", F.col("precision")),
                                           named("Recall", F.col("recall")), named("F1 Score", F.col("f1")))))
    by_score = counts.where(F.col("score").isNotNull()).groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _auc_from_counts(by_score).select(F.lit("AUC").alias("metric"), F.col("auc").alias("value")).union(rows)


def compare_models(lr_metrics: DataFrame, svm_metrics: DataFrame) -> DataFrame:
    """Side-by-side metrics of two models, with the better one named ('tie' if equal)."""
    lr = lr_metrics.select("metric", F.col("value").alias("lr"))
    svm = svm_metrics.select("metric", F.col("value").alias("svm"))
    better = (F.when(F.col("lr") > F.col("svm"), F.lit("lr"))
              .when(F.col("svm") > F.col("lr"), F.lit("svm"))
              .otherwise(F.lit("tie")))
    return lr.join(svm, "metric").select("metric", "lr", "svm", better.alias("better"))


# DuckDB statements of the evaluation queries on the departure-delay rule
# (view flight_records).
def _rule_sql() -> str:
    from skylag.operators.prepare import PREPARED_SQL
    return f"""
SELECT source_file, source_line, label, dep_delay_minutes AS score,
       CAST(dep_delay_minutes >= 15 AS INTEGER) AS predicted,
       CAST(CAST(dep_delay_minutes >= 15 AS INTEGER) AS DOUBLE) AS predicted_double
FROM ({PREPARED_SQL})
"""


RULE_SCORES_SQL = _rule_sql()

CONFUSION_MATRIX_SQL = f"""
SELECT label, count(*) FILTER (WHERE predicted = 0) AS predicted_0,
       count(*) FILTER (WHERE predicted = 1) AS predicted_1
FROM ({RULE_SCORES_SQL}) GROUP BY label ORDER BY label
"""

_PER_LABEL_SQL = f"""
WITH s AS ({RULE_SCORES_SQL}), c AS (SELECT * FROM (VALUES (0), (1)) t(label)),
per AS (
  SELECT c.label,
         CAST((SELECT count(*) FROM s WHERE s.label = c.label AND s.predicted = c.label) AS DOUBLE) AS tp,
         CAST((SELECT count(*) FROM s WHERE s.predicted = c.label) AS DOUBLE) AS pred,
         CAST((SELECT count(*) FROM s WHERE s.label = c.label) AS DOUBLE) AS actual,
         CAST((SELECT count(*) FROM s) AS DOUBLE) AS total
  FROM c),
m AS (
  SELECT *, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
            CASE WHEN actual > 0 THEN tp / actual ELSE 0.0 END AS recall FROM per),
f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                 ELSE 0.0 END AS f1 FROM m)
"""

PRECISION_BY_LABEL_SQL = _PER_LABEL_SQL + "SELECT label, precision FROM f"
RECALL_BY_LABEL_SQL = _PER_LABEL_SQL + "SELECT label, recall FROM f"
F1_BY_LABEL_SQL = _PER_LABEL_SQL + "SELECT label, f1 FROM f"
WEIGHTED_F1_SQL = _PER_LABEL_SQL + (
    "SELECT sum(CASE WHEN total > 0 THEN actual / total ELSE 0.0 END * f1) AS weighted_f1 FROM f")
ACCURACY_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE predicted = label) AS DOUBLE) / count(*)
            ELSE 0.0 END AS accuracy
FROM ({RULE_SCORES_SQL})
"""

AUC_EXACT_SQL = f"""
WITH c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg
           FROM ({RULE_SCORES_SQL}) GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                                AND 1 PRECEDING), 0) AS below FROM c)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (below + 0.5 * neg)) AS DOUBLE)
                 / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM r
"""

METRICS_TABLE_SQL = f"""
SELECT 'AUC' AS metric, (SELECT auc FROM ({AUC_EXACT_SQL})) AS value
UNION ALL SELECT 'Accuracy', (SELECT accuracy FROM ({ACCURACY_SQL}))
UNION ALL SELECT 'Precision', (SELECT precision FROM ({PRECISION_BY_LABEL_SQL}) WHERE label = 0)
UNION ALL SELECT 'Recall', (SELECT recall FROM ({RECALL_BY_LABEL_SQL}) WHERE label = 0)
UNION ALL SELECT 'F1 Score', (SELECT weighted_f1 FROM ({WEIGHTED_F1_SQL}))
"""
