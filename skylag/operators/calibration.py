"""Late probabilities that hold: of flights given 30 percent, about 30 percent arrive late.

A model's probability on rows that it did not learn from is set against what happened, and a
rising step-and-line function (isotonic regression) maps one to the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.operators import models
from skylag.operators.evaluate import score_counts


def fold_scores(train: DataFrame, fitted: dict[int, models.FittedModel]) -> DataFrame:
    """Label and prob_late of each training row, by the model of the folds without it.

    ``train`` has the column ``fold``; ``fitted`` holds the model for the rows of each fold.
    """
    return reduce(DataFrame.union, [
        models.score_lr(model, train.where(F.col("fold") == fold), keep=["label"]).select("label", "prob_late")
        for fold, model in fitted.items()])


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising function of prob_late nearest to the labels, every row counted.

    Rows are first summed per distinct probability; their late share, weighted by their number,
    has the same solution.
    """
    rows = F.col("pos") + F.col("neg")
    shares = score_counts(scored, "prob_late").select(
        F.col("score").alias("prob_late"), (F.col("pos") / rows).alias("share"), rows.cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="prob_late", labelCol="share", weightCol="rows",
                              predictionCol="calibrated_late").fit(shares)


def calibrate(model: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """``scored`` with calibrated_late: level beyond the known probabilities, null for a null."""
    filled = scored.withColumns({"_prob": F.col("prob_late"), "prob_late": F.coalesce("prob_late", F.lit(0.0))})
    out = model.transform(filled)
    known = F.when(F.col("_prob").isNotNull(), F.col("calibrated_late"))
    return out.select(*[F.col("_prob").alias(c) if c == "prob_late" else c for c in scored.columns], known.alias("calibrated_late"))


def reliability(calibrated: DataFrame) -> DataFrame:
    """Mean probability and late share of rows, per tenth of probability, before and after.

    ``calibrated`` has label, prob_late and calibrated_late. ``tenth`` 0 holds probabilities
    under 0.1, and 9 those from 0.9.
    """
    both = F.array(F.struct(F.lit("before").alias("stage"), F.col("prob_late").alias("prob")),
                   F.struct(F.lit("after").alias("stage"), F.col("calibrated_late").alias("prob")))
    tenth = F.least(F.floor(F.col("prob") * 10), F.lit(9)).cast("int").alias("tenth")
    return (calibrated.where(F.col("prob_late").isNotNull()).select("label", F.inline(both)).groupBy("stage", tenth)
            .agg(F.count("*").alias("rows"), F.avg("prob").alias("mean_probability"), F.avg("label").alias("late_share")))
