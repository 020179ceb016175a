"""Which inputs a delay model depends on, and whether one model truly ranks better than another."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.operators import models
from skylag.operators.evaluate import auc_exact_value, running_counts, score_counts
from skylag.operators.features import FEATURES, fit_features
from skylag.operators.prepare import CATEGORICAL, NUMERIC
from skylag.session import work_path


def feature_ablation(train: DataFrame, test: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """AUC on ``test`` of the logistic model with all nine features and without each in turn.

    One row per model: left_out ('none' for the full one), auc, and auc_drop, the fall from
    the full model. The AUC is null where ``test`` has one label only.

    Each slot's encoding and scale depend on its own column alone, so the vectors are made
    once and every model reads its share of the slots; the models are fitted side by side.
    """
    spark = train.sparkSession
    columns = models.training_columns(train)
    vectors = fit_features(columns)
    fit_rows = models.feature_frame(vectors, columns)
    columns.unpersist()
    test_rows = models.feature_frame(vectors, test)
    both_labels = test_rows.select("label").distinct().count() == 2

    def auc(left_out: str) -> float | None:
        kept = [i for i, slot in enumerate(vectors.slot_names) if slot.split("=")[0] != left_out]
        cut = VectorSlicer(inputCol=FEATURES, outputCol="kept", indices=kept)
        estimator = models.logistic(reg_param, 0.0, models.TO_CONVERGENCE["max_iter"], models.TO_CONVERGENCE["tol"])
        fitted = estimator.setFeaturesCol("kept").fit(cut.transform(fit_rows))
        scored = fitted.transform(cut.transform(test_rows))
        return auc_exact_value(scored.select("label", vector_to_array("probability")[1].alias("score"))) if both_labels else None

    names = ["none", *CATEGORICAL, *NUMERIC]
    try:
        with ThreadPoolExecutor(len(names)) as pool:
            aucs = list(pool.map(auc, names))
    finally:
        fit_rows.unpersist()
        test_rows.unpersist()
    return spark.createDataFrame([(name, value, None if value is None else aucs[0] - value) for name, value in zip(names, aucs)],
                                 "left_out string, auc double, auc_drop double")


def model_lead_test(scored: DataFrame, lr: str = "prob_late", svm: str = "margin") -> DataFrame:
    """Whether the lead of one score's AUC over the other's, on the same rows, may be chance.

    One row: auc_lr, auc_svm, their gap, its standard error and the chance of a gap at least
    as large between equally good scores (DeLong's test for paired scores). The last two are
    null with under two rows of either label, p_value also where the error is 0.

    A row's standing is the share of rows of the other label that its score ranks rightly, ties
    counting half. It comes from running counts over distinct scores, never from pairs of rows.
    Rows lacking either score are left out.
    """
    spark = scored.sparkSession
    scored = scored.where(F.col(lr).isNotNull() & F.col(svm).isNotNull())
    rows = scored.groupBy("label", F.col(lr).alias("lr"), F.col(svm).alias("svm")).agg(F.count("*").alias("rows"))
    for name, column in (("lr", lr), ("svm", svm)):
        path = work_path(spark, "score_counts")
        score_counts(scored, column).write.parquet(path)
        counts = spark.read.parquet(path)
        late, on_time = counts.agg(F.sum("pos"), F.sum("neg")).first()
        right = F.when(F.col("label") == 1, F.try_divide(F.col("neg_below") + F.col("neg") / 2, F.lit(on_time))).otherwise(
            F.try_divide(F.lit(late) - F.col("pos_below") - F.col("pos") / 2, F.lit(late)))
        rows = (rows.join(running_counts(counts).withColumnRenamed("score", name), name)
                .withColumn(f"{name}_standing", right).drop("pos", "neg", "pos_below", "neg_below"))
    path = work_path(spark, "standings")
    rows.select("label", "rows", "lr_standing", "svm_standing").write.parquet(path)
    rows = spark.read.parquet(path).withColumn("d", F.col("svm_standing") - F.col("lr_standing"))

    def mean(column: str):
        return F.sum(F.col(column) * F.col("rows")) / F.sum("rows")

    means = {r.label: r for r in rows.groupBy("label").agg(
        F.sum("rows").alias("rows"), mean("lr_standing").alias("lr"), mean("svm_standing").alias("svm"), mean("d").alias("d"),
        (F.min("d") == F.max("d")).alias("level")).collect()}
    auc_lr, auc_svm = (means[1].lr, means[1].svm) if len(means) == 2 else (None, None)
    gap = None if auc_lr is None else auc_svm - auc_lr
    error = p_value = None
    if len(means) == 2 and min(r.rows for r in means.values()) > 1:
        centre = F.when(F.col("label") == 1, means[1].d).otherwise(means[0].d)
        spread = {r.label: r.spread for r in rows.groupBy("label").agg(
            F.sum((F.col("d") - centre) ** 2 * F.col("rows")).alias("spread")).collect()}
        error = math.sqrt(sum(0.0 if r.level else spread[label] / (r.rows - 1) / r.rows for label, r in means.items()))
        p_value = math.erfc(abs(gap) / error / math.sqrt(2)) if error else None
    return spark.createDataFrame([(auc_lr, auc_svm, gap, error, p_value)],
                                 "auc_lr double, auc_svm double, gap double, std_error double, p_value double")
