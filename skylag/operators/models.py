"""Late-arrival models: elastic-net logistic regression and linear SVM (MLlib).

Fitting is MLlib's distributed optimiser (one tree-aggregate per step) over the
feature vectors of ``features.fit_features``, persisted for the iterations.
Scoring is a map: the model's own transform plus built-in expressions for the
class-1 probability or margin and the 0/1 decision, so no Python runs per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (LinearSVC, LinearSVCModel, LogisticRegression,
                                       LogisticRegressionModel)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.operators.features import FEATURES, FeatureModel, fit_vectors
from skylag.operators.prepare import CATEGORICAL, NUMERIC

LR_DEFAULTS = {"reg_param": 0.01, "elastic_net_param": 0.0, "max_iter": 100}
SVM_DEFAULTS = {"reg_param": 0.01, "max_iter": 100}
TO_CONVERGENCE = {"max_iter": 1000, "tol": 1e-9}
THRESHOLD_PROB = 0.5
ROWS_PER_TASK = 400_000  # an optimiser step over so many rows takes about 0.1 s


def logistic(reg_param: float, elastic_net_param: float, max_iter: int, tol: float = 1e-6) -> LogisticRegression:
    """Mean log-loss + reg_param * (a L1 + (1 - a)/2 L2), intercept unpenalised."""
    return LogisticRegression(featuresCol=FEATURES, labelCol="label", regParam=reg_param,
                              elasticNetParam=elastic_net_param, maxIter=max_iter, tol=tol)


def linear_svm(reg_param: float, max_iter: int) -> LinearSVC:
    """Mean hinge loss + reg_param / 2 * squared L2 norm, intercept unpenalised."""
    return LinearSVC(featuresCol=FEATURES, labelCol="label", regParam=reg_param, maxIter=max_iter)


def training_columns(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Label and features of ``rows``, persisted: every step of a fit reads them from here.

    Partitions are sized by bytes as the session advises, since each optimiser step is one
    job over them. The caller unpersists them.
    """
    columns = rows.select(*(keep or []), "label", *CATEGORICAL, *NUMERIC)
    return columns.hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)


def feature_frame(model: FeatureModel, rows: DataFrame) -> DataFrame:
    """Vectors and label of ``rows``, persisted for iterative fitting."""
    out = model.transform(rows).select("label", FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def step_frame(data: DataFrame) -> DataFrame:
    """Persisted ``data`` in as many partitions as its rows keep busy for one optimiser step.

    Each step is a job of its own. Over a few full partitions it is one stage; over many
    small ones it takes three, which cost more than the sums themselves.
    """
    return data.coalesce(max(1, math.ceil(data.count() / ROWS_PER_TASK)))


@dataclass
class FittedModel:
    kind: str  # 'lr' or 'svm'
    features: FeatureModel
    model: LogisticRegressionModel | LinearSVCModel

    def pipeline(self) -> PipelineModel:
        """Features and classifier as one saveable pipeline."""
        return PipelineModel(stages=list(self.features.pipeline.stages) + [self.model])

    def coefficients(self, spark) -> DataFrame:
        """One row per slot named by its expanded feature, plus 'intercept'."""
        coefs = [float(x) for x in self.model.coefficients.toArray()]
        rows = list(zip(self.features.slot_names, coefs)) + [("intercept", float(self.model.intercept))]
        return spark.createDataFrame(rows, "feature string, coefficient double")


def _fit(kind: str, estimator, train: DataFrame, features: FeatureModel | None) -> FittedModel:
    """Fit the feature stages, unless given, and the estimator; ``train`` is read once."""
    if features:
        held = data = feature_frame(features, train.hint("rebalance"))
    else:
        columns = training_columns(train)
        try:
            features, held = fit_vectors(columns)
        finally:
            columns.unpersist()
        data = features.pipeline.stages[-1].transform(held).select("label", FEATURES)
    try:
        return FittedModel(kind, features, estimator.fit(step_frame(data)))
    finally:
        held.unpersist()


def fit_lr(train: DataFrame, reg_param: float = 0.01, elastic_net_param: float = 0.0,
           max_iter: int = 100, features: FeatureModel | None = None, tol: float = 1e-6) -> FittedModel:
    return _fit("lr", logistic(reg_param, elastic_net_param, max_iter, tol), train, features)


def fit_svm(train: DataFrame, reg_param: float = 0.01, max_iter: int = 100,
            features: FeatureModel | None = None) -> FittedModel:
    return _fit("svm", linear_svm(reg_param, max_iter), train, features)


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def score_lr(fitted: FittedModel | PipelineModel, rows: DataFrame, keep: list[str] | None = None,
             inputs: list[str] = CATEGORICAL + NUMERIC) -> DataFrame:
    """prob_late = P(label 1); predicted = 1 when prob_late > 0.5.

    A row with a null in one of ``inputs`` gets null prob_late and predicted.
    """
    keep = list(keep or [])
    pipeline = fitted.pipeline() if isinstance(fitted, FittedModel) else fitted
    missing = _any_null(inputs)
    scored = pipeline.transform(rows.withColumn("_missing", missing))
    prob = F.when(~F.col("_missing"), vector_to_array(F.col("probability")).getItem(1))
    predicted = (prob > F.lit(THRESHOLD_PROB)).cast("int")
    return scored.select(*keep, prob.alias("prob_late"), predicted.alias("predicted"),
                         predicted.cast("double").alias("predicted_double"))


def score_svm(fitted: FittedModel | PipelineModel, rows: DataFrame,
              keep: list[str] | None = None) -> DataFrame:
    """margin = w . x + b on scaled features; predicted = 1 when margin > 0."""
    keep = list(keep or [])
    pipeline = fitted.pipeline() if isinstance(fitted, FittedModel) else fitted
    missing = _any_null(CATEGORICAL + NUMERIC)
    scored = pipeline.transform(rows.withColumn("_missing", missing))
    margin = F.when(~F.col("_missing"), vector_to_array(F.col("rawPrediction")).getItem(1))
    predicted = (margin > F.lit(0.0)).cast("int")
    return scored.select(*keep, margin.alias("margin"), predicted.alias("predicted"),
                         predicted.cast("double").alias("predicted_double"))


def ranked_coefficients(fitted: FittedModel, spark) -> DataFrame:
    """Slots with their true expanded names, ranked by |coefficient| desc, ties by slot.

    The table has one row per vector slot (the model's own size), so ranking it on
    one task is bounded by the feature count.
    """
    from pyspark.sql import Window
    coefs = [float(x) for x in fitted.model.coefficients.toArray()]
    rows = [(i, n, c) for i, (n, c) in enumerate(zip(fitted.features.slot_names, coefs))]
    df = spark.createDataFrame(rows, "slot int, feature string, coefficient double")
    w = Window.orderBy(F.abs(F.col("coefficient")).desc(), F.col("slot").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def airline_late_rate_model(prepared: DataFrame, max_iter: int = 1000,
                            tol: float = 1e-12) -> DataFrame:
    """Saturated check: unpenalised logistic regression on airline one-hot alone.

    Rows are first counted per (airline, label); the model is fitted on those
    counts as instance weights, on a table the size of the airline list. The fitted
    probability per airline must equal that airline's late share. Airlines whose
    rows are all one label have no finite optimum, so they are left out of the
    fit and the output. Weights are equal, so the last remaining airline by name has no slot.
    """
    from pyspark.ml.feature import OneHotEncoder, StringIndexer
    grouped = prepared.groupBy("airline", "label").agg(F.count(F.lit(1)).cast("double").alias("w"))
    per_airline = grouped.groupBy("airline").agg(
        F.sum("w").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("label") == 1, F.col("w")).otherwise(0.0)).alias("late"))
    mixed = per_airline.where((F.col("late") > 0) & (F.col("late") < F.col("rows")))
    # Each airline's rows are weighted to a total of 1: a saturated model's optimum
    # is each group's own mean whatever the group weights, and equal weights let
    # rare airlines converge as tightly as common ones.
    data = (grouped.join(mixed.select("airline", "rows"), "airline")
            .withColumn("w", F.col("w") / F.col("rows")).drop("rows")
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        indexer = StringIndexer(inputCol="airline", outputCol="airline_index").fit(data)
        indexed = indexer.transform(data)
        encoder = OneHotEncoder(inputCol="airline_index", outputCol=FEATURES, dropLast=True).fit(indexed)
        lr = LogisticRegression(featuresCol=FEATURES, labelCol="label", weightCol="w", regParam=0.0,
                                standardization=False, maxIter=max_iter, tol=tol)
        model = lr.fit(encoder.transform(indexed))
        scored = model.transform(encoder.transform(indexer.transform(mixed)))
        return scored.select("airline", "rows",
                             vector_to_array(F.col("probability")).getItem(1).alias("prob_late"))
    finally:
        data.unpersist()
