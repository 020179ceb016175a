"""Fitted models, their scores, tuning and reports against figures worked out by hand."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from skylag.operators import evaluate, features, models, prepare, tuning
from skylag.plans import jobs
from skylag.sources import tables


@pytest.fixture(scope="module")
def sides(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    return prepare.train_rows(prepared).cache(), prepare.test_rows(prepared).cache()


def _arrays(fitted, rows):
    found = fitted.features.transform(rows).select("label", vector_to_array("features").alias("x")).toPandas()
    return np.array(found["x"].tolist()), found["label"].to_numpy()


def test_lr_full_gradient_vanishes(sides):
    """The slots have a standard deviation of 1, so the penalty acts on the weights as they are."""
    fitted = models.fit_lr(sides[0], 0.1, 0.0, 1000)
    x, y = _arrays(fitted, sides[0])
    weights = fitted.model.coefficients.toArray()
    late = 1 / (1 + np.exp(-(x @ weights + fitted.model.intercept)))
    gradient = x.T @ (late - y) / len(y) + 0.1 * weights
    assert np.abs(gradient).max() < 1e-3
    assert np.abs(gradient - 0.05 * weights).max() > 5e-3  # a wrong penalty would show


def test_predictions_follow_the_scores(sides):
    train, test = sides
    for fit, score, column, cut in ((models.fit_lr, models.score_lr, "prob_late", 0.5), (models.fit_svm, models.score_svm, "margin", 0.0)):
        fitted = fit(train)
        found = score(fitted, test).toPandas()
        x, _ = _arrays(fitted, test)
        value = x @ fitted.model.coefficients.toArray() + fitted.model.intercept
        value = 1 / (1 + np.exp(-value)) if column == "prob_late" else value
        assert np.allclose(np.sort(found[column]), np.sort(value))
        assert (found["predicted"] == (found[column] > cut)).all() and set(found["predicted"]) == {0, 1}
        assert (found["predicted_double"] == found["predicted"]).all()


def test_cross_validated_auc_is_the_mean_over_held_out_folds(spark, sides):
    folded = prepare.with_fold(sides[0])
    point = (0.1, 0.5, 20)
    found = tuning.cross_validate(spark, sides[0], models=("lr",), lr_points=[point]).first()["avg_auc"]
    aucs = []
    for fold in range(3):
        fitted = models.fit_lr(folded.where(F.col("fold") != fold), *point)
        scored = models.score_lr(fitted, folded.where(F.col("fold") == fold), keep=["label"])
        aucs.append(evaluate.auc_exact(scored, "prob_late").first()[0])
    assert found == pytest.approx(sum(aucs) / 3, abs=1e-6) and len(set(aucs)) == 3


def test_saved_model_has_the_chosen_parameters(spark, sf0001, tmp_path):
    points = [(0.5, 1.0, 10), (0.01, 0.5, 15)]
    result = jobs.delay_model_job(spark, tables.flight_records(spark, sf0001), "lr", str(tmp_path / "run"), lr_points=points)
    chosen = result["cv"].where("chosen").first()
    saved = PipelineModel.load(str(tmp_path / "run" / "model")).stages[-1]
    found = (saved.getRegParam(), saved.getElasticNetParam(), saved.getMaxIter())
    assert found == (chosen.reg_param, chosen.elastic_net_param, chosen.max_iter) == points[1]


def test_compare_models_names_the_better(spark):
    lr, svm = (spark.createDataFrame(rows, "metric string, value double") for rows in (
        [("AUC", 0.9), ("Recall", 0.5), ("Accuracy", 0.7)], [("AUC", 0.8), ("Recall", 0.6), ("Accuracy", 0.7)]))
    assert sorted(map(tuple, evaluate.compare_models(lr, svm).collect())) == [
        ("AUC", 0.9, 0.8, "lr"), ("Accuracy", 0.7, 0.7, "tie"), ("Recall", 0.5, 0.6, "svm")]


def test_coefficients_rank_by_size(spark):
    model = SimpleNamespace(coefficients=SimpleNamespace(toArray=lambda: np.array([0.5, -2.0, 0.0, 2.0])))
    fitted = SimpleNamespace(model=model, features=SimpleNamespace(slot_names=["a", "b", "c", "d"]))
    found = [(row.feature, row["rank"]) for row in models.ranked_coefficients(fitted, spark).orderBy("rank").collect()]
    assert found == [("b", 1), ("d", 2), ("a", 3), ("c", 4)]


def test_scored_preview_is_in_file_order(spark):
    rows = [(f"f{i % 3}", i, i / 40) for i in range(30)]
    scored = spark.createDataFrame(rows, "source_file string, source_line int, prob_late double").repartition(5)
    assert [tuple(row) for row in evaluate.scored_preview(scored).collect()] == sorted(rows)[:10]


def test_figures_leave_nothing_persisted(spark):
    held = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    scored = spark.createDataFrame([(i % 2, float(i % 5), i % 2) for i in range(50)], "label int, score double, predicted int")
    before = held()
    evaluate.auc_exact(scored).collect()
    evaluate.metrics_table(scored).collect()
    evaluate.threshold_curve(scored).collect()
    assert held() == before


def test_slot_totals_of_dense_and_sparse_vectors(spark, sides):
    model = features.fit_features(sides[0])
    x = np.array([row[0] for row in model.transform(sides[0]).select(vector_to_array("assembled_features")).collect()])
    found = features.assembled_stats(model, sides[0]).orderBy("slot").collect()
    assert np.allclose([row.total for row in found], x.sum(0)) and [row.nonzero for row in found] == (x != 0).sum(0).tolist()
