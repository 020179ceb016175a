"""Models fitted side by side equal those that MLlib fits one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.operators import features, joint_fits, models, prepare, tuning
from skylag.sources import tables


@pytest.fixture(scope="module")
def train(spark, sf0001):
    rows = prepare.with_fold(prepare.train_rows(prepare.prepare(tables.flight_records(spark, sf0001)))).persist()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def blocks(train):
    packed = joint_fits.pack(train)
    yield packed
    packed.rows.unpersist()


def test_each_model_is_the_one_that_mllib_fits_alone(train, blocks):
    points = [("svm", 0.1, 0.0), ("lr", 0.01, 0.0), ("lr", 0.01, 0.5)]
    fits = [joint_fits.Fit(kind, 1, reg * share, reg * (1 - share), [3, 8]) for kind, reg, share in points]
    found = joint_fits.fit_all(blocks, fits)

    rows = train.where("fold != 1")
    vectors = features.fit_features(rows)
    slots = [f"{c}={v}" for c, values in zip(prepare.CATEGORICAL, blocks.values) for v in values] + prepare.NUMERIC
    at, std = [slots.index(name) for name in vectors.slot_names], vectors.pipeline.stages[-1].std.toArray()
    for (kind, reg, share), reached in zip(points, found):
        for steps, weights in reached.items():
            alone = (models.fit_svm(rows, reg, steps, vectors) if kind == "svm"
                     else models.fit_lr(rows, reg, share, steps, vectors)).model
            assert weights[at] * std == pytest.approx(alone.coefficients.toArray(), abs=1e-8)
            assert weights[-1] == pytest.approx(alone.intercept, abs=1e-8)
            assert not np.delete(weights[:-1], at).any()


def test_a_fit_encodes_its_rows_once(train):
    """The stored vectors, scaled by the last stage, are those that all feature stages give."""
    model, vectors = features.fit_vectors(train)
    whole = features.fit_features(train)
    try:
        assert vectors.storageLevel.useMemory and model.slot_names == whole.slot_names
        once = model.pipeline.stages[-1].transform(vectors).select("label", features.FEATURES)
        apart = whole.transform(train).select("label", features.FEATURES)
        assert sorted(map(str, once.collect())) == sorted(map(str, apart.collect()))
    finally:
        vectors.unpersist()


def test_packed_rows_keep_their_values_and_are_dealt_evenly(train, blocks):
    """Rows are read from one partition; their blocks go to all tasks."""
    packed = joint_fits.pack(train.coalesce(1))
    try:
        assert packed.rows.getNumPartitions() == blocks.rows.getNumPartitions()
        found = []
        for fold, labels, codes, numbers in map(joint_fits._opened, packed.rows.collect()):
            names = [[values[i] for i in code] for values, code in zip(packed.values, codes)]
            found += zip([fold] * len(labels), labels, *names, *numbers)
        rows = train.select("fold", "label", *prepare.CATEGORICAL, *prepare.NUMERIC).collect()
        assert sorted(found) == sorted(map(tuple, rows))
    finally:
        packed.rows.unpersist()


def test_auc_of_held_out_rows_counts_every_pair(train, blocks, monkeypatch):
    monkeypatch.setattr(joint_fits, "SCORES_PER_RANGE", 60)
    by_delay, level = np.zeros((2, sum(blocks.sizes) + len(prepare.NUMERIC) + 1))
    by_delay[sum(blocks.sizes) + prepare.NUMERIC.index("dep_delay_minutes")] = 1
    found = joint_fits.held_out_aucs(blocks, [("svm", 2, by_delay), ("svm", 2, level), ("lr", 0, level)])
    rows = train.where("fold = 2").select("label", F.col("dep_delay_minutes").alias("delay")).toPandas()
    late, on_time = (rows.delay[rows.label == side].to_numpy() for side in (1, 0))
    gaps = late[:, None] - on_time[None, :]
    assert found == [pytest.approx(((gaps > 0) + (gaps == 0) / 2).mean()), 0.5, 0.5]


def test_one_pass_serves_every_point_of_the_grid(spark, train):
    """The search takes about as many jobs as its longest fit has steps, however many points it has."""
    context = spark.sparkContext
    context.setJobGroup("search", "grid search")
    try:
        tuning.cross_validate(spark, train, lr_points=[(r, e, 5) for r in (0.01, 0.1, 0.5) for e in (0.0, 0.5)],
                              svm_points=[(r, None, m) for r in (0.01, 0.1, 0.5) for m in (2, 5)])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("search")) < 60


def test_the_search_hands_over_the_model_of_all_rows(spark, train):
    """It scores like the model that MLlib fits at the chosen point, and takes no passes beyond the search's own."""
    context = spark.sparkContext
    jobs = {}
    for name, wholes in (("search", ()), ("with_refit", ((),))):
        context.setJobGroup(name, name)
        found = tuning.search(spark, train, lr_points=[(0.01, 0.5, 6)], svm_points=[(0.1, None, 6)], wholes=wholes)
        jobs[name] = len(context.statusTracker().getJobIdsForGroup(name))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs["with_refit"] <= jobs["search"] + 5
    for kind, fit, score, column in (("lr", models.fit_lr, models.score_lr, "prob_late"),
                                     ("svm", models.fit_svm, models.score_svm, "margin")):
        ours, alone = found.fitted(kind), fit(train, **found.point(kind))
        assert ours.features.slot_names == alone.features.slot_names
        assert ours.model.coefficients.toArray() == pytest.approx(alone.model.coefficients.toArray(), abs=1e-8)
        assert ours.model.getMaxIter() == 6 and ours.pipeline().stages[-1].getRegParam() == found.point(kind)["reg_param"]
        scores = [[r[0] for r in score(m, train.orderBy("source_file", "source_line")).select(column).collect()]
                  for m in (ours, alone)]
        assert scores[0] == pytest.approx(scores[1], abs=1e-8)


def test_rows_beyond_the_folds_are_learned_from_only_when_asked(spark, train):
    beyond = train.withColumn("fold", F.lit(prepare.NUM_FOLDS))
    found = tuning.search(spark, train.union(beyond.limit(300)), ("lr",), lr_points=[(0.1, 0.0, 5)], wholes=((), (prepare.NUM_FOLDS,)))
    alone = tuning.cross_validate(spark, train, ("lr",), lr_points=[(0.1, 0.0, 5)])
    assert found.table.first()["avg_auc"] == pytest.approx(alone.first()["avg_auc"], abs=1e-9)
    sides = [found.fitted("lr", without) for without in ((), (prepare.NUM_FOLDS,))]
    expected = models.fit_lr(train, **found.point("lr")).model.coefficients.toArray()
    assert sides[1].model.coefficients.toArray() == pytest.approx(expected, abs=1e-8)
    assert sides[0].model.intercept != pytest.approx(sides[1].model.intercept, abs=1e-8)
