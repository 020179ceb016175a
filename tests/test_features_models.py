"""Feature layout, encoding traps and model fits."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from skylag.operators import features, models, prepare, tuning
from skylag.sources import tables

ROW = "airline string, origin_state string, dest_state string, crs_dep_time int, " \
      "dep_delay_minutes double, month int, day_of_week int, distance double, crs_arr_time int, " \
      "label int"


def _rows(spark):
    # airline counts: c x3, a x2, b x2, d x1  -> order c, a, b (tie by value), d (rarest, no slot)
    data = [("c", "X", "Y", 900, 0.0, 1, 1, 100.0, 1000, 0)] * 3 + \
           [("a", "X", "Y", 900, 20.0, 1, 2, 200.0, 1100, 1)] * 2 + \
           [("b", "Z", "Y", 1000, 5.0, 2, 3, 300.0, 1200, 0)] * 2 + \
           [("d", "Z", "W", 1100, 30.0, 3, 4, 400.0, 1300, 1)]
    return spark.createDataFrame(data, ROW)


def test_index_order_and_rarest_has_no_slot(spark):
    df = _rows(spark)
    fm = features.fit_features(df)
    airline_slots = [n for n in fm.slot_names if n.startswith("airline=")]
    assert airline_slots == ["airline=c", "airline=a", "airline=b"]
    assert fm.slot_names[-6:] == prepare.NUMERIC
    assert "arr_delay_minutes" not in " ".join(fm.slot_names)
    idx = {(r["column_name"], r["value"]): r["index"]
           for r in features.category_index(df.withColumn("source_file", F.lit("f"))).collect()}
    assert [idx[("airline", v)] for v in "cabd"] == [0, 1, 2, 3]


def test_unseen_value_encodes_like_the_rarest(spark):
    df = _rows(spark)
    fm = features.fit_features(df, scale=False)
    probe = spark.createDataFrame([("d", "X", "Y", 900, 0.0, 1, 1, 1.0, 1, 0),
                                   ("never seen", "X", "Y", 900, 0.0, 1, 1, 1.0, 1, 0)], ROW)
    vecs = [r[0] for r in fm.transform(probe).select(vector_to_array("features")).collect()]
    assert vecs[0] == vecs[1]
    assert vecs[0][:3] == [0.0, 0.0, 0.0]


def test_assembled_and_scaled_stats(spark):
    df = _rows(spark)
    fm = features.fit_features(df)
    stats = {r["feature"]: r for r in features.assembled_stats(fm, df).collect()}
    assert stats["airline=c"]["total"] == 3.0 and stats["airline=c"]["nonzero"] == 3
    assert stats["distance"]["total"] == pytest.approx(3 * 100 + 2 * 200 + 2 * 300 + 400)
    assert stats["dep_delay_minutes"]["nonzero"] == 5
    scaled = {r["slot"]: r for r in features.scaled_stats(fm, df).collect()}
    dist_slot = fm.slot_names.index("distance")
    vals = [100.0] * 3 + [200.0] * 2 + [300.0] * 2 + [400.0]
    mean = sum(vals) / len(vals)
    sd = (sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) ** 0.5
    assert scaled[dist_slot]["stddev"] == pytest.approx(sd)
    assert scaled[dist_slot]["scaled_total"] == pytest.approx(sum(vals) / sd)


def test_one_hot_long_matches_vectors(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    long = features.one_hot_long(prepared)
    fm = features.fit_features(prepared, numeric=[], scale=False)
    k = {c: len(v) for c, v in zip(prepare.CATEGORICAL, fm.pipeline.stages[0].labelsArray)}
    n_slots = sum(k.values()) - len(k)
    assert long.count() == (fm.transform(prepared)
                            .select(F.explode(vector_to_array("features")).alias("v"))
                            .where("v != 0").count())
    assert long.agg(F.max("slot")).first()[0] < max(k.values())
    assert n_slots == len(fm.slot_names)


def test_airline_model_reproduces_group_means(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    fitted = {r["airline"]: (r["rows"], r["prob_late"])
              for r in models.airline_late_rate_model(prepared).collect()}
    means = {r["airline"]: (r["rows"], r["share"]) for r in prepared.groupBy("airline").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("share")).collect()
             if 0 < r["share"] < 1}
    assert set(fitted) == set(means)
    for a, (rows, share) in means.items():
        assert fitted[a][0] == rows
        assert fitted[a][1] == pytest.approx(share, abs=1e-6)


def test_svm_objective_not_above_zero_weights(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    train = prepare.train_rows(prepared)
    fitted = models.fit_svm(train, 0.01, 100)
    scored = fitted.model.transform(fitted.features.transform(train))
    margin = vector_to_array("rawPrediction").getItem(1)
    y = F.col("label") * 2 - 1
    hinge = scored.agg(F.avg(F.greatest(F.lit(0.0), 1 - y * margin))).first()[0]
    w = fitted.model.coefficients.toArray()
    objective = hinge + 0.01 / 2 * float((w ** 2).sum())
    assert objective <= 1.0
    names = [r["feature"] for r in fitted.coefficients(spark).collect()]
    assert names[-1] == "intercept" and "arr_delay_minutes" not in names


def test_lr_gradient_vanishes_at_the_fit(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    train = prepare.train_rows(prepared)
    fitted = models.fit_lr(train, 0.01, 0.0, 200)
    data = fitted.model.transform(fitted.features.transform(train))
    p = vector_to_array("probability").getItem(1)
    # d(mean log-loss)/d(intercept) = mean(p - y); the intercept is unpenalised.
    assert abs(data.agg(F.avg(p - F.col("label"))).first()[0]) < 1e-3


def test_grid_choice_ties_go_to_the_earlier_point(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    train = prepare.train_rows(prepared)
    cv = tuning.cross_validate(spark, train, models=("lr",),
                               lr_points=[(0.5, 1.0, 10), (0.5, 1.0, 50)])
    rows = cv.collect()
    assert [r["max_iter"] for r in rows] == [10, 50]
    assert rows[0]["avg_auc"] == rows[1]["avg_auc"]
    assert [r["chosen"] for r in rows] == [True, False]
    best = {r["param"]: r["value"] for r in tuning.best_params(cv).collect()}
    assert best == {"regParam": 0.5, "elasticNetParam": 1.0, "maxIter": 10.0}


def test_grids_have_27_and_9_points():
    assert len(tuning.lr_grid()) == 27
    assert len(tuning.svm_grid()) == 9


def test_optimiser_steps_run_over_full_partitions(spark, monkeypatch):
    rows = spark.range(0, 35, 1, 12)
    assert models.step_frame(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(models, "ROWS_PER_TASK", 10)
    assert models.step_frame(rows).rdd.getNumPartitions() == 4
    assert models.step_frame(rows.where("id < 0")).count() == 0
