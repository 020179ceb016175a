"""Labels, cleaning, split, folds and evaluation on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from skylag.operators import evaluate, prepare
from skylag.sources import tables


def test_null_label_is_zero_and_never_drops(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (None,), (2.0,)], "arr_del15 double")
    from skylag.functions.columns import label

    labels = [r[0] for r in df.select(label()).collect()]
    assert labels == [1, 0, 0, 1]


def test_prepare_drops_rows_with_any_null_but_not_for_label(spark, sf0001):
    records = tables.flight_records(spark, sf0001)
    prepared = prepare.prepare(records)
    checked = [c for c in prepare.ANALYSIS_COLUMNS if c != "arr_del15"]
    assert prepared.where(" OR ".join(f"{c} IS NULL" for c in checked)).count() == 0
    assert prepared.where("label IS NULL").count() == 0
    # a complete row whose flag is null stays, labelled 0
    kept_null_flag = (records.where(" AND ".join(f"{c} IS NOT NULL" for c in checked))
                      .where("arr_del15 IS NULL").count())
    assert prepared.count() == records.where(" AND ".join(f"{c} IS NOT NULL" for c in checked)).count()
    assert prepared.where("label = 0").count() >= kept_null_flag > 0
    assert prepared.where("cancelled OR diverted").count() == 0


def test_split_and_folds_ignore_partitioning(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    base = sorted(prepare.train_test_split(prepared).collect())
    folds = sorted(prepare.fold_assign(prepared).collect())
    for n in (1, 3, 8):
        again = prepared.repartition(n)
        assert sorted(prepare.train_test_split(again).collect()) == base
        assert sorted(prepare.fold_assign(again).collect()) == folds


def test_split_share_and_copies_share_a_side(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    split = prepare.train_test_split(prepared)
    n = split.count()
    share = split.where("is_train").count() / n
    assert abs(share - 0.8) <= 2 / math.sqrt(n)
    sides = split.groupBy("source_file", "source_line").agg(F.countDistinct("is_train").alias("k"))
    assert sides.where("k > 1").count() == 0
    fold_sizes = [r["rows"] for r in prepare.fold_counts(prepared).groupBy("fold")
                  .agg(F.sum("rows").alias("rows")).collect()]
    n_train = sum(fold_sizes)
    assert all(abs(s - n_train / 3) <= 2 * math.sqrt(n_train) for s in fold_sizes)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label int, score double, predicted int")


def test_auc_ties_count_half_and_sign_law(spark):
    rows = [(1, 0.9, 1), (0, 0.9, 1), (1, 0.5, 0), (0, 0.1, 0), (0, 0.5, 0), (1, 0.2, 0)]
    df = _scored(spark, rows)
    pos = [s for l, s, _ in rows if l == 1]
    neg = [s for l, s, _ in rows if l == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    auc = evaluate.auc_exact(df).first()["auc"]
    assert auc == pytest.approx(brute)
    flipped = df.withColumn("score", -F.col("score"))
    assert evaluate.auc_exact(flipped).first()["auc"] == pytest.approx(1 - brute)
    assert evaluate.auc_binned(df).first()["auc"] == pytest.approx(brute)
    assert evaluate.auc_exact_value(df) == pytest.approx(brute)


def test_auc_null_when_a_class_is_absent(spark):
    df = _scored(spark, [(0, 0.3, 0), (0, 0.4, 0)])
    assert evaluate.auc_exact(df).first()["auc"] is None
    assert evaluate.auc_binned(df).first()["auc"] is None
    assert evaluate.auc_exact(df.limit(0)).first()["auc"] is None


def test_auc_does_not_depend_on_the_number_of_ranges(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 7 == 0).cast("int").alias("label"),
        ((F.col("id") * 37) % 1001).cast("double").alias("score"),
        F.lit(0).alias("predicted"))
    bucketed = evaluate.auc_exact(df).first()["auc"]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    single = evaluate.auc_exact(df).first()["auc"]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert bucketed == pytest.approx(single, abs=1e-12)
    assert evaluate.auc_exact_value(df) == pytest.approx(single, abs=1e-12)


def test_confusion_matrix_keeps_both_columns_and_zero_cells(spark):
    df = _scored(spark, [(0, 0.1, 0), (1, 0.2, 0), (1, 0.3, 0)])
    rows = evaluate.confusion_matrix(df).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 0), (1, 2, 0)]
    prec = {r["label"]: r["precision"] for r in evaluate.precision_by_label(df).collect()}
    assert prec == {0: pytest.approx(1 / 3), 1: 0.0}
    f1 = {r["label"]: r["f1"] for r in evaluate.f1_by_label(df).collect()}
    assert f1[1] == 0.0


def test_metrics_match_mllib_evaluators(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    rows = [(1, 0.9, 1), (0, 0.8, 1), (1, 0.5, 0), (0, 0.1, 0), (0, 0.5, 0), (1, 0.7, 1), (0, 0.2, 0)]
    df = _scored(spark, rows)
    table = {r["metric"]: r["value"] for r in evaluate.metrics_table(df).collect()}
    mdf = df.select(F.col("label").cast("double").alias("label"),
                    F.col("predicted").cast("double").alias("prediction"))

    def ev(name):
        return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                 metricName=name).evaluate(mdf)
    assert table["Precision"] == pytest.approx(ev("precisionByLabel"))
    assert table["Recall"] == pytest.approx(ev("recallByLabel"))
    assert table["F1 Score"] == pytest.approx(ev("f1"))
    assert table["Accuracy"] == pytest.approx(ev("accuracy"))
    assert list(table) == ["AUC", "Accuracy", "Precision", "Recall", "F1 Score"]


def test_metrics_table_equals_the_separate_operators(spark):
    # tied scores across labels, a score shared by both predictions, a null prediction
    rows = [(1, 0.9, 1), (0, 0.9, 1), (0, 0.2, 0), (1, 0.2, 0), (0, 0.1, 0),
            (1, 0.5, 0), (0, 0.5, 1), (1, 0.7, None), (0, 0.0, 0)]
    scored = spark.createDataFrame(rows, "label int, score double, predicted int")
    table = {r["metric"]: r["value"] for r in evaluate.metrics_table(scored).collect()}
    per = {r["label"]: r for r in evaluate.precision_by_label(scored).collect()}
    rec = {r["label"]: r for r in evaluate.recall_by_label(scored).collect()}
    assert table["AUC"] == pytest.approx(evaluate.auc_exact(scored).first()["auc"], abs=1e-12)
    assert table["Accuracy"] == pytest.approx(evaluate.accuracy(scored).first()["accuracy"])
    assert table["Precision"] == pytest.approx(per[0]["precision"])
    assert table["Recall"] == pytest.approx(rec[0]["recall"])
    assert table["F1 Score"] == pytest.approx(evaluate.weighted_f1(scored).first()["weighted_f1"])
