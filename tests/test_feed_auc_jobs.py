"""Feed fields, exact AUC, filters that reach the scan, and whole delay jobs."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from skylag.functions.columns import is_late
from skylag.operators import evaluate, models, prepare, records, tuning
from skylag.operators.features import fit_features
from skylag.plans import jobs
from skylag.sources import feed, tables
from skylag.streaming import loaders


def line(**fields):
    """A made-up delivery line with the given fields; the others are empty."""
    return ",".join(fields.get(name, "") for name in feed.HEADER_FIELDS)


def test_feed_fields(spark):
    lines = {
        1: line(Airline="Made Up Air", ArrDel15="1.0"),
        2: line(FlightDate="2018-01-02", OriginCityName='"Town, ST"'),
        3: line(FlightDate="2018-01-02", OriginCityName='"' + "long, " * 30_000 + '"'),
        4: line(FlightDate="2018-01-02", OriginCityName='"Town, ST" x'),
    }
    rows = spark.createDataFrame([("f", n, text) for n, text in lines.items()], "file_name string, line_no int, line string")
    found = {r.line_no: r for r in feed.parse_feed(rows).collect()}
    assert sorted(found) == [1, 2, 3]
    assert found[1].flight_date is None and found[1].airline == "Made Up Air"
    assert found[2].origin_city_name == "Town, ST"
    assert len(found[3].origin_city_name) == 180_000
    assert feed.feed_rejects(rows).first().reason == "expected 25 fields, found 26"


def test_ingest_twice_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("f", 1, feed.HEADER), ("f", 2, line(Month="3")), ("f", 3, "")],
                                 "file_name string, line_no int, line string")
    for _ in range(2):
        kinds = feed.ingest_feed(rows, f"{tmp_path}/rows", f"{tmp_path}/rejects")
        assert kinds == {"header": 1, "row": 1, "reject": 1}
        assert [r.month for r in feed.ingested_rows(spark, f"{tmp_path}/rows").collect()] == [3]
        assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1


def test_auc_and_curve_against_pairs(spark):
    rows = [(i % 3 == 0, None if i % 7 == 0 else float((i * 37) % 101) / (1 + i % 2)) for i in range(600)]
    scored = spark.createDataFrame([(int(late), score) for late, score in rows], "label int, score double")
    late = [s for y, s in rows if y and s is not None]
    early = [s for y, s in rows if not y and s is not None]
    expected = sum((a > b) + (a == b) / 2 for a in late for b in early) / len(late) / len(early)
    assert math.isclose(evaluate.auc_exact(scored).first().auc, expected, rel_tol=1e-12)
    curve = evaluate.threshold_curve(scored).collect()
    assert len(curve) == len({*late, *early})
    for row in curve:
        assert row.late_caught == sum(s >= row.threshold for s in late)
        assert row.false_alarms == sum(s >= row.threshold for s in early)


def test_late_filter_reaches_the_scan(spark, sf0001):
    plan = tables.flight_records(spark, sf0001).where(is_late())._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(arr_del15,1.0)" in plan


def test_incomplete_causes(spark, sf0001):
    records = tables.flight_records(spark, sf0001)
    found = {r.column_name: r for r in prepare.incomplete_causes(records).collect()}
    assert len(found) == 18 and sum(r.is_feature for r in found.values()) == 9
    assert found["airline"].null_rows == records.where("airline is null").count()
    dropped = records.count() - prepare.prepare(records).count()
    assert 0 < sum(r.only_cause_rows for r in found.values()) <= dropped


@pytest.mark.parametrize("kind", ["lr", "svm"])
def test_delay_job(spark, sf0001, tmp_path, kind):
    points = {"lr_points": [(0.1, 0.0, 5), (0.01, 0.0, 20)], "svm_points": [(0.1, None, 5), (0.01, None, 10)]}
    result = jobs.delay_model_job(spark, tables.flight_records(spark, sf0001), kind, str(tmp_path), **points)
    model = PipelineModel.load(result.paths["model"])
    weights = {r.feature: r.coefficient for r in result["coefficients"].collect()}
    rows = spark.read.parquet(result.paths["prepared"]).where("side = 'test'")
    value = "prob_late" if kind == "lr" else "margin"
    score = models.score_lr if kind == "lr" else models.score_svm
    features = model.transform(rows).select("source_file", "source_line", vector_to_array("features").alias("x"))
    names = fit_features(spark.read.parquet(result.paths["prepared"]).where("side = 'train'")).slot_names
    scored = score(model, rows, keep=["source_file", "source_line"]).join(features, ["source_file", "source_line"]).limit(40).collect()
    for row in scored:
        margin = weights["intercept"] + sum(weights[n] * x for n, x in zip(names, row.x))
        assert math.isclose(row[value], 1 / (1 + math.exp(-margin)) if kind == "lr" else margin, rel_tol=1e-6, abs_tol=1e-9)
    report = jobs.delay_run_report(spark, {kind: str(tmp_path)})
    told = {(r.section, r.name): r.value for r in report.collect()}
    chosen = tuning.chosen_point(result["cv"], kind)
    assert told["parameter", "regParam"] == chosen["reg_param"]
    assert told["metric", "AUC"] == result["metrics"].where("metric = 'AUC'").first().value
    assert told["coefficient", "intercept"] == weights["intercept"]


def test_feed_job_reports_both_models(spark, sf0001, tmp_path):
    points = {"lr_points": [(0.1, 0.0, 5)], "svm_points": [(0.1, None, 5)]}
    lines = tables.flight_feed_lines(spark, sf0001)
    result = jobs.feed_delay_job(spark, lines, str(tmp_path), **points)
    rows = result["metrics"].collect()
    assert {(r.model, r.metric) for r in rows} == {(m, k) for m in ("lr", "svm") for k in (
        "AUC", "Accuracy", "Precision", "Recall", "F1 Score")}
    prepared = prepare.prepare(feed.parse_feed(lines), keep=["file_name", "line_no"])
    assert {(r.prepared_rows, r.late_rows) for r in rows} == {(prepared.count(), prepared.where("label = 1").count())}
    written = spark.read.parquet(result.paths["prepared"])
    same = [c for c in prepare.ANALYSIS_COLUMNS if c != "arr_del15"]
    assert written.groupBy(*same).agg(F.countDistinct("side").alias("n")).where("n > 1").isEmpty()


def test_backtest_ignores_later_months(spark, sf0001, tmp_path):
    current = records.current_flights(tables.flight_records(spark, sf0001)).where("month <= 4")
    first = jobs.monthly_backtest_job(spark, current, f"{tmp_path}/a")
    report = {(r.month_start.month, r.feature_set): r for r in first["report"].collect()}
    earlier = jobs.monthly_backtest_job(spark, current.where("flight_date < '2018-03-01'"), f"{tmp_path}/b")
    for row in earlier["report"].collect():
        match = report[row.month_start.month, row.feature_set]
        assert row[:5] == match[:5] and math.isclose(row.auc, match.auc, abs_tol=1e-6)
    assert report[4, "departed"].auc > report[4, "planned"].auc
    assert spark.read.parquet(first.paths["scored"]).count() == sum(r.test_rows for r in report.values())


def test_stopped_upsert_leaves_the_flight_table_whole(spark, sf0001, tmp_path, monkeypatch):
    current = records.current_flights(tables.flight_records(spark, sf0001))
    updates, table = tables.flight_updates(spark, sf0001), str(tmp_path / "flights")
    loaders.init_flight_table(current, table)
    summary = records.change_summary(updates)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(type(current), "coalesce", stop)  # rows are written, their months are not listed
        loaders.upsert_changes(spark, summary, table, current.columns)
    assert loaders.read_flight_table(spark, table, current.columns).exceptAll(current.checkpoint()).isEmpty()
    for _ in range(2):
        loaders.upsert_changes(spark, summary, table, current.columns)
        found = loaders.read_flight_table(spark, table, current.columns)
        wanted = records.apply_flight_updates(current, updates)
        assert found.count() == wanted.count() and found.exceptAll(wanted.checkpoint()).isEmpty()


def test_corrections_do_not_write_the_flights_again(spark, sf0001, tmp_path):
    current = records.current_flights(tables.flight_records(spark, sf0001))
    changes = tables.flight_updates(spark, sf0001).limit(20).checkpoint()
    result = jobs.apply_updates_job(spark, current, changes, str(tmp_path))
    flights = result.paths["flights"]
    written = sum(spark.read.parquet(str(path)).count() for path in (tmp_path / "flights").rglob("*.parquet"))
    assert written <= current.count() + changes.count() + 1  # the flights, the changes and the list of versions
    assert result["flights"].count() == records.apply_flight_updates(current, changes).count()
    assert spark.read.parquet(f"{flights}/rows").count() == current.count()
