"""Whole jobs composed from the operators.

- ``delay_exploration_job``: late-flight count, late flights per month, top late
  November airlines and the table's shape, from one pass over the raw table.
- ``feed_exploration_job``: late flights per month straight from delivered CSV lines, with
  the number of headers, rows and bad lines.
- ``delay_model_job``: label and clean, split, tune by 3-fold cross-validated AUC,
  refit the chosen point on all training rows, score held-out rows and report;
  ``kind`` is 'lr' (elastic-net logistic regression) or 'svm' (linear SVM).
- ``feed_delay_job``: the same for both kinds, straight from delivered CSV lines.
- ``monthly_backtest_job``: each month tested with a model of all earlier months.
- ``repair_records_job``: landed flights with determined gaps filled, ready for the delay jobs.
- ``advance_scores_job``: requests scored before departure, from schedule and known history.
- ``calibrated_requests_job``: requests scored with probabilities that hold.
- ``train_request_model`` / ``score_requests_job``: fit the logistic pipeline on
  all prepared rows, save it, and score new flight requests with the saved model.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.columns import FLIGHT_KEY, ROW_ID, is_late, label, month_of
from skylag.operators import (calibration, evaluate, explore, features, history, models, prepare, records, repair,
                              tuning)
from skylag.sources import feed
from skylag.streaming import loaders


@dataclass
class JobResult:
    """Named output tables of a job, and paths of what it wrote."""
    tables: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def delay_exploration_job(records: DataFrame, out_dir: str | None = None) -> JobResult:
    """Exploration over the raw table from a single scan.

    The summary (month x late-November airline, at most 13 x names rows) is the
    only thing persisted; every figure is read from it.
    """
    summary = explore.exploration_summary(records).persist(StorageLevel.MEMORY_AND_DISK)
    result = JobResult({
        "late_count": explore.summary_late_count(summary),
        "late_by_month": explore.summary_late_by_month(summary),
        "top10_november_airlines": explore.top_airlines(
            explore.summary_november_by_airline(summary), 10),
        "table_shape": explore.summary_row_count(summary, len(records.columns)),
    })
    if out_dir:
        for name, table in result.tables.items():
            path = os.path.join(out_dir, name)
            table.coalesce(1).write.parquet(path)
            result.paths[name] = path
    return result


def feed_exploration_job(lines: DataFrame) -> JobResult:
    """Late flights per month of delivered CSV lines, and what the lines were.

    ``late_by_month`` has month and late_flights; ``line_kinds`` has kind (header, row, reject)
    and lines, so that bad lines are counted instead of stopping the job. Both come from one
    pass over the lines, summed to at most a row per kind and month.
    """
    spark = lines.sparkSession
    late_month = F.when((F.col("kind") == "row") & is_late(), month_of())
    found = feed.classify_lines(lines).groupBy("kind", late_month.alias("month")).agg(F.count("*").alias("lines")).collect()
    kinds = {kind: sum(row.lines for row in found if row.kind == kind) for kind in ("header", "row", "reject")}
    months = sorted((row.month, row.lines) for row in found if row.month is not None)
    return JobResult({"late_by_month": spark.createDataFrame(months, "month int, late_flights bigint").orderBy("month"),
                      "line_kinds": spark.createDataFrame(list(kinds.items()), "kind string, lines bigint")})


def write_prepared(spark: SparkSession, records: DataFrame, path: str,
                   identity: list[str] = ROW_ID) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write prepared rows with their side and fold; read them back.

    Rows equal in the columns of ``identity`` share a side and a fold.
    Returns (all rows, training rows with their fold, test rows). Jobs that pass
    over the rows many times start from this short lineage, which survives lost
    executors. Side and fold are stored columns: a folder per side would sort all rows first.
    """
    prepare.with_side_and_fold(prepare.prepare(records), identity).write.parquet(path)
    prepared = spark.read.parquet(path)
    train = prepared.where(F.col("side") == "train").drop("side")
    test = prepared.where(F.col("side") == "test").drop("side", "fold")
    return prepared, train, test


def delay_model_job(spark: SparkSession, records: DataFrame, kind: str, out_dir: str,
                    lr_points=None, svm_points=None) -> JobResult:
    """``delay_model_jobs`` of one model kind ('lr' or 'svm')."""
    return delay_model_jobs(spark, records, {kind: out_dir}, lr_points, svm_points)[kind]


def delay_model_jobs(spark: SparkSession, records: DataFrame, folders: dict[str, str],
                     lr_points=None, svm_points=None) -> dict[str, JobResult]:
    """Tune, refit, score and report the model kinds of ``folders``, each in its own folder.

    Prepared rows are written once, to the first folder, with their side and fold and read
    back: the many fits of the grid search start from a short lineage that survives
    lost executors, and no pass hashes again. All kinds share one search.
    """
    prepared_path = os.path.join(next(iter(folders.values())), "prepared")
    sides = write_prepared(spark, records, prepared_path)
    results = _fit_and_report(spark, sides, folders, lr_points, svm_points)
    for result in results.values():
        result.paths["prepared"] = prepared_path
    return results


def feed_delay_job(spark: SparkSession, lines: DataFrame, out_dir: str, lr_points=None,
                   svm_points=None) -> JobResult:
    """From delivered CSV lines to both delay models, tested on the same held-out flights.

    Lines are parsed into a table, bad ones set aside with file and line number. Rows equal
    in the analysis columns share a side, since a flight may come again in another file.
    ``metrics`` has one row per model and metric, with the number of prepared and late rows;
    the folders ``lr`` and ``svm`` hold what ``delay_model_job`` saves.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("rows", "rejects", "prepared")}
    feed.ingest_feed(lines, paths["rows"], paths["rejects"])
    flights = feed.ingested_rows(spark, paths["rows"]).withColumnsRenamed(
        {"file_name": "source_file", "line_no": "source_line"})
    identity = [c for c in prepare.ANALYSIS_COLUMNS if c != "arr_del15"]
    sides = write_prepared(spark, flights, paths["prepared"], identity)
    totals = sides[0].agg(F.count("*").alias("prepared_rows"), F.coalesce(F.sum("label"), F.lit(0)).alias("late_rows")).first()
    folders = {kind: os.path.join(out_dir, kind) for kind in ("lr", "svm")}
    runs = _fit_and_report(spark, sides, folders, lr_points, svm_points)
    tables = {kind: run["metrics"].select(F.lit(kind).alias("model"), "metric", "value") for kind, run in runs.items()}
    metrics = tables["lr"].union(tables["svm"]).select("*", *[F.lit(v).cast("long").alias(c) for c, v in totals.asDict().items()])
    return JobResult({"metrics": metrics}, paths | folders)


def _fit_and_report(spark: SparkSession, sides: tuple[DataFrame, DataFrame, DataFrame], folders: dict[str, str],
                    lr_points, svm_points) -> dict[str, JobResult]:
    prepared, train, test = sides
    found = tuning.search(spark, train, tuple(folders), lr_points, svm_points)
    balance = prepare.class_balance(prepared.drop("side", "fold")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {kind: _report(spark, found, balance, test, kind, folder) for kind, folder in folders.items()}
    finally:
        balance.unpersist()


def _report(spark: SparkSession, found: tuning.Search, balance: DataFrame, test: DataFrame, kind: str, out_dir: str) -> JobResult:
    """Score ``test`` with the chosen model of ``kind`` and save the run to ``out_dir``."""
    cv, fitted = found.table.where(F.col("model") == kind), found.fitted(kind)
    if kind == "lr":
        scored = models.score_lr(fitted, test, keep=["source_file", "source_line", "label"])
        score_col = "prob_late"
    else:
        scored = models.score_svm(fitted, test, keep=["source_file", "source_line", "label"])
        score_col = "margin"
    model_path = os.path.join(out_dir, "model")
    fitted.pipeline().write().save(model_path)
    scored_path = os.path.join(out_dir, "scored")
    scored.write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)

    tables = {
        "class_balance": balance,
        "cv": cv,
        "best_params": tuning.best_params(cv),
        "scored": scored,
        "confusion_matrix": evaluate.confusion_matrix(scored),
        "metrics": evaluate.metrics_table(scored, score=score_col),
    }
    if kind == "svm":
        tables["coefficients"] = models.ranked_coefficients(fitted, spark).unionByName(
            fitted.coefficients(spark).where("feature = 'intercept'"), allowMissingColumns=True)
    else:
        tables["coefficients"] = fitted.coefficients(spark)
    paths = {"model": model_path, "scored": scored_path}
    for name in tables.keys() - paths.keys():
        paths[name] = os.path.join(out_dir, name)
        tables[name].write.parquet(paths[name])
        tables[name] = spark.read.parquet(paths[name])
    return JobResult(tables, paths)


def delay_run_report(spark: SparkSession, runs: dict[str, str]) -> DataFrame:
    """Report of finished ``delay_model_job`` runs, by model kind and output folder.

    One row per model, section (parameter, metric, coefficient) and name. Everything is
    read from what the runs saved; nothing is fitted.
    """
    parts = []
    for kind, folder in runs.items():
        for section, table, name in (("parameter", "best_params", "param"), ("metric", "metrics", "metric"),
                                     ("coefficient", "coefficients", "feature")):
            value = "coefficient" if section == "coefficient" else "value"
            parts.append(spark.read.parquet(os.path.join(folder, table)).select(
                F.lit(kind).alias("model"), F.lit(section).alias("section"), F.col(name).alias("name"),
                F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def monthly_backtest_job(spark: SparkSession, current: DataFrame, out_dir: str) -> JobResult:
    """Test each month with models fitted on all earlier months, as they would have been used.

    ``current`` has one row per flight. Feature set 'departed' has the nine model features,
    'planned' the late shares of the 30 days before in place of the departure delay. Both use
    the flights that have a date, an outcome and all twelve features. ``auc`` is null, and
    scores are too, where the training or the test flights have one label only.
    """
    inputs = prepare.CATEGORICAL + prepare.NUMERIC
    sets = {"departed": prepare.NUMERIC,
            "planned": [c for c in prepare.NUMERIC if c != "dep_delay_minutes"] + history.LATE_SHARES}
    flights = history.late_history(current, keep=inputs + ["arr_del15"]).dropna(subset=inputs + ["arr_del15"] + history.LATE_SHARES)
    rows_path, scored_path = os.path.join(out_dir, "flights"), os.path.join(out_dir, "scored")
    flights = flights.select(*FLIGHT_KEY, *inputs, *history.LATE_SHARES, label().alias("label"),
                             F.trunc("flight_date", "month").alias("month_start"))
    flights.write.partitionBy("month_start").parquet(rows_path)
    flights = spark.read.schema(flights.schema).parquet(rows_path)
    months = sorted(flights.groupBy("month_start").agg(F.count("*").alias("rows"), F.sum("label").alias("late")).collect())

    def tested(at: int, name: str) -> tuple:
        month, rows, late = months[at]
        seen, seen_late = (sum(m[i] for m in months[:at]) for i in (1, 2))
        test = flights.where(F.col("month_start") == F.lit(month))
        path, auc = os.path.join(scored_path, f"month_start={month}", f"feature_set={name}"), None
        keep = [*FLIGHT_KEY, "label"]
        if 0 < seen_late < seen:
            train = flights.where(F.col("month_start") < F.lit(month))
            fitted = models.fit_lr(train, features=features.fit_features(train, numeric=sets[name]))
            models.score_lr(fitted, test, keep=keep).select(*keep, "prob_late").write.parquet(path)
            if 0 < late < rows:
                auc = evaluate.auc_exact_value(spark.read.parquet(path), "prob_late")
        else:
            test.select(*keep, F.lit(None).cast("double").alias("prob_late")).write.parquet(path)
        return month, name, seen, rows, late, auc

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        found = list(pool.map(lambda test: tested(*test), [(at, name) for at in range(1, len(months)) for name in sets]))
    report = spark.createDataFrame(found, "month_start date, feature_set string, train_rows long, "
                                          "test_rows long, late_rows long, auc double")
    return JobResult({"report": report}, {"flights": rows_path, "scored": scored_path})


def apply_updates_job(spark: SparkSession, current: DataFrame, updates: DataFrame, out_dir: str) -> JobResult:
    """Upsert carrier corrections into a flight table and set aside those that name no flight."""
    paths = {name: os.path.join(out_dir, name) for name in ("flights", "unmatched")}
    loaders.init_flight_table(current, paths["flights"])
    kept = loaders.read_flight_table(spark, paths["flights"], current.columns)
    records.unmatched_updates(updates, kept).write.parquet(paths["unmatched"])
    loaders.upsert_changes(spark, records.change_summary(updates), paths["flights"], current.columns)
    return JobResult({"flights": loaders.read_flight_table(spark, paths["flights"], current.columns),
                      "unmatched": spark.read.parquet(paths["unmatched"])}, paths)


def _with_test_fold(prepared: DataFrame) -> DataFrame:
    """``prepared`` with its test rows in fold NUM_FOLDS, which a search does not look at."""
    return prepared.withColumn("fold", F.when(F.col("side") == "test", prepare.NUM_FOLDS).otherwise(F.col("fold")))


def train_request_model(spark: SparkSession, records: DataFrame, out_dir: str, lr_points=None) -> str:
    """Fit the logistic pipeline on all prepared rows and save it; returns its folder.

    The grid point is chosen as in ``delay_model_job``, by cross-validation on the
    training side.
    """
    prepared, _, _ = write_prepared(spark, records, os.path.join(out_dir, "prepared"))
    found = tuning.search(spark, _with_test_fold(prepared), ("lr",), lr_points=lr_points)
    model_dir = os.path.join(out_dir, "model")
    found.fitted("lr").pipeline().write().save(model_dir)
    return model_dir


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """prob_late and predicted per request_id (null when a feature is null)."""
    return models.score_lr(model, requests, keep=["request_id"]).select(
        "request_id", "prob_late", "predicted")


def score_requests_job(spark: SparkSession, records: DataFrame, requests: DataFrame,
                       out_dir: str, lr_points=None) -> JobResult:
    """Train on landed flights, save the model, read it back and score requests to a table."""
    model_dir = train_request_model(spark, records, out_dir, lr_points)
    model = PipelineModel.load(model_dir)
    scores_path = os.path.join(out_dir, "scores")
    score_requests(model, requests).write.parquet(scores_path)
    return JobResult({"scores": spark.read.parquet(scores_path)},
                     {"model": model_dir, "scores": scores_path})


def repair_records_job(spark: SparkSession, records: DataFrame, carriers: DataFrame, airports: DataFrame,
                       out_dir: str) -> JobResult:
    """Write landed flights with their determined gaps filled; the delay jobs take the table as it is.

    ``complete`` reports the rows that are fit for training, before and after.
    """
    path = os.path.join(out_dir, "records")
    repair.repair_records(records, carriers, airports).write.parquet(path)
    repaired = spark.read.parquet(path)
    counts = [("before", prepare.drop_incomplete(records).count()), ("after", prepare.drop_incomplete(repaired).count())]
    return JobResult({"records": repaired, "complete": spark.createDataFrame(counts, "stage string, complete_rows bigint")},
                     {"records": path})


# What is known of a flight ahead of its departure.
ADVANCE_NUMERIC = [c for c in prepare.NUMERIC if c != "dep_delay_minutes"] + history.LATE_SHARES


def _with_known_shares(landed: DataFrame, asked: DataFrame, at: str, all_dates: bool = False) -> DataFrame:
    """``asked`` with the late shares known at ``at``; a group without flights has the share of all."""
    known = history.known_late_history(landed, asked, at, overall=True, all_dates=all_dates)
    return known.withColumns({c: F.coalesce(c, "all_late_share") for c in history.LATE_SHARES})


def advance_scores_job(spark: SparkSession, landed: DataFrame, requests: DataFrame, out_dir: str) -> JobResult:
    """Chance of a late arrival per request, from the schedule and what was delivered by then.

    The departure delay is not used, so scores can be had before the flight leaves. The model
    learns from every current flight with a date, an outcome and all features, its late shares
    being those known at the start of its day. ``scores`` has request_id and prob_late, null
    where a feature is null or no flight at all was known.
    """
    planned = [c for c in prepare.NUMERIC if c != "dep_delay_minutes"]
    columns = dict.fromkeys([*FLIGHT_KEY, *records.DELIVERY_ORDER, "dest", "arr_del15", *prepare.CATEGORICAL, *planned])
    flights = records.current_flights(landed.select(*columns)).dropna(
        subset=["flight_date", "arr_del15", *prepare.CATEGORICAL, *planned])
    moment = landed.schema["loaded_at"].dataType
    flights = _with_known_shares(landed, flights.withColumn("day_start", F.col("flight_date").cast(moment)), "day_start",
                                 all_dates=True)
    paths = {name: os.path.join(out_dir, name) for name in ("flights", "model", "scores")}
    (flights.dropna(subset=history.LATE_SHARES)
     .select(*FLIGHT_KEY, *prepare.CATEGORICAL, *ADVANCE_NUMERIC, label().alias("label")).write.parquet(paths["flights"]))
    train = spark.read.parquet(paths["flights"])
    fitted = models.fit_lr(train, features=features.fit_features(train, numeric=ADVANCE_NUMERIC), **models.TO_CONVERGENCE)
    fitted.pipeline().write().save(paths["model"])
    asked = _with_known_shares(landed, requests, "requested_at")
    (models.score_lr(PipelineModel.load(paths["model"]), asked, ["request_id"], prepare.CATEGORICAL + ADVANCE_NUMERIC)
     .select("request_id", "prob_late").write.parquet(paths["scores"]))
    return JobResult({"scores": spark.read.parquet(paths["scores"])}, paths)


def calibrated_requests_job(spark: SparkSession, landed: DataFrame, requests: DataFrame, out_dir: str,
                            lr_points=None) -> JobResult:
    """Requests with the logistic model's probability and the calibrated one.

    The calibration is learned on training rows, each scored by the model of the folds without
    it. ``reliability`` shows on the test rows, scored by the model of the training rows, how
    well both probabilities hold. ``model`` and ``calibration`` are saved side by side.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("prepared", "fold_scores", "model", "calibration", "scores", "reliability")}
    prepared, train, test = write_prepared(spark, landed, paths["prepared"])
    test_fold = prepare.NUM_FOLDS
    folds = {fold: (fold, test_fold) for fold in range(test_fold)}
    found = tuning.search(spark, _with_test_fold(prepared), ("lr",), lr_points=lr_points,
                          wholes=((), (test_fold,), *folds.values()))
    calibration.fold_scores(train, {fold: found.fitted("lr", without) for fold, without in folds.items()}).write.parquet(paths["fold_scores"])
    curve = calibration.fit_calibration(spark.read.parquet(paths["fold_scores"]))
    curve.write().save(paths["calibration"])

    tested = models.score_lr(found.fitted("lr", (test_fold,)), test, keep=["label"])
    calibration.reliability(calibration.calibrate(curve, tested)).coalesce(1).write.parquet(paths["reliability"])
    found.fitted("lr").pipeline().write().save(paths["model"])
    scores = score_requests(PipelineModel.load(paths["model"]), requests).select("request_id", "prob_late")
    calibration.calibrate(curve, scores).write.parquet(paths["scores"])
    return JobResult({name: spark.read.parquet(paths[name]) for name in ("scores", "reliability")}, paths)
