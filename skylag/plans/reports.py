"""Result tables by name: each function reads the landed tables under ``base``
(a folder holding ``<table>.parquet``) and returns one DataFrame.

These are what a scheduler or a notebook calls; the operators they compose take
and return DataFrames and can be reused on any table with the same columns.
Functions that write (models, ingested tables) put their output in a fresh
folder below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.operators import (carriers, comparison, drift, effects, evaluate, explore, features, history,
                              models, prepare, records, tuning)
from skylag.plans import jobs
from skylag.session import work_path
from skylag.sources import feed, tables


def _records(spark: SparkSession, base: str) -> DataFrame:
    return tables.flight_records(spark, base)


def _prepared(spark: SparkSession, base: str) -> DataFrame:
    return prepare.prepare(_records(spark, base))


# Exploration -----------------------------------------------------------------

def preview_rows(spark, base):
    return explore.preview_rows(_records(spark, base), 5)


def table_shape(spark, base):
    return explore.table_shape(_records(spark, base))


def late_count(spark, base):
    return explore.late_count(_records(spark, base))


def late_by_month(spark, base):
    return explore.late_by_month(_records(spark, base))


def november_late(spark, base):
    return explore.november_late(_records(spark, base))


def november_late_by_airline(spark, base):
    return explore.november_late_by_airline(_records(spark, base))


def top10_november_airlines(spark, base):
    return explore.top10_november_airlines(_records(spark, base))


def month_of_date(spark, base):
    return explore.month_of_date(_records(spark, base))


def delay_exploration(spark, base):
    """The exploration job; returns late flights per month (the job also writes the rest)."""
    result = jobs.delay_exploration_job(_records(spark, base),
                                        work_path(spark, "delay_exploration_job"))
    return spark.read.parquet(result.paths["late_by_month"]).orderBy("month")


# Preparation -----------------------------------------------------------------

def select_analysis(spark, base):
    return prepare.select_analysis(_records(spark, base))


def derive_label(spark, base):
    return prepare.derive_label(_records(spark, base))


def drop_incomplete(spark, base):
    return prepare.drop_incomplete(_records(spark, base))


def model_columns(spark, base):
    return prepare.model_columns(_prepared(spark, base))


def class_balance(spark, base):
    return prepare.class_balance(_prepared(spark, base))


def train_test_split(spark, base):
    return prepare.train_test_split(_prepared(spark, base))


def split_counts(spark, base):
    return prepare.split_counts(_prepared(spark, base))


def fold_assign(spark, base):
    return prepare.fold_assign(_prepared(spark, base))


def fold_counts(spark, base):
    return prepare.fold_counts(_prepared(spark, base))


# Features --------------------------------------------------------------------

def string_index(spark, base):
    return features.category_index(_prepared(spark, base))


def one_hot(spark, base):
    return features.one_hot_long(_prepared(spark, base))


def assembled_stats(spark, base):
    prepared = _prepared(spark, base)
    return features.assembled_stats(features.fit_features(prepared), prepared)


def scaled_stats(spark, base):
    prepared = _prepared(spark, base)
    return features.scaled_stats(features.fit_features(prepared), prepared)


# Evaluation on the departure-delay rule ----------------------------------------

def rule_scores(spark, base):
    return evaluate.rule_scores(_prepared(spark, base))


def confusion_matrix(spark, base):
    return evaluate.confusion_matrix(rule_scores(spark, base))


def auc_exact(spark, base):
    return evaluate.auc_exact(rule_scores(spark, base))


def auc_binned(spark, base):
    return evaluate.auc_binned(rule_scores(spark, base))


def precision_by_label(spark, base):
    return evaluate.precision_by_label(rule_scores(spark, base))


def recall_by_label(spark, base):
    return evaluate.recall_by_label(rule_scores(spark, base))


def f1_by_label(spark, base):
    return evaluate.f1_by_label(rule_scores(spark, base))


def weighted_f1(spark, base):
    return evaluate.weighted_f1(rule_scores(spark, base))


def accuracy(spark, base):
    return evaluate.accuracy(rule_scores(spark, base))


def metrics_table(spark, base):
    return evaluate.metrics_table(rule_scores(spark, base))


# Models ------------------------------------------------------------------------

def lr_fit(spark, base):
    train = prepare.train_rows(_prepared(spark, base))
    return models.fit_lr(train, **models.LR_DEFAULTS).coefficients(spark)


def svm_fit(spark, base):
    train = prepare.train_rows(_prepared(spark, base))
    return models.fit_svm(train, **models.SVM_DEFAULTS).coefficients(spark)


def airline_late_rate_model(spark, base):
    return models.airline_late_rate_model(_prepared(spark, base))


def _written_sides(spark, base, name):
    """Training and test rows from prepared rows written once below the work folder."""
    _, train, test = jobs.write_prepared(spark, _records(spark, base),
                                         work_path(spark, name, "prepared"))
    return train, test


def cv_model_selection(spark, base):
    train, _ = _written_sides(spark, base, "cv_model_selection")
    return tuning.cross_validate(spark, train)


def best_params(spark, base):
    return tuning.best_params(cv_model_selection(spark, base))


def _chosen_fit(spark, base, kind):
    train, test = _written_sides(spark, base, f"chosen_{kind}")
    return tuning.search(spark, train, (kind,)).fitted(kind), test


def score_lr(spark, base):
    fitted, test = _chosen_fit(spark, base, "lr")
    return models.score_lr(fitted, test, keep=["source_file", "source_line", "label"])


def score_svm(spark, base):
    fitted, test = _chosen_fit(spark, base, "svm")
    return models.score_svm(fitted, test, keep=["source_file", "source_line", "label"])


def scored_preview(spark, base):
    fitted, test = _chosen_fit(spark, base, "lr")
    return evaluate.scored_preview(models.score_lr(fitted, test, keep=["source_file", "source_line", "airline", "label"]))


def svm_coefficients(spark, base):
    fitted, _ = _chosen_fit(spark, base, "svm")
    return models.ranked_coefficients(fitted, spark)


def compare_models(spark, base):
    folders = {kind: work_path(spark, f"compare_{kind}") for kind in ("lr", "svm")}
    runs = jobs.delay_model_jobs(spark, _records(spark, base), folders)
    return evaluate.compare_models(runs["lr"]["metrics"], runs["svm"]["metrics"])


def lr_delay(spark, base):
    return jobs.delay_model_job(spark, _records(spark, base), "lr",
                                work_path(spark, "lr_delay_job"))["metrics"]


def svm_delay(spark, base):
    return jobs.delay_model_job(spark, _records(spark, base), "svm",
                                work_path(spark, "svm_delay_job"))["metrics"]


def delay_run_report(spark, base):
    """Run both delay jobs, then report them from what they saved."""
    runs = {kind: work_path(spark, "delay_runs") for kind in ("lr", "svm")}
    jobs.delay_model_jobs(spark, _records(spark, base), runs)
    return jobs.delay_run_report(spark, runs)


def feed_delay(spark, base):
    """Metrics of both models trained from the delivered CSV lines."""
    return jobs.feed_delay_job(spark, tables.flight_feed_lines(spark, base), work_path(spark, "feed_delay_job"))["metrics"]


def late_history(spark, base):
    return history.late_history(_current(spark, base, ["dest", "arr_del15"]))


def monthly_backtest(spark, base):
    """Each month's AUC with models of the months before, with and without the departure delay."""
    columns = ["dest", "arr_del15", *prepare.CATEGORICAL, *prepare.NUMERIC]
    return jobs.monthly_backtest_job(spark, _current(spark, base, columns), work_path(spark, "monthly_backtest"))["report"]


def request_drift(spark, base):
    return drift.request_drift(_prepared(spark, base), tables.score_requests(spark, base))


def threshold_curve(spark, base):
    return evaluate.threshold_curve(evaluate.rule_scores(_prepared(spark, base)))


def incomplete_causes(spark, base):
    return prepare.incomplete_causes(_records(spark, base))


def score_new_requests(spark, base):
    result = jobs.score_requests_job(spark, _records(spark, base),
                                     tables.score_requests(spark, base),
                                     work_path(spark, "score_requests_job"))
    return result["scores"]


def calibrated_requests(spark, base):
    """Requests with their raw and calibrated late probability."""
    return jobs.calibrated_requests_job(spark, _records(spark, base), tables.score_requests(spark, base),
                                        work_path(spark, "calibrated_requests"))["scores"]


def advance_scores(spark, base):
    """Late probability of each request ahead of departure."""
    return jobs.advance_scores_job(spark, _records(spark, base), tables.score_requests(spark, base),
                                   work_path(spark, "advance_scores"))["scores"]


def known_late_history(spark, base):
    """Late shares of each request's route, origin and carrier, as known when it was made."""
    known = history.known_late_history(_records(spark, base), tables.score_requests(spark, base), "requested_at")
    return known.select("request_id", *[f"{name}_{figure}" for name in history.GROUPS for figure in ("flights", "late_share")])


def feature_ablation(spark, base):
    return comparison.feature_ablation(*_written_sides(spark, base, "feature_ablation"))


def model_lead_test(spark, base):
    """Both chosen models on the same test rows, and whether the lead of one may be chance."""
    train, test = _written_sides(spark, base, "model_lead_test")
    found = tuning.search(spark, train)
    lr, svm = found.fitted("lr"), found.fitted("svm")
    scored = models.score_lr(lr, test, keep=["label", *prepare.CATEGORICAL, *prepare.NUMERIC])
    path = work_path(spark, "model_lead_test", "scored")
    models.score_svm(svm, scored, keep=["label", "prob_late"]).write.parquet(path)
    return comparison.model_lead_test(spark.read.parquet(path))


def adjusted_delay_effects(spark, base):
    return effects.adjusted_delay_effects(_current(spark, base, ["operating_carrier", "dest", "crs_dep_time", "arr_delay"]))


# Record maintenance ----------------------------------------------------------------

def distinct_records(spark, base):
    return records.distinct_records(_records(spark, base))


def current_flights(spark, base):
    return records.current_flights(_records(spark, base))


def apply_flight_updates(spark, base):
    current = records.current_flights(_records(spark, base))
    return jobs.apply_updates_job(spark, current, tables.flight_updates(spark, base),
                                  work_path(spark, "apply_flight_updates"))["flights"]


def repair_records(spark, base):
    """Landed flights with the gaps filled that their other columns determine."""
    return jobs.repair_records_job(spark, _records(spark, base), tables.read_table(spark, base, tables.CARRIERS),
                                   tables.read_table(spark, base, tables.AIRPORTS), work_path(spark, "repair_records"))["records"]


def restatement_delta(spark, base):
    return records.restatement_delta(_records(spark, base))


def restatement_summary(spark, base):
    return records.restatement_summary(records.restatement_delta(_records(spark, base)))


def unmatched_updates(spark, base):
    return records.unmatched_updates(tables.flight_updates(spark, base), _records(spark, base))


# Delivered CSV feed --------------------------------------------------------------------

def feed_csv_ingest(spark, base):
    """Write typed rows and quarantined lines of the delivered files; return the rows."""
    folder = work_path(spark, "feed_csv_ingest")
    feed.ingest_feed(tables.flight_feed_lines(spark, base), f"{folder}/rows", f"{folder}/rejects")
    return feed.ingested_rows(spark, f"{folder}/rows")


def feed_rejects(spark, base):
    return feed.feed_rejects(tables.flight_feed_lines(spark, base))


def feed_late_by_month(spark, base):
    return jobs.feed_exploration_job(tables.flight_feed_lines(spark, base))["late_by_month"]


# Late shares by carrier code and origin airport -------------------------------------

def _current(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Current row per flight carrying only ``columns``.

    Which row is current depends on the flight key and the delivery order alone,
    so projecting first gives the same rows and lets the scan read only what the
    report needs (``max`` of a struct is not pruned by the optimizer).
    """
    keep = [*records.FLIGHT_KEY, *records.DELIVERY_ORDER,
            *[c for c in columns if c not in records.FLIGHT_KEY]]
    return records.current_flights(_records(spark, base).select(*keep))


def late_rate_by_carrier(spark, base):
    current = _current(spark, base, ["arr_del15"])
    return carriers.late_rate_by_carrier(current, tables.read_table(spark, base, tables.CARRIERS))


def late_rate_by_origin_airport(spark, base):
    current = _current(spark, base, ["origin_airport_id", "arr_del15"])
    return carriers.late_rate_by_origin_airport(current,
                                                tables.read_table(spark, base, tables.AIRPORTS))
