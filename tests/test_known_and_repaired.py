"""Late shares as known at a moment, repaired gaps, delay effects, calibration, model comparison
and streamed delay ranges, against plain computations on small made-up rows."""

import datetime as dt
import math
import random
import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from conftest import duck
from skylag.operators import calibration, comparison, effects, evaluate, prepare, repair
from skylag.plans import jobs, reports
from skylag.sources import tables
from skylag.streaming import loaders

DELIVERED = ("flight_date date, marketing_carrier string, flight_number int, origin string, dest string, "
             "arr_del15 double, loaded_at timestamp, source_file string, source_line int")


def made_up_deliveries(seed=5, rows=400):
    """Flights of few keys, delivered again and again with other outcomes and destinations."""
    rng = random.Random(seed)
    start = dt.datetime(2019, 1, 1)
    return [((start + dt.timedelta(days=rng.randrange(12))).date() if rng.random() < 0.95 else None,
             rng.choice("AB"), rng.randrange(3), rng.choice("XY"), rng.choice("XYZ"), rng.choice([None, 0.0, 1.0]),
             start + dt.timedelta(hours=6 * rng.randrange(80)), rng.choice("fg"), line) for line in range(rows)]


def test_repair_adds_complete_rows_and_repeats_nothing(spark, sf0001, tmp_path):
    landed = tables.flight_records(spark, sf0001)
    codes = [tables.read_table(spark, sf0001, name) for name in (tables.CARRIERS, tables.AIRPORTS)]
    result = jobs.repair_records_job(spark, landed, *codes, str(tmp_path))
    counts = {r.stage: r.complete_rows for r in result["complete"].collect()}
    assert counts["before"] < counts["after"]
    once = result["records"]
    twice = repair.repair_records(once, *codes)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    cancelled = "cancelled and arr_time is null and arr_delay is null and dep_delay is null"
    assert once.where(cancelled).count() == landed.where(cancelled).count() > 0


def test_repair_steps(spark, sf0001):
    landed = tables.flight_records(spark, sf0001)
    codes = [tables.read_table(spark, sf0001, name) for name in (tables.CARRIERS, tables.AIRPORTS)]
    blank = landed.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in landed.schema])

    def repaired(**known):
        return repair.repair_records(blank.withColumns({c: F.lit(v).cast(landed.schema[c].dataType) for c, v in known.items()}), *codes).first()

    row = repaired(year=2018, month=2, day_of_month=28, taxi_out=10, taxi_in=5, crs_elapsed_time=100, arr_delay=20, dep_delay=-31)
    assert row.flight_date == dt.date(2018, 2, 28)
    assert (row.actual_elapsed_time, row.air_time) == (151, 136)
    assert (row.dep_delay_minutes, row.departure_delay_groups, row.arrival_delay_groups, row.arr_del15) == (0, -2, 1, 1)
    row = repaired(year=2018, month=2, day_of_month=30, taxi_out=10, air_time=80, taxi_in=5, crs_elapsed_time=100, dep_delay=400)
    assert row.flight_date is None and (row.arr_delay, row.departure_delay_groups) == (395, 12)
    assert not any(v is not None for v in repaired().asDict().values())


def test_effects_solve_the_penalised_least_squares(spark, sf0001):
    columns = "operating_carrier, origin, dest, flight_date, crs_dep_time, arr_delay"
    flights = duck(sf0001).sql(f"SELECT {columns} FROM flight_records WHERE flight_date IS NOT NULL AND arr_delay IS NOT NULL "
                               "AND crs_dep_time IS NOT NULL").fetchall()
    found = effects.adjusted_delay_effects(spark.createDataFrame(
        flights, "operating_carrier string, origin string, dest string, flight_date date, crs_dep_time int, arr_delay double")).collect()
    keys = [[("carrier", c), ("origin", o), ("dest", d), ("month", str(day.month)), ("hour", str(time // 100 % 24))]
            for c, o, d, day, time, _ in flights]
    place = {(r.factor, r.value): i for i, r in enumerate(found)}
    assert set(place) == {key for row in keys for key in row}
    delays = np.array([f[5] for f in flights])
    design = np.zeros((len(flights) + len(found), len(found) + 1))
    for i, row in enumerate(keys):
        design[i, [place[key] for key in row]] = 1
    design[:len(flights), -1] = 1
    design[len(flights):, :-1] = np.eye(len(found)) * math.sqrt(effects.PENALTY)
    want = np.linalg.lstsq(design, np.append(delays, np.zeros(len(found))), rcond=None)[0]
    assert np.allclose([r.effect for r in found], want[:-1], atol=1e-6)
    for factor in effects.FACTORS:
        assert abs(sum(r.effect for r in found if r.factor == factor)) < 1e-6
    assert effects.adjusted_delay_effects(tables.flight_records(spark, sf0001).limit(0)).count() == 0


def test_calibration_is_the_nearest_rising_function(spark):
    rng = random.Random(3)
    rows = [(int(rng.random() < p * p), p) for p in (round(rng.random(), 2) for _ in range(600))]
    model = calibration.fit_calibration(spark.createDataFrame(rows, "label int, prob_late double"))
    asked = sorted({p for _, p in rows}) + [-1.0, 2.0, None]
    found = {r.prob_late: r.calibrated_late for r in calibration.calibrate(model, spark.createDataFrame([(p,) for p in asked], "prob_late double")).collect()}
    blocks = []
    for p in sorted({p for _, p in rows}):
        labels = [y for y, q in rows if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            late, count, probs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + late, blocks[-1][1] + count, blocks[-1][2] + probs]
    want = {p: late / count for late, count, probs in blocks for p in probs}
    assert all(math.isclose(found[p], share, abs_tol=1e-9) for p, share in want.items())
    assert (found[-1.0], found[2.0], found[None]) == (want[min(want)], want[max(want)], None)
    assert math.isclose(sum(found[p] for _, p in rows), sum(y for y, _ in rows), rel_tol=1e-9)


def test_calibrated_and_advance_jobs(spark, sf0001, tmp_path):
    landed, requests = tables.flight_records(spark, sf0001), tables.score_requests(spark, sf0001)
    result = jobs.calibrated_requests_job(spark, landed, requests, f"{tmp_path}/calibrated", lr_points=[(0.01, 0.0, 20)])
    rows = sorted((r.prob_late, r.calibrated_late) for r in result["scores"].collect() if r.prob_late is not None)
    assert all(0 <= a[1] <= b[1] <= 1 for a, b in zip(rows, rows[1:])) and result["scores"].count() == requests.count()
    assert {r.stage for r in result["reliability"].collect()} == {"before", "after"}
    IsotonicRegressionModel.load(result.paths["calibration"])

    plain = jobs.advance_scores_job(spark, landed, requests, f"{tmp_path}/advance")
    PipelineModel.load(plain.paths["model"])
    other = jobs.advance_scores_job(spark, landed.withColumn("dep_delay_minutes", F.lit(7.0)),
                                    requests.withColumn("dep_delay_minutes", F.lit(None).cast("double")), f"{tmp_path}/other")
    first, second = ({r.request_id: r.prob_late for r in job["scores"].collect()} for job in (plain, other))
    assert first.keys() == second.keys() and len(first) == requests.count()
    assert any(p is not None for p in first.values())
    assert all((p is None and second[i] is None) or math.isclose(p, second[i], rel_tol=1e-6) for i, p in first.items())


def test_lead_test_against_pairs(spark):
    rng = random.Random(8)
    rows = [(y, round(rng.random() + y / 3, 1), round(rng.random() + y / 2, 1)) for y in (int(rng.random() < 0.3) for _ in range(300))]
    schema = "label int, prob_late double, margin double"
    found = comparison.model_lead_test(spark.createDataFrame(rows, schema)).first()

    def standing(row, at):
        others = [r for r in rows if r[0] != row[0]]
        ahead = [(row[at] > r[at]) if row[0] else (row[at] < r[at]) for r in others]
        return (sum(ahead) + sum(row[at] == r[at] for r in others) / 2) / len(others)

    lead = {y: np.array([standing(r, 2) - standing(r, 1) for r in rows if r[0] == y]) for y in (0, 1)}
    error = math.sqrt(sum(d.var(ddof=1) / len(d) for d in lead.values()))
    for d in lead.values():
        assert math.isclose(found.gap, d.mean(), abs_tol=1e-12)
    assert math.isclose(found.auc_lr, evaluate.auc_exact(spark.createDataFrame(rows, schema), "prob_late").first().auc)
    assert math.isclose(found.std_error, error) and math.isclose(found.p_value, math.erfc(abs(found.gap) / error / math.sqrt(2)))
    same = comparison.model_lead_test(spark.createDataFrame([(y, a, 2 * a) for y, a, _ in rows], schema)).first()
    assert (same.gap, same.std_error, same.p_value) == (0, 0, None)
    few = comparison.model_lead_test(spark.createDataFrame([(1, 0.5, 0.1), (0, 0.1, 0.2), (0, 0.2, 0.3)], schema)).first()
    assert few.gap == -1 and few.std_error is None
    assert comparison.model_lead_test(spark.createDataFrame([(1, 0.5, 0.1)], schema)).first().auc_lr is None


def test_ablation_tests_every_model_on_the_same_rows(spark, sf0001):
    prepared = prepare.prepare(tables.flight_records(spark, sf0001))
    found = {r.left_out: r for r in comparison.feature_ablation(prepare.train_rows(prepared), prepare.test_rows(prepared)).collect()}
    assert set(found) == {"none", *prepare.CATEGORICAL, *prepare.NUMERIC}
    assert found["none"].auc_drop == 0
    assert max(found.values(), key=lambda r: r.auc_drop).left_out == "dep_delay_minutes"


@pytest.mark.parametrize("files_per_trigger", [1, 4])
def test_delay_ranges_survive_a_restart(spark, tmp_path, files_per_trigger):
    rng = random.Random(files_per_trigger)
    rows = [("X", rng.choice("YYYYZ"), rng.choice([None, float(rng.randrange(-30, 300))])) for _ in range(6000)] + [("Q", "Q", None), ("R", "R", 5.0)]
    frame = spark.createDataFrame(rows, "origin string, dest string, arr_delay double")
    paths = [f"{tmp_path}/{name}" for name in ("landing", "table", "checkpoint")]
    for part in range(2):
        frame.where(F.abs(F.hash("arr_delay")) % 2 == part).repartition(4).write.mode("append").parquet(paths[0])
        loaders.delay_ranges_stream(spark, paths[0], frame.schema, *paths[1:], files_per_trigger)
    found = loaders.read_delay_ranges(spark, paths[1]).collect()
    assert {(r.origin, r.dest) for r in found} == {("X", "Y"), ("X", "Z"), ("R", "R")}
    for r in found:
        delays = [d for o, e, d in rows if (o, e) == (r.origin, r.dest) and d is not None]
        assert r.flights == len(delays) and min(delays) <= r.p50 <= r.p80 <= r.p95 <= max(delays)
        for name, share in loaders.DELAY_SHARES.items():
            assert sum(d <= r[name] for d in delays) >= (share - 0.01) * len(delays)
            assert sum(d < r[name] for d in delays) <= (share + 0.01) * len(delays)
