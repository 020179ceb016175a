"""Record maintenance and CSV feed parsing on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skylag.operators import records
from skylag.plans import jobs
from skylag.sources import feed
from skylag.streaming import loaders

FLIGHTS = ("flight_date date, marketing_carrier string, flight_number int, origin string, "
           "dep_delay_minutes double, arr_delay_minutes double, arr_del15 double, "
           "cancelled boolean, diverted boolean, source_file string, source_line int, "
           "loaded_at timestamp")
CHANGES = ("change_id bigint, updated_at timestamp, change_type string, flight_date date, "
           "marketing_carrier string, flight_number int, origin string, dep_delay_minutes double, "
           "arr_delay_minutes double, arr_del15 double, cancelled boolean, diverted boolean, "
           "note string")
D1 = dt.date(2018, 3, 1)
T = dt.datetime


def _flights(spark):
    return spark.createDataFrame([
        (D1, "AA", 1, "XXX", 5.0, 10.0, 0.0, False, False, "f1", 2, T(2018, 4, 1)),
        (D1, "AA", 1, "XXX", 6.0, 20.0, 1.0, False, False, "f1_r1", 2, T(2018, 5, 1)),  # restated
        (D1, "AA", 1, "XXX", 6.0, 20.0, 1.0, False, False, "f1_r1", 2, T(2018, 5, 1)),  # copy
        (None, "BB", 2, "YYY", 1.0, 1.0, 0.0, False, False, "f1", 3, T(2018, 4, 1)),
        (None, "BB", 2, "YYY", 2.0, 2.0, 0.0, False, False, "f1", 4, T(2018, 4, 1)),   # null date key
        (D1, "CC", 3, "ZZZ", 0.0, 0.0, 0.0, False, False, "f1", 5, T(2018, 4, 1)),
    ], FLIGHTS)


def test_current_flights_keeps_last_loaded_and_is_idempotent(spark):
    cur = records.current_flights(_flights(spark))
    rows = {(r["marketing_carrier"]): r for r in cur.collect()}
    assert len(rows) == 3
    assert rows["AA"]["source_file"] == "f1_r1"
    assert rows["BB"]["source_line"] == 4  # nulls in the key match each other
    again = records.current_flights(cur)
    assert sorted(map(str, again.collect())) == sorted(map(str, cur.collect()))


def test_distinct_records_drops_only_exact_copies(spark):
    assert records.distinct_records(_flights(spark)).count() == 5


def _restated_flights(spark):
    return spark.createDataFrame([
        # first delivery holds the key twice: its last line (3) stands for it
        (D1, "AA", 1, "XXX", 0.0, 5.0, 0.0, False, False, "a", 2, T(2018, 4, 1)),
        (D1, "AA", 1, "XXX", 0.0, 9.0, 0.0, False, False, "a", 3, T(2018, 4, 1)),
        (D1, "AA", 1, "XXX", 0.0, 30.0, 1.0, False, False, "a_r1", 7, T(2018, 6, 1)),
        (D1, "AA", 1, "XXX", 0.0, 30.0, 1.0, False, False, "a_r1", 7, T(2018, 6, 1)),  # copy
        # restated from a null delay (cancelled at first) and a null flag
        (None, "BB", 2, "YYY", None, None, None, True, False, "a", 4, T(2018, 4, 1)),
        (None, "BB", 2, "YYY", 0.0, 12.0, 0.0, False, False, "b_late", 1, T(2018, 9, 1)),
        # key repeated inside one file only: not a restatement
        (D1, "CC", 3, "ZZZ", 0.0, 1.0, 0.0, False, False, "a", 5, T(2018, 4, 1)),
        (D1, "CC", 3, "ZZZ", 0.0, 40.0, 1.0, False, False, "a", 6, T(2018, 4, 1)),
        # same value restated: kept, with change 0
        (D1, "DD", 4, "WWW", 0.0, 3.0, 0.0, False, False, "a", 8, T(2018, 4, 1)),
        (D1, "DD", 4, "WWW", 0.0, 3.0, 0.0, False, False, "a_r1", 2, T(2018, 6, 1)),
    ], FLIGHTS)


def test_restatement_delta_first_against_last_delivery(spark):
    out = records.restatement_delta(_restated_flights(spark))
    rows = {r["marketing_carrier"]: r for r in out.collect()}
    assert set(rows) == {"AA", "BB", "DD"}
    aa = rows["AA"]
    assert (aa["first_source_file"], aa["first_source_line"]) == ("a", 3)
    assert (aa["last_source_file"], aa["last_source_line"]) == ("a_r1", 7)
    assert aa["arr_delay_change"] == 21.0 and aa["late_flag_changed"] is True
    bb = rows["BB"]
    assert bb["arr_delay_change"] is None and bb["late_flag_changed"] is True
    assert rows["DD"]["arr_delay_change"] == 0.0 and rows["DD"]["late_flag_changed"] is False


def test_restatement_delta_last_end_is_the_current_row(spark):
    flights = _restated_flights(spark)
    out = records.restatement_delta(flights)
    cur = records.current_flights(flights)
    joined = out.join(cur, records.FLIGHT_KEY[1:])
    assert joined.where(F.col("last_source_line") != F.col("source_line")).count() == 0


def test_restatement_summary_counts_by_month(spark):
    out = records.restatement_summary(records.restatement_delta(_restated_flights(spark)))
    rows = {r["month"]: r for r in out.collect()}
    assert set(rows) == {3, None}  # BB has no flight date
    march = rows[3]
    assert march["restated_flights"] == 2 and march["late_flag_changes"] == 1
    assert march["mean_arr_delay_change"] == 10.5 and march["max_abs_arr_delay_change"] == 21.0
    assert rows[None]["mean_arr_delay_change"] is None


def _changes(spark):
    return spark.createDataFrame([
        (1, T(2018, 6, 1), "U", D1, "AA", 1, "XXX", 50.0, None, None, None, None, None),
        (2, T(2018, 6, 2), "u", D1, "AA", 1, "XXX", None, 70.0, 1.0, None, None, "lower case"),
        (3, T(2018, 6, 2), "U", D1, "AA", 1, "XXX", 55.0, None, None, None, None, None),  # tie: later id
        (3, T(2018, 6, 2), "U", D1, "AA", 1, "XXX", 55.0, None, None, None, None, None),  # repeat
        (4, T(2018, 6, 1), "U", None, "BB", 2, "YYY", 9.0, None, None, True, None, None),
        (5, T(2018, 6, 1), "D", D1, "CC", 3, "ZZZ", None, None, None, None, None, None),
        (6, T(2018, 6, 3), "U", D1, "CC", 3, "ZZZ", 1.0, None, None, None, None, None),  # after delete
        (7, T(2018, 6, 3), "U", D1, "QQ", 9, "NNN", 1.0, None, None, None, None, None),  # no flight
    ], CHANGES)


def test_apply_updates_in_change_order(spark):
    cur = records.current_flights(_flights(spark))
    out = records.apply_flight_updates(cur, _changes(spark))
    rows = {r["marketing_carrier"]: r for r in out.collect()}
    assert set(rows) == {"AA", "BB"}
    assert rows["AA"]["dep_delay_minutes"] == 55.0
    assert rows["AA"]["arr_delay_minutes"] == 70.0 and rows["AA"]["arr_del15"] == 1.0
    assert rows["AA"]["source_file"] == "f1_r1"  # other columns kept
    assert rows["BB"]["dep_delay_minutes"] == 9.0 and rows["BB"]["cancelled"] is True
    twice = records.apply_flight_updates(out, _changes(spark))
    assert sorted(map(str, twice.collect())) == sorted(map(str, out.collect()))


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are with tables too large to send everywhere."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_table_merges_changes_without_moving_its_flights(spark, tmp_path, no_broadcast):
    current = records.current_flights(_flights(spark))
    table = str(tmp_path / "it's a table")
    loaders.init_flight_table(current, table)
    loaders.upsert_changes(spark, records.change_summary(_changes(spark)), table, current.columns)
    merged = loaders.read_flight_table(spark, table, current.columns)
    assert "Bucketed: true" in _plan(merged)
    wanted = records.apply_flight_updates(current, _changes(spark))
    assert sorted(map(str, merged.collect())) == sorted(map(str, wanted.collect()))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("flights_")]


def test_unmatched_updates_are_found_without_moving_the_flight_table(spark, tmp_path, no_broadcast):
    current = records.current_flights(_flights(spark))
    loaders.init_flight_table(current, str(tmp_path / "flights"))
    kept = loaders.read_flight_table(spark, str(tmp_path / "flights"), current.columns)
    unmatched = records.unmatched_updates(_changes(spark), kept)
    assert "Bucketed: true" in _plan(unmatched)
    assert [r.change_id for r in unmatched.collect()] == [7]


def test_changes_match_flights_with_nulls_anywhere_in_the_key(spark):
    keys = [(D1, "AA", 1, "XXX"), (None, "AA", 1, "XXX"), (D1, None, 1, "XXX"), (D1, "AA", None, "XXX"),
            (D1, "AA", 1, None), (None, None, None, None), (D1, "", 0, "")]
    flights = spark.createDataFrame([(*key, 0.0, 0.0, 0.0, False, False, "f", i, T(2018, 4, 1))
                                     for i, key in enumerate(keys)], FLIGHTS)
    changes = spark.createDataFrame([(i, T(2018, 6, 1), "U", *key, float(i), None, None, None, None, None)
                                     for i, key in enumerate(keys)], CHANGES)
    merged = records.apply_flight_updates(records.current_flights(flights), changes).collect()
    assert sorted((r.source_line, r.dep_delay_minutes) for r in merged) == [(i, float(i)) for i in range(len(keys))]
    for i in range(len(keys)):
        others = flights.where(F.col("source_line") != i)
        assert [r.change_id for r in records.unmatched_updates(changes, others).collect()] == [i]


def test_flight_table_without_flights(spark, tmp_path):
    current = records.current_flights(_flights(spark).where("flight_number > 99"))
    loaders.init_flight_table(current, str(tmp_path / "none"))
    loaders.upsert_changes(spark, records.change_summary(_changes(spark)), str(tmp_path / "none"), current.columns)
    assert loaders.read_flight_table(spark, str(tmp_path / "none"), current.columns).collect() == []


def test_unmatched_updates(spark):
    out = records.unmatched_updates(_changes(spark), _flights(spark)).collect()
    assert [r["change_id"] for r in out] == [7]


HEADER = feed.HEADER
GOOD = ('2018-01-31,Harbor Regional Inc.,VE,2307,XE051B,MEE,"Belarjas, CX",CX,PMX,AJ,845,4.0,0,'
        '4.0,275.0,5.0,1539,0.0,0.0,-1,2075.0,1,3,False,False')


def _lines(spark, items):
    return spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(items)],
                                 "file_name string, line_no int, line string")


def test_feed_classifies_every_line_once(spark):
    # Lines below are made up for the test, including the broken ones.
    items = [
        "﻿" + HEADER + "\r",
        GOOD + "\r",
        GOOD,
        HEADER,
        GOOD.replace(",4.0,0,4.0,", ",N/A,0,4.0,"),
        GOOD.replace("2018-01-31", "01/31/2018"),
        GOOD.replace("2018-01-31", "2018-02-30"),
        GOOD + ",EXTRA",
        GOOD[:40],
        "",
        GOOD.replace(",False,False", ",false,False"),
        GOOD.replace(",XE051B,", ",,"),
        GOOD + "\r\r",
    ]
    kinds = {r["line_no"]: r["kind"] for r in feed.classify_lines(_lines(spark, items)).collect()}
    assert [kinds[i] for i in range(1, len(items) + 1)] == [
        "header", "row", "row", "header", "reject", "reject", "reject", "reject", "reject",
        "reject", "reject", "row", "reject"]
    rows = {r["line_no"]: r for r in feed.parse_feed(_lines(spark, items)).collect()}
    assert rows[2]["origin_city_name"] == "Belarjas, CX"
    assert rows[2]["flight_date"] == dt.date(2018, 1, 31)
    assert rows[2]["cancelled"] is False and rows[2]["departure_delay_groups"] == 0
    assert rows[12]["tail_number"] is None
    rejects = {r["line_no"]: r for r in feed.feed_rejects(_lines(spark, items)).collect()}
    assert rejects[10]["line"] == "" and rejects[10]["reason"]
    assert rejects[13]["line"].endswith("\r\r")


def test_feed_quoted_quotes_and_types(spark):
    line = GOOD.replace('"Belarjas, CX"', '"Bel ""arjas"", CX"')
    row = feed.parse_feed(_lines(spark, [line])).first()
    assert row["origin_city_name"] == 'Bel "arjas", CX'
    assert dict(feed.parse_feed(_lines(spark, [line])).dtypes)["arr_del15"] == "double"


def test_feed_late_by_month(spark):
    late = GOOD.replace(",0.0,0.0,-1,", ",20.0,1.0,1,")
    june = late.replace("2018-01-31", "2018-06-01")
    result = jobs.feed_exploration_job(_lines(spark, [HEADER, GOOD, late, june, late, late.replace("2018-01-31", ""), "", "x,y"]))
    assert [tuple(r) for r in result["late_by_month"].collect()] == [(1, 2), (6, 1)]
    assert dict(map(tuple, result["line_kinds"].collect())) == {"header": 1, "row": 5, "reject": 2}


def test_quotes_go_whatever_a_field_holds(spark):
    for city in ("Bel\rarjas", "Bel\u2028arjas, CX", "Bel\u0085"):
        row = feed.parse_feed(_lines(spark, [GOOD.replace("Belarjas, CX", city)])).first()
        assert row["origin_city_name"] == city


def test_inferred_types_of_delivered_files(spark, tmp_path):
    (tmp_path / "f.csv").write_text(f"{HEADER}\n{GOOD}\n{GOOD}\n")
    types = dict(feed.read_feed_files(spark, str(tmp_path)).dtypes)
    assert [types[x] for x in ("FlightDate", "Tail_Number", "CRSDepTime", "ArrDel15", "Cancelled")] == [
        "date", "string", "int", "double", "boolean"]
    declared = feed.read_feed_files(spark, str(tmp_path), infer=False)
    assert dict(declared.dtypes)["CRSDepTime"] == "int" and declared.first()["OriginCityName"] == "Belarjas, CX"


def test_ingest_rerun_adds_nothing(spark, tmp_path):
    lines = _lines(spark, [HEADER, GOOD, "", GOOD])
    out_rows, out_rej = str(tmp_path / "rows"), str(tmp_path / "rejects")
    counts = feed.ingest_feed(lines, out_rows, out_rej)
    feed.ingest_feed(lines, out_rows, out_rej)
    assert counts == {"header": 1, "row": 2, "reject": 1}
    assert spark.read.parquet(out_rows).count() == 2
    assert spark.read.parquet(out_rej).where(F.col("line") == "").count() == 1
