import os

import duckdb
import pytest

from skylag.session import build_session

TABLES = ["flight_records", "flight_feed_lines", "flight_updates", "score_requests",
          "carriers", "airports"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", app_name="skylag-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base, t + '.parquet')}'")
    return con


def normalise(rows, digits=9):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, digits) + 0.0
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.sql(sql).fetchall()]
