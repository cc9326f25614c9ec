from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row

from revcycle.schema import TABLES
from revcycle.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="revcycle-tests", shuffle_partitions=8,
                      **{"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revcycle-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def norm(v, places: int = 6):
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return {k: norm(x, places) for k, x in v.items()}
    if isinstance(v, list):
        return [norm(x, places) for x in v]
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    return v


def rowset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql: str):
    got = rowset(df.collect())
    exp = rowset(con.execute(sql).fetchall())
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
