from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from railprobe.session import build_session

TABLES = ["rail_defects", "geometry_exceptions", "csv_exports", "workbooks", "defect_classes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", app="railprobe-tests", shuffle_partitions=8, checkpoint_dir=ckpt,
                      extra={"spark.driver.memory": "6g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], digits: int = 6):
    """Order-insensitive comparison; floats compared after rounding."""
    g = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=repr)
    w = sorted((tuple(_norm(v, digits) for v in r) for r in want), key=repr)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"


def assert_matches_sql(df, sql: str, folder: str, digits: int = 6):
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(rows_of(df), want, digits)
