"""Shared fixtures: a local Spark session, the test data folders and a DuckDB view of the tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from spreadline.session import local_session

TABLES = ("plays", "requests", "runs", "pbp_sources")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spreadline")
    session = local_session("spreadline-tests", cores=4, **{
        "spark__spreadline__workspace": str(work / "workspace"),
        "spark__checkpoint__dir": str(work / "checkpoints"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sf_dir("sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _coarse(v):
    return f"{v:.6g}" if isinstance(v, float) else str(v)


def sort_key(row):
    return tuple((v is None, str(type(v)), _coarse(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_match(got: list[tuple], expected: list[tuple]) -> None:
    """Same rows, floats equal to 1e-9 (summation order may differ between engines)."""
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert _close(g, e), (g, e)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=sort_key)
