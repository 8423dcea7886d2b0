"""Shared fixtures: one local Spark session, DuckDB views of the landed tables,
and a comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time
from pathlib import Path

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from skyledger.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app_name="skyledger-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Compare a Spark DataFrame with expected rows, ignoring row order."""
    if columns is not None:
        assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            elif isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
