"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from strata.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="strata-test-checkpoints-")
    session = build_session(
        "local[4]", app_name="strata-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints,
                    "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="strata-test-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def workdir() -> str:
    return tempfile.mkdtemp(prefix="strata-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    return value


def _order_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def canonical(rows) -> list[tuple]:
    """Rows as a sorted list of tuples, floats to nine significant digits."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_order_key)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    result = con.sql(sql)
    assert list(spark_df.columns) == list(result.columns)
    assert canonical(spark_df.collect()) == canonical(result.fetchall())
