"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "comments",
    "submissions",
    "annotations",
    "state_outlines",
    "forum_comments",
    "forum_submissions",
    "forum_annotations",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    # A private shared folder for checkpoints and stored tables, fresh for each test run.
    checkpoints = tempfile.mkdtemp(prefix="stancegrid-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stancegrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sf_dir("sf0.001")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(base_dir: str, sql: str) -> Counter:
    con = duck(base_dir)
    try:
        return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_rows(df, base_dir: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_duck(base_dir, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
