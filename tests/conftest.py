"""Shared fixtures: one local Spark session, table folders, DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .appName("tabwash-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _plain(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_text(v) -> str:
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.6g}"
    if isinstance(v, tuple):
        return "(" + ",".join(_sort_text(x) for x in v) + ")"
    return str(v)


def _key(row):
    return tuple((x is None, _sort_text(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    """Same multiset of rows; floats equal to 1e-9 relative."""
    got = sorted((_plain(tuple(r)) for r in got), key=_key)
    expected = sorted((_plain(tuple(r)) for r in expected), key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    bad = [(a, b) for a, b in zip(got, expected) if not _close(a, b)]
    assert not bad, bad[:3]
