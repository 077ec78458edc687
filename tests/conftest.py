"""Shared fixtures: one local Spark session, the data folders, a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pytest

from shoplake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplake-tests-")
    session = build_session("local[4]", extra_conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shoplake-run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every parquet table of a folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[i].asDict(recursive=True) if hasattr(r[i], "asDict") else
                               ([x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in r[i]]
                                if isinstance(r[i], list) else r[i])) for i in range(len(r))))
    return sorted(out, key=_sort_key)


def duck_rows(con, sql):
    rows = con.execute(sql).fetchall()
    return sorted([tuple(_norm(x) for x in r) for r in rows], key=_sort_key)


def assert_same_rows(df, con, sql):
    """The DataFrame and the SQL give the same multiset of rows (floats to 1e-6)."""
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, w)
            elif isinstance(a, date) and isinstance(b, date):
                assert a == b, (g, w)
            else:
                assert a == b, (g, w)


def assert_frames_close(df, other):
    """Two DataFrames hold the same multiset of rows (floats to 1e-9 relative)."""
    got, want = spark_rows(df), spark_rows(other)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
