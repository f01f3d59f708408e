"""Shared fixtures: one local session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import build_session
    s = build_session("local[4]", shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


os.environ["TZ"] = "UTC"
try:
    import time as _time
    _time.tzset()
except AttributeError:
    pass


def normalize(value):
    """A comparable form of a result value from Spark or DuckDB."""
    from decimal import Decimal
    if isinstance(value, Decimal):
        return ("num", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return ("num", Decimal(value))
    if isinstance(value, float):
        return ("float", round(value, 6))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records):
    return [tuple(normalize(v) for v in r) for r in records]


def duckdb_on(tables_dir):
    import duckdb
    con = duckdb.connect()
    for name in ("history_lines_2009", "history_lines_2010", "daily_lines", "category_map", "category_keywords"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
