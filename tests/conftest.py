"""Shared fixtures: a local Spark session, the test data folder and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["api_pages", "asset_elements", "catalog_snapshots", "change_records", "chat_messages", "crm_objects",
          "event_frames", "export_lines", "imaging_metadata", "points", "survey_responses", "tag_pages"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("rivulet-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="rivulet-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf01):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):  # Decimal
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bytes | bytearray):
        return ("b", bytes(v))
    return ("v", v)


def _key(v):
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", round(v[1], 3))
    if isinstance(v, tuple) and v and v[0] == "l":
        return ("l", tuple(_key(x) for x in v[1]))
    return v


def rows_of(values) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=lambda r: repr(tuple(_key(x) for x in r)))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, duck_rows, columns=None):
    """The Spark result equals the oracle rows as a multiset (timestamps in UTC, floats nearly equal)."""
    cols = columns or spark_df.columns
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.collect()])
    want = rows_of(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), f"first difference:\n  spark {g}\n  oracle {w}"
