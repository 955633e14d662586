"""Shared fixtures: one local Spark session, DuckDB views over the shop tables, and a result
comparison that ignores row order and physical types."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from starflow.session import build_session

TABLES = ("shop_orders", "shop_customers", "shop_products", "shop_regions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "starflow-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_folder}/{table}.parquet')")
    return con


def _canon(value):
    if value is None or value is pd.NaT:
        return "<null>"
    if isinstance(value, float):
        if math.isnan(value):
            return "<null>"
        return f"{value:.9g}"
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    try:
        if pd.isna(value):
            return "<null>"
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _canon(value.item())
    return str(value)


def rows_of(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Same columns in the same order and the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns)
    got, want = rows_of(actual), rows_of(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}")
