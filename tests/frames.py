"""Helpers for comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "trip_records",
    "trip_records_legacy",
    "file_catalog",
    "host_faults",
    "run_requests",
    "analytics_requests",
    "daily_trip_analytics",
)


def data_dir(sf: str) -> str:
    """The folder of one scale factor under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows, cols: list[str] | None = None, order: list[str] | None = None) -> Counter:
    """Rows as a multiset of normalised tuples, optionally reordered by column name."""
    out = Counter()
    for r in rows:
        values = list(r)
        if order is not None and cols is not None:
            index = {c: i for i, c in enumerate(cols)}
            values = [values[index[c]] for c in order]
        out[tuple(_norm(v) for v in values)] += 1
    return out


def spark_rows(df, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    keep = [c for c in df.columns if c not in drop]
    return keep, [tuple(r) for r in df.select(*keep).collect()]


def assert_same_rows(df, folder: str, sql: str, drop: tuple[str, ...] = ()) -> None:
    """Assert the Spark DataFrame holds exactly the DuckDB result, by column name."""
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert set(s_cols) == set(c for c in d_cols if c not in drop), (s_cols, d_cols)
    left = as_multiset(s_rows, s_cols, sorted(s_cols))
    right = as_multiset([tuple(r) for r in d_rows], d_cols, sorted(s_cols))
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
