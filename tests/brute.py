"""Step-by-step reference answers for runs and loads, computed in DuckDB and pandas."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

HOST = "https://trip-data.example.net/trip-data"

ROLLUP = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
       CAST(trunc(round(sum(CAST(passenger_count AS DECIMAL(38,10))), 1)) AS INTEGER) AS passengers,
       CAST(round(sum(CAST(trip_distance AS DECIMAL(38,10))), 2) AS DOUBLE) AS distance,
       CAST(round(CAST(max(trip_distance) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_trip_distance
FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND source_file IN (SELECT f FROM wanted) GROUP BY 1
"""


class Warehouse:
    """The input tables of a data folder in DuckDB, with helpers for one run at a time."""

    def __init__(self, folder: str, tables=("trip_records", "trip_records_legacy")):
        self.con = duckdb.connect()
        for name in ("trip_records", "trip_records_legacy", "file_catalog", "run_requests", "daily_trip_analytics"):
            self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
        parts = [f"SELECT source_file, tpep_pickup_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count, "
                 f"trip_distance FROM {t}" for t in tables]
        self.con.execute("CREATE VIEW trips AS " + " UNION ALL ".join(parts))

    def table(self) -> pd.DataFrame:
        return self.con.execute("SELECT date, passengers, distance, max_trip_distance, uuid FROM daily_trip_analytics").df()

    def served(self, months: list[str]) -> list[str]:
        urls = [f"{HOST}/yellow_tripdata_{m}.parquet" for m in months]
        status = dict(self.con.execute("SELECT url, http_status FROM file_catalog").fetchall())
        return [u.rsplit("/", 1)[-1] for u in urls if status.get(u, 404) == 200]

    def rollup(self, files: list[str]) -> pd.DataFrame:
        self.con.execute("CREATE OR REPLACE TEMP TABLE wanted(f VARCHAR)")
        if files:
            self.con.executemany("INSERT INTO wanted VALUES (?)", [(f,) for f in files])
        return self.con.execute(ROLLUP).df()


def months_between(start, end) -> list[str]:
    """Months whose last day lies in [start, end]."""
    if start > end:
        return []
    out = []
    m = pd.Timestamp(start.year, start.month, 1)
    while m <= pd.Timestamp(end):
        last = (m + pd.offsets.MonthEnd(0)).date()
        if start <= last <= end:
            out.append(m.strftime("%Y-%m"))
        m = m + pd.offsets.MonthBegin(1)
    return out


def upsert(table: pd.DataFrame, batch: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Delete table rows equal to a batch row on every key (NULL equals nothing), then append."""
    b = batch[keys].dropna().drop_duplicates()
    merged = table.merge(b.assign(_hit=True), on=keys, how="left")
    kept = table[merged["_hit"].isna().to_numpy()]
    return pd.concat([kept, batch], ignore_index=True)


def values(df: pd.DataFrame) -> list[tuple]:
    """Rows without ids, as a sorted list with NULLs made comparable."""
    out = []
    for r in df[["date", "passengers", "distance", "max_trip_distance"]].itertuples(index=False):
        out.append(tuple(None if pd.isna(v) else (pd.Timestamp(v).date() if i == 0 else float(v))
                         for i, v in enumerate(r)))
    return sorted(out, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))
