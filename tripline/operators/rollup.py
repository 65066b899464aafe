"""The daily trip rollup and the trip-level operators around it.

Per pickup day: passengers is the sum of passenger counts rounded half up to
one decimal and truncated to int; distance and max_trip_distance are the sum
and maximum of trip distances rounded half up to two decimals.  NULL measures
are skipped (an all-NULL measure gives NULL), NULL pickups are dropped, and
nothing is cleaned: zeros, negatives, outliers, stray years and repeated rows
all count.  Days without trips have no row.

The rollup is two steps.  ``daily_partials`` keeps exact sums (see
``tripline.functions.measures``), the maximum and a row count per day (and per any extra keys, such as the source
file); ``finish_rollup`` rounds them.  Because the sums are exact, partials made
per file, per batch or per run can be added up later and give exactly the
totals of one pass.  One hash aggregate with map-side partial aggregation does
the work, so a day holding a large share of all trips is combined inside each
task before the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.dates import pickup_date
from tripline.functions.measures import (
    distance_from_max,
    distance_from_sum,
    exact_parts,
    exact_total,
    passengers_from_sum,
)
from tripline.schemas import COUNT_COL, DISTANCE_COL, PICKUP_COL

# Partial aggregates per group: row count, exact sums split into whole
# millionths, whole parts and fractions (see tripline.functions.measures), and the maximum.
SUM_PARTS = ["units", "whole", "frac", "rest"]
PARTIAL_COLUMNS = (["trips"] + [f"passenger_{p}" for p in SUM_PARTS] + [f"distance_{p}" for p in SUM_PARTS]
                   + ["distance_max"])


def derive_date(df: DataFrame, ts_col: str = PICKUP_COL, out: str = "pickup_date") -> DataFrame:
    """Add the calendar date of ``ts_col`` (wall-clock for TIMESTAMP_NTZ)."""
    return df.withColumn(out, pickup_date(ts_col))


def filter_half_open(df: DataFrame, start: str | None = None, end: str | None = None,
                     ts_col: str = PICKUP_COL) -> DataFrame:
    """Keep rows whose pickup date d has ``start <= d < end``.

    Either bound may be left out; rows with a NULL pickup are always dropped.
    The comparison is on the timestamp, which Parquet scans can push down.
    """
    ts = F.col(ts_col)
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= F.to_timestamp_ntz(F.lit(start)))
    if end is not None:
        cond = cond & (ts < F.to_timestamp_ntz(F.lit(end)))
    return df.where(cond)


def null_pickups(df: DataFrame, ts_col: str = PICKUP_COL) -> DataFrame:
    """The rows the rollup drops because their pickup time is missing."""
    return df.where(F.col(ts_col).isNull())


def date_bounds(df: DataFrame, ts_col: str = PICKUP_COL) -> DataFrame:
    """One row: the first pickup date and the day after the last (NULL when none)."""
    d = pickup_date(ts_col)
    return df.agg(
        F.min(d).alias("first_date"),
        F.date_add(F.max(d), 1).alias("end_date"),
    )


def daily_partials(df: DataFrame, by: list[str] | tuple[str, ...] = (), ts_col: str = PICKUP_COL,
                   count_col: str = COUNT_COL, distance_col: str = DISTANCE_COL) -> DataFrame:
    """Exact per-day partial aggregates, grouped by ``by`` and the pickup date."""
    parts = {}
    for prefix, col in (("passenger", count_col), ("distance", distance_col)):
        for part, expr in zip(SUM_PARTS, exact_parts(col)):
            parts[f"{prefix}_{part}"] = expr
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(*by, pickup_date(ts_col).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            *[F.sum(expr).alias(name) for name, expr in parts.items()],
            F.max(F.col(distance_col).cast("double")).alias("distance_max"),
        )
    )


def combine_partials(partials: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add partial aggregates up per ``by`` and date; exact, so order does not matter."""
    return partials.groupBy(*by, "date").agg(
        F.sum("trips").alias("trips"),
        *[F.sum(c).alias(c) for c in PARTIAL_COLUMNS[1:-1]],
        F.max("distance_max").alias("distance_max"),
    )


def passenger_total() -> Column:
    """Exact passenger sum of a partial row."""
    return exact_total(*[F.col(f"passenger_{p}") for p in SUM_PARTS[:3]])


def distance_total() -> Column:
    """Exact distance sum of a partial row."""
    return exact_total(*[F.col(f"distance_{p}") for p in SUM_PARTS[:3]])


def rollup_measures() -> list[Column]:
    """The three rounded measures from partial columns."""
    return [
        passengers_from_sum(passenger_total(), F.col("passenger_rest")).alias("passengers"),
        distance_from_sum(distance_total(), F.col("distance_rest")).alias("distance"),
        distance_from_max(F.col("distance_max")).alias("max_trip_distance"),
    ]


def finish_rollup(partials: DataFrame, by: list[str] | tuple[str, ...] = (),
                  keep_trips: bool = False) -> DataFrame:
    """Round partials into ``date, passengers, distance, max_trip_distance``."""
    extra = [F.col("trips")] if keep_trips else []
    return partials.select(*by, "date", *extra, *rollup_measures())


def daily_rollup(df: DataFrame, ts_col: str = PICKUP_COL, count_col: str = COUNT_COL,
                 distance_col: str = DISTANCE_COL) -> DataFrame:
    """One row per pickup day: passengers, total distance and longest trip."""
    return finish_rollup(daily_partials(df, (), ts_col, count_col, distance_col))


def daily_rollup_per_file(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """The rollup per source file and pickup day, with the day's row count."""
    return finish_rollup(daily_partials(df, [file_col]), [file_col], keep_trips=True)
