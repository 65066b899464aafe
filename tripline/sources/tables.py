"""Named input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the trip records (current and legacy monthly files), the file host's catalog,
the run and read requests, and the warehouse's daily table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.sources.trips import read_trip_tables

TRIP_TABLES = ("trip_records", "trip_records_legacy")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def trips(spark: SparkSession, folder: str, names: tuple[str, ...] = TRIP_TABLES) -> DataFrame:
    """All trip rows of the trip tables as one table of the trip schema.

    Legacy integer passenger counts are widened to double and the missing
    airport fee is NULL; repeated rows are kept.
    """
    return read_trip_tables(spark, *(table_path(folder, n) for n in names))
