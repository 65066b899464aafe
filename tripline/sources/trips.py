"""Reading trip records as one table.

Monthly trip files do not all share one schema: older files carry integer
passenger counts and lack ``airport_fee``.  Spark cannot read INT64 and DOUBLE
files of one column in one scan, so files are grouped by their footer schema,
each group is read in one scan and conformed, and the groups are unioned.  The
plan grows with the number of distinct schemas, not with the number of files.
Published files don't name themselves in a column, so each row takes its file's name
from the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.schemas import TRIP_SCHEMA
from tripline.sources.footers import read_footers


def conform_schema(df: DataFrame, schema: T.StructType = TRIP_SCHEMA, renames: dict[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, cast to its types.

    ``renames`` maps source column names to schema names first.  Names match
    without regard to case; a missing column becomes NULL.
    """
    if renames:
        df = df.withColumnsRenamed(renames)
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def union_trips(*frames: DataFrame, schema: T.StructType = TRIP_SCHEMA,
                renames: dict[str, str] | None = None) -> DataFrame:
    """Conform each frame to the trip schema and append them, keeping duplicates."""
    if not frames:
        raise ValueError("no trip frames to union")
    return reduce(lambda a, b: a.unionByName(b), (conform_schema(f, schema, _present(f, renames)) for f in frames))


def _present(df: DataFrame, renames: dict[str, str] | None) -> dict[str, str] | None:
    """The renames whose source column exists in ``df``."""
    if not renames:
        return None
    return {k: v for k, v in renames.items() if k in df.columns}


def read_trip_tables(spark: SparkSession, *paths: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Read trip tables (one Parquet dataset each, one schema per dataset) as one table."""
    return union_trips(*(spark.read.parquet(p) for p in paths), schema=schema)


def _schema_groups(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The paths grouped by the columns and types of their files, keeping repeated ones."""
    if len(set(paths)) == 1:
        return [paths]
    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    columns = F.array_sort(F.transform("columns", lambda c: F.concat_ws(" ", c["name"], c["type"])))
    groups = read_footers(listed).groupBy(columns.alias("columns")).agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return [row["paths"] for row in groups.orderBy("columns").collect()]


def _with_file_name(df: DataFrame, file_col: str) -> DataFrame:
    """``df`` with the name of the file each row was read from, unless a column tells it."""
    if file_col.lower() in map(str.lower, df.columns):
        return df
    return df.select("*", F.col("_metadata.file_name").alias(file_col))


def scan_parquet(spark: SparkSession, paths: list[str], schema: T.StructType = TRIP_SCHEMA,
                 renames: dict[str, str] | None = None, file_col: str = "source_file") -> DataFrame:
    """Read a list of Parquet files as one table with ``schema``, keeping duplicates.

    Files are grouped by their own schema; each group is one scan, so filters
    and column pruning still reach every file.  ``renames`` maps file column
    names to schema names (``PUBLISHED_FILE_RENAMES`` for the public monthly
    files).  ``file_col`` is the name of the row's file, without its folder, unless the
    file itself has that column.  An empty list is an error.
    """
    paths = list(paths)
    if not paths:
        raise ValueError("no trip file paths given")
    scans = [_with_file_name(spark.read.parquet(*group), file_col) for group in _schema_groups(spark, paths)]
    return union_trips(*scans, schema=schema, renames=renames)
