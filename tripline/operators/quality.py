"""Data checks over trip files and the daily table.

None of these change the data: they report what the rollup and the loads will
do with it (late rows, repeated rows, days split across files, duplicate days
in the warehouse table, files whose schema differs from the trip schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions.dates import base_name, file_month, month_label, pickup_date
from tripline.schemas import PICKUP_COL, TRIP_SCHEMA


def rows_per_file_day(df: DataFrame, file_col: str = "source_file", ts_col: str = PICKUP_COL) -> DataFrame:
    """Row counts per (file, pickup day), NULL pickups under a NULL date.

    The only pass over trip rows for the per-file and per-day checks below:
    one cheap hash aggregate, combined inside each task before the shuffle.
    String work (file months, month labels) then runs once per group, on a
    table bounded by files times days, instead of once per trip.
    """
    return df.groupBy(F.col(file_col).alias("file"), pickup_date(ts_col).alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )


def date_bounds_per_file(df: DataFrame, file_col: str = "source_file", ts_col: str = PICKUP_COL) -> DataFrame:
    """Per file: rows, NULL pickups, pickup date bounds and rows outside the file's month."""
    per = rows_per_file_day(df, file_col, ts_col)
    d, fm = F.col("date"), file_month(F.col("file"))
    outside = d.isNotNull() & (fm.isNull() | (month_label(d) != fm))
    return per.groupBy(F.col("file").alias(file_col)).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(d.isNull(), F.col("n"))), F.lit(0)).alias("null_pickups"),
        F.min(d).alias("first_date"),
        F.date_add(F.max(d), 1).alias("end_date"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).alias("outside_month"),
    )


def days_split_across_files(df: DataFrame, file_col: str = "source_file", ts_col: str = PICKUP_COL) -> DataFrame:
    """Pickup days whose rows come from two or more files.

    Rows are first reduced to one row per (day, file) with its count, so the
    distinct-file count per day works on a few rows per day, not on trips.
    """
    per_file = (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(pickup_date(ts_col).alias("date"), F.col(file_col))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.groupBy("date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("files"),
            F.sum("n").alias("rows"),
            F.max(file_col).alias("last_file"),
        )
        .where(F.col("files") >= 2)
    )


def repeated_rows_per_file(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file: all rows, distinct rows (NULLs equal) and the repeats between them.

    Grouping on every column treats NULLs as equal, and map-side partial
    aggregation collapses copies before the shuffle.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy(file_col).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def stored_duplicate_days(daily: DataFrame) -> DataFrame:
    """Days with more than one row in the daily table, with their distinct totals."""
    per_triple = daily.groupBy("date", "passengers", "distance", "max_trip_distance").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_triple.groupBy("date")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_totals"),
            F.min("passengers").alias("min_passengers"),
            F.max("passengers").alias("max_passengers"),
        )
        .where(F.col("rows") >= 2)
    )


def schema_conformance(footers: DataFrame, expected: T.StructType = TRIP_SCHEMA,
                       file_col: str = "source_file") -> DataFrame:
    """One row per file and expected column: expected and found type, and whether they agree.

    ``footers`` holds each file's ``path`` and ``columns`` (see
    ``tripline.sources.footers``).  Column names match without regard to case; a
    missing column has a NULL found type.
    """
    wanted = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in expected.fields])
    per_column = footers.select(base_name("path").alias(file_col), "columns", F.explode(wanted).alias("wanted"))
    same_name = F.filter("columns", lambda c: F.lower(c["name"]) == F.lower(F.col("wanted.name")))
    return per_column.select(
        file_col, F.col("wanted.name").alias("column_name"), F.col("wanted.type").alias("expected_type"),
        F.get(same_name, F.lit(0))["type"].alias("found_type"),
    ).withColumn("conforms", F.coalesce(F.col("found_type") == F.col("expected_type"), F.lit(False)))


def late_rows_per_day(df: DataFrame, file_col: str = "source_file", ts_col: str = PICKUP_COL) -> DataFrame:
    """Per pickup day: rows in the day's own monthly file, in later files and in earlier ones.

    Rows in later files are the late rows a month-by-month load adds to a day
    after its own month was loaded; rows in earlier files are pickups dated
    after their file's month.  ``other_rows`` counts rows whose file name has no
    month.  Trips are counted per (file, day) first; the comparisons run per group.
    """
    per = rows_per_file_day(df.where(F.col(ts_col).isNotNull()), file_col, ts_col)
    own, fm = month_label(F.col("date")), file_month(F.col("file"))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return per.groupBy("date").agg(
        F.sum("n").alias("rows"),
        rows_where(fm == own).alias("own_file_rows"),
        rows_where(fm > own).alias("later_file_rows"),
        rows_where(fm < own).alias("earlier_file_rows"),
        rows_where(fm.isNull()).alias("other_rows"),
    )
