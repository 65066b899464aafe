"""The daily rollup without faulty trip records, which are set aside with a reason.

Faults that one row shows are told from the row.  Repeated rows are found in two steps:
a 64-bit hash of each row is counted first, and only rows whose hash occurs again are
compared in all columns, so different rows with one hash do no harm.  The rows set aside
are written once; the rollup then adds up the good rows of each day and takes off the
repeats that were set aside, which is exact because the sums are (see
``tripline.functions.measures``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.dates import pickup_date
from tripline.operators.rollup import PARTIAL_COLUMNS, daily_partials, rollup_measures
from tripline.schemas import DISTANCE_COL, PICKUP_COL, TRIP_FILE_PREFIX

DROPOFF_COL = "tpep_dropoff_datetime"
#: Miles per hour above which a trip can't have taken place.
FASTEST = 100


def fault(file_col: str = "source_file") -> Column:
    """The first fault that a trip row shows, or NULL.

    ``no_time``: a time is missing.  ``wrong_month``: the pickup lies neither in the month
    of the row's file nor on the day before it.  ``wrong_order``: the drop-off comes first.
    ``bad_distance``: missing or negative.  ``too_fast``: over 100 miles an hour, or some
    way in no time.
    """
    pickup, dropoff, distance = F.col(PICKUP_COL), F.col(DROPOFF_COL), F.col(DISTANCE_COL)
    month = F.try_to_date(F.substring(file_col, len(TRIP_FILE_PREFIX) + 1, 7), "yyyy-MM")
    in_month = pickup_date(pickup).between(F.date_sub(month, 1), F.last_day(month))
    seconds = (dropoff - pickup).cast("interval second").cast("decimal(18,6)").cast("double")
    return (
        F.when(pickup.isNull() | dropoff.isNull(), "no_time")
        .when(~F.coalesce(in_month, F.lit(False)), "wrong_month")
        .when(dropoff < pickup, "wrong_order")
        .when(distance.isNull() | (distance < 0), "bad_distance")
        .when((distance > 0) & (distance * 3600 > FASTEST * seconds), "too_fast")
    )


def repeated_copies(rows: DataFrame) -> DataFrame:
    """Every copy of a row but one, where rows are equal in all columns (NULL equal to NULL)."""
    names = rows.columns
    hashed = rows.select("*", F.xxhash64(*names).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("_hash")
    copies = hashed.join(again, "_hash", "left_semi").groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    return copies.where(F.col("_n") > 1).select(*names, F.explode(F.sequence(F.lit(2), F.col("_n")))).select(*names)


def set_aside(trips: DataFrame) -> DataFrame:
    """The rows that aren't trusted, all columns and the ``reason``; repeated good rows as ``repeat``."""
    good = trips.where(fault().isNull())
    faulty = trips.withColumn("reason", fault()).where(F.col("reason").isNotNull())
    return faulty.unionByName(repeated_copies(good).withColumn("reason", F.lit("repeat")))


def trusted_rollup(trips: DataFrame, aside: DataFrame) -> DataFrame:
    """Per pickup day of any row: trusted rows, rows set aside, and the rollup of the trusted ones.

    ``aside`` holds what :func:`set_aside` gives for the same trips.
    """
    def counted(partials: DataFrame, trusted: Column, sign: int) -> DataFrame:
        sums = [F.when(trusted, sign * F.col(c)).alias(c) for c in PARTIAL_COLUMNS[:-1]]
        longest = F.when(trusted & F.lit(sign > 0), F.col("distance_max")).alias("distance_max")
        return partials.select("date", *sums, longest, F.when(trusted & F.lit(sign > 0), 0).otherwise(F.col("trips")).alias("aside"))

    rows = daily_partials(trips.withColumn("good", fault().isNull()), ["good"])
    repeats = daily_partials(aside.where(F.col("reason") == "repeat"))
    days = counted(rows, F.col("good"), 1).unionByName(counted(repeats, F.lit(True), -1)).groupBy("date").agg(
        *[F.sum(c).alias(c) for c in PARTIAL_COLUMNS[:-1]], F.max("distance_max").alias("distance_max"), F.sum("aside").alias("aside")
    )
    return days.select("date", F.coalesce("trips", F.lit(0)).alias("trips"), F.col("aside").alias("set_aside"), *rollup_measures())
