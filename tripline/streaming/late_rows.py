"""How many rows of each stream batch land on days that an earlier batch had touched.

After each batch two small results are written under its number: the report, and the
days seen so far (one row per calendar day).  A batch compares its days with those seen
up to the batch before it, never with its own, so a batch that is processed again after
a stop gives the same numbers, and what it wrote already stays.  Each result becomes one
file by a last shuffle: coalescing instead would run all groups' aggregations in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.dates import pickup_date
from tripline.schemas import PICKUP_COL
from tripline.sinks.publish import publish_batch


def late_rows(counts: DataFrame, seen: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file: all its rows, those on days in ``seen``, and how many such days.

    ``counts`` holds the number of rows ``n`` per file and pickup ``date``; a null date is
    no day and counts in ``rows`` only.
    """
    late = F.col("seen").isNotNull()
    return counts.join(seen.withColumn("seen", F.lit(True)), "date", "left").groupBy(file_col).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_days"),
    )


def start_late_rows_stream(trips: DataFrame, folder: str, checkpoint: str, file_col: str = "source_file",
                           trigger: dict | None = None) -> StreamingQuery:
    """Start a query that reports every batch of ``trips`` under ``folder``; see :func:`read_late_rows`.

    A new stream needs a new folder along with its new checkpoint.
    """
    spark = trips.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(file_col, pickup_date(PICKUP_COL).alias("date")).agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            before = f"{folder}/days/batch={batch_id - 1}"
            seen = spark.read.parquet(before) if batch_id else spark.createDataFrame([], "date date")
            publish_batch(late_rows(counts, seen, file_col).repartition(1), f"{folder}/report", f"batch={batch_id}")
            days = seen.union(counts.where(F.col("date").isNotNull()).select("date")).distinct()
            publish_batch(days.repartition(1), f"{folder}/days", f"batch={batch_id}")
        finally:
            counts.unpersist()

    return (
        trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_late_rows(spark: SparkSession, folder: str, file_col: str = "source_file") -> DataFrame:
    """The report of every batch so far, numbered from 1."""
    report = spark.read.parquet(f"{folder}/report")
    return report.select((F.col("batch") + 1).cast("int").alias("batch"), file_col, "rows", "late_rows", "late_days")
