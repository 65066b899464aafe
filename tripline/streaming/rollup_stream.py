"""The daily rollup kept current while trip records arrive as a stream.

Each micro-batch is first reduced to exact partial sums per pickup day.  They are added
to the running totals that the batch before it left, and the new totals are written
under the batch's number beside the stream's checkpoint: one row per calendar day, so
they stay small, and late rows still count for their day however late they are.  Then
the days that the batch touched are upserted by date into a Parquet table.  A
micro-batch replayed after a failure starts from the same totals and writes the same
rows again; together with the checkpoint, which records source offsets after every
batch, a restarted query neither loses nor double-counts rows.  Each table version is
written in full and swapped in, so readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.ids import random_row_id
from tripline.operators.loads import upsert
from tripline.operators.rollup import combine_partials, daily_partials, finish_rollup
from tripline.schemas import ROLLUP_SCHEMA, STORED_COLUMNS
from tripline.sinks.publish import publish_batch
from tripline.sinks.tables import Target, update_table


def _add_to_totals(spark: SparkSession, arrived: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The running totals per day after batch ``batch_id``, which adds the partials ``arrived``."""
    before = spark.read.parquet(f"{folder}/batch={batch_id - 1}") if batch_id else arrived.limit(0)
    totals = combine_partials(before.unionByName(arrived))
    return spark.read.parquet(publish_batch(totals.repartition(1), folder, f"batch={batch_id}"))


def _upsert_days(spark: SparkSession, target: Target, days: DataFrame, with_ids: bool) -> None:
    columns = STORED_COLUMNS if with_ids else [f.name for f in ROLLUP_SCHEMA.fields]
    rows = finish_rollup(days)
    if with_ids:
        rows = rows.withColumn("uuid", random_row_id())
    rows = rows.select(*columns)
    update_table(spark, target, lambda current: rows if current is None else upsert(current.select(*columns), rows, ["date"]))


def start_rollup_stream(trips: DataFrame, target: Target, checkpoint: str, with_ids: bool = False,
                        trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start a query that keeps ``target`` equal to the rollup of all rows seen so far.

    ``with_ids`` adds a random row id to each upserted day (the warehouse table
    layout); otherwise the table holds ``date`` and the three measures.
    """
    spark = trips.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = daily_partials(batch).persist()
        try:
            totals = _add_to_totals(spark, arrived, f"{checkpoint.rstrip('/')}/totals", batch_id)
            changed = totals.join(arrived.select("date"), "date", "left_semi")
            if not arrived.isEmpty():
                _upsert_days(spark, target, changed, with_ids)
        finally:
            arrived.unpersist()

    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
