"""Streams: many batches, late rows, restarts and streamed read requests."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from brute import Warehouse, upsert, values
from frames import assert_same_rows
from tripline.operators import serving
from tripline.operators.requests import valid_analytics_requests
from tripline.plans import jobs
from tripline.sinks.tables import Target, read_table, replace_table
from tripline.sources.tables import table
from tripline.streaming.late_rows import read_late_rows, start_late_rows_stream
from tripline.streaming.rollup_stream import start_rollup_stream
from tripline.streaming.serve_stream import read_answers, start_request_stream


def split_into_files(spark, df, folder, pieces):
    """Write ``df`` as ``pieces`` files in a random row order, so late rows arrive in later batches."""
    df.orderBy(F.rand(3)).repartition(pieces).write.parquet(folder)


def test_many_batches_equal_the_batch_rollup(spark, sf001, tmp_path):
    src = table(spark, sf001, "trip_records")
    incoming = str(tmp_path / "incoming")
    split_into_files(spark, src, incoming, 6)
    target = Target.path(str(tmp_path / "rollup"))
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
    query = start_rollup_stream(stream, target, str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert len(query.recentProgress) >= 6
    assert_same_rows(read_table(spark, target), sf001, jobs.reference_sql("current_files_rollup"))


def test_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    src = table(spark, sf001, "trip_records")
    incoming = str(tmp_path / "incoming")
    split_into_files(spark, src, incoming, 8)
    target = Target.path(str(tmp_path / "rollup"))
    ckpt = str(tmp_path / "ckpt")

    def stream():
        return spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 2).parquet(incoming)

    first = start_rollup_stream(stream(), target, ckpt, trigger={"processingTime": "0 seconds"})
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        time.sleep(0.1)
    first.stop()
    partial = read_table(spark, target).count()
    second = start_rollup_stream(stream(), target, ckpt)
    second.awaitTermination()
    assert partial > 0
    assert_same_rows(read_table(spark, target), sf001, jobs.reference_sql("current_files_rollup"))


def test_streamed_upserts_replace_touched_days_only(spark, sf001, tmp_path):
    src = table(spark, sf001, "trip_records")
    incoming = str(tmp_path / "incoming")
    split_into_files(spark, src, incoming, 4)
    target = Target.path(str(tmp_path / "wh"))
    replace_table(spark, table(spark, sf001, "daily_trip_analytics"), target)
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
    start_rollup_stream(stream, target, str(tmp_path / "ckpt"), with_ids=True).awaitTermination()
    wh = Warehouse(sf001, tables=("trip_records",))
    files = [f for (f,) in wh.con.execute("SELECT DISTINCT source_file FROM trip_records").fetchall()]
    expected = upsert(wh.table(), wh.rollup(files), ["date"])
    out = read_table(spark, target)
    assert values(out.toPandas()) == values(expected)
    assert out.where(F.col("uuid").isNull()).count() == 0


@pytest.mark.parametrize("pieces", [1, 5])
def test_streamed_requests_are_answered_like_a_batch(spark, sf001, tmp_path, pieces):
    reqs = table(spark, sf001, "analytics_requests")
    incoming = str(tmp_path / "requests")
    split_into_files(spark, reqs, incoming, pieces)
    daily = table(spark, sf001, "daily_trip_analytics")
    stream = spark.readStream.schema(reqs.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
    query = start_request_stream(stream, daily, str(tmp_path / "answers"), str(tmp_path / "rejected"),
                                 str(tmp_path / "ckpt"))
    query.awaitTermination()
    got = read_answers(spark, str(tmp_path / "answers"))
    want = serving.serve_requests(valid_analytics_requests(reqs), daily)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.count() == reqs.count() - valid_analytics_requests(reqs).count()
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_empty_stream_gives_empty_results(spark, sf001, tmp_path):
    from tripline.schemas import ROLLUP_SCHEMA
    from tripline.sinks.tables import read_table_or_empty

    src = table(spark, sf001, "trip_records")
    incoming = str(tmp_path / "incoming")
    src.limit(0).write.parquet(incoming)
    target = Target.path(str(tmp_path / "rollup"))
    stream = spark.readStream.schema(src.schema).parquet(incoming)
    start_rollup_stream(stream, target, str(tmp_path / "ckpt")).awaitTermination()
    out = read_table_or_empty(spark, target, ROLLUP_SCHEMA)
    assert out.count() == 0 and out.columns == ["date", "passengers", "distance", "max_trip_distance"]
    assert read_answers(spark, str(tmp_path / "no-answers")).count() == 0


def test_late_rows_of_a_repeated_batch_stay_the_same(spark, tmp_path):
    # Made-up trips: each file is a batch; the second one's checkpoint entry is lost, so it runs again.
    schema = "source_file string, tpep_pickup_datetime timestamp_ntz"

    def arrive(name, *days):
        rows = [(name, None if d is None else dt.datetime(2024, 1, d)) for d in days]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / name))
        files = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
        start_late_rows_stream(files, str(tmp_path / "late"), str(tmp_path / "checkpoint")).awaitTermination()

    arrive("a", 1, 1, 2, None)
    arrive("b", 2, 2, 3, None)
    report = [(1, "a", 4, 0, 0), (2, "b", 4, 2, 1)]
    assert sorted(map(tuple, read_late_rows(spark, str(tmp_path / "late")).collect())) == report
    for entry in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / entry).unlink()
    arrive("c", 3, 4)
    assert sorted(map(tuple, read_late_rows(spark, str(tmp_path / "late")).collect())) == [*report, (3, "c", 2, 1, 1)]


def test_many_small_files_are_upserted_together(spark, sf001, tmp_path, monkeypatch):
    from tripline.streaming import rollup_stream

    folder = tmp_path / "data"
    split_into_files(spark, table(spark, sf001, "trip_records"), str(folder / "trip_records.parquet"), 12)
    table(spark, sf001, "daily_trip_analytics").write.parquet(str(folder / "daily_trip_analytics.parquet"))
    upserts, upsert_days = [], rollup_stream._upsert_days
    monkeypatch.setattr(rollup_stream, "_upsert_days", lambda *args: (upserts.append(1), upsert_days(*args)))
    out = jobs.stream_upsert_daily_table_job(spark, str(folder))
    assert len(upserts) == 1
    assert values(out.toPandas()) == values(jobs.stream_upsert_daily_table_job(spark, sf001).toPandas())


def test_batches_write_few_files_whatever_the_shuffle(spark, sf001, tmp_path):
    src, before = table(spark, sf001, "trip_records"), spark.conf.get("spark.sql.shuffle.partitions")
    split_into_files(spark, src, str(tmp_path / "in"), 2)
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        start_rollup_stream(stream, Target.path(str(tmp_path / "rollup")), str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert read_table(spark, Target.path(str(tmp_path / "rollup"))).rdd.getNumPartitions() <= 8
    assert len(list((tmp_path / "rollup" / "v00000002").glob("*.parquet"))) <= 8


def test_late_rows_are_written_without_joining_aggregations_in_one_task(spark, tmp_path, monkeypatch):
    from tripline.streaming import late_rows

    plans, publish = [], late_rows.publish_batch
    monkeypatch.setattr(late_rows, "publish_batch", lambda df, *at: (plans.append(df._jdf.queryExecution().toString()), publish(df, *at))[1])
    schema = "source_file string, tpep_pickup_datetime timestamp_ntz"
    spark.createDataFrame([("a", dt.datetime(2024, 1, 1))], schema).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    start_late_rows_stream(stream, str(tmp_path / "late"), str(tmp_path / "checkpoint")).awaitTermination()
    assert len(plans) == 2 and not any("Coalesce 1" in p or "Repartition 1, false" in p for p in plans)
