"""Loads and publishes that stop at any move or statement, and other past faults."""

from __future__ import annotations

import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tripline.cli import main
from tripline.functions.measures import exact_parts
from tripline.operators.forecast import weekday_forecast
from tripline.operators.rollup import daily_rollup
from tripline.schemas import STORED_SCHEMA
from tripline.sinks.files import FileStore
from tripline.sinks.publish import publish_parquet, read_published
from tripline.sinks.tables import Target, load_overwrite, load_upsert, read_table
from tripline.sources import fetch
from tripline.sources.trips import scan_parquet


class Stopped(BaseException):
    """Made up for the tests: the process dies here."""


def stored(spark, *days):
    rows = [(dt.date(2024, 1, d), d, float(d), float(d), f"id{d}") for d in days]
    return spark.createDataFrame(rows, STORED_SCHEMA)


def stop_at(monkeypatch, move, before):
    """Stop right before or right after the move that shows new data to readers."""
    original = getattr(FileStore, move)

    def stop(self, src, dst):
        if not before:
            original(self, src, dst)
        raise Stopped

    monkeypatch.setattr(FileStore, move, stop)


@pytest.mark.parametrize("before", [True, False])
@pytest.mark.parametrize("load", [load_overwrite, lambda s, b, t: load_upsert(s, b, t, ["date"])])
def test_a_stop_at_any_move_leaves_old_or_new_rows(spark, tmp_path, monkeypatch, before, load):
    target = Target.path(str(tmp_path / "daily"))
    load_overwrite(spark, stored(spark, 1, 2), target)
    with monkeypatch.context() as patch:
        stop_at(patch, "take", before)
        with pytest.raises(Stopped):
            load(spark, stored(spark, 2, 3), target)
    seen = {r.date.day for r in read_table(spark, target).collect()}
    new = {2, 3} if load is load_overwrite else {1, 2, 3}
    assert seen == ({1, 2} if before else new)
    load(spark, stored(spark, 2, 3), target)
    assert sorted(r.date.day for r in read_table(spark, target).collect()) == sorted(new)


@pytest.mark.parametrize("before", [True, False])
def test_a_stopped_publish_keeps_a_readable_result(spark, tmp_path, monkeypatch, before):
    base = str(tmp_path)
    publish_parquet(stored(spark, 1), base, "analytics-a.parquet")
    publish_parquet(stored(spark, 9), base, "analytics-b.parquet")
    with monkeypatch.context() as patch:
        stop_at(patch, "replace", before)
        with pytest.raises(Stopped):
            publish_parquet(stored(spark, 2), base, "analytics-a.parquet")
    seen = {(r.file_name, r.date.day) for r in read_published(spark, base).collect()}
    assert seen == {("analytics-a.parquet", 1 if before else 2), ("analytics-b.parquet", 9)}


def test_a_catalog_table_takes_the_types_of_a_new_batch(spark, tmp_path):
    target = Target.table("typed_daily", str(tmp_path))
    try:
        load_overwrite(spark, stored(spark, 1), target)
        load_overwrite(spark, stored(spark, 2).withColumn("passengers", F.col("passengers").cast("bigint")), target)
        assert dict(read_table(spark, target).dtypes)["passengers"] == "bigint"
        assert [r.passengers for r in read_table(spark, target).collect()] == [2]
    finally:
        spark.sql("DROP TABLE IF EXISTS typed_daily")


def test_a_load_leaves_other_cached_tables(spark, tmp_path):
    other = spark.range(3).cache()
    load_overwrite(spark, stored(spark, 1), Target.path(str(tmp_path / "t")))
    assert other.storageLevel.useMemory
    other.unpersist()


def test_a_short_download_is_retried_and_leaves_no_file(tmp_path, monkeypatch):
    calls = []

    class Response(io.BytesIO):
        """Made up for the test: promises more than it sends."""

        status, headers = 200, {"Content-Length": "1000"}

    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda *a, **k: calls.append(1) or Response(b"x" * 400))
    with pytest.raises(OSError, match="400 of 1000"):
        fetch.fetch_one("http://host.example/a.parquet", str(tmp_path), fetch.url_opener, retries=2, delay=0)
    assert len(calls) == 3 and list(tmp_path.iterdir()) == []


def test_a_catalog_run_needs_a_table_root(spark):
    with pytest.raises(SystemExit):
        main(["run", "--base-url", "u", "--landing", "l", "--publish", "p", "--bucket", "b", "--table", "t"], spark)


def rollup_of(spark, *distances):
    rows = [(dt.datetime(2024, 1, 1), 1.0, d) for d in distances]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, passenger_count double, trip_distance double")
    return daily_rollup(df).first().distance


def test_unusual_distances_all_count(spark):
    assert rollup_of(spark, 1e20, 1.0) == 1e20
    assert rollup_of(spark, *[4e-11] * 5, 0.0049999999) == 0.01
    assert rollup_of(spark, float("inf"), 2.0) == float("inf")
    assert str(rollup_of(spark, float("nan"), 2.0)) == "nan"
    parts = spark.createDataFrame([(1.25,), (0.12345678,), (1e-12,), (None,)], "x double").select(*exact_parts("x")).collect()
    assert [[v is not None for v in r] for r in parts] == [[True, False, False, False], [False, True, True, False], [False] * 3 + [True], [False] * 4]


def test_a_path_listed_twice_is_read_twice(spark, tmp_path):
    path = str(tmp_path / "f.parquet")
    spark.createDataFrame([(1,)], "vendor_id bigint").write.parquet(path)
    assert scan_parquet(spark, [path, path]).count() == 2


def test_a_stray_late_date_does_not_empty_the_forecast(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(d), 100) for d in range(60)] + [(dt.date(2031, 1, 1), 100)]
    rows = weekday_forecast(spark.createDataFrame(days, "date date, passengers int")).collect()
    assert len(rows) == 14 and {r.forecast_passengers for r in rows} == {100}
