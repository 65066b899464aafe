"""Loading monthly files that arrive one by one, some of them twice."""

from __future__ import annotations

import datetime as dt

import pytest

from tripline.plans.file_loads import load_trip_file, loaded_days
from tripline.sinks.files import FileStore

SCHEMA = "tpep_pickup_datetime timestamp_ntz, passenger_count double, trip_distance double"


def monthly_file(spark, folder, name, *trips):
    """A made-up monthly file of (day of January, distance) trips."""
    path = str(folder / name)
    rows = [(dt.datetime(2024, 1, d, 9), 1.0, float(x)) for d, x in trips]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    return path


def days(spark, root):
    return {r.date.day: (r.passengers, r.distance, r.max_trip_distance) for r in loaded_days(spark, root).collect()}


def test_a_corrected_file_replaces_what_it_added(spark, tmp_path):
    (tmp_path / "again").mkdir()
    root = str(tmp_path / "table")
    assert loaded_days(spark, root).collect() == []
    january = monthly_file(spark, tmp_path, "2024-01.parquet", (1, 5), (1, 2), (2, 1))
    february = monthly_file(spark, tmp_path, "2024-02.parquet", (1, 3), (3, 4))
    corrected = monthly_file(spark, tmp_path / "again", "2024-01.parquet", (1, 2))
    load_trip_file(spark, february, root)
    load_trip_file(spark, january, root)
    both = {1: (3, 10.0, 5.0), 2: (1, 1.0, 1.0), 3: (1, 4.0, 4.0)}
    assert days(spark, root) == both
    load_trip_file(spark, january, root)
    assert days(spark, root) == both
    load_trip_file(spark, corrected, root)
    assert days(spark, root) == {1: (2, 5.0, 3.0), 3: (1, 4.0, 4.0)}


def test_a_load_reads_only_its_file_and_can_be_repeated_after_a_stop(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    first = monthly_file(spark, tmp_path, "a.parquet", (1, 1))
    second = monthly_file(spark, tmp_path, "b.parquet", (1, 2))
    load_trip_file(spark, first, root)
    (tmp_path / "a.parquet").rename(tmp_path / "gone")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(FileStore, "take", stop)
        with pytest.raises(KeyboardInterrupt):
            load_trip_file(spark, second, root)
    assert days(spark, root) == {1: (1, 1.0, 1.0)}
    load_trip_file(spark, second, root)
    assert days(spark, root) == {1: (2, 3.0, 2.0)}
