"""Tables that several writers load at the same time."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tripline.schemas import STORED_SCHEMA
from tripline.sinks.files import FileStore
from tripline.sinks.tables import Target, ensure_table, load_upsert, read_table, table_folder, update_table


def day(spark, d, passengers=1):
    return spark.createDataFrame([(dt.date(2024, 1, d), passengers, 1.0, 1.0, f"id{d}-{passengers}")], STORED_SCHEMA)


def test_writers_at_the_same_time_lose_no_rows(spark, tmp_path):
    target = Target.path(str(tmp_path / "daily"))
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda d: (ensure_table(spark, target), load_upsert(spark, day(spark, d), target, ["date"])), range(1, 13)))
    assert sorted(r.date.day for r in read_table(spark, target).collect()) == list(range(1, 13))


def test_a_load_overtaken_by_another_starts_from_its_rows(spark, tmp_path):
    target, seen = Target.path(str(tmp_path / "daily")), []
    load_upsert(spark, day(spark, 1), target, ["date"])

    def change(current):
        if not seen:  # another writer commits while this one builds
            load_upsert(spark, day(spark, 1, 7), target, ["date"])
        seen.append(current.first().passengers)
        return current.withColumn("distance", F.lit(5.0))

    update_table(spark, target, change)
    assert seen == [1, 7]
    assert [(r.passengers, r.distance) for r in read_table(spark, target).collect()] == [(7, 5.0)]
    assert FileStore(spark, target.location).list_names(f"{target.location}/_staging") == []


def test_plain_readers_find_every_version_whole(spark, tmp_path):
    target = Target.path(str(tmp_path / "daily"))
    load_upsert(spark, day(spark, 1), target, ["date"])
    before = table_folder(spark, target.location)
    load_upsert(spark, day(spark, 2), target, ["date"])
    assert spark.read.parquet(before).count() == 1
    assert spark.read.parquet(table_folder(spark, target.location)).count() == 2


def test_moves_through_the_hadoop_client(spark, tmp_path, monkeypatch):
    """The moves that other file systems than the local disk take, tried on the local disk."""
    monkeypatch.setattr(FileStore, "_local", lambda self, path: None)
    store = FileStore(spark, str(tmp_path))
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "f").write_text(name)
    assert store.take(str(tmp_path / "a"), str(tmp_path / "final"))
    assert not store.take(str(tmp_path / "b"), str(tmp_path / "final"))
    assert (tmp_path / "final" / "f").read_text() == "a"
    store.replace(str(tmp_path / "b" / "f"), str(tmp_path / "final" / "f"))
    assert (tmp_path / "final" / "f").read_text() == "b"
