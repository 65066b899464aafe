"""Publishing, exporting and loading: staged writes, swaps, failures and refusals."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripline.schemas import ALL_VALUE_KEYS
from tripline.sinks.publish import export_dataset, publish_many, publish_parquet, read_published
from tripline.sinks.tables import Target, ensure_table, load_overwrite, load_upsert, read_table

D = dt.date
SCHEMA = "date date, passengers int, distance double, max_trip_distance double, uuid string"
# Made-up daily rows.
OLD = [(D(2024, 1, 1), 3, 4.0, 2.5, "old1"), (D(2024, 1, 4), 2, 2.0, 2.0, "old4")]
NEW = [(D(2024, 1, 1), 3, 4.0, 2.5, "new1"), (D(2024, 1, 5), 1, 1.0, 1.0, "new5")]


def failing(df):
    """The same rows, but evaluating them raises part-way through the write."""
    return df.withColumn("uuid", F.when(F.col("passengers") == 1, F.raise_error(F.lit("boom"))).otherwise(F.col("uuid")))


def ids(df):
    return sorted(r["uuid"] for r in df.collect())


def test_publish_twice_replaces_without_nesting(spark, tmp_path):
    base = str(tmp_path / "published")
    publish_parquet(spark.createDataFrame(OLD, SCHEMA), base, "analytics-202401-202405.parquet")
    path = publish_parquet(spark.createDataFrame(NEW, SCHEMA), base, "analytics-202401-202405.parquet")
    assert ids(spark.read.parquet(path)) == ["new1", "new5"]
    assert os.path.isfile(path)


def test_failed_publish_leaves_earlier_result(spark, tmp_path):
    base = str(tmp_path / "published")
    path = publish_parquet(spark.createDataFrame(OLD, SCHEMA), base, "x.parquet")
    with pytest.raises(Exception):
        publish_parquet(failing(spark.createDataFrame(NEW, SCHEMA)), base, "x.parquet")
    assert ids(spark.read.parquet(path)) == ["old1", "old4"]
    assert not os.listdir(os.path.join(base, "_staging"))


def test_export_copies_the_published_ids(spark, tmp_path):
    published = publish_parquet(spark.createDataFrame(NEW, SCHEMA), str(tmp_path / "p"), "a.parquet")
    export_dataset(spark, published, str(tmp_path / "bucket"))
    exported = export_dataset(spark, published, str(tmp_path / "bucket"))
    assert exported.endswith("/a.parquet") and ids(spark.read.parquet(exported)) == ["new1", "new5"]


def test_publish_many_by_name(spark, tmp_path):
    rows = spark.createDataFrame(
        [("n1.parquet",) + r for r in OLD] + [("n2.parquet",) + r for r in NEW], "file_name string, " + SCHEMA)
    base = str(tmp_path / "many")
    publish_many(rows, base)
    publish_many(rows.where(F.col("file_name") == "n2.parquet").withColumn("uuid", F.lit("again")), base)
    got = {(r["file_name"], r["uuid"]) for r in read_published(spark, base, "n*.parquet").collect()}
    assert got == {("n1.parquet", "old1"), ("n1.parquet", "old4"), ("n2.parquet", "again")}


@pytest.mark.parametrize("kind", ["path", "table"])
def test_ensure_overwrite_and_refusal(spark, tmp_path, kind):
    if kind == "path":
        target = Target.path(str(tmp_path / "wh" / "daily"))
    else:
        target = Target.table(f"tripline_test_{os.getpid()}.daily", str(tmp_path / "versions"))
    assert ensure_table(spark, target) is True
    assert read_table(spark, target).count() == 0
    assert ensure_table(spark, target) is False
    load_overwrite(spark, spark.createDataFrame(OLD, SCHEMA), target)
    assert ids(read_table(spark, target)) == ["old1", "old4"]
    with pytest.raises(ValueError):
        load_overwrite(spark, spark.createDataFrame([], SCHEMA), target)
    load_overwrite(spark, spark.createDataFrame(NEW, SCHEMA), target)
    assert ids(read_table(spark, target)) == ["new1", "new5"]


@pytest.mark.parametrize("kind", ["path", "table"])
def test_failed_upsert_leaves_table_whole(spark, tmp_path, kind):
    if kind == "path":
        target = Target.path(str(tmp_path / "wh" / "daily"))
    else:
        target = Target.table(f"tripline_fail_{os.getpid()}", str(tmp_path / "versions"))
    load_overwrite(spark, spark.createDataFrame(OLD, SCHEMA), target)
    with pytest.raises(Exception):
        load_upsert(spark, failing(spark.createDataFrame(NEW, SCHEMA)), target, ALL_VALUE_KEYS)
    assert ids(read_table(spark, target)) == ["old1", "old4"]
    load_upsert(spark, spark.createDataFrame(NEW, SCHEMA), target, ALL_VALUE_KEYS)
    assert ids(read_table(spark, target)) == ["new1", "new5", "old4"]


def test_backend_names(tmp_path):
    from tripline.sinks.tables import backend_target

    root = str(tmp_path)
    assert backend_target("Google Cloud Platform", "t", "ds", root).location == f"{root}/ds/t"
    assert backend_target("Amazon Web Services", "t", "ds", root).location == f"{root}/t"
    assert backend_target("Google Cloud Platform", "t", "ds", root, kind="table").location == "ds.t"
    with pytest.raises(ValueError):
        backend_target("Azure", "t", "ds", root)
