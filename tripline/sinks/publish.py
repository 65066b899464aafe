"""Publishing the daily rollup under its range name, and exporting it to a bucket.

A published result is one Parquet file, as it holds one row per calendar day.  It is
written completely under a staging name and then moved into place, where it replaces
an earlier result of that name in the same step: any reader finds the old or the new
result, whole.  Many results are published with one distributed write, partitioned by
name, followed by one move per name.
"""

from __future__ import annotations

import fnmatch
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sinks.files import FileStore, staging_path


def _part_file(store: FileStore, folder: str) -> str:
    """The one data file that a write of one partition leaves."""
    [part] = [name for name in store.list_names(folder) if name.startswith("part-")]
    return f"{folder}/{part}"


def publish_parquet(df: DataFrame, base_uri: str, name: str) -> str:
    """Write ``df``, a result of a row per day, to the file ``<base_uri>/<name>``; returns that path.

    Readers see an earlier result under the name until the new one is complete, and a
    failed or stopped write leaves it there.
    """
    final = f"{base_uri.rstrip('/')}/{name}"
    store, staged = FileStore(df.sparkSession, final), staging_path(final)
    try:
        df.repartition(1).write.parquet(staged)
        store.replace(_part_file(store, staged), final)
    finally:
        store.delete_own(staged)
    return final


def publish_batch(df: DataFrame, base_uri: str, name: str) -> str:
    """Write ``df``, of any size, to the folder ``<base_uri>/<name>`` once; returns that path.

    For batches that a restarted stream may write again: the first complete write stays.
    """
    final = f"{base_uri.rstrip('/')}/{name}"
    store, staged = FileStore(df.sparkSession, final), staging_path(final)
    if not store.exists(final):
        try:
            df.write.parquet(staged)
            store.take(staged, final)
        finally:
            store.delete_own(staged)
    return final


def export_dataset(spark: SparkSession, published: str, bucket_uri: str, key: str | None = None) -> str:
    """Copy a published result to ``<bucket_uri>/<key>``, replacing what is there.

    The key defaults to the published name.  The copy is read from the
    published file, so it carries exactly the published row ids.
    """
    return publish_parquet(spark.read.parquet(published), bucket_uri, key or published.rstrip("/").rsplit("/", 1)[-1])


def publish_many(df: DataFrame, base_uri: str, name_col: str = "file_name", threads: int = 16) -> list[str]:
    """Publish each ``name_col`` group of ``df`` under its own name, in one write.

    Rows are written once, partitioned by name, to a staging folder; each name's file is
    then moved into place (replacing an earlier result of that name).  The write is
    distributed; only the per-name moves run on the driver, ``threads`` names at a time.
    """
    base = base_uri.rstrip("/")
    store = FileStore(df.sparkSession, base)
    staged, prefix = f"{base}/_staging/many-{uuid.uuid4().hex}", f"{name_col}="

    def move(folder: str) -> str:
        final = f"{base}/{unquote(folder[len(prefix):])}"
        store.replace(_part_file(store, f"{staged}/{folder}"), final)
        return final

    try:
        df.repartition(name_col).write.partitionBy(name_col).parquet(staged)
        folders = [f for f in sorted(store.list_names(staged)) if f.startswith(prefix)]
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(folders)))) as pool:
            return list(pool.map(move, folders))
    finally:
        store.delete_own(staged)


def read_published(spark: SparkSession, base_uri: str, pattern: str = "analytics-*.parquet",
                   name_col: str = "file_name", schema: str | None = None) -> DataFrame:
    """Read every published result under ``base_uri`` with its name as a column.

    When nothing is published yet the result is empty, with ``schema`` (a DDL
    string of the published columns) if given.
    """
    base = base_uri.rstrip("/")
    if not fnmatch.filter(FileStore(spark, base).list_names(base), pattern):
        if schema is None:
            raise ValueError(f"nothing published under {base}")
        return spark.createDataFrame([], f"{name_col} string, {schema}")
    df = spark.read.parquet(f"{base}/{pattern}")
    return df.select(F.col("_metadata.file_name").alias(name_col), *df.columns)
