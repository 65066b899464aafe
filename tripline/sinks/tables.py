"""The warehouse table: where it lives, how it is read, created and loaded.

A ``Target`` is either a folder of numbered versions (``path``, see
``tripline.sinks.versions``) or a catalog table (``table``, optionally qualified by a
dataset/database).  Every load writes the complete new table first and only then
switches readers to it: a folder gets its next version, a catalog table is re-pointed
to its new location.  A failed write therefore leaves the old table whole and
readable, and a table is never overwritten while it is being read.  Several writers
may load one folder at the same time; a catalog table takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripline.operators.loads import upsert
from tripline.schemas import AWS, GCP, STORED_COLUMNS, STORED_SCHEMA
from tripline.sinks.files import FileStore
from tripline.sinks.versions import commit, latest_version


#: Ending of a catalog table's name while one of other columns takes its place.
OLD = "__replaced"


@dataclass(frozen=True)
class Target:
    """Where the daily table lives.

    ``kind='path'``: numbered versions under the folder ``location``; a plain Parquet
    table there is read as it is until the first load.
    ``kind='table'``: a catalog table named ``location``; ``root`` is the folder
    under which new versions of its data are written.
    """

    kind: str
    location: str
    root: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def path(location: str) -> "Target":
        return Target("path", location)

    @staticmethod
    def table(name: str, root: str) -> "Target":
        return Target("table", name, root)


def backend_target(provider: str, table: str, dataset: str | None, root: str,
                   kind: str = "path") -> Target:
    """The table a provider's backend reads: ``dataset.table`` on Google Cloud, ``table`` on Amazon.

    Any other provider is an error.
    """
    if provider == GCP:
        if not dataset:
            raise ValueError("Google Cloud tables need a dataset")
        name = f"{dataset}.{table}"
    elif provider == AWS:
        name = table
    else:
        raise ValueError(f"no backend for provider {provider!r}")
    if kind == "table":
        return Target.table(name, root)
    return Target.path(f"{root.rstrip('/')}/{name.replace('.', '/')}")


def table_folder(spark: SparkSession, location: str) -> str | None:
    """Where any Parquet reader finds the complete table of a path target; None before the first load."""
    store = FileStore(spark, location)
    version = latest_version(store, location.rstrip("/"))
    # A plain table is a file, or a folder with more in it than staging and status files.
    plain = store.exists(location) and any(not name.startswith(("_", ".")) for name in store.list_names(location))
    return version or (location if plain else None)


def exists(spark: SparkSession, target: Target) -> bool:
    if target.kind == "path":
        return table_folder(spark, target.location) is not None
    return spark.catalog.tableExists(target.location) or spark.catalog.tableExists(target.location + OLD)


def read_table(spark: SparkSession, target: Target) -> DataFrame:
    """Read the daily table of ``target``."""
    if target.kind == "path":
        return spark.read.options(**target.options).parquet(table_folder(spark, target.location) or target.location)
    if target.kind == "table":
        old = target.location + OLD
        return spark.table(target.location if spark.catalog.tableExists(target.location) or not spark.catalog.tableExists(old) else old)
    raise ValueError(f"unknown target kind {target.kind!r}")


def read_table_or_empty(spark: SparkSession, target: Target, schema: T.StructType) -> DataFrame:
    """Read the table, or an empty frame with ``schema`` when it was never written."""
    if exists(spark, target):
        return read_table(spark, target)
    return spark.createDataFrame([], schema)


def _new_version_path(target: Target) -> str:
    return f"{target.root.rstrip('/')}/{target.location.replace('.', '/')}/v-{uuid.uuid4().hex}"


def update_table(spark: SparkSession, target: Target, change: Callable[[DataFrame | None], DataFrame | None]) -> None:
    """Write ``change(current rows)`` completely, then switch the target to it.

    ``current rows`` is None before the first load, and a change of None leaves the
    table as it is.  When another writer loads a path
    target meanwhile, the change is made again to the rows that writer left.
    """
    if target.kind == "path":
        def build(current: str | None, staged: str) -> bool:
            found = current or table_folder(spark, target.location)
            df = change(spark.read.options(**target.options).parquet(found) if found else None)
            if df is not None:
                df.write.parquet(staged)
            return df is not None

        commit(spark, target.location, build)
        return
    df = change(read_table(spark, target) if exists(spark, target) else None)
    if df is None:
        return
    version = _new_version_path(target)
    store = FileStore(spark, version)
    try:
        df.write.mode("errorifexists").parquet(version)
    except Exception:
        store.delete_own(version)
        raise
    _point_table(spark, target.location, df.schema, version)


def replace_table(spark: SparkSession, df: DataFrame, target: Target) -> None:
    """Write ``df`` completely, then switch the target to it."""
    update_table(spark, target, lambda current: df)


def _point_table(spark: SparkSession, table: str, schema: T.StructType, version: str) -> None:
    """Let ``table`` read the folder ``version``, with the columns of ``schema``.

    A table of the same columns just gets the new location.  Otherwise a new
    entry takes the name and the old one, renamed first, is dropped last, so a
    stop at any statement leaves one of them for :func:`read_table`.  Dropping an
    entry leaves its files.
    """
    old, new = table + OLD, f"{table}__{uuid.uuid4().hex[:8]}"
    here, there = spark.catalog.tableExists(table), spark.catalog.tableExists(old)
    if there and not here:
        spark.sql(f"ALTER TABLE {old} RENAME TO {table}")
    elif there:
        spark.sql(f"DROP TABLE {old}")
    exists_now = here or there
    columns = [(f.name, f.dataType) for f in schema.fields]
    if exists_now and [(f.name, f.dataType) for f in spark.table(table).schema.fields] == columns:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
        return
    ddl = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in columns)
    spark.sql(f"CREATE TABLE {new if exists_now else table} ({ddl}) USING parquet LOCATION '{version}'")
    if exists_now:
        spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
        spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
        spark.sql(f"DROP TABLE {old}")


def ensure_table(spark: SparkSession, target: Target, schema: T.StructType = STORED_SCHEMA) -> bool:
    """Create the table empty with ``schema`` when missing; leave an existing one alone.

    Returns True when it created the table.
    """
    if exists(spark, target):
        return False
    if target.kind == "table" and "." in target.location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.location.split('.')[0]}")
    empty = spark.createDataFrame([], schema)
    update_table(spark, target, lambda current: empty if current is None else None)
    return True


def load_overwrite(spark: SparkSession, batch: DataFrame, target: Target) -> None:
    """Replace the table with ``batch``, taking the batch's schema.

    An empty batch is refused, so a failed upstream step cannot blank the table.
    """
    if batch.isEmpty():
        raise ValueError("refusing to replace the table with an empty batch")
    if target.kind == "table" and "." in target.location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.location.split('.')[0]}")
    replace_table(spark, batch, target)


def load_upsert(spark: SparkSession, batch: DataFrame, target: Target, keys: list[str]) -> None:
    """Upsert ``batch`` into the table on ``keys`` (see ``tripline.operators.loads.upsert``)."""
    batch = batch.select(*STORED_COLUMNS)
    update_table(spark, target, lambda current: batch if current is None else upsert(current.select(*STORED_COLUMNS), batch, keys))
