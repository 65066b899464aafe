"""One rollup run: validate, fetch, roll up, publish, export, load.

The run reads the trip rows of the months its range asks for, rolls them up
per pickup day, gives each day a random row id and publishes the result under
the range's name.  The bucket export and the warehouse load both read the
published files, so all three copies carry the same ids.  The load is a
replacement for Google Cloud and create-then-upsert for Amazon.

Every step can be repeated: landing and publishing write under temporary names
and move into place, and loads write the whole new table before switching to
it.  A run that stops anywhere can therefore simply be started again; until it
finishes, readers see the old table or the new one, never a mix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.dates import range_file_name
from tripline.functions.ids import add_row_id
from tripline.operators.requests import check_run_parameters, month_manifest
from tripline.operators.rollup import daily_rollup
from tripline.schemas import ALL_VALUE_KEYS, AWS, GCP, PICKUP_COL, STORED_COLUMNS
from tripline.sinks.publish import export_dataset, publish_parquet
from tripline.sinks.tables import Target, ensure_table, load_overwrite, load_upsert


class RunFailed(ValueError):
    """The run cannot produce a result (no file fetched, or no trips)."""


@dataclass
class RunResult:
    file_name: str
    published: str
    exported: str
    target: Target
    months: list = field(default_factory=list)


def rollup_with_ids(trips: DataFrame) -> DataFrame:
    """The daily rollup with a random row id per day, in stored column order."""
    return add_row_id(daily_rollup(trips)).select(*STORED_COLUMNS)


def run_pipeline(spark: SparkSession, source, start: str | None, end: str | None, provider: str | None,
                 base_url: str, publish_base: str, bucket_uri: str, target: Target,
                 keys: list[str] | None = None,
                 on_step: Callable[[str], None] | None = None) -> RunResult:
    """Run fetch, rollup, publish, export and load for one date range.

    ``source`` is a ``FileHost`` or ``CatalogedTrips``.  ``keys`` is the upsert
    key of the Amazon load (default: all four value columns, as the warehouse
    load does; ``['date']`` replaces whole days).  ``on_step`` is called with
    each step's name before it starts, for progress reporting.
    """
    step = on_step or (lambda name: None)
    start_d, end_d, provider = check_run_parameters(start, end, provider)
    ranges = spark.createDataFrame([(0, start_d, end_d)], "run_id long, start_date date, end_date date")

    step("fetch")
    months = source.fetch(month_manifest(ranges, base_url)).orderBy("month").collect()
    fetched = [m for m in months if m["fetched"]]
    if not fetched:
        raise RunFailed("no monthly file was fetched")

    step("rollup")
    trips = source.read(fetched)
    if trips.where(F.col(PICKUP_COL).isNotNull()).isEmpty():
        raise RunFailed("the fetched files hold no trips")
    batch = rollup_with_ids(trips)

    step("publish")
    name = range_file_name(start_d.isoformat(), end_d.isoformat())
    published = publish_parquet(batch, publish_base, name)

    step("export")
    exported = export_dataset(spark, published, bucket_uri, name)

    step("load")
    rows = spark.read.parquet(published).select(*STORED_COLUMNS)
    if provider == GCP:
        load_overwrite(spark, rows, target)
    elif provider == AWS:
        ensure_table(spark, target)
        load_upsert(spark, rows, target, keys or ALL_VALUE_KEYS)
    step("done")
    return RunResult(name, published, exported, target, months)


def transform_files(spark: SparkSession, paths: list[str], output: str) -> str:
    """Roll up a list of monthly trip files and publish the result at ``output``.

    Files whose passenger counts differ in type are read as one table.  An
    empty list is an error.  The result is written under a temporary name and
    moved to ``output``.
    """
    from tripline.schemas import PUBLISHED_FILE_RENAMES
    from tripline.sources.trips import scan_parquet

    if not paths:
        raise ValueError("the list of trip files is empty")
    base, name = output.rstrip("/").rsplit("/", 1)
    trips = scan_parquet(spark, paths, renames=PUBLISHED_FILE_RENAMES)
    return publish_parquet(rollup_with_ids(trips), base, name)
