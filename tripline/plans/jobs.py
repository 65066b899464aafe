"""Ready-made jobs over a data folder, one per question a data team asks.

Each job takes a Spark session and a folder holding the input tables
(``trip_records``, ``trip_records_legacy``, ``file_catalog``, ``run_requests``,
``analytics_requests``, ``daily_trip_analytics``; one ``<name>.parquet`` each)
and returns a DataFrame.  Jobs that write (publish, export, load, stream) do so
in a fresh folder under the session's shared checkpoint folder and return what
they read back, so they never touch the input folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier, BrokenBarrierError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.ids import add_row_id, random_row_id
from tripline.operators import forecast, loads, quality, requests, rollup, routes, serving, trust
from tripline.plans import incremental, replay
from tripline.plans.pipeline import RunFailed, rollup_with_ids, run_pipeline
from tripline.schemas import (
    ALL_VALUE_KEYS,
    AWS,
    GCP,
    SERVED_COLUMNS,
    STORED_COLUMNS,
    STORED_DDL,
    TRIP_COLUMNS,
)
from tripline.sinks.publish import export_dataset, publish_many, publish_parquet, read_published
from tripline.sinks.tables import (
    Target,
    backend_target,
    ensure_table,
    load_overwrite,
    load_upsert,
    read_table,
    replace_table,
)
from tripline.sources.host import CatalogedTrips
from tripline.sources.tables import table, table_path, trips
from tripline.streaming.rollup_stream import start_rollup_stream
from tripline.streaming.serve_stream import read_answers, start_request_stream
from tripline.workspace import run_folder

# The file host the catalog describes, and the default run of the run form.
TRIP_FILE_HOST = "https://trip-data.example.net/trip-data"
RUN_START, RUN_END = "2024-01-01", "2024-05-01"
RANGE_NAME = "analytics-202401-202405.parquet"

# The read endpoint's example: one year of the daily table, second page of 50.
READ_START, READ_END = "2023-01-01", "2023-12-31"


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "daily_trip_analytics")


def _warehouse(spark: SparkSession, folder: str, job: str) -> tuple[str, Target]:
    """A fresh work folder and a warehouse table in it holding the daily table's rows."""
    work = run_folder(spark, job)
    target = Target.path(f"{work}/warehouse/daily_trip_analytics")
    replace_table(spark, _daily(spark, folder).select(*STORED_COLUMNS), target)
    return work, target


# --- the rollup and trip-level views -------------------------------------------------

def daily_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers, total distance and longest trip per pickup day over all trip records."""
    return rollup.daily_rollup(trips(spark, folder))


def derive_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip row with its calendar pickup date."""
    return rollup.derive_date(trips(spark, folder)).select("source_file", "tpep_pickup_datetime", "pickup_date")


def filter_half_open_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows picked up from 2024-01-01 up to, not including, 2024-05-01."""
    return rollup.filter_half_open(trips(spark, folder), RUN_START, RUN_END).select(*TRIP_COLUMNS)


def daily_rollup_half_open_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup of trips picked up from 2024-01-01 up to 2024-05-01."""
    return rollup.daily_rollup(rollup.filter_half_open(trips(spark, folder), RUN_START, RUN_END))


def date_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """First pickup date and the day after the last."""
    return rollup.date_bounds(trips(spark, folder))


def daily_rollup_per_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much each monthly file adds to each day."""
    return rollup.daily_rollup_per_file(trips(spark, folder))


def date_bounds_per_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: rows, missing pickups, date bounds and rows outside its month."""
    return quality.date_bounds_per_file(trips(spark, folder))


def days_split_across_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose trips arrive in more than one monthly file."""
    return quality.days_split_across_files(trips(spark, folder))


def repeated_trip_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated trip rows per monthly file."""
    return quality.repeated_rows_per_file(trips(spark, folder))


def late_rows_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup day, rows in its own monthly file against rows in later or earlier files."""
    return quality.late_rows_per_day(trips(spark, folder))


def null_pickup_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trip rows without a pickup time to a side table and read it back."""
    side = Target.path(f"{run_folder(spark, 'quarantine')}/null_pickups")
    replace_table(spark, rollup.null_pickups(trips(spark, folder)).select(*TRIP_COLUMNS), side)
    return read_table(spark, side)


def trusted_daily_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup without faulty trip rows, which go to a side table with their reason."""
    records, side = trips(spark, folder), Target.path(f"{run_folder(spark, 'trusted-rollup')}/set_aside")
    replace_table(spark, trust.set_aside(records), side)
    return trust.trusted_rollup(records, read_table(spark, side))


def busiest_routes_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest routes between taxi zones in each month."""
    return routes.busiest_routes(trips(spark, folder))


def add_row_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each rollup day with a random row id."""
    return add_row_id(rollup.daily_rollup(trips(spark, folder))).select("date", "uuid")


def add_keyed_row_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each rollup day with a repeatable id derived from its date."""
    return add_row_id(rollup.daily_rollup(trips(spark, folder)), key="date").select("date", "uuid")


def sampled_daily_rollup_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quick estimate of the daily totals from a 10% sample of trip rows."""
    return forecast.sampled_rollup(trips(spark, folder), fraction=0.1, seed=7)


# --- the daily table -------------------------------------------------------------------

def stored_duplicate_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days that hold more than one row in the daily table."""
    return quality.stored_duplicate_days(_daily(spark, folder))


def reconcile_batch_with_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """New, unchanged, changed and old-only days of a fresh rollup against the table."""
    return loads.reconcile(rollup.daily_rollup(trips(spark, folder)), _daily(spark, folder))


def conform_served_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily table rows in served column order."""
    return serving.conform_served(_daily(spark, folder))


def filter_date_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily table rows of 2023, both ends included."""
    return serving.filter_date_range(_daily(spark, folder), READ_START, READ_END).select(*STORED_COLUMNS)


def paginate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page 3 of 100 rows of the whole table, with each row's position."""
    return serving.paginate(_daily(spark, folder).select(*STORED_COLUMNS), page=3, size=100)


def all_pages_of_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """All of 2023 cut into numbered pages of 50."""
    return serving.all_pages(serving.filter_date_range(_daily(spark, folder), READ_START, READ_END), size=50)


def _endpoint_rows(spark: SparkSession, folder: str, provider: str) -> DataFrame:
    backends = {GCP: Target.path(table_path(folder, "daily_trip_analytics")),
                AWS: Target.path(table_path(folder, "daily_trip_analytics"))}
    return read_backend(spark, backends, provider)


def read_backend(spark: SparkSession, backends: dict, provider: str) -> DataFrame:
    """Read the daily table of the backend ``provider`` names; unknown providers are an error."""
    if provider not in backends:
        raise ValueError(f"no backend for provider {provider!r}")
    return read_table(spark, backends[provider])


def analytics_api_page_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page 2 of 50 of 2023 from the Amazon backend, in served order."""
    rows = serving.filter_date_range(_endpoint_rows(spark, folder, AWS), READ_START, READ_END)
    return serving.paginate(rows, page=2, size=50).select(*SERVED_COLUMNS)


def analytics_api_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The page envelope of that request."""
    rows = serving.filter_date_range(_endpoint_rows(spark, folder, AWS), READ_START, READ_END)
    return serving.page_totals(rows, page=2, size=50)


def read_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily table into each provider's backend and read it back from there, tagged by backend.

    Google Cloud names the table ``dataset.table`` and Amazon ``table``.
    """
    root = f"{run_folder(spark, 'backends')}/warehouse"
    parts = []
    for provider in (GCP, AWS):
        target = backend_target(provider, "daily_trip_analytics", "trips", root)
        replace_table(spark, _daily(spark, folder).select(*STORED_COLUMNS), target)
        parts.append(read_table(spark, target).select(F.lit(provider).alias("backend"), *STORED_COLUMNS))
    return parts[0].unionByName(parts[1])


def daily_passenger_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers forecast for the two weeks after the table's last day."""
    return forecast.weekday_forecast(_daily(spark, folder), horizon=14, weeks=8)


# --- requests -------------------------------------------------------------------------------

def validate_run_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every run request checked, with defaults applied and a reason when invalid."""
    return requests.validate_run_requests(table(spark, folder, "run_requests")).drop("submitted_at")


def validate_analytics_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every read request checked, with page defaults and a reason when invalid."""
    checked = requests.validate_analytics_requests(table(spark, folder, "analytics_requests"))
    return checked.select("request_id", "is_valid", "reason", "page", "size")


def _valid_runs(spark: SparkSession, folder: str) -> DataFrame:
    return requests.valid_run_requests(table(spark, folder, "run_requests"))


def _valid_reads(spark: SparkSession, folder: str) -> DataFrame:
    return requests.valid_analytics_requests(table(spark, folder, "analytics_requests"))


def provider_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The load each valid run takes."""
    return requests.provider_routing(_valid_runs(spark, folder))


def published_name_for_run_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """The name each valid run publishes under."""
    return requests.published_names(_valid_runs(spark, folder))


def month_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly files each valid run asks for."""
    return requests.month_manifest(_valid_runs(spark, folder), TRIP_FILE_HOST).select("run_id", "month", "url")


def _manifest_status(spark: SparkSession, folder: str) -> DataFrame:
    manifest = requests.month_manifest(_valid_runs(spark, folder), TRIP_FILE_HOST)
    return requests.with_host_status(manifest, table(spark, folder, "file_catalog"))


def keep_fetched_job(spark: SparkSession, folder: str) -> DataFrame:
    """The months of each valid run whose file the host serves."""
    return requests.keep_fetched(_manifest_status(spark, folder)).select("run_id", "month", "file_name")


def fetch_outcome_per_run_request_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months asked, months served, missing months and failure per valid run."""
    return requests.fetch_outcome(_valid_runs(spark, folder), _manifest_status(spark, folder))


def rollup_per_run_request_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup of every valid run's fetched months, all runs at once."""
    partials = replay.file_day_partials(trips(spark, folder), materialize=False)
    return replay.rollup_per_run(_valid_runs(spark, folder), table(spark, folder, "file_catalog"),
                                 partials, TRIP_FILE_HOST)


def run_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """A log of every valid run: months asked and served, batch days, success, published name, load."""
    valid = _valid_runs(spark, folder)
    partials = replay.file_day_partials(trips(spark, folder), materialize=False)
    per_run = replay.rollup_per_run(valid, table(spark, folder, "file_catalog"), partials, TRIP_FILE_HOST)
    return replay.run_outcomes(valid, _manifest_status(spark, folder), per_run)


def batch_serve_api_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """The page rows of every valid read request."""
    return serving.serve_requests(_valid_reads(spark, folder), _daily(spark, folder))


def api_response_bodies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON page that answers every valid read request."""
    return serving.response_bodies(_valid_reads(spark, folder), _daily(spark, folder))


def batch_serve_api_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The page envelope of every valid read request."""
    return serving.serve_totals(_valid_reads(spark, folder), _daily(spark, folder))


# --- publishing and loading -------------------------------------------------------------

def publish_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rollup twice under one name; the name then holds the second result."""
    base = f"{run_folder(spark, 'publish')}/published"
    rolled = rollup.daily_rollup(trips(spark, folder))
    publish_parquet(rolled.withColumn("uuid", random_row_id()).select(*STORED_COLUMNS), base, RANGE_NAME)
    path = publish_parquet(rolled.withColumn("uuid", random_row_id()).select(*STORED_COLUMNS), base, RANGE_NAME)
    return spark.read.parquet(path)


def export_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rollup once and export it twice to one bucket key."""
    work = run_folder(spark, "export")
    published = publish_parquet(rollup_with_ids(trips(spark, folder)), f"{work}/published", RANGE_NAME)
    export_dataset(spark, published, f"{work}/bucket", RANGE_NAME)
    exported = export_dataset(spark, published, f"{work}/bucket", RANGE_NAME)
    return spark.read.parquet(exported)


def ensure_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure a missing table (created empty) and the existing daily table (left alone)."""
    work = run_folder(spark, "ensure")
    fresh = Target.path(f"{work}/warehouse/daily_trip_analytics")
    ensure_table(spark, fresh)
    ensure_table(spark, fresh)
    existing = Target.path(table_path(folder, "daily_trip_analytics"))
    ensure_table(spark, existing)
    return read_table(spark, existing).select(*STORED_COLUMNS)


def _batch(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """The rollup of all trips with fresh ids, published once so every use sees the same ids."""
    path = publish_parquet(rollup_with_ids(trips(spark, folder)), f"{work}/published", RANGE_NAME)
    return spark.read.parquet(path).select(*STORED_COLUMNS)


def load_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse table with a fresh rollup."""
    work, target = _warehouse(spark, folder, "load-overwrite")
    load_overwrite(spark, _batch(spark, folder, work), target)
    return read_table(spark, target)


def load_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a fresh rollup keyed on all four value columns."""
    work, target = _warehouse(spark, folder, "load-upsert")
    load_upsert(spark, _batch(spark, folder, work), target, ALL_VALUE_KEYS)
    return read_table(spark, target)


def load_upsert_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a fresh rollup keyed on date alone."""
    work, target = _warehouse(spark, folder, "load-upsert-date")
    load_upsert(spark, _batch(spark, folder, work), target, ["date"])
    return read_table(spark, target)


def copies_share_row_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row ids of the published file, the bucket copy and the loaded table of one run."""
    work, target = _warehouse(spark, folder, "copies")
    published = publish_parquet(rollup_with_ids(trips(spark, folder)), f"{work}/published", RANGE_NAME)
    exported = export_dataset(spark, published, f"{work}/bucket", RANGE_NAME)
    load_overwrite(spark, spark.read.parquet(published), target)
    p = spark.read.parquet(published).select("date", F.col("uuid").alias("published_uuid"))
    e = spark.read.parquet(exported).select("date", F.col("uuid").alias("exported_uuid"))
    t = read_table(spark, target).select("date", F.col("uuid").alias("loaded_uuid"))
    same = (F.col("published_uuid") == F.col("exported_uuid")) & (F.col("published_uuid") == F.col("loaded_uuid"))
    return p.join(e, "date", "full").join(t, "date", "full").withColumn("same", F.coalesce(same, F.lit(False)))


# --- whole runs ------------------------------------------------------------------------------

def _run(spark: SparkSession, folder: str, job: str, provider: str, keys: list[str] | None = None,
         on_step=None, work_target: tuple[str, Target] | None = None) -> DataFrame:
    work, target = work_target or _warehouse(spark, folder, job)
    source = CatalogedTrips(table(spark, folder, "file_catalog"), trips(spark, folder))
    run_pipeline(spark, source, RUN_START, RUN_END, provider, TRIP_FILE_HOST,
                 f"{work}/published", f"{work}/bucket", target, keys=keys, on_step=on_step)
    return read_table(spark, target)


def trip_etl_gcp_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default Google Cloud run: the table afterwards holds only this run's rollup."""
    return _run(spark, folder, "gcp-run", GCP)


def trip_etl_aws_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default Amazon run, upserting on all four value columns."""
    return _run(spark, folder, "aws-run", AWS)


def trip_etl_run_keyed_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default Amazon run, upserting whole days."""
    return _run(spark, folder, "aws-run-by-date", AWS, keys=["date"])


def concurrent_aws_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two Amazon runs with a month in common load one table at the same time.

    Each waits before its load until the other is there too, or has failed.
    """
    work, target = _warehouse(spark, folder, "concurrent-runs")
    source = CatalogedTrips(table(spark, folder, "file_catalog"), trips(spark, folder))
    both = Barrier(2)

    def meet(step: str) -> None:
        if step == "load":
            try:
                both.wait()
            except BrokenBarrierError:
                pass

    def run(dates: tuple[str, str]) -> None:
        try:
            run_pipeline(spark, source, *dates, AWS, TRIP_FILE_HOST, f"{work}/published", f"{work}/bucket", target, on_step=meet)
        except BaseException:
            both.abort()
            raise

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(run, [("2023-01-01", "2023-07-01"), ("2023-06-01", "2024-01-01")]))
    return read_table(spark, target)


class StopRun(RuntimeError):
    """Raised from a progress hook to stop a run at a chosen step."""


def trip_etl_rerun_after_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the default Google Cloud run during its load, then run it again to the end."""
    work_target = _warehouse(spark, folder, "rerun")

    def stop_at_load(step: str) -> None:
        if step == "load":
            raise StopRun(step)

    try:
        _run(spark, folder, "rerun", GCP, on_step=stop_at_load, work_target=work_target)
    except StopRun:
        pass
    return _run(spark, folder, "rerun", GCP, work_target=work_target)


def _per_run(spark: SparkSession, folder: str, provider: str | None = None) -> tuple[DataFrame, DataFrame]:
    valid = _valid_runs(spark, folder)
    if provider is not None:
        valid = valid.where(F.col("cloud_provider") == provider)
    partials = replay.file_day_partials(trips(spark, folder))
    per_run = replay.rollup_per_run(valid, table(spark, folder, "file_catalog"), partials, TRIP_FILE_HOST)
    return valid, per_run


def _publish_all(spark: SparkSession, folder: str, base: str, provider: str | None = None) -> DataFrame:
    """Publish what each name holds after all valid runs; returns the successful runs.

    The last successful run of each name is found first, and only those are rolled up.
    """
    valid = _valid_runs(spark, folder)
    if provider is not None:
        valid = valid.where(F.col("cloud_provider") == provider)
    catalog, partials = table(spark, folder, "file_catalog"), replay.file_day_partials(trips(spark, folder))
    successes = replay.successful_runs(replay.runs_with_trips(valid, catalog, partials, TRIP_FILE_HOST), valid)
    last = valid.join(replay.last_run_per_name(successes), "run_id", "left_semi")
    publish_many(replay.published_rollups(replay.rollup_per_run(last, catalog, partials, TRIP_FILE_HOST), last), base)
    return successes


def publish_all_run_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every successful valid run under its range name, later runs replacing earlier ones."""
    base = f"{run_folder(spark, 'publish-all')}/published"
    _publish_all(spark, folder, base)
    return read_published(spark, base, schema=STORED_DDL)


def history_from_published_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the daily history from all published results and put it in place of the warehouse table."""
    work, target = _warehouse(spark, folder, "history")
    successes = _publish_all(spark, folder, f"{work}/published")
    published = read_published(spark, f"{work}/published", schema=STORED_DDL)
    replace_table(spark, replay.history_of(published, successes), target)
    return read_table(spark, target)


def replay_run_requests_gcp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every valid Google Cloud run in order; each success replaces the table.

    Every successful run is published under its range name (later runs replace
    earlier ones of the same name); the table is then loaded from the result
    published by the last successful run, so it carries that file's row ids.
    Without any success the table stays as it was.
    """
    work, target = _warehouse(spark, folder, "replay-gcp")
    successes = _publish_all(spark, folder, f"{work}/published", GCP)
    last = replay.last_name(successes)
    if last is not None:
        load_overwrite(spark, spark.read.parquet(f"{work}/published/{last}").select(*STORED_COLUMNS), target)
    return read_table(spark, target)


def replay_run_requests_aws_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every valid Amazon run in order; each upserts on all four value columns."""
    work, target = _warehouse(spark, folder, "replay-aws")
    ensure_table(spark, target)
    valid, per_run = _per_run(spark, folder, AWS)
    final = replay.replay_upsert_runs(per_run, valid, read_table(spark, target), ALL_VALUE_KEYS)
    replace_table(spark, final, target)
    return read_table(spark, target)


def incremental_monthly_load_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load each current monthly file in name order, each upserted by date."""
    work, target = _warehouse(spark, folder, "incremental-by-date")
    current = trips(spark, folder, ("trip_records",))
    replace_table(spark, incremental.load_each_file_by_date(current, read_table(spark, target)), target)
    return read_table(spark, target)


def incremental_load_with_recompute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load each current monthly file in name order, recomputing touched days over all files so far."""
    work, target = _warehouse(spark, folder, "incremental-recompute")
    current = trips(spark, folder, ("trip_records",))
    replace_table(spark, incremental.load_each_file_with_recompute(current, read_table(spark, target)), target)
    return read_table(spark, target)


# --- streams ----------------------------------------------------------------------------------

def _stream_of(spark: SparkSession, folder: str, name: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """A table of the data folder read as a file stream, in batches of about ``batch_bytes``.

    Their number grows with the data, not with the number of files it is kept in.

    A file stream watches a folder; the one-name glob (``[t]rip_records.parquet``)
    makes the data folder the watched base while matching only this table.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    pattern = f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def stream_upsert_daily_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trip records into the warehouse table, upserting each touched day."""
    work, target = _warehouse(spark, folder, "stream-upsert")
    query = start_rollup_stream(_stream_of(spark, folder, "trip_records"), target, f"{work}/checkpoint",
                                with_ids=True)
    query.awaitTermination()
    return read_table(spark, target)


def stream_analytics_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Answer read requests arriving as a stream against the daily table."""
    work = run_folder(spark, "stream-requests")
    query = start_request_stream(_stream_of(spark, folder, "analytics_requests"), _daily(spark, folder),
                                 f"{work}/answers", f"{work}/rejected", f"{work}/checkpoint")
    query.awaitTermination()
    return read_answers(spark, f"{work}/answers")


_SQL = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a job returns, over the input tables registered as views."""
    return (_SQL / f"{name}.sql").read_text()


__all__ = [name for name in globals() if name.endswith("_job")] + ["RunFailed", "StopRun"]
