"""Many run requests at once: per-request rollups, publishing and replays.

Thousands of runs often ask for overlapping months.  Rolling up each run on its
own would read the same trip rows again and again; joining trips to runs would
copy every trip once per run.  Instead trips are reduced once to exact partial
sums per (file, day) - a table bounded by files times days, whatever the trip
volume - and runs are joined to those partials through the months they fetch.
Exact partial sums make the result identical to rolling up each run's rows
directly.

Replays of runs that each replace or upsert the table are computed in one pass
from the same per-run rollups, instead of one table rewrite per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.dates import range_name
from tripline.functions.ids import random_row_id
from tripline.operators.loads import replay_upserts
from tripline.operators.requests import month_manifest, with_host_status
from tripline.operators.rollup import combine_partials, daily_partials, finish_rollup
from tripline.schemas import ALL_VALUE_KEYS, MEASURES, STORED_COLUMNS
from tripline.workspace import shared_root


def order_key() -> Column:
    """Submission order of runs: by ``submitted_at``, then ``run_id``."""
    return F.struct(F.col("submitted_at"), F.col("run_id"))


def fetched_months(valid_runs: DataFrame, catalog: DataFrame, base_url: str) -> DataFrame:
    """``run_id, file_name`` for every month a valid run fetches."""
    manifest = month_manifest(valid_runs.select("run_id", "start_date", "end_date"), base_url)
    return with_host_status(manifest, catalog).where("fetched").select("run_id", "file_name")


def file_day_partials(trips: DataFrame, file_col: str = "source_file", materialize: bool = True) -> DataFrame:
    """Exact partial aggregates per (file, pickup day): the only pass over trip rows.

    The result is bounded by files times days whatever the trip volume.  With
    ``materialize`` it is checkpointed to the shared checkpoint folder, so
    every later use (per-run rollups, success checks, replays) reads this small
    table instead of scanning trips again, and its lineage is cut.
    """
    partials = daily_partials(trips, [file_col]).withColumnRenamed(file_col, "file_name")
    if not materialize:
        return partials
    shared_root(trips.sparkSession)
    return partials.checkpoint(eager=True)


def rollup_per_run(valid_runs: DataFrame, catalog: DataFrame, partials: DataFrame, base_url: str) -> DataFrame:
    """``run_id, date, passengers, distance, max_trip_distance`` for every valid run.

    ``partials`` are per (file, day), from ``file_day_partials``.  Each run's
    rows are the trip rows of its fetched months; the requested dates never
    filter rows.  Runs with no fetched month or no trips give no rows.

    Runs that fetch the same files share one rollup, so what is added up grows with
    the ranges asked for, not with the number of runs.
    """
    runs = fetched_months(valid_runs, catalog, base_url).groupBy("run_id").agg(F.sort_array(F.collect_list("file_name")).alias("files"))
    fetched = runs.select("files").distinct().select("files", F.explode("files").alias("file_name"))
    rolled = finish_rollup(combine_partials(fetched.join(partials, "file_name"), ["files"]), ["files"])
    days = rolled.groupBy("files").agg(F.collect_list(F.struct("date", *MEASURES)).alias("days"))
    return runs.join(days, "files").select("run_id", F.inline("days"))


def runs_with_trips(valid_runs: DataFrame, catalog: DataFrame, partials: DataFrame, base_url: str) -> DataFrame:
    """``run_id`` of the runs whose rollup has rows, told from the files they fetch without rolling them up."""
    files = partials.select("file_name").distinct()
    return fetched_months(valid_runs, catalog, base_url).join(files, "file_name", "left_semi").select("run_id").distinct()


def successful_runs(per_run: DataFrame, valid_runs: DataFrame) -> DataFrame:
    """The runs in ``per_run``, which have a non-empty rollup (hence at least one fetched month), with their order."""
    return (
        per_run.select("run_id").distinct()
        .join(valid_runs.select("run_id", "submitted_at", "start_date", "end_date", "cloud_provider"), "run_id")
        .withColumn("file_name", range_name("start_date", "end_date"))
        .withColumn("order", order_key())
    )


def last_run_per_name(successes: DataFrame) -> DataFrame:
    """The last successful run of each published name: ``file_name, run_id``."""
    return successes.groupBy("file_name").agg(F.max("order").alias("last")).select(
        "file_name", F.col("last.run_id").alias("run_id")
    )


def last_name(successes: DataFrame) -> str | None:
    """The published name of the last successful run, or None when no run succeeds.

    One aggregate row reaches the driver.
    """
    return successes.agg(F.max_by("file_name", "order").alias("name")).first()["name"]


def published_rollups(per_run: DataFrame, valid_runs: DataFrame) -> DataFrame:
    """What every published name holds after all runs: the last successful run's rollup.

    Columns ``file_name`` plus the stored columns, with fresh random ids.
    """
    winners = last_run_per_name(successful_runs(per_run, valid_runs))
    return per_run.join(winners, "run_id").select(
        "file_name", "date", "passengers", "distance", "max_trip_distance", random_row_id().alias("uuid")
    )


def history_of(published: DataFrame, successes: DataFrame) -> DataFrame:
    """Every day of the published results once, each from the latest run that covers it.

    ``published`` holds the stored columns and ``file_name``, and ``successes`` the runs
    that published (see :func:`successful_runs`).  A result counts only for dates in the
    months of its name; of several for one date, that of the last run in submission order
    wins.  Late rows and stray years outside those months are left out.
    """
    latest = successes.groupBy("file_name").agg(F.max("order").alias("order"))
    months = [F.to_date(F.regexp_extract("file_name", r"^analytics-([0-9]{6})-([0-9]{6})", i), "yyyyMM") for i in (1, 2)]
    covered = published.where(F.col("date").between(months[0], F.last_day(months[1])))
    row = F.struct(*[c for c in STORED_COLUMNS if c != "date"], "file_name")
    return (
        covered.join(latest, "file_name").groupBy("date").agg(F.max_by(row, "order").alias("row"))
        .select("date", "row.*").select(*STORED_COLUMNS, "file_name")
    )


def replay_replacements(per_run: DataFrame, valid_runs: DataFrame, initial: DataFrame) -> DataFrame:
    """The table after runs that each replace it, in submission order.

    It holds the rollup of the last successful run, with fresh ids, or stays
    ``initial`` when no run succeeds.
    """
    successes = successful_runs(per_run, valid_runs)
    last = successes.select(F.max("order").alias("o")).scalar()
    any_success = successes.select((F.count(F.lit(1)) > 0).alias("x")).scalar()
    last_rows = (
        per_run.join(successes.select("run_id", "order"), "run_id")
        .where(F.col("order") == last)
        .select("date", "passengers", "distance", "max_trip_distance", random_row_id().alias("uuid"))
    )
    kept = initial.select(*STORED_COLUMNS).where(~any_success)
    return last_rows.unionByName(kept)


def replay_upsert_runs(per_run: DataFrame, valid_runs: DataFrame, initial: DataFrame,
                       keys: list[str] | None = None) -> DataFrame:
    """The table after runs that each upsert their rollup on ``keys``, in submission order.

    Each run deletes table rows equal to one of its rows on every key (a NULL
    equals nothing) and inserts its rows with fresh ids; old rows keep theirs.
    """
    keys = keys or ALL_VALUE_KEYS
    batches = per_run.join(
        valid_runs.select("run_id", order_key().alias("seq")), "run_id"
    ).select("date", "passengers", "distance", "max_trip_distance", "seq")
    return replay_upserts(initial.select(*STORED_COLUMNS), batches, keys, "seq",
                          fresh={"uuid": random_row_id()})


def run_outcomes(valid_runs: DataFrame, manifest_status: DataFrame, per_run: DataFrame) -> DataFrame:
    """A log of every valid run: months asked and served, batch days, success, name and load.

    ``manifest_status`` is the manifest with host status (``with_host_status``)
    and ``per_run`` the per-run rollups.  A run succeeds when it has a
    non-empty rollup, which needs at least one fetched month.
    """
    from tripline.operators.requests import fetch_outcome, provider_routing

    days = per_run.groupBy("run_id").agg(F.count(F.lit(1)).alias("batch_days"))
    routes = provider_routing(valid_runs).select("run_id", "load_mode")
    return (
        valid_runs.select("run_id", "submitted_at", "cloud_provider",
                          range_name("start_date", "end_date").alias("file_name"))
        .join(routes, "run_id")
        .join(fetch_outcome(valid_runs, manifest_status).select("run_id", "months_requested", "months_fetched"),
              "run_id")
        .join(days, "run_id", "left")
        .select(
            "run_id", "submitted_at", "cloud_provider", "load_mode", "file_name",
            "months_requested", "months_fetched",
            F.coalesce("batch_days", F.lit(0)).cast("bigint").alias("batch_days"),
            (F.coalesce("batch_days", F.lit(0)) > 0).alias("succeeded"),
        )
    )
