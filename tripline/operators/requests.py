"""Run and read requests: validation, defaults, routing, month manifests.

Requests arrive as typed by people: dates may be malformed, ranges reversed,
providers misspelt.  Validation never drops a request; it marks it invalid and
names the first failing field, so rejected requests can be set aside.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.dates import (
    month_ends_between,
    month_label,
    parse_iso_date,
    range_name,
    trip_file_name,
)
from tripline.schemas import (
    DEFAULT_END,
    DEFAULT_PAGE,
    DEFAULT_PROVIDER,
    DEFAULT_SIZE,
    DEFAULT_START,
    LOAD_MODES,
    MAX_SIZE,
    PROVIDERS,
)


_ISO_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_date_text(text: str | None) -> dt.date | None:
    """The same strict ``YYYY-MM-DD`` rule as ``parse_iso_date``, for one value on the driver."""
    if text is None or len(text) != 10 or not _ISO_DATE_TEXT.fullmatch(text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def check_run_parameters(start: str | None, end: str | None, provider: str | None) -> tuple:
    """Check one run's parameters as the run form does, with its defaults.

    Returns ``(start_date, end_date, cloud_provider)``; raises ``ValueError``
    naming the first failing field.  Used before a single run starts, where a
    Spark job for one row would cost more than the run's own checks.
    """
    start_d = parse_date_text(DEFAULT_START if start is None else start)
    end_d = parse_date_text(DEFAULT_END if end is None else end)
    provider = DEFAULT_PROVIDER if provider is None else provider
    for name, ok in (("start_date", start_d is not None), ("end_date", end_d is not None),
                     ("cloud_provider", provider in PROVIDERS)):
        if not ok:
            raise ValueError(f"invalid run parameter: {name}")
    return start_d, end_d, provider


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, NULL when all pass."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return reason


def _provider_ok(p: Column) -> Column:
    return F.coalesce(p.isin(*PROVIDERS), F.lit(False))


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """Check run parameters as the run form does and apply its defaults.

    NULL fields take the defaults 2024-01-01, 2024-05-01 and Google Cloud
    Platform.  Dates must be strict ``YYYY-MM-DD``; the provider must match
    exactly.  A reversed range is valid.  Returns ``run_id, is_valid, reason,
    start_date, end_date, cloud_provider`` plus ``submitted_at``; parsed values
    are NULL where their field failed.
    """
    start_text = F.coalesce(F.col("start_date"), F.lit(DEFAULT_START))
    end_text = F.coalesce(F.col("end_date"), F.lit(DEFAULT_END))
    provider = F.coalesce(F.col("cloud_provider"), F.lit(DEFAULT_PROVIDER))
    start, end = parse_iso_date(start_text), parse_iso_date(end_text)
    checks = [
        ("start_date", start.isNotNull()),
        ("end_date", end.isNotNull()),
        ("cloud_provider", _provider_ok(provider)),
    ]
    reason = _first_failure(checks)
    return requests.select(
        "run_id",
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.when(_provider_ok(provider), provider).alias("cloud_provider"),
        "submitted_at",
    )


def valid_run_requests(requests: DataFrame) -> DataFrame:
    """Only the valid run requests, with parsed dates and provider."""
    return validate_run_requests(requests).where("is_valid").drop("is_valid", "reason")


def validate_analytics_requests(requests: DataFrame) -> DataFrame:
    """Check read requests as the endpoint does and apply the page defaults.

    The provider must match exactly and both dates are required and strict.
    Page defaults to 1 and must be at least 1; size defaults to 50 and must be
    1 to 100.  Returns ``request_id, is_valid, reason, page, size`` plus the
    parsed ``start_date, end_date, cloud_provider`` and ``received_at``.
    """
    provider = F.col("cloud_provider")
    start, end = parse_iso_date("start_date"), parse_iso_date("end_date")
    page = F.coalesce(F.col("page"), F.lit(DEFAULT_PAGE).cast("bigint"))
    size = F.coalesce(F.col("size"), F.lit(DEFAULT_SIZE).cast("bigint"))
    checks = [
        ("cloud_provider", _provider_ok(provider)),
        ("start_date", start.isNotNull()),
        ("end_date", end.isNotNull()),
        ("page", page >= 1),
        ("size", (size >= 1) & (size <= MAX_SIZE)),
    ]
    reason = _first_failure(checks)
    return requests.select(
        "request_id",
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
        page.alias("page"),
        size.alias("size"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.when(_provider_ok(provider), provider).alias("cloud_provider"),
        "received_at",
    )


def valid_analytics_requests(requests: DataFrame) -> DataFrame:
    """Only the valid read requests, with defaults applied."""
    return validate_analytics_requests(requests).where("is_valid").drop("is_valid", "reason")


def provider_routing(valid_runs: DataFrame) -> DataFrame:
    """The load each valid run takes: overwrite for Google Cloud, upsert for Amazon."""
    mode = F.lit(None).cast("string")
    for provider, load in LOAD_MODES.items():
        mode = F.when(F.col("cloud_provider") == provider, F.lit(load)).otherwise(mode)
    return valid_runs.select("run_id", "cloud_provider", mode.alias("load_mode"))


def published_names(valid_runs: DataFrame) -> DataFrame:
    """The name each run's result is published under, from its requested dates."""
    return valid_runs.select("run_id", range_name("start_date", "end_date").alias("file_name"))


def month_manifest(ranges: DataFrame, base_url: str, key: str = "run_id") -> DataFrame:
    """One row per range and month whose last day lies in the range.

    ``ranges`` holds ``key, start_date, end_date`` as dates.  Each month gets its
    ``YYYY-MM`` label, its file name and its URL under ``base_url``.
    """
    months = ranges.select(
        key, F.explode(month_ends_between("start_date", "end_date")).alias("month_start")
    )
    label = month_label("month_start")
    return months.select(
        key,
        label.alias("month"),
        trip_file_name(label).alias("file_name"),
        F.concat(F.lit(base_url.rstrip("/") + "/"), trip_file_name(label)).alias("url"),
    )


def with_host_status(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the status the file host answers for each URL; unlisted URLs answer 404.

    ``catalog`` holds ``url, http_status``.  The catalog has one row per monthly
    file the host knows, so the join is against a small, bounded side that the
    adaptive planner broadcasts when its measured size allows.
    """
    status = catalog.select("url", F.col("http_status").cast("int").alias("http_status"))
    return (
        manifest.join(status, "url", "left")
        .withColumn("http_status", F.coalesce(F.col("http_status"), F.lit(404)))
        .withColumn("fetched", F.col("http_status") == 200)
    )


def keep_fetched(manifest_status: DataFrame, strict: bool = False) -> DataFrame:
    """Only the months whose file was fetched.

    With ``strict`` a missing month anywhere is an error.  Requests left with no
    fetched month give no rows here; ``fetch_outcome`` reports them as failed.
    """
    if strict and not manifest_status.where(~F.col("fetched")).isEmpty():
        raise ValueError("some requested monthly files were not fetched")
    return manifest_status.where("fetched")


def fetch_outcome(valid_runs: DataFrame, manifest_status: DataFrame, key: str = "run_id") -> DataFrame:
    """Per valid run: months requested, months fetched, missing months, and whether it fails."""
    per_run = manifest_status.groupBy(key).agg(
        F.count(F.lit(1)).alias("months_requested"),
        F.count_if("fetched").alias("months_fetched"),
        F.array_sort(F.collect_list(F.when(~F.col("fetched"), F.col("month")))).alias("missing"),
    )
    return (
        valid_runs.select(key)
        .join(per_run, key, "left")
        .select(
            key,
            F.coalesce("months_requested", F.lit(0)).cast("int").alias("months_requested"),
            F.coalesce("months_fetched", F.lit(0)).cast("int").alias("months_fetched"),
            F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
            (F.coalesce("months_fetched", F.lit(0)) == 0).alias("fails"),
        )
    )
