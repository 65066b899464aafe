"""Physical plans: one scan, one exchange, pushed filters, pruned columns, no Python."""

from __future__ import annotations

import re

import pytest

from tripline.operators import rollup
from tripline.plans import jobs
from tripline.sources.tables import trips


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_is_one_exchange_without_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_of(rollup.daily_rollup(trips(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert text.count("FileScan parquet") == 2
    assert "HashAggregate" in text and "partial_sum" in text


def test_rollup_reads_only_three_columns(spark, sf001):
    text = plan_of(rollup.daily_rollup(trips(spark, sf001)))
    for line in text.splitlines():
        if "FileScan parquet" in line:
            schema = line.split("ReadSchema: ")[1]
            assert "tpep_pickup_datetime" in schema and "trip_distance" in schema
            assert "fare_amount" not in schema and "vendor_id" not in schema


def test_half_open_filter_reaches_the_scan(spark, sf001):
    df = rollup.daily_rollup(rollup.filter_half_open(trips(spark, sf001), "2024-01-01", "2024-05-01"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        scans = [line for line in plan_of(df).splitlines() if "FileScan parquet" in line]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scans and all("GreaterThanOrEqual(tpep_pickup_datetime" in s for s in scans)
    assert all("LessThan(tpep_pickup_datetime" in s for s in scans)

TRIP_JOBS = [
    jobs.daily_rollup_job, jobs.daily_rollup_per_file_job, jobs.date_bounds_per_file_job,
    jobs.days_split_across_files_job, jobs.late_rows_per_day_job, jobs.reconcile_batch_with_table_job,
    jobs.rollup_per_run_request_job, jobs.run_outcomes_job, jobs.repeated_trip_rows_job,
]


@pytest.mark.parametrize("job", TRIP_JOBS, ids=[j.__name__ for j in TRIP_JOBS])
def test_trip_tables_are_scanned_once_and_never_cross_joined(spark, sf001, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_of(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = re.findall(r"FileScan parquet [^\n]*/(trip_records(?:_legacy)?)\.parquet", text)
    assert sorted(scans) == ["trip_records", "trip_records_legacy"]
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text
