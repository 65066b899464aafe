"""Dates, ids, request validation, month manifests and fetch outcomes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripline.functions.dates import parse_iso_date, range_file_name, range_name
from tripline.functions.ids import is_uuid_v4, keyed_row_id, random_row_id
from tripline.operators import requests

D = dt.date


@pytest.mark.parametrize("start,end,months", [
    ("2024-01-01", "2024-05-01", ["2024-01", "2024-02", "2024-03", "2024-04"]),
    ("2024-01-01", "2024-01-30", []),
    ("2024-01-31", "2024-01-31", ["2024-01"]),
    ("2024-01-15", "2024-02-29", ["2024-01", "2024-02"]),
    ("2024-02-01", "2024-02-28", []),
    ("2023-12-31", "2024-01-31", ["2023-12", "2024-01"]),
    ("2024-05-01", "2024-01-01", []),
])
def test_month_selection(spark, start, end, months):
    ranges = spark.createDataFrame([(1, D.fromisoformat(start), D.fromisoformat(end))],
                                   "run_id long, start_date date, end_date date")
    got = requests.month_manifest(ranges, "https://host/trip-data").orderBy("month").collect()
    assert [r["month"] for r in got] == months
    assert all(r["url"] == f"https://host/trip-data/yellow_tripdata_{r['month']}.parquet" for r in got)


@pytest.mark.parametrize("text,ok", [
    ("2024-01-01", True), ("2024-02-29", True), ("2023-02-29", False), ("2024-02-30", False),
    ("2024/01/01", False), ("2024-1-5", False), (" 2024-01-01", False), ("2024-01-01 ", False),
    ("２０２４-01-01", False), ("2024-01-01T00:00:00", False), ("", False), (None, False),
    ("0000-01-01", False), ("9999-12-31", True), ("2024-13-01", False), ("x" * 5000, False),
])
def test_strict_iso_dates(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_date("t").alias("d")).first()["d"]
    assert (got is not None) == ok
    assert requests.parse_date_text(text) == got
    if ok:
        assert got.isoformat() == text


def test_single_run_parameters():
    assert requests.check_run_parameters(None, None, None) == (D(2024, 1, 1), D(2024, 5, 1), "Google Cloud Platform")
    with pytest.raises(ValueError, match="end_date"):
        requests.check_run_parameters("2024-01-01", "2024-02-30", "Amazon Web Services")
    with pytest.raises(ValueError, match="cloud_provider"):
        requests.check_run_parameters("2024-01-01", "2024-02-01", "Azure")


def test_range_names(spark):
    assert range_file_name("2024-01-01", "2024-05-01") == "analytics-202401-202405.parquet"
    row = spark.createDataFrame([(D(2024, 5, 22), D(2024, 5, 16))], "s date, e date").select(
        range_name("s", "e").alias("n")).first()
    assert row["n"] == "analytics-202405-202405.parquet"


def test_keyed_id_is_md5_of_the_date(spark):
    row = spark.createDataFrame([(D(2024, 1, 1),)], "d date").select(keyed_row_id("d").alias("u")).first()
    assert row["u"] == "f867f4b1-ba30-bf4b-bed3-42c32b89110c"


def test_random_ids_are_unique_v4_and_differ_between_runs(spark):
    def run():
        return spark.range(2000).repartition(4).select(random_row_id().alias("u"))

    first_run = run()
    first = [r["u"] for r in first_run.collect()]
    again = [r["u"] for r in first_run.collect()]
    second = [r["u"] for r in run().collect()]
    assert len(set(first)) == 2000 and set(first).isdisjoint(second)
    assert sorted(first) == sorted(again)
    assert first_run.where(~is_uuid_v4("u")).count() == 0


def run_requests_of(spark, rows):
    """Made-up run requests: (run_id, start_date, end_date, cloud_provider)."""
    return spark.createDataFrame(
        [(i, dt.datetime(2024, 6, 1, 0, 0, i), s, e, p) for i, s, e, p in rows],
        "run_id long, submitted_at timestamp_ntz, start_date string, end_date string, cloud_provider string",
    )


def test_run_request_defaults_and_reasons(spark):
    rows = [
        (1, None, None, None),
        (2, "2024/01/01", "2024-13-01", "Nope"),
        (3, "2024-01-01", "2024-02-30", "Amazon Web Services"),
        (4, "2024-01-01", "2024-02-01", "amazon web services"),
        (5, "2024-05-01", "2024-01-01", "Amazon Web Services"),
        (6, "2024-01-01", "2024-03-01", " Google Cloud Platform"),
    ]
    got = {r["run_id"]: r for r in requests.validate_run_requests(run_requests_of(spark, rows)).collect()}
    assert (got[1]["is_valid"], got[1]["start_date"], got[1]["end_date"], got[1]["cloud_provider"]) == (
        True, D(2024, 1, 1), D(2024, 5, 1), "Google Cloud Platform")
    assert (got[2]["reason"], got[2]["start_date"], got[2]["end_date"], got[2]["cloud_provider"]) == (
        "start_date", None, None, None)
    assert got[3]["reason"] == "end_date" and got[3]["start_date"] == D(2024, 1, 1)
    assert got[4]["reason"] == "cloud_provider"
    assert got[5]["is_valid"] and got[5]["reason"] is None
    assert got[6]["reason"] == "cloud_provider"


def test_analytics_request_defaults_and_reasons(spark):
    rows = [
        (1, "Amazon Web Services", "2023-01-01", "2023-12-31", None, None),
        (2, None, "2023-01-01", "2023-12-31", 1, 50),
        (3, "Google Cloud Platform", None, "2023-12-31", 1, 50),
        (4, "Google Cloud Platform", "2023-01-01", "2023-1-31", 1, 50),
        (5, "Google Cloud Platform", "2023-01-01", "2023-12-31", 0, 50),
        (6, "Google Cloud Platform", "2023-01-01", "2023-12-31", 1, 101),
        (7, "Google Cloud Platform", "2023-12-31", "2023-01-01", -1, 0),
        (8, "Google Cloud Platform", "2023-01-01", "2023-12-31", 3, 100),
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 7, 1), p, s, e, pg, sz) for i, p, s, e, pg, sz in rows],
        "request_id long, received_at timestamp_ntz, cloud_provider string, start_date string, end_date string, "
        "page long, size long",
    )
    got = {r["request_id"]: r for r in requests.validate_analytics_requests(df).collect()}
    assert (got[1]["is_valid"], got[1]["page"], got[1]["size"]) == (True, 1, 50)
    assert [got[i]["reason"] for i in range(2, 9)] == [
        "cloud_provider", "start_date", "end_date", "page", "size", "page", None]


def test_routing_and_names(spark):
    valid = requests.valid_run_requests(run_requests_of(spark, [
        (1, "2024-01-01", "2024-05-01", "Google Cloud Platform"),
        (2, "2024-01-01", "2024-05-01", "Amazon Web Services"),
    ]))
    routes = {r["run_id"]: r["load_mode"] for r in requests.provider_routing(valid).collect()}
    names = {r["run_id"]: r["file_name"] for r in requests.published_names(valid).collect()}
    assert routes == {1: "overwrite", 2: "upsert"}
    assert names == {1: "analytics-202401-202405.parquet", 2: "analytics-202401-202405.parquet"}


def test_fetch_outcome_and_strict_keep(spark):
    valid = requests.valid_run_requests(run_requests_of(spark, [
        (1, "2024-01-01", "2024-05-01", "Google Cloud Platform"),
        (2, "2024-01-01", "2024-01-30", "Google Cloud Platform"),
        (3, "2025-01-01", "2025-03-31", "Google Cloud Platform"),
    ]))
    catalog = spark.createDataFrame(
        [(f"https://h/yellow_tripdata_2024-0{m}.parquet", 200 if m != 3 else 403) for m in range(1, 5)],
        "url string, http_status int",
    )
    status = requests.with_host_status(requests.month_manifest(valid, "https://h"), catalog)
    out = {r["run_id"]: r for r in requests.fetch_outcome(valid, status).collect()}
    assert (out[1]["months_requested"], out[1]["months_fetched"], out[1]["missing"], out[1]["fails"]) == (
        4, 3, ["2024-03"], False)
    assert (out[2]["months_requested"], out[2]["fails"]) == (0, True)
    assert (out[3]["months_fetched"], out[3]["missing"], out[3]["fails"]) == (
        0, ["2025-01", "2025-02", "2025-03"], True)
    assert requests.keep_fetched(status).count() == 3
    with pytest.raises(ValueError):
        requests.keep_fetched(status, strict=True)
    assert status.where(F.col("url").contains("2025")).select("http_status").distinct().first()[0] == 404
