"""The daily rollup on hand-made trips covering its edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripline.operators import rollup
from tripline.schemas import ROLLUP_SCHEMA, TRIP_SCHEMA
from tripline.sources.trips import conform_schema

TS = dt.datetime


def trips_of(spark, rows):
    """Made-up trips: (pickup, passenger_count, trip_distance, source_file)."""
    df = spark.createDataFrame(
        rows, "tpep_pickup_datetime timestamp_ntz, passenger_count double, trip_distance double, source_file string"
    )
    return conform_schema(df, TRIP_SCHEMA)


EDGE_ROWS = [
    (TS(2024, 1, 1, 0, 0), 1.0, 1.5, "a"),
    (TS(2024, 1, 1, 23, 59, 59, 999999), 2.0, 2.5, "b"),
    (TS(2024, 1, 2, 0, 0), None, 7.25, "a"),
    (TS(2024, 1, 2, 8, 0), 4.0, None, "a"),
    (None, 9.0, 99.0, "a"),
    (TS(2002, 12, 31, 22, 0), 1.0, 0.63, "a"),
    (TS(2024, 2, 29, 12, 0), 0.0, 0.0, "a"),
    (TS(2024, 2, 29, 13, 0), 1.0, -1.0, "b"),
    (TS(2024, 3, 10, 2, 30), 2.0, 3.0, "a"),
    (TS(2024, 3, 10, 2, 30), 2.0, 3.0, "a"),
    (TS(2024, 4, 1, 0, 0), 2.94, 1.005, "a"),
    (TS(2024, 4, 2, 0, 0), 2.96, 0.125, "a"),
    (TS(2024, 4, 3, 0, 0), None, 1.0, "a"),
    (TS(2024, 4, 4, 0, 0), 1.0, None, "a"),
]

EXPECTED = {
    dt.date(2024, 1, 1): (3, 4.0, 2.5),
    dt.date(2024, 1, 2): (4, 7.25, 7.25),
    dt.date(2002, 12, 31): (1, 0.63, 0.63),
    dt.date(2024, 2, 29): (1, -1.0, 0.0),
    dt.date(2024, 3, 10): (4, 6.0, 3.0),
    dt.date(2024, 4, 1): (2, 1.01, 1.01),
    dt.date(2024, 4, 2): (3, 0.13, 0.13),
    dt.date(2024, 4, 3): (None, 1.0, 1.0),
    dt.date(2024, 4, 4): (1, None, None),
}


def as_dict(df):
    return {r["date"]: (r["passengers"], r["distance"], r["max_trip_distance"]) for r in df.collect()}


def test_edge_cases(spark):
    assert as_dict(rollup.daily_rollup(trips_of(spark, EDGE_ROWS))) == EXPECTED


def test_schema_and_empty_input(spark):
    out = rollup.daily_rollup(trips_of(spark, []))
    assert out.schema == ROLLUP_SCHEMA or [f.dataType for f in out.schema] == [f.dataType for f in ROLLUP_SCHEMA]
    assert out.columns == [f.name for f in ROLLUP_SCHEMA.fields]
    assert out.count() == 0


def test_wall_clock_date_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = as_dict(rollup.daily_rollup(trips_of(spark, EDGE_ROWS)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out == EXPECTED


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_result_does_not_depend_on_split(spark, parts):
    base = trips_of(spark, EDGE_ROWS * 5)
    assert as_dict(rollup.daily_rollup(base.repartition(parts))) == as_dict(rollup.daily_rollup(base.coalesce(1)))


def test_partials_per_file_combine_to_the_whole(spark):
    base = trips_of(spark, EDGE_ROWS)
    per_file = rollup.daily_partials(base, ["source_file"])
    combined = rollup.finish_rollup(rollup.combine_partials(per_file))
    assert as_dict(combined) == EXPECTED


def test_date_bounds_and_empty_bounds(spark):
    row = rollup.date_bounds(trips_of(spark, EDGE_ROWS)).first()
    assert (row["first_date"], row["end_date"]) == (dt.date(2002, 12, 31), dt.date(2024, 4, 5))
    empty = rollup.date_bounds(trips_of(spark, [(None, 1.0, 1.0, "a")])).first()
    assert (empty["first_date"], empty["end_date"]) == (None, None)


def test_half_open_filter_bounds(spark):
    rows = [
        (TS(2024, 1, 31, 23, 59, 59), 1.0, 1.0, "a"),
        (TS(2024, 2, 1, 0, 0), 1.0, 1.0, "a"),
        (TS(2024, 2, 29, 23, 59, 59, 999999), 1.0, 1.0, "a"),
        (TS(2024, 3, 1, 0, 0), 1.0, 1.0, "a"),
        (None, 1.0, 1.0, "a"),
    ]
    kept = rollup.filter_half_open(trips_of(spark, rows), "2024-02-01", "2024-03-01")
    assert sorted(r["tpep_pickup_datetime"] for r in kept.collect()) == [
        TS(2024, 2, 1, 0, 0), TS(2024, 2, 29, 23, 59, 59, 999999)
    ]


def test_null_pickups_are_the_rows_the_rollup_drops(spark):
    base = trips_of(spark, EDGE_ROWS)
    assert rollup.null_pickups(base).count() + rollup.filter_half_open(base).count() == base.count()


def test_per_file_rollup_counts_rows(spark):
    out = rollup.daily_rollup_per_file(trips_of(spark, EDGE_ROWS))
    row = out.where((F.col("source_file") == "a") & (F.col("date") == dt.date(2024, 3, 10))).first()
    assert (row["trips"], row["passengers"], row["distance"]) == (2, 4, 6.0)


@pytest.mark.parametrize("values,expected", [
    ([1.005], 1.01),
    ([0.125], 0.13),
    ([0.0049999, 0.0000001], 0.01),
    ([0.1] * 10, 1.0),
    ([0.1, 0.2], 0.3),
    ([1e10 + 0.005, -1e10], 0.01),
    ([0.12345674, 0.00000001], 0.12),
    ([-1.005], -1.01),
    ([2.675, 2.675, -0.005], 5.35),
])
def test_exact_sums_round_half_up_on_decimal_forms(spark, values, expected):
    rows = [(TS(2024, 5, 1, 12), 1.0, v, "a") for v in values]
    out = rollup.daily_rollup(trips_of(spark, rows)).first()
    assert out["distance"] == expected


def test_exact_passenger_sum_boundary(spark):
    rows = [(TS(2024, 5, 1, 12), v, 1.0, "a") for v in (2.9, 0.04, 0.01, 1e-7, -1e-7)]
    assert rollup.daily_rollup(trips_of(spark, rows)).first()["passengers"] == 3
