"""Which trip rows are set aside, and why.  The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tripline.operators.trust import repeated_copies, set_aside, trusted_rollup
from tripline.schemas import TRIP_SCHEMA

FILE = "yellow_tripdata_2024-05.parquet"


def trip(start, minutes, miles, file=FILE, **other):
    pickup = None if start is None else dt.datetime(2024, *start)
    dropoff = None if pickup is None or minutes is None else pickup + dt.timedelta(minutes=minutes)
    values = {"source_file": file, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff,
              "trip_distance": miles, "passenger_count": 1.0, **other}
    return tuple(values.get(f.name) for f in TRIP_SCHEMA.fields)


def test_each_fault_has_its_reason(spark):
    good = trip((5, 2, 8), 10, 2.0)
    rows = [
        good, good, good, trip((5, 2, 8), 10, 2.0, vendor_id=2), trip((4, 30, 23), 60, 100.0), trip((5, 31, 23, 59), 0, 0.0),
        trip(None, None, 1.0), trip((5, 3, 8), None, 1.0),
        trip((4, 29, 23), 9, 1.0), trip((6, 1, 0), 9, 1.0), trip((5, 3, 8), 9, 1.0, file="trips.parquet"),
        trip((5, 3, 8), -1, -1.0), trip((5, 3, 8), 5, None), trip((5, 3, 8), 5, -0.5),
        trip((5, 3, 8), 0, 0.1), trip((5, 3, 8), 60, 100.5),
    ]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    aside = set_aside(trips).cache()
    reasons = sorted(r.reason for r in aside.collect())
    assert reasons == sorted(["repeat"] * 2 + ["no_time"] * 2 + ["wrong_month"] * 3 + ["wrong_order"] + ["bad_distance"] * 2 + ["too_fast"] * 2)
    days = {(r.date.month, r.date.day): tuple(r)[1:] for r in trusted_rollup(trips, aside).collect()}
    assert days == {
        (5, 2): (2, 2, 2, 4.0, 2.0), (4, 30): (1, 0, 1, 100.0, 100.0), (5, 31): (1, 0, 1, 0.0, 0.0),
        (4, 29): (0, 1, None, None, None), (6, 1): (0, 1, None, None, None), (5, 3): (0, 7, None, None, None),
    }
    aside.unpersist()
    assert trusted_rollup(trips.limit(0), set_aside(trips.limit(0))).collect() == []


def test_copies_are_told_by_all_columns_after_one_hash(spark):
    # The first two rows differ, though nulls don't enter Spark's hash of a row.
    rows = [(1, None), (None, 1), (2, 2), (2, 2), (2, 2), (None, None), (None, None)]
    copies = repeated_copies(spark.createDataFrame(rows, "a int, b int"))
    assert sorted(map(tuple, copies.collect()), key=str) == sorted([(2, 2), (2, 2), (None, None)], key=str)
    # Once to count the hashes and once to find their rows: what is shuffled has one hash a row.
    assert copies._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(") == 2
