"""Properties of the rollup against an exact decimal brute force, on generated trips."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripline.operators import rollup
from tripline.schemas import TRIP_SCHEMA
from tripline.sources.trips import conform_schema

DAY0 = dt.datetime(2024, 2, 28, 12, 0)

values = st.one_of(
    st.none(),
    st.decimals(min_value=-50, max_value=300000, places=3, allow_nan=False, allow_infinity=False),
)
counts = st.one_of(st.none(), st.decimals(min_value=0, max_value=9, places=2, allow_nan=False,
                                          allow_infinity=False))
rows = st.lists(st.tuples(st.integers(0, 3), counts, values), min_size=1, max_size=40)


def as_float(d):
    return None if d is None else float(d)


def half_up(d: Decimal, places: str) -> Decimal:
    return d.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def brute(trips):
    """Exact per-day totals from each value's shortest decimal form."""
    out = {}
    for day, count, dist in trips:
        out.setdefault(day, []).append((count, dist))
    result = {}
    for day, items in out.items():
        cs = [Decimal(repr(c)) for c, _ in items if c is not None]
        ds = [Decimal(repr(d)) for _, d in items if d is not None]
        passengers = int(half_up(sum(cs), "0.1")) if cs else None
        distance = float(half_up(sum(ds), "0.01")) if ds else None
        longest = float(half_up(Decimal(repr(max(float(d) for d in ds))), "0.01")) if ds else None
        result[DAY0.date() + dt.timedelta(days=day)] = (passengers, distance, longest)
    return result


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(1, 5))
def test_rollup_is_exact_and_split_free(spark, generated, parts):
    trips = [(day, as_float(c), as_float(d)) for day, c, d in generated]
    df = spark.createDataFrame(
        [(DAY0 + dt.timedelta(days=day), c, d, "f") for day, c, d in trips],
        "tpep_pickup_datetime timestamp_ntz, passenger_count double, trip_distance double, source_file string",
    )
    out = rollup.daily_rollup(conform_schema(df, TRIP_SCHEMA).repartition(parts))
    got = {r["date"]: (r["passengers"], r["distance"], r["max_trip_distance"]) for r in out.collect()}
    assert got == brute(trips)
