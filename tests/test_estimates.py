"""The sampled preview and the passenger forecast against brute-force answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripline.operators import forecast, rollup
from tripline.sources.tables import table, trips
from tripline.sources.trips import conform_schema
from tripline.schemas import STORED_SCHEMA


def test_full_sample_is_the_exact_rollup(spark, sf001):
    t = trips(spark, sf001)
    exact = {r["date"]: r for r in rollup.daily_rollup(t).collect()}
    full = forecast.sampled_rollup(t, fraction=1.0).collect()
    assert len(full) == len(exact)
    for r in full:
        e = exact[r["date"]]
        assert r["sampled_trips"] == r["estimated_trips"]
        assert abs(r["estimated_distance"] - (e["distance"] or 0.0)) < 0.01
        assert r["longest_sampled_trip"] == e["max_trip_distance"]


def test_sample_estimates_the_total(spark, sf01):
    t = trips(spark, sf01)
    total = t.where(F.col("tpep_pickup_datetime").isNotNull()).count()
    est = forecast.sampled_rollup(t, fraction=0.2, seed=3).agg(F.sum("estimated_trips")).first()[0]
    assert abs(est - total) / total < 0.05


def test_weekday_forecast_matches_pandas(spark, sf001):
    daily = table(spark, sf001, "daily_trip_analytics")
    got = {r["date"]: r for r in forecast.weekday_forecast(daily, horizon=14, weeks=8).collect()}
    pdf = daily.toPandas().dropna(subset=["passengers"])
    per_day = pdf.groupby("date")["passengers"].mean()
    last = max(per_day.index)
    by_weekday = per_day.sort_index(ascending=False).groupby([d.isoweekday() % 7 for d in per_day.sort_index(ascending=False).index])
    assert sorted(got) == [last + dt.timedelta(days=i) for i in range(1, 15)]
    for day, row in got.items():
        key = day.isoweekday() % 7
        if key in by_weekday.groups:
            days = by_weekday.get_group(key)
            weights = [0.5 ** (i / 8) for i in range(len(days))]
            mean = sum(d * w for d, w in zip(days, weights)) / sum(weights)
            assert row["forecast_passengers"] == int(round(mean + 1e-9))
            assert row["history_days"] == len(by_weekday.get_group(key))
        else:
            assert row["forecast_passengers"] is None and row["history_days"] == 0


def test_conform_renames_and_orders(spark):
    # Made-up rows with a renamed, mistyped column and a missing one.
    df = spark.createDataFrame([("u1", "2024-01-01", 3)], "id string, day string, passengers bigint")
    out = conform_schema(df.withColumn("day", F.to_date("day")), STORED_SCHEMA, renames={"id": "uuid", "day": "date"})
    assert out.columns == [f.name for f in STORED_SCHEMA.fields]
    row = out.first()
    assert (row["date"], row["passengers"], row["distance"], row["uuid"]) == (dt.date(2024, 1, 1), 3, None, "u1")
