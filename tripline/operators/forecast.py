"""Estimates over the daily series: a sampled preview and a passenger forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.measures import whole_total
from tripline.operators.rollup import daily_partials, distance_total, passenger_total


def sampled_rollup(trips: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Daily totals estimated from a Bernoulli sample of trip rows.

    Each row is kept with probability ``fraction`` (one pass, no shuffle before
    the aggregate), and sums are scaled by ``1 / fraction``.  The longest trip
    is the longest one seen in the sample, so it is a lower bound.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    scale = 1.0 / fraction
    sample = daily_partials(trips.sample(withReplacement=False, fraction=fraction, seed=seed))
    return sample.select(
        "date",
        F.col("trips").alias("sampled_trips"),
        F.round(F.col("trips") * scale).cast("bigint").alias("estimated_trips"),
        F.round(whole_total(passenger_total(), F.col("passenger_rest")) * scale).cast("bigint").alias("estimated_passengers"),
        F.round(whole_total(distance_total(), F.col("distance_rest")) * scale, 2).alias("estimated_distance"),
        F.round(F.col("distance_max"), 2).alias("longest_sampled_trip"),
    )


def weekday_forecast(daily: DataFrame, horizon: int = 14, weeks: int = 8) -> DataFrame:
    """Passengers for the ``horizon`` days after the last stored day.

    Each future day gets the mean passengers of the same weekday over all stored
    days, in which a day's weight halves with every ``weeks`` such days after it.
    So recent weeks lead, and a stray date weighs no more than any other day.  A
    day stored several times counts once, with the mean of its rows.  Days with
    no history for their weekday get NULL.
    """
    per_day = daily.where(F.col("passengers").isNotNull()).groupBy("date").agg(
        F.avg("passengers").alias("passengers")
    )
    # One row per calendar day, so a weekday's window is small.
    latest = Window.partitionBy("weekday").orderBy(F.desc("date"))
    weighted = per_day.withColumn("weekday", F.dayofweek("date")).withColumn(
        "weight", F.pow(F.lit(0.5), (F.row_number().over(latest) - 1) / weeks))
    profile = weighted.groupBy("weekday").agg(
        (F.sum(F.col("passengers") * F.col("weight")) / F.sum("weight")).alias("mean_passengers"),
        F.count(F.lit(1)).alias("history_days"),
    )
    future = per_day.agg(F.max("date").alias("last")).select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date")
    )
    return (
        future.withColumn("weekday", F.dayofweek("date"))
        .join(profile, "weekday", "left")
        .select(
            "date",
            F.round("mean_passengers").cast("bigint").alias("forecast_passengers"),
            F.coalesce("history_days", F.lit(0)).alias("history_days"),
        )
    )
