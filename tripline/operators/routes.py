"""Where trips go: the busiest routes between taxi zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.dates import month_label, pickup_date
from tripline.schemas import PICKUP_COL


def busiest_routes(trips: DataFrame, top: int = 10, ts_col: str = PICKUP_COL) -> DataFrame:
    """Per pickup month its ``top`` routes by trips, with their share of the month's trips and their revenue.

    A route is a pickup and a drop-off zone; the way back is another.  Ties go to the lower
    zones.  Trips are first counted per route inside each task.  Ranks up to a limit let
    Spark drop a month's other routes before they are shuffled and ranked.
    """
    routes = trips.where(F.col(ts_col).isNotNull()).groupBy(
        F.trunc(pickup_date(ts_col), "MM").alias("first"), "pu_location_id", "do_location_id"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    months = routes.groupBy("first").agg(F.sum("trips").alias("all_trips"))
    busiest = Window.partitionBy("first").orderBy(F.desc("trips"), "pu_location_id", "do_location_id")
    return routes.withColumn("rank", F.row_number().over(busiest)).where(F.col("rank") <= top).join(months, "first").select(
        month_label("first").alias("month"), "rank", "pu_location_id", "do_location_id", "trips",
        (F.col("trips") / F.col("all_trips")).alias("share"), "revenue",
    )
