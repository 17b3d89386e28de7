"""Forecasts of pickup demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.dims import bounded_broadcast

# Weeks of history to learn from, and how many weeks of its own a zone needs for its hours to count
# as much as the common weekly profile.
WEEKS = 12
PRIOR_WEEKS = 24


def hour_start(ts: Column) -> Column:
    """First moment of a wall-clock timestamp's hour, without any time zone."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def hour_of_week(ts: Column) -> Column:
    """0 for the hour after midnight on Monday, up to 167."""
    return F.weekday(ts) * 24 + F.hour(ts)


def forecast_zone_demand(trips: DataFrame, lookup: DataFrame, start: dt.date, weeks: int = WEEKS,
                         prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """Expected and actual pickups per lookup zone and hour of the seven days from ``start``.

    A zone's mean in an hour of the week is drawn towards its total spread by the weekly profile of
    all zones, as few trips of one zone fall in one hour.  Only trips of the ``weeks`` before ``start``
    are learnt from.  Trips are counted once, per zone and hour; all else works on those counts.
    """
    first, end = start - dt.timedelta(weeks=weeks), start + dt.timedelta(days=7)
    day = F.to_date("lpep_pickup_datetime")
    zones = lookup.select(F.col("LocationID").cast("bigint").alias("LocationID"))
    counts = (trips.where((day >= F.lit(first)) & (day < F.lit(end)))
              .groupBy(F.col("PULocationID").cast("bigint").alias("LocationID"),
                       hour_start(F.col("lpep_pickup_datetime")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n"))
              .join(bounded_broadcast(zones), "LocationID", "left_semi"))
    past = F.to_date("hour_start") < F.lit(start)
    own = (counts.where(past).groupBy("LocationID", hour_of_week(F.col("hour_start")).alias("hour"))
           .agg(F.sum("n").alias("own")))
    totals = own.groupBy("LocationID").agg(F.sum("own").alias("zone_total"))
    # One row per hour of the week, so a single task may add them up.
    profile = (own.groupBy("hour").agg(F.sum("own").alias("hour_total"))
               .withColumn("share", F.col("hour_total") / F.sum("hour_total").over(Window.partitionBy())))
    hours = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz") - F.expr("interval 1 hour"),
                       F.expr("interval 1 hour"))
    cells = (zones.select("LocationID", F.explode(hours).alias("hour_start"))
             .withColumn("hour", hour_of_week(F.col("hour_start"))))
    none = F.lit(0)
    expected = F.coalesce(F.col("zone_total"), none) * F.coalesce(F.col("share"), none) / weeks
    return (cells.join(counts.where(~past), ["LocationID", "hour_start"], "left")
            .join(own, ["LocationID", "hour"], "left").join(totals, "LocationID", "left")
            .join(profile, "hour", "left")
            .select("LocationID", "hour_start", F.coalesce("n", none).cast("bigint").alias("actual"),
                    ((F.coalesce("own", none) + prior_weeks * expected) / (weeks + prior_weeks))
                    .alias("predicted")))
