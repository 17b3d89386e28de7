"""Alerts for zones whose pickups within an hour rise far above what is usual there.

Each micro-batch first lands its trips, replacing what an earlier try of the same batch left, so
that a restart neither loses nor repeats a trip.  Then the hours it touched are counted again from
all landed trips, and their alerts are added to the log of alerts.  A late trip can therefore raise
an alert or move it to an earlier time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.schemas import TRIP_IDENTITY
from tripflow.sources.tables import TableStore, read_source
from tripflow.streaming.ingest import upload_stream

PICKUP, ZONE = "lpep_pickup_datetime", "PULocationID"
LANDED, ALERTS = ("stream", "landed_pickups"), ("stream", "surge_alerts")


def single_trips(trips: DataFrame) -> DataFrame:
    """Trips with a pickup time and zone, each once however often it was sent, with its date."""
    known = trips.where(F.col(PICKUP).isNotNull() & F.col(ZONE).isNotNull())
    return known.select(*TRIP_IDENTITY).distinct().withColumn("pickup_date", F.to_date(PICKUP))


def usual_demand(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Mean pickups per zone, weekday and hour of day over the dates from ``first`` to ``last``.

    Dates without any pickup count too.  Hours without any pickup in the whole span have no row.
    """
    days = [(first + dt.timedelta(days=i)).weekday() for i in range((last - first).days + 1)]
    dates = F.element_at(F.array(*[F.lit(days.count(day)) for day in range(7)]), F.col("weekday") + 1)
    return (single_trips(history).where(F.col("pickup_date").between(F.lit(first), F.lit(last)))
            .groupBy(ZONE, F.weekday("pickup_date").alias("weekday"), F.hour(PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(ZONE, "weekday", "hour", (F.col("n") / dates).alias("usual")))


def surge_alerts(trips: DataFrame, usual: DataFrame, least: int = 5, deviations: float = 3.0) -> DataFrame:
    """Zones and hours whose pickups reach the alert level, and the pickup that reached it.

    The level is the smallest whole number of at least ``least`` that exceeds the usual pickups by
    more than ``deviations`` times their square root.  Pickups of the same second are summed before
    they are put in order, so a zone's hour is ordered as a few thousand rows at most.
    """
    seconds = single_trips(trips).groupBy(ZONE, "pickup_date", F.hour(PICKUP).alias("hour"), PICKUP).agg(
        F.count(F.lit(1)).alias("n"))
    whole_hour = Window.partitionBy(ZONE, "pickup_date", "hour")
    counted = (seconds.withColumn("so_far", F.sum("n").over(whole_hour.orderBy(PICKUP)))
               .withColumn("weekday", F.weekday("pickup_date"))
               .join(usual, [ZONE, "weekday", "hour"], "left")
               .withColumn("usual", F.coalesce("usual", F.lit(0.0)))
               .withColumn("alert_from", F.greatest(
                   F.lit(least).cast("bigint"), F.floor(F.col("usual") + deviations * F.sqrt("usual")) + 1)))
    start = F.col("pickup_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))
    reached = F.min(F.when(F.col("so_far") >= F.col("alert_from"), F.col(PICKUP)))
    return (counted.groupBy(ZONE, start.alias("hour_start"), "usual", "alert_from")
            .agg(F.sum("n").alias("trips"), reached.alias("alert_at")).where(F.col("alert_at").isNotNull()))


def stream_alerts(spark: SparkSession, path: str, schema, usual: DataFrame, store: TableStore,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the uploads at ``path`` and log alerts as they arise; returns the newest state of each alert.

    Calling this again with the same ``store`` goes on where a stopped run left off.
    """
    if not store.exists("stream", "usual_demand"):
        store.overwrite(usual, "stream", "usual_demand")
    usual = store.read("stream", "usual_demand")
    pickups = single_trips(spark.createDataFrame([], schema))

    def read(table: tuple[str, str], like: DataFrame) -> DataFrame:
        # A batch without rows may leave no file to take the columns from.
        columns = like.withColumn("batch", F.lit(0).cast("bigint")).schema
        return spark.read.format(store.fmt).schema(columns).load(store.path(*table))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        (single_trips(batch).write.format(store.fmt).mode("overwrite").partitionBy("pickup_date")
         .save(f"{store.path(*LANDED)}/{part}"))
        landed = read(LANDED, pickups)
        # Landed trips are parted by date, so only the dates that the batch touched are read.
        touched = landed.where(F.col("batch") == batch_id).select("pickup_date").distinct()
        trips = landed.where(F.col("pickup_date").isin([row[0] for row in touched.collect()]))
        surge_alerts(trips, usual).write.format(store.fmt).mode("overwrite").save(f"{store.path(*ALERTS)}/{part}")

    query = (upload_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
             .writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{store.root}/_checkpoints/alerts")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    newest = F.max_by(F.struct("usual", "alert_from", "trips", "alert_at"), "batch").alias("newest")
    return (read(ALERTS, surge_alerts(pickups, usual)).groupBy(ZONE, "hour_start").agg(newest)
            .select(ZONE, "hour_start", "newest.*"))


def demand_surge_alerts(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 1, 1),
                        last: dt.date = dt.date(2024, 5, 31)) -> DataFrame:
    """Alerts over all uploads, measured against the trip history from ``first`` to ``last``."""
    uploads = f"{data_dir.rstrip('/')}/trip_uploads.parquet"
    usual = usual_demand(read_source(spark, data_dir, "trips"), first, last)
    return stream_alerts(spark, uploads, read_source(spark, data_dir, "trip_uploads").schema, usual,
                         TableStore.for_job(spark, "demand_surge_alerts"))


DEMAND_SURGE_ALERTS_SQL = """
WITH history AS (
  SELECT DISTINCT VendorID, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime, PULocationID, DOLocationID FROM trips
  WHERE PULocationID IS NOT NULL AND lpep_pickup_datetime >= DATE '2024-01-01' AND lpep_pickup_datetime < DATE '2024-06-01'),
days AS (SELECT dayofweek(d) AS weekday, count(*) AS dates
         FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 DAY) t(d) GROUP BY 1),
usual AS (SELECT PULocationID, weekday, hour(pickup) AS hour, count(*) / any_value(dates) AS usual
          FROM history JOIN days ON dayofweek(pickup) = weekday GROUP BY ALL),
streamed AS (
  SELECT DISTINCT VendorID, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime, PULocationID, DOLocationID FROM trip_uploads
  WHERE PULocationID IS NOT NULL AND lpep_pickup_datetime IS NOT NULL),
hours AS (SELECT PULocationID, time_bucket(INTERVAL 1 HOUR, pickup) AS hour_start, count(*) AS trips, list(pickup ORDER BY pickup) AS pickups
          FROM streamed GROUP BY ALL),
levels AS (SELECT h.*, coalesce(usual, 0) AS usual,
                  greatest(5, CAST(floor(coalesce(usual, 0) + 3 * sqrt(coalesce(usual, 0))) AS BIGINT) + 1) AS alert_from
           FROM hours h LEFT JOIN usual u ON h.PULocationID = u.PULocationID AND dayofweek(hour_start) = weekday
                                         AND hour(hour_start) = hour)
SELECT PULocationID, hour_start, usual, alert_from, trips, pickups[alert_from] AS alert_at FROM levels WHERE trips >= alert_from"""
