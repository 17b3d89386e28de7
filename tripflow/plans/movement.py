"""Jobs on how cabs and demand move between zones and over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators import levels, movement, rebalancing
from tripflow.operators.cleaning import drop_incomplete
from tripflow.operators.dims import attach_lookup
from tripflow.operators.layers import silver_trips
from tripflow.operators.quality import flagged_uploads
from tripflow.operators.shapes import zone_centroids
from tripflow.plans.layers import BRONZE_TRIPS_SQL, bronze_of, silver_cte
from tripflow.plans.loads import upload_ids
from tripflow.plans.quality import FINAL_BRONZE_SQL
from tripflow.sources.tables import TableStore, read_source

FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2024, 6, 28)
MONTHS = [f"2024-{month:02}" for month in range(1, 7)]


def merged_bronze_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze as the merges of all uploads leave it, worked out in one go."""
    trips, uploads = read_source(spark, data_dir, "trips"), read_source(spark, data_dir, "trip_uploads")
    inserted = flagged_uploads(trips, uploads).where("inserted").select(*trips.columns)
    return drop_incomplete(trips).unionByName(inserted)


def next_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each dropoff the next rider was picked up in that zone."""
    return movement.next_pickup_waits(bronze_of(spark, data_dir))


def near_repeat_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that seem to be recorded twice with slightly different times, uploads included."""
    return movement.near_repeats(merged_bronze_of(spark, data_dir))


def zone_network_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones by how often a cab that keeps taking trips passes through them."""
    return movement.zone_importance(bronze_of(spark, data_dir), TableStore.for_job(spark, "zone_network_importance"))


def empty_cab_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty cabs to move between zones in each three-hour slot, so that no zone is left short."""
    return rebalancing.empty_cab_moves(bronze_of(spark, data_dir), zone_centroids(read_source(spark, data_dir, "zone_shapes")))


def trips_for_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips summed up until every published place and time covers at least five of them."""
    lookup = read_source(spark, data_dir, "zone_lookup")
    trips = silver_trips(bronze_of(spark, data_dir).distinct())
    trips = attach_lookup(trips, lookup, "pickup_location_id", "Borough", "pickup_borough")
    trips = attach_lookup(trips, lookup, "dropoff_location_id", "Borough", "dropoff_borough")
    rows = trips.select("pickup_location_id", "dropoff_location_id", "pickup_borough", "dropoff_borough",
                        F.to_date("pickup_datetime").alias("period_start"), "Pickup_Time_Bin",
                        F.col("fare_amount").alias("fare"), F.col("distance_km").alias("km"))
    return movement.publishable_groups(rows, TableStore.for_job(spark, "trips_for_publication"))


def zone_demand_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a zone's daily pickups moved to a new lasting level."""
    return levels.demand_levels(merged_bronze_of(spark, data_dir), FIRST_DAY, LAST_DAY)


def store_month_summaries(trips: DataFrame, store: TableStore) -> DataFrame:
    """Store summaries of raw ``trips`` per ``batch`` and month; batches that were stored before are replaced."""
    summaries = movement.month_summaries(drop_incomplete(trips))
    (summaries.write.format(store.fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").save(store.path("summaries", "months")))
    return store.read("summaries", "months")


def month_range_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, median duration and routes for every range of months, also with one upload left out."""
    uploads = read_source(spark, data_dir, "trip_uploads").withColumnRenamed("upload_id", "batch")
    trips = read_source(spark, data_dir, "trips").withColumn("batch", F.lit(0).cast("long")).unionByName(uploads)
    summaries = store_month_summaries(trips, TableStore.for_job(spark, "month_range_figures"))
    return movement.range_figures(summaries, MONTHS, upload_ids(uploads.withColumnRenamed("batch", "upload_id")))


# ---------------------------------------------------------------- SQL statements

NEXT_PICKUP_WAITS_SQL = f"""WITH b AS ({BRONZE_TRIPS_SQL}),
p AS (SELECT DISTINCT PULocationID AS zone, lpep_pickup_datetime AS next_pickup FROM b WHERE PULocationID IS NOT NULL)
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, DOLocationID, next_pickup,
       (epoch(next_pickup) - epoch(lpep_dropoff_datetime)) / 60 AS wait_min
FROM (SELECT * FROM b WHERE lpep_dropoff_datetime > lpep_pickup_datetime) d
ASOF LEFT JOIN p ON d.DOLocationID = p.zone AND d.lpep_dropoff_datetime <= p.next_pickup"""

NEAR_REPEAT_TRIPS_SQL = f"""WITH t AS (
  SELECT VendorID, PULocationID, DOLocationID, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff,
         max(fare_amount) AS fare
  FROM ({FINAL_BRONZE_SQL}) WHERE PULocationID IS NOT NULL GROUP BY ALL)
SELECT a.VendorID, a.PULocationID, a.DOLocationID, a.pickup AS first_pickup, a.dropoff AS first_dropoff,
       b.pickup AS second_pickup, b.dropoff AS second_dropoff, a.fare AS first_fare, b.fare AS second_fare
FROM t a JOIN t b USING (VendorID, PULocationID, DOLocationID)
WHERE (a.pickup, a.dropoff) < (b.pickup, b.dropoff) AND epoch(b.pickup) - epoch(a.pickup) <= 120
  AND abs(epoch(b.dropoff) - epoch(a.dropoff)) <= 120"""

TRIPS_FOR_PUBLICATION_SQL = f"""WITH {silver_cte(f"SELECT DISTINCT * FROM ({BRONZE_TRIPS_SQL})")},
t AS (
  SELECT pickup_location_id AS pz, dropoff_location_id AS dz, p.Borough AS pb, d.Borough AS db,
         CAST(pickup_datetime AS DATE) AS day, Pickup_Time_Bin AS slot, fare_amount AS fare, distance_km AS km
  FROM silver LEFT JOIN zone_lookup p ON pickup_location_id = p.LocationID
  LEFT JOIN zone_lookup d ON dropoff_location_id = d.LocationID),
t1 AS (SELECT *, count(*) OVER (PARTITION BY pz, dz, day, slot) AS n FROM t),
t2 AS (SELECT *, count(*) OVER (PARTITION BY pb, db, day, slot) AS m FROM t1 WHERE n < 5),
t3 AS (SELECT *, count(*) OVER (PARTITION BY pb, db, day) AS k FROM t2 WHERE m < 5),
t4 AS (SELECT *, count(*) OVER (PARTITION BY pb, db, date_trunc('month', day)) AS j FROM t3 WHERE k < 5),
found AS (
  SELECT 1 AS level, pz, dz, pb, db, day, slot, fare, km FROM t1 WHERE n >= 5
  UNION ALL SELECT 2, NULL, NULL, pb, db, day, slot, fare, km FROM t2 WHERE m >= 5
  UNION ALL SELECT 3, NULL, NULL, pb, db, day, NULL, fare, km FROM t3 WHERE k >= 5
  UNION ALL SELECT 4, NULL, NULL, pb, db, CAST(date_trunc('month', day) AS DATE), NULL, fare, km FROM t4 WHERE j >= 5)
SELECT level, pz AS pickup_location_id, dz AS dropoff_location_id, pb AS pickup_borough, db AS dropoff_borough,
       day AS period_start, slot AS Pickup_Time_Bin, count(*) AS trips, avg(fare) AS mean_fare, avg(km) AS mean_km
FROM found GROUP BY level, pz, dz, pb, db, day, slot"""
