"""Read-only layer jobs: bronze, silver, gold and hourly revenue from the sources.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
named ``trips``, ``trip_uploads``, ``zone_lookup`` and ``zone_shapes``; the
tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import cleaning, layers
from tripflow.sources.tables import read_source


def bronze_of(spark: SparkSession, data_dir: str, table: str = "trips") -> DataFrame:
    return cleaning.drop_incomplete(read_source(spark, data_dir, table))


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_trips(bronze_of(spark, data_dir))


def gold_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_trips(silver_of(spark, data_dir), read_source(spark, data_dir, "zone_lookup"))


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips that have every value the later layers need, otherwise untouched."""
    return bronze_of(spark, data_dir)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with clock times, duration, km, speed, price per km and slot."""
    return silver_of(spark, data_dir)


def gold_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips with pickup/dropoff zone names, pickup date and hour."""
    return gold_of(spark, data_dir)


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and total fare per pickup hour over all silver trips."""
    return layers.hourly_revenue(silver_of(spark, data_dir))


# ---------------------------------------------------------------- SQL statements

def duck_round(expr: str, places: int) -> str:
    """DuckDB text rounding half away from zero on the shortest decimal form of a double."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


BRONZE_FILTER_SQL = """
  lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND payment_type IS NOT NULL AND trip_type IS NOT NULL AND passenger_count IS NOT NULL
"""

BRONZE_TRIPS_SQL = f"SELECT * FROM trips WHERE {BRONZE_FILTER_SQL}"

_DURATION = duck_round(
    "(floor(epoch(lpep_dropoff_datetime))::BIGINT - floor(epoch(lpep_pickup_datetime))::BIGINT) / 60", 0)
_KM = duck_round("(trip_distance * 1609.34) / 1000", 1)

def silver_cte(bronze_sql: str) -> str:
    """DuckDB CTEs ``bronze`` (from ``bronze_sql``) and ``silver`` derived from it."""
    return f"""
bronze AS ({bronze_sql}),
s1 AS (SELECT *, {_DURATION} AS duration_min, {_KM} AS distance_km FROM bronze),
silver AS (
  SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         strftime(lpep_pickup_datetime, '%H:%M:%S') AS pickup_time,
         strftime(lpep_dropoff_datetime, '%H:%M:%S') AS dropoff_time,
         duration_min, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         passenger_count, trip_distance, distance_km,
         {duck_round("distance_km / NULLIF(duration_min, 0) * 60", 1)} AS average_speed_kph,
         fare_amount,
         {duck_round("(total_amount - tip_amount) / NULLIF(distance_km, 0)", 2)} AS price_per_km,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         payment_type, trip_type, congestion_surcharge,
         CAST(hour(lpep_pickup_datetime) - hour(lpep_pickup_datetime) % 3 AS INTEGER) AS Pickup_Time_Bin
  FROM s1)"""


SILVER_CTE_SQL = silver_cte(BRONZE_TRIPS_SQL)

GOLD_FROM_SILVER_SQL = """,
gold AS (
  SELECT s.VendorID, CAST(s.pickup_datetime AS DATE) AS pickup_date, s.pickup_time, s.dropoff_time,
         s.duration_min, zp.Zone AS pickup_location, s.pickup_location_id, s.dropoff_location_id,
         zd.Zone AS dropoff_location, s.passenger_count, s.trip_distance, s.distance_km,
         s.average_speed_kph, s.fare_amount, s.price_per_km, s.tip_amount, s.total_amount,
         s.Pickup_Time_Bin, CAST(hour(s.pickup_datetime) AS INTEGER) AS hour_of_day
  FROM silver s
  LEFT JOIN zone_lookup zp ON s.pickup_location_id = zp.LocationID
  LEFT JOIN zone_lookup zd ON s.dropoff_location_id = zd.LocationID)"""
GOLD_CTE_SQL = SILVER_CTE_SQL + GOLD_FROM_SILVER_SQL

SILVER_TRIPS_SQL = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver"
GOLD_TRIPS_SQL = f"WITH {GOLD_CTE_SQL} SELECT * FROM gold"
HOURLY_REVENUE_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, avg(fare_amount) AS avg_fare,
       sum(fare_amount) AS total_revenue
FROM silver GROUP BY 1"""
