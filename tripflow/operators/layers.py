"""The silver and gold trip layers and the hourly revenue table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators.dims import attach_lookup
from tripflow.schemas import GOLD_COLUMNS, SILVER_COLUMNS


def silver_trips(bronze: DataFrame) -> DataFrame:
    """Rename the raw columns and derive clock times, duration, km, speed, price and slot.

    Speed and price use the already rounded km and minutes, as the reports
    expect.  Pure projection: no shuffle, one codegen stage.
    """
    df = bronze.select(
        "VendorID",
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        M.time_of_day(F.col("lpep_pickup_datetime")).alias("pickup_time"),
        M.time_of_day(F.col("lpep_dropoff_datetime")).alias("dropoff_time"),
        M.duration_minutes(F.col("lpep_pickup_datetime"),
                           F.col("lpep_dropoff_datetime")).alias("duration_min"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "passenger_count", "trip_distance",
        M.miles_to_km(F.col("trip_distance")).alias("distance_km"),
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "payment_type", "trip_type",
        "congestion_surcharge",
        M.slot_start(F.hour("lpep_pickup_datetime")).alias("Pickup_Time_Bin"),
    )
    df = df.withColumns({
        "average_speed_kph": M.speed_kph(F.col("distance_km"), F.col("duration_min")),
        "price_per_km": M.price_per_km(F.col("total_amount"), F.col("tip_amount"),
                                       F.col("distance_km")),
    })
    return df.select(*SILVER_COLUMNS)


def gold_trips(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach pickup and dropoff zone names, pickup date and hour; keep analysis columns.

    Both lookups are broadcast left joins, so the row count equals silver's
    and the trips never shuffle.
    """
    df = attach_lookup(silver, lookup, "pickup_location_id", "Zone", "pickup_location")
    df = attach_lookup(df, lookup, "dropoff_location_id", "Zone", "dropoff_location")
    df = df.withColumns({
        "pickup_date": F.to_date("pickup_datetime"),
        "hour_of_day": F.hour("pickup_datetime"),
    })
    return df.select(*GOLD_COLUMNS)


def hourly_revenue(silver: DataFrame) -> DataFrame:
    """Mean and total fare per pickup hour of day (revenue is fare only)."""
    return (silver.groupBy(F.hour("pickup_datetime").alias("hour_of_day"))
            .agg(F.avg("fare_amount").alias("avg_fare"),
                 M.exact_sum("fare_amount").cast("double").alias("total_revenue")))
