"""Model jobs: fares and durations of May 2024 from the trips before it, and demand in the following week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import models as MD
from tripflow.operators.forecast import forecast_zone_demand
from tripflow.plans.layers import bronze_of
from tripflow.sources.tables import TableStore, read_source


def _run(spark: SparkSession, data_dir: str, job: str, pipeline, columns) -> DataFrame:
    store = TableStore.for_job(spark, job)
    train, score = MD.split_by_time(MD.eligible_trips(bronze_of(spark, data_dir)))
    model, scored = MD.fit_and_score(pipeline, train, score)
    model.write().overwrite().save(store.path("models", job))
    return store.overwrite(scored.select(*columns), "gold", f"{job}_scores")


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare predicted from distance and duration for May 2024 trips."""
    return _run(spark, data_dir, "fare_estimate_model", MD.fare_pipeline(), [
        "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "trip_distance", "fare_amount", "predicted_fare"])


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration predicted from distance, hour and weekday for May 2024 trips."""
    return _run(spark, data_dir, "trip_duration_model", MD.duration_pipeline(), [
        "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance",
        F.col("duration").alias("actual_min"), "predicted_min"])


def zone_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2024-05-25") -> DataFrame:
    """Expected and actual pickups per zone and hour of the week from ``start``, learnt from the weeks before."""
    return forecast_zone_demand(bronze_of(spark, data_dir), read_source(spark, data_dir, "zone_lookup"),
                                date.fromisoformat(start))
