"""Approximate-summary jobs with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import approx as X
from tripflow.plans.airport import cohort_of
from tripflow.plans.layers import gold_of, silver_of


def approx_cohort_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of distance and price per km of the cohort."""
    return X.approx_profile(cohort_of(spark, data_dir))


def approx_duration_median_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median positive duration per pickup zone."""
    silver = silver_of(spark, data_dir).where(
        F.col("pickup_location_id").isNotNull() & (F.col("duration_min") > 0))
    return X.approx_median_by(silver, "pickup_location_id", "duration_min", "median_min")


def approx_zone_pair_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone pairs carrying at least one percent of gold trips."""
    return X.heavy_pairs(gold_of(spark, data_dir), "pickup_location_id", "dropoff_location_id")


def approx_daily_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup-dropoff pairs per pickup date."""
    return X.distinct_pairs_by(gold_of(spark, data_dir), "pickup_date", "pickup_location_id",
                               "dropoff_location_id")
