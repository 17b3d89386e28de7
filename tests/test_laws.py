"""Invariants that tie the jobs together."""

from pyspark.sql import functions as F

from tripflow.plans import airport, layers, quality, reports
from tripflow.plans.layers import gold_of
from tripflow.sources.tables import read_source


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_counts_and_revenue_add_up(spark, sf001):
    gold = gold_of(spark, sf001)
    n, fare = gold.count(), total(gold, "fare_amount")
    assert total(reports.trips_by_hour(spark, sf001), "trip_count") == n
    assert abs(total(reports.revenue_by_pickup_zone(spark, sf001), "total_revenue") - fare) < 1e-6 * abs(fare)
    assert abs(total(layers.hourly_revenue(spark, sf001), "total_revenue") - fare) < 1e-6 * abs(fare)
    assert total(reports.borough_flow_matrix(spark, sf001), "trips") == n
    assert gold.count() == layers.silver_trips(spark, sf001).count()


def test_shares_sum_to_100(spark, sf001):
    assert abs(total(airport.cohort_slot_share(spark, sf001), "percent") - 100) < 1e-9
    per_zone = reports.zone_hourly_demand(spark, sf001).groupBy("pickup_location_id").agg(F.sum("share").alias("s"))
    assert per_zone.where(F.abs(F.col("s") - 100) > 1e-9).count() == 0


def test_quarantine_and_bronze_partition_the_raw_rows(spark, sf001):
    raw = read_source(spark, sf001, "trips").count()
    assert quality.quarantine_incomplete_trips(spark, sf001).count() + layers.bronze_trips(spark, sf001).count() == raw


def test_silver_top_ten_equals_gold_top_ten(spark, sf001):
    a = [tuple(r) for r in reports.top_revenue_pickup_zones(spark, sf001).collect()]
    b = [tuple(r) for r in reports.top_revenue_pickup_zones_silver(spark, sf001).collect()]
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert all(abs(x[3] - y[3]) < 1e-6 for x, y in zip(a, b))


def test_duplicates_explain_the_distinct_gap(spark, sf001):
    raw = read_source(spark, sf001, "trips")
    dups = quality.duplicate_trip_rows(spark, sf001)
    removed = total(dups.select((F.col("copies") - 1).alias("x")), "x") or 0
    assert raw.count() - raw.distinct().count() == removed
