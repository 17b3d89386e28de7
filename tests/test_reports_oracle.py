"""Layer and report jobs agree with their DuckDB statements."""

import pytest

from tests.oracle import assert_same, duck
from tripflow.plans import layers as PL
from tripflow.plans import reports as PR

CASES = [
    (PL.bronze_trips, PL.BRONZE_TRIPS_SQL, False),
    (PL.silver_trips, PL.SILVER_TRIPS_SQL, False),
    (PL.gold_trips, PL.GOLD_TRIPS_SQL, False),
    (PL.hourly_revenue, PL.HOURLY_REVENUE_SQL, False),
    (PR.trips_by_hour, PR.TRIPS_BY_HOUR_SQL, True),
    (PR.hours_by_revenue, PR.HOURS_BY_REVENUE_SQL, True),
    (PR.revenue_by_pickup_zone, PR.REVENUE_BY_PICKUP_ZONE_SQL, False),
    (PR.top_revenue_pickup_zones, PR.TOP_REVENUE_PICKUP_ZONES_SQL, True),
    (PR.top_revenue_pickup_zones_silver, PR.TOP_REVENUE_PICKUP_ZONES_SILVER_SQL, True),
    (PR.top_revenue_pickup_locations, PR.TOP_REVENUE_PICKUP_LOCATIONS_SQL, True),
    (PR.price_per_mile_by_hour, PR.PRICE_PER_MILE_BY_HOUR_SQL, True),
    (PR.distance_outliers, PR.DISTANCE_OUTLIERS_SQL, False),
    (PR.price_outliers, PR.PRICE_OUTLIERS_SQL, False),
    (PR.fare_reconciliation, PR.FARE_RECONCILIATION_SQL, False),
    (PR.borough_flow_matrix, PR.BOROUGH_FLOW_MATRIX_SQL, False),
    (PR.top_zone_pairs, PR.TOP_ZONE_PAIRS_SQL, True),
    (PR.daily_revenue, PR.DAILY_REVENUE_SQL, False),
    (PR.rolling_7day_revenue, PR.ROLLING_7DAY_REVENUE_SQL, False),
    (PR.daily_revenue_change, PR.DAILY_REVENUE_CHANGE_SQL, False),
    (PR.monthly_zone_revenue, PR.MONTHLY_ZONE_REVENUE_SQL, False),
    (PR.weekday_hour_demand, PR.WEEKDAY_HOUR_DEMAND_SQL, False),
    (PR.zone_hourly_demand, PR.ZONE_HOURLY_DEMAND_SQL, False),
    (PR.payment_mix_by_slot, PR.PAYMENT_MIX_BY_SLOT_SQL, False),
    (PR.tip_rate_by_slot, PR.TIP_RATE_BY_SLOT_SQL, False),
    (PR.vendor_daily_summary, PR.VENDOR_DAILY_SUMMARY_SQL, False),
    (PR.duration_percentiles_by_slot, PR.DURATION_PERCENTILES_BY_SLOT_SQL, False),
    (PR.zone_surcharge_summary, PR.ZONE_SURCHARGE_SUMMARY_SQL, False),
    (PR.zone_speed_by_slot, PR.ZONE_SPEED_BY_SLOT_SQL, False),
    (PR.dropoff_date_summary, PR.DROPOFF_DATE_SUMMARY_SQL, False),
    (PR.unknown_zone_trips, PR.UNKNOWN_ZONE_TRIPS_SQL, False),
    (PR.silver_monthly_partitions, PR.SILVER_MONTHLY_PARTITIONS_SQL, False),
    (PR.zone_pair_travel_time, PR.ZONE_PAIR_TRAVEL_TIME_SQL, False),
    (PR.trip_speed_outliers, PR.TRIP_SPEED_OUTLIERS_SQL, False),
    (PR.peak_trips_underway, PR.PEAK_TRIPS_UNDERWAY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql), ordered=ordered)


from tripflow.plans import quality as PQ

QUALITY_CASES = [
    (PQ.unmatched_upload_rows, PQ.UNMATCHED_UPLOAD_ROWS_SQL),
    (PQ.upload_batch_summary, PQ.UPLOAD_BATCH_SUMMARY_SQL),
    (PQ.late_upload_rows, PQ.LATE_UPLOAD_ROWS_SQL),
    (PQ.duplicate_trip_rows, PQ.DUPLICATE_TRIP_ROWS_SQL),
    (PQ.merge_key_collisions, PQ.MERGE_KEY_COLLISIONS_SQL),
    (PQ.quarantine_incomplete_trips, PQ.QUARANTINE_INCOMPLETE_TRIPS_SQL),
    (PQ.trip_quality_report, PQ.TRIP_QUALITY_REPORT_SQL),
    (PQ.vendor_quality_report, PQ.VENDOR_QUALITY_REPORT_SQL),
    (PQ.late_row_month_impact, PQ.LATE_ROW_MONTH_IMPACT_SQL),
    (PQ.vendor_month_quality, PQ.VENDOR_MONTH_QUALITY_SQL),
    (PQ.latest_trip_versions, PQ.LATEST_TRIP_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", QUALITY_CASES, ids=[c[0].__name__ for c in QUALITY_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


from tripflow.plans import loads as PLD
from tripflow.streaming import jobs as SJ

PIPELINE_CASES = [
    (PQ.trip_quality_report, PQ.TRIP_QUALITY_REPORT_SQL),
    (PLD.merge_insert_bronze, PQ.MERGE_INSERT_BRONZE_SQL),
    (PLD.merge_insert_silver, PQ.MERGE_INSERT_SILVER_SQL),
    (PLD.trips_incremental_load, PQ.TRIPS_INCREMENTAL_LOAD_SQL),
    (SJ.stream_hourly_revenue, PQ.STREAM_HOURLY_REVENUE_SQL),
    (SJ.stream_airport_dropoffs, PQ.STREAM_AIRPORT_DROPOFFS_SQL),
    (SJ.stream_zone_demand_windows, PQ.STREAM_ZONE_DEMAND_WINDOWS_SQL),
    (SJ.stream_upload_quality, PQ.STREAM_UPLOAD_QUALITY_SQL),
    (SJ.trips_stream_ingest, PQ.TRIPS_INCREMENTAL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", PIPELINE_CASES, ids=[c[0].__name__ for c in PIPELINE_CASES])
def test_pipeline_matches_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), duck(sf0001, sql))
