"""Trip metric edge cases on hand-written rows."""

import datetime as dt

import pytest

from tripflow.operators.cleaning import drop_incomplete, incomplete_rows
from tripflow.operators.layers import silver_trips
from tripflow.schemas import RAW_TRIP_COLUMNS

RAW = ("VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
       "store_and_fwd_flag string, RatecodeID bigint, PULocationID int, DOLocationID int, "
       "passenger_count bigint, trip_distance double, fare_amount double, extra double, mta_tax double, "
       "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
       "total_amount double, payment_type bigint, trip_type bigint, congestion_surcharge double")

T0 = dt.datetime(2024, 3, 10, 1, 50, 0)


def trip(seconds, miles, tip, total, start=T0, fare=10.0):
    return (1, start, start + dt.timedelta(seconds=seconds), "N", 1, 10, 20, 1, miles, fare, 0.0, 0.5,
            tip, 0.0, None, 1.0, total, 1, 1, 0.0)


CASES = [  # seconds, miles, tip, total -> minutes, km, km/h, per km
    ((1800, 10.0, 5.0, 52.5), (30, 16.1, 32.2, 2.95)),
    ((270, 1.24, 0.0, 8.03), (5, 2.0, 24.0, 4.02)),
    ((20, 0.5, 0.0, 4.5), (0, 0.8, None, 5.63)),
    ((600, 0.0, 2.0, 13.5), (10, 0.0, 0.0, None)),
    ((7200, 93.21, 0.0, 310.0), (120, 150.0, 75.0, 2.07)),
    ((7200, 93.24, 0.0, 310.0), (120, 150.1, 75.1, 2.07)),
    ((-90, 1.0, 0.0, -8.0), (-2, 1.6, -48.0, -5.0)),
    ((4800, 1.0, 0.0, 10.0), (80, 1.6, 1.2, 6.25)),   # across a DST change: wall clock
]


@pytest.mark.parametrize("given,expected", CASES)
def test_metric_cases(spark, given, expected):
    df = spark.createDataFrame([trip(*given)], RAW)
    r = silver_trips(df).first()
    assert (r.duration_min, r.distance_km, r.average_speed_kph, r.price_per_km) == expected


def test_slots_and_clock_text(spark):
    starts = [dt.datetime(2024, 1, 1, 2, 59, 59), dt.datetime(2024, 1, 1, 3, 0, 0),
              dt.datetime(2024, 1, 1, 23, 59, 59)]
    df = spark.createDataFrame([trip(600, 1.0, 0.0, 5.0, start=s) for s in starts], RAW)
    rows = silver_trips(df).collect()
    assert [r.Pickup_Time_Bin for r in rows] == [0, 3, 21]
    assert rows[2].dropoff_time == "00:09:59"


def test_completeness_rule_drops_each_missing_value_and_nan(spark):
    base = list(trip(600, 1.0, 0.0, 5.0))
    rows = [tuple(base)]
    for name in ["lpep_pickup_datetime", "lpep_dropoff_datetime", "fare_amount", "payment_type",
                 "trip_type", "passenger_count"]:
        r = list(base)
        r[RAW_TRIP_COLUMNS.index(name)] = None
        rows.append(tuple(r))
    nan = list(base)
    nan[RAW_TRIP_COLUMNS.index("fare_amount")] = float("nan")
    rows.append(tuple(nan))
    keep = list(base)
    keep[RAW_TRIP_COLUMNS.index("PULocationID")] = None
    keep[RAW_TRIP_COLUMNS.index("fare_amount")] = -3.0
    rows.append(tuple(keep))
    df = spark.createDataFrame(rows, RAW)
    assert drop_incomplete(df).count() == 2
    reasons = [r.reasons for r in incomplete_rows(df).collect()]
    assert len(reasons) == 7 and ["fare_amount"] in reasons


def test_wall_clock_values_ignore_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York; stored wall-clock values must not move
    gap = dt.datetime(2024, 3, 10, 2, 30, 5)
    df = spark.createDataFrame([trip(600, 1.0, 0.0, 5.0, start=gap)], RAW)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = silver_trips(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.pickup_time, r.dropoff_time, r.duration_min, r.Pickup_Time_Bin) == ("02:30:05", "02:40:05", 10.0, 0)
