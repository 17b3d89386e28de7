"""Physical plans: zone joins broadcast, filters and columns reach the scan, no Python in SQL-shaped jobs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tripflow.operators.merge import flag_first_inserts
from tripflow.operators.quality import duplicate_rows
from tripflow.plans import airport, layers, quality, reports
from tripflow.sources.tables import read_source


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_gold_joins_broadcast_without_shuffle(spark, sf0001):
    text = plan_text(layers.gold_trips(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text


def test_silver_is_a_single_projection(spark, sf0001):
    text = plan_text(layers.silver_trips(spark, sf0001))
    assert "Exchange" not in text and "Join" not in text


def test_scan_reads_only_used_columns_with_pushed_filters(spark, sf0001):
    text = plan_text(reports.top_revenue_pickup_zones(spark, sf0001))
    trips_scan = [b for b in text.split("Scan parquet") if "lpep_pickup_datetime" in b][0]
    schema = trips_scan.split("ReadSchema:")[1].splitlines()[0]
    assert "tip_amount" not in schema and "store_and_fwd_flag" not in schema
    assert "IsNotNull(fare_amount)" in trips_scan


def test_cohort_airport_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(airport.airport_cohort(spark, sf0001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "DOLocationID" in line]
    assert pushed and "In(DOLocationID, [1,132,138])" in pushed[0]
    assert "GreaterThanOrEqual(fare_amount,5.0)" in pushed[0]


@pytest.mark.parametrize("job", [
    layers.gold_trips, reports.borough_flow_matrix, reports.rolling_7day_revenue,
    reports.monthly_zone_revenue, reports.duration_percentiles_by_slot, quality.trip_quality_report,
    quality.unmatched_upload_rows, airport.airport_pickup_report, airport.cohort_slot_share,
], ids=lambda f: f.__name__)
def test_no_python_in_sql_shaped_jobs(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


@pytest.mark.parametrize("job", [
    reports.rolling_7day_revenue, reports.daily_revenue_change, reports.weekday_hour_demand,
    reports.unknown_zone_trips,
], ids=lambda f: f.__name__)
def test_reports_scan_trips_once(spark, sf0001, job):
    text = plan_text(job(spark, sf0001)).split("== Initial Plan ==")[-1]
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "/trips.parquet" in line]
    assert len(scans) == 1


def test_rows_of_a_hot_merge_key_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30000",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in settings}
    # Made up for the test: a third of all rows share one pair of times.
    rows = spark.range(0, 60_000, 1, 8).selectExpr(
        "id % 2 + 1 upload_id", "if(id % 3 = 0, 0, id) a", "if(id % 3 = 0, 0, id) b", "sha2(string(id), 256) v")
    keys = rows.selectExpr("cast(timestamp_seconds(a) as timestamp_ntz) a", "b", "upload_id", "v")
    history = keys.where("b between 1 and 100").select("a", "b")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        flagged = flag_first_inserts(history, keys, ["a", "b"])
        got = flagged.groupBy("b").agg(F.count("*").alias("n"), F.count_if("inserted").alias("new"))
        hot = {row.b: (row.n, row.new) for row in got.where("b < 3").collect()}
        flagged.collect()
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    assert hot == {0: (20_000, 10_000), 1: (1, 0), 2: (1, 0)}


def test_only_rows_whose_hash_comes_again_are_compared_whole(spark):
    # Invented trips: two copies with nulls, NaN and both zeros, and two that differ in what is null.
    nan, columns = float("nan"), ("lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, "
                                  "DOLocationID int, fare_amount double, total_amount double")
    rows = [(None, None, None, 4, nan, 0.0), (None, None, None, 4, nan, -0.0), (None, None, 7, None, 1.0, 1.0),
            (None, None, None, 7, 1.0, 1.0)]
    found = duplicate_rows(spark.createDataFrame(rows, columns))
    assert [(row.DOLocationID, row.copies) for row in found.collect()] == [(4, 2)]
    assert "Join type: LeftSemi" in plan_text(found)


def test_each_month_of_silver_is_gathered_in_one_file(spark, sf0001, scratch_dir):
    read_source(spark, sf0001, "trips").repartition(6).write.parquet(f"{scratch_dir}/trips.parquet")
    months = reports.silver_monthly_partitions(spark, scratch_dir)
    assert len(months.inputFiles()) == months.count()
