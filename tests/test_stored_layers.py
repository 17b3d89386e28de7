"""Runs that follow each other on the same stored layers, known by table names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tripflow.operators.forecast import forecast_zone_demand
from tripflow.operators.layers import gold_trips, silver_trips
from tripflow.operators.merge import newest_versions
from tripflow.operators.reports import peak_trips_underway
from tripflow.plans import loads, stored
from tripflow.plans.layers import bronze_of
from tripflow.schemas import SchemaError
from tripflow.sources.tables import open_database, read_source


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_add_report_and_withdraw_on_one_database(spark, sf0001):
    uploads = loads.upload_ids(read_source(spark, sf0001, "trip_uploads"))
    database = stored.load_database(spark, sf0001, uploads[:-1])
    before = spark.read.table(f"{database}.gold_trips").count()
    for _ in range(2):                            # adding it again changes nothing
        added = stored.add_upload_to_stored_layers(spark, sf0001, database)
        assert_same(added, duck(sf0001, stored.ADD_UPLOAD_SQL))
        assert spark.read.table(f"{database}.gold_trips").count() == before + added.count()
    assert_same(stored.stored_layer_reports(spark, sf0001, database), duck(sf0001, stored.STORED_LAYER_REPORTS_SQL))
    for _ in range(2):                            # it is gone the second time
        assert_same(stored.withdraw_upload(spark, sf0001, database), duck(sf0001, stored.WITHDRAW_UPLOAD_SQL))


def test_views_show_rows_merged_after_their_creation(spark, odd):
    assert_same(stored.stacked_layer_views(spark, odd), duck(odd, stored.STACKED_LAYER_VIEWS_SQL))


def test_new_lookup_renews_gold_and_a_bad_one_changes_nothing(spark, sf0001):
    database = stored.load_database(spark, sf0001, [])
    store = open_database(spark, database)
    silver = silver_trips(bronze_of(spark, sf0001))
    old = read_source(spark, sf0001, "zone_lookup")
    with pytest.raises(loads.ZoneLookupError):
        stored.reload_zone_lookup(spark, database, old.unionByName(old))
    assert stored.compare_gold_with_silver(store).where(~F.col("in_step")).count() == 0
    new = old.withColumn("Zone", F.concat("Zone", F.lit(" ")))
    # Gold with names of another lookup than the stored one is out of step.
    store.overwrite(new, "gold", "zone_lookup")
    assert stored.compare_gold_with_silver(store).where("in_step").count() == 0
    gold = stored.reload_zone_lookup(spark, database, new)
    assert multiset(gold) == multiset(gold_trips(silver, new))
    assert stored.compare_gold_with_silver(store).where(~F.col("in_step")).count() == 0


def test_newest_versions_keep_repeats_and_match_nulls(spark):
    rows = spark.createDataFrame([(0, 1, None, "old"), (1, 1, None, "new"), (1, 1, None, "new"), (0, 1, 5, "other"),
                                  (0, 2, None, "alone")], "batch int, a int, b int, v string")
    got = newest_versions(rows, ["a", "b"], "batch").select("v")
    assert sorted(r.v for r in got.collect()) == ["alone", "new", "new", "other"]


def test_peak_starts_at_midnight_only_when_reached_there(spark):
    def at(day, hour, minute):
        return dt.datetime(2024, 1, day, hour, minute)
    trips = [(at(1, 23, 50), at(2, 0, 10)), (at(2, 0, 5), at(2, 0, 20)), (at(2, 0, 10), at(2, 0, 30)),
             (at(4, 10, 0), at(5, 0, 0)), (at(6, 9, 0), at(6, 9, 0)), (at(7, 0, 0), at(8, 0, 1))]
    df = spark.createDataFrame(trips, "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz")
    got = {r.date.day: (r.peak_trips, r.peak_start) for r in peak_trips_underway(df).collect()}
    assert got == {1: (1, at(1, 23, 50)), 2: (2, at(2, 0, 5)), 4: (1, at(4, 10, 0))}


def test_forecast_beats_last_week(spark, sf001):
    start = dt.date(2024, 5, 25)
    trips, lookup = bronze_of(spark, sf001), read_source(spark, sf001, "zone_lookup")
    week = dt.timedelta(days=7)
    rows = forecast_zone_demand(trips, lookup, start).withColumn("hour_start", F.col("hour_start") - F.lit(week))
    last = forecast_zone_demand(trips, lookup, start - week).withColumnRenamed("actual", "naive").drop("predicted")
    both = rows.join(last, ["LocationID", "hour_start"])
    found = both.agg(F.count("*"), F.sum((F.col("predicted") - F.col("actual")) ** 2),
                     F.sum((F.col("naive") - F.col("actual")) ** 2), F.min("predicted")).first()
    assert found[0] == lookup.count() * 168 and found[3] >= 0
    assert found[1] <= 0.6 * found[2]


def test_uploads_with_other_columns(spark, odd):
    """New columns reach stored bronze, and uploads that don't fit change no table."""
    database = stored.load_database(spark, odd, [1])
    upload = read_source(spark, odd, "trip_uploads").where(F.col("upload_id") == 2).drop("upload_id")
    before = spark.read.table(f"{database}.bronze_trips").count()
    unfit = [upload.drop("extra"), upload.withColumn("passenger_count", F.lit(1.5)), upload.withColumn("VendorID", F.lit(2**40)),
             upload.withColumn("fare_amount", F.array("fare_amount")), upload.withColumn("trip_type", F.lit("two"))]
    for rows in unfit:
        with pytest.raises(SchemaError):
            stored.load_changed_uploads(spark, database, {2: rows})
    assert spark.read.table(f"{database}.bronze_trips").count() == before

    wider = upload.drop("ehail_fee").withColumnRenamed("VendorID", "VENDORID").withColumn("zone_fee", F.lit(0.5))
    bronze = stored.load_changed_uploads(spark, database, {2: wider})
    added = bronze.where(F.col("zone_fee") == 0.5).count()
    assert bronze.columns[-1] == "zone_fee" and "VendorID" in bronze.columns and bronze.count() == before + added > before

    # An upload in the old format, loaded late, leaves the new column of other uploads in place.
    again = stored.load_changed_uploads(spark, database, {1: read_source(spark, odd, "trip_uploads").where(
        F.col("upload_id") == 1).drop("upload_id")})
    assert again.where(F.col("zone_fee") == 0.5).count() == added and again.count() == before + added
    gold = spark.read.table(f"{database}.gold_trips").count()
    assert gold == before + added
