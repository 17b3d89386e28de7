"""Streaming loads equal their batch counterparts, including after a restart."""

import os

from pyspark.sql import functions as F

from tripflow.operators.quality import quality_counts
from tripflow.plans import loads
from tripflow.sources.tables import TableStore, read_source
from tripflow.streaming import jobs
from tripflow.streaming.ingest import stream_ingest


def multiset(df):
    return sorted(map(tuple, df.fillna(-1).collect()), key=repr)


def test_stream_ingest_resumes_and_matches_batch_load(spark, sf0001, scratch_dir):
    uploads = read_source(spark, sf0001, "trip_uploads")
    src = os.path.join(scratch_dir, "arrivals")
    # uploads arrive as one file per upload id; the first two arrive before a stop
    for k in (1, 2):
        uploads.where(F.col("upload_id") == k).coalesce(1).write.parquet(f"{src}/part{k}")
    lookup = read_source(spark, sf0001, "zone_lookup")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    gold_lookup = loads.load_zone_lookup(lookup, store)
    loads.first_load(read_source(spark, sf0001, "trips"), gold_lookup, store)
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)

    def publish(k):
        part = f"{src}/part{k}"
        name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        os.link(f"{part}/{name}", f"{flat}/trip_uploads_{k}.parquet")

    publish(1)
    publish(2)
    stream_ingest(spark, flat, store, gold_lookup, uploads.schema, max_files_per_trigger=1)
    for k in (3, 4):
        uploads.where(F.col("upload_id") == k).coalesce(1).write.parquet(f"{src}/part{k}")
        publish(k)
    gold = stream_ingest(spark, flat, store, gold_lookup, uploads.schema, max_files_per_trigger=1)
    batch_store = TableStore(spark, os.path.join(scratch_dir, "batch"))
    loads.first_load(read_source(spark, sf0001, "trips"), gold_lookup, batch_store)
    expected = loads.incremental_load(uploads, gold_lookup, batch_store)
    assert multiset(gold) == multiset(expected)


def test_zone_windows_equal_batch_counts(spark, sf0001):
    got = jobs.stream_zone_demand_windows(spark, sf0001)
    up = read_source(spark, sf0001, "trip_uploads").where(
        F.col("PULocationID").isNotNull() & F.col("lpep_pickup_datetime").isNotNull())
    exp = (up.groupBy(F.window("lpep_pickup_datetime", "30 minutes").start.alias("window_start"),
                      "PULocationID").agg(F.count(F.lit(1)).alias("trips")))
    assert multiset(got) == multiset(exp.select("window_start", "PULocationID", "trips"))


def test_stream_quality_equals_batch(spark, sf0001):
    got = jobs.stream_upload_quality(spark, sf0001)
    up = read_source(spark, sf0001, "trip_uploads").withColumnRenamed("upload_id", "batch")
    exp = quality_counts(up, read_source(spark, sf0001, "zone_lookup"))
    assert multiset(got) == multiset(exp)


def loaded(spark, folder, root):
    """A store after the first load, and its lookup."""
    store = TableStore(spark, root)
    lookup = loads.load_zone_lookup(read_source(spark, folder, "zone_lookup"), store)
    loads.first_load(read_source(spark, folder, "trips"), lookup, store)
    return store, lookup


def test_no_row_is_lost_however_uploads_arrive(spark, sf0001, scratch_dir):
    uploads = read_source(spark, sf0001, "trip_uploads")
    store, lookup = loaded(spark, sf0001, f"{scratch_dir}/batch")
    expected = multiset(loads.incremental_load(uploads, lookup, store))
    half = F.pmod(F.hash("lpep_pickup_datetime", "PULocationID", "total_amount"), F.lit(2)) == 0
    arrivals = {
        # every file holds rows of all uploads
        "mixed": [uploads.where(half), uploads.where(~half)],
        "out of order": [uploads.where("upload_id in (2, 3)"), uploads.where("upload_id = 4 or upload_id = 1")],
    }
    for name, parts in arrivals.items():
        store, lookup = loaded(spark, sf0001, f"{scratch_dir}/{name}")
        folder = f"{scratch_dir}/{name} arrivals"
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(folder)
            gold = stream_ingest(spark, folder, store, lookup, uploads.schema, max_files_per_trigger=1)
        assert multiset(gold) == expected, name


def test_a_table_of_part_files_streams_like_a_single_file(spark, sf0001, scratch_dir):
    for name in ("trips", "trip_uploads", "zone_lookup"):
        read_source(spark, sf0001, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert multiset(jobs.stream_zone_demand_windows(spark, scratch_dir)) == multiset(
        jobs.stream_zone_demand_windows(spark, sf0001))
    assert multiset(jobs.trips_stream_ingest(spark, scratch_dir)) == multiset(jobs.trips_stream_ingest(spark, sf0001))
