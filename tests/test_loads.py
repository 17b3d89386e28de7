"""Insert-only merge semantics, replay and restart of the layered loads."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripflow.operators.cleaning import drop_incomplete
from tripflow.operators.layers import gold_trips, silver_trips
from tripflow.operators import merge
from tripflow.operators.merge import flag_first_inserts, insertable_rows, scope_to_seconds, unmatched_rows
from tripflow.operators.quality import unmatched_upload_rows
from tripflow.plans import loads
from tripflow.schemas import MERGE_KEY, SchemaError
from tripflow.sources.tables import TableStore, read_source


def multiset(df, cols=None):
    cols = cols or df.columns
    return sorted(map(tuple, df.select(*cols).fillna(-1).collect()), key=repr)


def ts(h):
    return dt.datetime(2024, 1, 1, h, 0, 0)


def test_merge_keeps_target_and_all_new_repeats(spark):
    target = spark.createDataFrame([(ts(1), ts(2), "a"), (ts(2), ts(3), "b")],
                                   "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, v string")
    batch = spark.createDataFrame([(1, ts(2), ts(3), "x"), (1, ts(3), ts(4), "c"), (1, ts(3), ts(4), "d"),
                                   (2, ts(3), ts(4), "e"), (2, ts(5), ts(6), "f")],
                                  "upload_id bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, v string")
    got = {(r.upload_id, r.v): r.inserted for r in flag_first_inserts(target, batch, MERGE_KEY).collect()}
    assert got == {(1, "x"): False, (1, "c"): True, (1, "d"): True, (2, "e"): False, (2, "f"): True}


def test_merge_reads_only_history_of_the_same_seconds(spark):
    day, old = dt.datetime(2024, 3, 10), dt.datetime(1969, 12, 31, 23, 59, 58)
    times = [day + dt.timedelta(seconds=s) for s in range(0, 86400, 600)]
    schema = f"{MERGE_KEY[0]} timestamp_ntz, id int"
    history = spark.createDataFrame([*((t, i) for i, t in enumerate(times)), (old, -1), (None, -2),
                                     (times[9] + dt.timedelta(microseconds=5), -3)], schema)
    # Two late rows and an old one; the other trips of their dates cannot match.
    batch = spark.createDataFrame([(times[9], 0), (times[143], 0), (times[20] + dt.timedelta(seconds=1), 0), (old, 0), (None, 0)], schema)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:30 on this date is skipped by the clocks of New York.
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert sorted(r.id for r in scope_to_seconds(history, batch, MERGE_KEY[0]).collect()) == [-3, -1, 9, 143]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_staged_rows_in_seconds_with_held_keys_are_joined(spark, monkeypatch):
    schema = f"v int, {MERGE_KEY[0]} timestamp_ntz, {MERGE_KEY[1]} timestamp_ntz"
    held = spark.createDataFrame([(0, ts(1), ts(2)), (0, ts(1), ts(2)), (0, None, ts(2))], schema).select(*MERGE_KEY)
    staged = spark.createDataFrame([(1, ts(1), ts(2)), (2, ts(1), ts(3)), (3, ts(4), ts(5)), (3, ts(4), ts(5)),
                                    (4, ts(5), ts(6)), (5, None, ts(2))], schema)
    joined = []

    def watched(source, *rest):
        joined.extend(r.v for r in source.collect())
        return unmatched_rows(source, *rest)

    want = multiset(unmatched_rows(staged, held, MERGE_KEY), staged.columns)
    monkeypatch.setattr(merge, "unmatched_rows", watched)
    found = insertable_rows(staged, held, MERGE_KEY)
    assert found.columns == staged.columns and sorted(joined) == [1, 2]
    assert sorted(r.v for r in found.collect()) == [2, 3, 3, 4, 5] and multiset(found) == want


def test_stored_trips_are_compressed_well(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    lookup = loads.load_zone_lookup(read_source(spark, sf0001, "zone_lookup"), store)
    loads.first_load(read_source(spark, sf0001, "trips"), lookup, store)
    loads.incremental_load(read_source(spark, sf0001, "trip_uploads"), lookup, store, [1])
    for layer, name in (("bronze", "stage_trips"), ("bronze", "trips"), ("silver", "trips"), ("gold", "trips")):
        files = list(Path(store.path(layer, name)).rglob("*.parquet"))
        assert files and {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_bronze_files_hold_one_month_in_time_order(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    loads.load_bronze(read_source(spark, sf0001, "trips"), store)
    rows = store.read("bronze", "trips").select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"),
                                                "_month", "lpep_pickup_datetime")
    files = {}
    for r in rows.orderBy("at").collect():
        assert f"{r.lpep_pickup_datetime:%Y-%m}" == str(r._month)[:7]
        files.setdefault(r.file, []).append(r.lpep_pickup_datetime)
    assert all(times == sorted(times) for times in files.values())


def test_lookup_rejects_null_and_repeated_ids(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    bad = spark.createDataFrame([(1, "A", "z", "s"), (1, "B", "y", "s")], "LocationID bigint, Borough string, Zone string, service_zone string")
    with pytest.raises(loads.ZoneLookupError):
        loads.load_zone_lookup(bad, store)
    assert not store.exists("bronze", "zone_lookup")
    nulls = spark.createDataFrame([(None, "A", "z", "s")], "LocationID bigint, Borough string, Zone string, service_zone string")
    with pytest.raises(loads.ZoneLookupError):
        loads.load_zone_lookup(nulls, store)
    with pytest.raises(loads.ZoneLookupError):
        loads.load_zone_lookup(nulls.drop("Zone"), store)


def test_first_load_rejects_bad_schema_before_writing(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    raw = read_source(spark, sf0001, "trips").drop("fare_amount")
    with pytest.raises(SchemaError):
        loads.first_load(raw, read_source(spark, sf0001, "zone_lookup"), store)
    raw2 = read_source(spark, sf0001, "trips").withColumn("payment_type", F.col("payment_type").cast("string"))
    with pytest.raises(SchemaError):
        loads.first_load(raw2, read_source(spark, sf0001, "zone_lookup"), store)
    assert not store.exists("bronze", "trips")


def test_incremental_load_equals_set_merge_and_replays_cleanly(spark, odd, scratch_dir):
    store = TableStore(spark, scratch_dir)
    raw = read_source(spark, odd, "trips")
    uploads = read_source(spark, odd, "trip_uploads")
    lookup = loads.load_zone_lookup(read_source(spark, odd, "zone_lookup"), store)
    loads.first_load(raw, lookup, store)
    loads.first_load(raw, lookup, store)          # rerun replaces, same tables
    gold = loads.incremental_load(uploads, lookup, store)
    inserted = unmatched_upload_rows(raw, uploads)
    bronze = loads.read_layer(store, "bronze", "trips")
    cols = [c for c in inserted.columns if c != "upload_id"]
    expected = drop_incomplete(raw).select(*cols).unionByName(inserted.select(*cols))
    assert multiset(bronze.select(*cols)) == multiset(expected)
    silver = loads.read_layer(store, "silver", "trips")
    assert multiset(silver) == multiset(silver_trips(bronze))
    assert multiset(gold) == multiset(gold_trips(silver, lookup))
    # replaying every batch changes nothing
    before = multiset(bronze), multiset(silver)
    loads.incremental_load(uploads, lookup, store)
    assert before == (multiset(loads.read_layer(store, "bronze", "trips")),
                      multiset(loads.read_layer(store, "silver", "trips")))


def test_stop_between_bronze_and_silver_is_repaired(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    raw = read_source(spark, sf0001, "trips")
    uploads = read_source(spark, sf0001, "trip_uploads")
    lookup = loads.load_zone_lookup(read_source(spark, sf0001, "zone_lookup"), store)
    loads.first_load(raw, lookup, store)
    loads.apply_upload(uploads, 1, store, lookup, silver=False, gold=False)   # stopped here
    gold = loads.incremental_load(uploads, lookup, store)
    bronze = loads.read_layer(store, "bronze", "trips")
    silver = loads.read_layer(store, "silver", "trips")
    assert multiset(silver) == multiset(silver_trips(bronze))
    assert gold.count() == silver.count()
    fresh = TableStore(spark, scratch_dir + "/fresh")
    loads.first_load(raw, lookup, fresh)
    clean = loads.incremental_load(uploads, lookup, fresh)
    assert multiset(gold) == multiset(clean)


def test_silver_and_gold_are_written_where_their_source_is_read(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    lookup = loads.load_zone_lookup(read_source(spark, sf0001, "zone_lookup"), store)
    loads.load_bronze(read_source(spark, sf0001, "trips"), store)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    spark.sparkContext.setJobGroup(scratch_dir, "derive silver")
    loads.refresh_silver(store)
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(scratch_dir)]
    # A shuffle would add a stage.
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    gold = loads.refresh_gold(store, lookup)
    for layer, time in (("silver", F.date_format("pickup_datetime", "yyyy-MM")), ("gold", F.date_format("pickup_date", "yyyy-MM"))):
        assert store.read(layer, "trips").where(time != F.col("_month").cast("string")).isEmpty()
    assert multiset(gold) == multiset(gold_trips(silver_trips(loads.read_layer(store, "bronze", "trips")), lookup))


def test_stored_hourly_revenue_equals_recomputed(spark, sf0001, scratch_dir):
    from tripflow.operators.layers import hourly_revenue
    store = TableStore(spark, scratch_dir)
    uploads = read_source(spark, sf0001, "trip_uploads")
    lookup = loads.load_zone_lookup(read_source(spark, sf0001, "zone_lookup"), store)
    loads.first_load(read_source(spark, sf0001, "trips"), lookup, store)
    loads.incremental_load(uploads, lookup, store)
    got = {r.hour_of_day: (r.avg_fare, r.total_revenue) for r in store.read("gold", "hourly_revenue").collect()}
    exp = {r.hour_of_day: (r.avg_fare, r.total_revenue)
           for r in hourly_revenue(loads.read_layer(store, "silver", "trips")).collect()}
    assert set(got) == set(exp)
    for h, (a, t) in exp.items():
        assert got[h][0] == pytest.approx(a, rel=1e-9) and got[h][1] == pytest.approx(t, rel=1e-9)


def test_stop_after_any_step_is_made_up_by_the_next_upload(spark, sf0001, scratch_dir):
    uploads = read_source(spark, sf0001, "trip_uploads")
    results = []
    for step, done in enumerate([dict(silver=False, gold=False), dict(silver=True, gold=False), dict()]):
        store = TableStore(spark, f"{scratch_dir}/{step}")
        lookup = loads.load_zone_lookup(read_source(spark, sf0001, "zone_lookup"), store)
        loads.first_load(read_source(spark, sf0001, "trips"), lookup, store)
        loads.apply_upload(uploads, 1, store, lookup, **done)
        results.append(multiset(loads.incremental_load(uploads, lookup, store, batches=[2, 3, 4])))
    assert results[0] == results[1] == results[2]


def test_staging_holds_the_last_upload_only(spark, odd, scratch_dir):
    store, uploads = TableStore(spark, scratch_dir), read_source(spark, odd, "trip_uploads")
    for upload_id in (1, 2):
        staged = loads.stage_batch(uploads, upload_id, store)
        want = drop_incomplete(uploads.where(F.col("upload_id") == upload_id)).drop("upload_id")
        assert multiset(staged) == multiset(want) and staged.count() > 0


def test_stop_while_later_uploads_are_replaced_loses_no_row(spark, sf0001, scratch_dir, monkeypatch):
    uploads = read_source(spark, sf0001, "trip_uploads")
    lookup = loads.load_zone_lookup(read_source(spark, sf0001, "zone_lookup"), TableStore(spark, f"{scratch_dir}/lookup"))
    clean, stopped = TableStore(spark, f"{scratch_dir}/clean"), TableStore(spark, f"{scratch_dir}/stopped")
    for store in (clean, stopped):
        loads.first_load(read_source(spark, sf0001, "trips"), lookup, store)
    want = loads.incremental_load(uploads, lookup, clean, [1, 2])
    loads.incremental_load(uploads, lookup, stopped, [2])
    write = loads._write_part

    def fail(store, df, layer, name, upload_id, *rest):
        """Stop after the old part is gone and before the new one is there."""
        if upload_id == 2:
            write(store, df.where("false"), layer, name, upload_id, *rest)
            raise RuntimeError("stopped")
        write(store, df, layer, name, upload_id, *rest)

    monkeypatch.setattr(loads, "_write_part", fail)
    with pytest.raises(RuntimeError):
        loads.incremental_load(uploads, lookup, stopped, [1])
    monkeypatch.undo()
    assert multiset(loads.incremental_load(uploads, lookup, stopped, [1])) == multiset(want)
