"""Layered loads: zone lookup, full trip load and incremental upload merges.

Trip tables in the store are partitioned by the upload that brought each row
(``_upload``, 0 for the first load), the version of that part (``_version``) and
pickup month (``_month``); readers drop these columns.  Loading an upload replaces
its own part only.  Silver and gold are derived part by part from the layer
below, for every part whose version they lack, so whatever a stopped run left
undone is made up by the next one, whichever upload that loads.  Gold's versions also
name the zone lookup, so a changed lookup renews all of gold.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import metrics as M

from tripflow.operators.cleaning import drop_incomplete
from tripflow.operators.layers import gold_trips, silver_trips
from tripflow.operators.merge import insertable_rows, scope_to_seconds, unmatched_rows
from tripflow.schemas import MERGE_KEY, fit_columns, validate_trip_schema
from tripflow.sources.tables import TableStore, read_source, unsorted_writes

UPLOAD, VERSION, MONTH = "_upload", "_version", "_month"
FIRST_LOAD = 0
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
TRIPS, STAGE, HOURLY, LOOKUP = "trips", "stage_trips", "hourly_revenue", "zone_lookup"
HOURLY_STATE = "hourly_revenue_by_upload"
# Keys of earlier trips in the seconds in which the staged upload has pickups.
HELD = "held_keys"
# Parts that a merge has settled but not yet put in place, and which uploads they belong to.
SETTLED, UNFINISHED = "settled_parts", "unfinished_parts"
# Every column list that bronze has had since uploads brought new columns.
COLUMNS = "trips_columns"


class ZoneLookupError(ValueError):
    """The zone lookup has a NULL or repeated LocationID."""


def read_bronze(store: TableStore) -> DataFrame:
    """Stored bronze with the columns that part it.

    Columns that uploads added are NULL in parts written before; those files stay as they are.
    """
    if not store.exists(BRONZE, COLUMNS):
        return store.read(BRONZE, TRIPS)
    columns = store.read(BRONZE, COLUMNS).agg(F.max_by("schema", "columns")).first()[0]
    reader = store.spark.read.format(store.fmt).schema(T.StructType.fromJson(json.loads(columns)))
    return reader.load(store.path(BRONZE, TRIPS))


def read_layer(store: TableStore, layer: str, name: str) -> DataFrame:
    """A stored trip table without the columns that part it."""
    table = read_bronze(store) if (layer, name) == (BRONZE, TRIPS) else store.read(layer, name)
    return table.drop(UPLOAD, VERSION, MONTH)


def _write_part(store: TableStore, df: DataFrame, layer: str, name: str, upload_id: int, version: str,
                ts: str | None = None, gathered: bool = False) -> None:
    """Replace one upload's part of a table, or the whole table by the first load.

    With ``ts``, rows are parted by pickup month too: the rebalance gathers each month in a few
    files and splits large ones, and sorted rows let later time filters skip row groups.  Rows that
    come ``gathered`` from such files are written where they are read, in the order they have.
    """
    path, parts = store.path(layer, name), [VERSION]
    df = df.withColumn(VERSION, F.lit(version))
    if ts:
        parts.append(MONTH)
        df = df.withColumn(MONTH, M.month_of(F.col(ts)))
        if not gathered:
            # Sorted by time, rows are in the order of their months too.
            df = df.hint("rebalance", F.col(MONTH)).sortWithinPartitions(ts)
    if upload_id == FIRST_LOAD:
        df, parts = df.withColumn(UPLOAD, F.lit(upload_id)), [UPLOAD, *parts]
    else:
        path = f"{path}/{UPLOAD}={upload_id}"
    with unsorted_writes(df.sparkSession) if ts else nullcontext():
        store.writer(df).mode("overwrite").partitionBy(*parts).save(path)


def part_versions(store: TableStore, layer: str, name: str) -> dict[int, str]:
    """Version of each upload's part of a table; parts without rows are not listed."""
    if not store.exists(layer, name):
        return {}
    # The file paths name the parts, so no row is read.
    parts = re.compile(f"/{UPLOAD}=([^/]+)/{VERSION}=([^/]+)/")
    found = {part.groups() for path in store.read(layer, name).inputFiles() if (part := parts.search(path))}
    return {int(upload_id): version for upload_id, version in found}


def derive_layer(store: TableStore, source: tuple[str, str], target: tuple[str, str],
                 build: Callable[[DataFrame], DataFrame], ts: str | None = None, suffix: str = "") -> None:
    """Bring every part of ``target`` to the version that ``source`` holds.

    ``suffix`` ends the target's versions; another one renews all parts.  With ``ts``, ``build`` must leave
    each row in its pickup month: the target then takes over how the source's rows lie in files.
    """
    wanted = {upload_id: version + suffix for upload_id, version in part_versions(store, *source).items()}
    held = part_versions(store, *target)
    for upload_id in sorted(wanted.keys() | held.keys()):
        if wanted.get(upload_id) != held.get(upload_id):
            rows = store.read(*source).where(F.col(UPLOAD) == upload_id).drop(UPLOAD, VERSION, MONTH)
            _write_part(store, build(rows), *target, upload_id, wanted.get(upload_id, "none"), ts, ts is not None)


# ---------------------------------------------------------------- zone lookup

def validate_lookup(lookup: DataFrame) -> None:
    """Fail when LocationID or Zone is missing, or any LocationID is NULL or repeated.

    The id and name checks are one aggregation pass.
    """
    absent = [c for c in ("LocationID", "Zone") if c not in lookup.columns]
    if absent:
        raise ZoneLookupError(f"zone lookup rejected: missing columns {', '.join(absent)}")
    row = lookup.agg(
        F.count(F.when(F.col("LocationID").isNull(), 1)).alias("nulls"),
        (F.count("LocationID") - F.count_distinct("LocationID")).alias("repeats"),
    ).first()
    if row["nulls"] or row["repeats"]:
        raise ZoneLookupError(f"zone lookup rejected: {row['nulls']} NULL and "
                           f"{row['repeats']} repeated LocationID values")


def lookup_digest(lookup: DataFrame) -> str:
    """A short text that changes with any id or name of the lookup."""
    names = F.xxhash64(F.col("LocationID").cast("bigint"), "Zone", F.col("Zone").isNull())
    return lookup.agg(F.lower(F.hex(F.coalesce(F.bit_xor(names), F.lit(0))))).first()[0]


def load_zone_lookup(lookup: DataFrame, store: TableStore) -> DataFrame:
    """Validate the lookup, then copy it unchanged to the bronze, silver and gold layers."""
    validate_lookup(lookup)
    bronze = store.overwrite(lookup, BRONZE, LOOKUP)
    silver = store.overwrite(bronze, SILVER, LOOKUP)
    return store.overwrite(silver, GOLD, LOOKUP)


# ---------------------------------------------------------------- full load

def load_bronze(raw: DataFrame, store: TableStore) -> None:
    """Replace bronze by the complete rows of one raw trip table, once its schema is checked."""
    validate_trip_schema(raw.schema)
    _write_part(store, drop_incomplete(raw), BRONZE, TRIPS, FIRST_LOAD, uuid.uuid4().hex, "lpep_pickup_datetime")


def first_load(raw: DataFrame, lookup: DataFrame, store: TableStore) -> DataFrame:
    """Replace bronze, silver, hourly revenue and gold from one raw trip table.

    The schema is validated before anything is written.  Each step reads the
    previous step's stored table, so a rerun on the same input rebuilds the
    same tables and repairs a run stopped midway.
    """
    load_bronze(raw, store)
    refresh_silver(store)
    return refresh_gold(store, lookup)


def refresh_silver(store: TableStore) -> None:
    """Derive silver for every part of bronze that silver lacks or holds in an older version."""
    derive_layer(store, (BRONZE, TRIPS), (SILVER, TRIPS), silver_trips, "pickup_datetime")


def _hourly_sums(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.hour("pickup_datetime").alias("hour_of_day")).agg(
        F.count("fare_amount").alias("n"), M.exact_sum("fare_amount").alias("fare_sum"))


def refresh_gold(store: TableStore, lookup: DataFrame) -> DataFrame:
    """Derive gold and hourly revenue for every part of silver that they lack; returns gold.

    Hourly revenue is summed from one small state of counts and sums per upload.
    """
    derive_layer(store, (SILVER, TRIPS), (GOLD, HOURLY_STATE), _hourly_sums)
    hourly = (store.read(GOLD, HOURLY_STATE).groupBy("hour_of_day")
              .agg((F.sum("fare_sum").cast("double") / F.sum("n")).alias("avg_fare"),
                   F.sum("fare_sum").cast("double").alias("total_revenue")))
    store.overwrite(hourly, GOLD, HOURLY)
    derive_layer(store, (SILVER, TRIPS), (GOLD, TRIPS), lambda silver: gold_trips(silver, lookup), "pickup_date",
                 f"-{lookup_digest(lookup)}")
    return read_layer(store, GOLD, TRIPS)


# ---------------------------------------------------------------- incremental load

def stage_batch(uploads: DataFrame, upload_id: int, store: TableStore) -> DataFrame:
    """Clean one upload batch and replace the staging table with it."""
    batch = drop_incomplete(uploads.where(F.col("upload_id") == F.lit(upload_id)))
    return store.overwrite(batch.drop("upload_id"), BRONZE, STAGE)


def staged_months(store: TableStore) -> list[str]:
    """Pickup months present in the staging table (bounded by the calendar)."""
    rows = (store.read(BRONZE, STAGE)
            .select(M.month_of(F.col("lpep_pickup_datetime")).alias("m"))
            .distinct().collect())
    return sorted(r["m"] for r in rows)


def finish_merge(store: TableStore) -> None:
    """Put in place what a merge had settled before it was stopped; does nothing otherwise."""
    if not store.exists(BRONZE, UNFINISHED):
        return
    unfinished = store.read(BRONZE, UNFINISHED)
    parts = sorted(row[0] for row in unfinished.collect())
    for upload_id in parts:
        rows = store.read(BRONZE, SETTLED).where(F.col(UPLOAD) == upload_id).drop(UPLOAD)
        _write_part(store, rows, BRONZE, TRIPS, upload_id, uuid.uuid4().hex, "lpep_pickup_datetime")
    if parts:
        store.overwrite(store.spark.createDataFrame([], unfinished.schema), BRONZE, UNFINISHED)


def merge_bronze(store: TableStore, upload_id: int, without: int | None = None) -> None:
    """Make the staged rows this upload's part of bronze, by an insert-only merge.

    Staged rows go in if no earlier upload has their (pickup, dropoff) pair.  If later
    uploads were loaded before, their rows with such a pair go out, as if all had come in
    order.  Only the months that the upload touches are read, which is exact because the
    pickup time is part of the key.  Rows of the upload ``without`` keep no other row out.

    Replacing a part deletes it first.  Where parts of other uploads change, all new parts are
    therefore written aside before any is replaced; the next merge finishes one that was stopped.
    """
    finish_merge(store)
    staged = store.read(BRONZE, STAGE)
    bronze = read_bronze(store)
    if without is not None:
        bronze = bronze.where(F.col(UPLOAD) != without)
    others = bronze.where(F.col(MONTH).isin(staged_months(store)))
    earlier = scope_to_seconds(others.where(F.col(UPLOAD) < upload_id).select(*MERGE_KEY), staged, MERGE_KEY[0])
    new = insertable_rows(staged, store.overwrite(earlier.distinct(), BRONZE, HELD), MERGE_KEY)
    overtaken = []
    if any(part > upload_id for part in part_versions(store, BRONZE, TRIPS)):
        later = scope_to_seconds(others.where(F.col(UPLOAD) > upload_id), staged, MERGE_KEY[0])
        matched = later.join(staged.select(*MERGE_KEY).distinct(), MERGE_KEY, "left_semi")
        overtaken = [row[0] for row in matched.select(UPLOAD).distinct().collect()]
    if not overtaken:
        _write_part(store, new, BRONZE, TRIPS, upload_id, uuid.uuid4().hex, "lpep_pickup_datetime")
        return
    kept = unmatched_rows(bronze.where(F.col(UPLOAD).isin(overtaken)).drop(VERSION, MONTH), staged, MERGE_KEY)
    store.overwrite(kept.unionByName(new.withColumn(UPLOAD, F.lit(upload_id)), allowMissingColumns=True), BRONZE, SETTLED, [UPLOAD])
    parts = [(part,) for part in [upload_id, *overtaken]]
    store.overwrite(store.spark.createDataFrame(parts, "upload_id bigint"), BRONZE, UNFINISHED)
    finish_merge(store)


def upload_ids(uploads: DataFrame) -> list[int]:
    """Distinct upload batch ids in ascending order (one per batch, a short list)."""
    return sorted(r[0] for r in uploads.select("upload_id").distinct().collect()
                  if r[0] is not None)


def apply_upload(uploads: DataFrame, upload_id: int, store: TableStore, lookup: DataFrame | None,
                 silver: bool = True, gold: bool = True) -> None:
    """Stage one batch, merge it into bronze, then silver, then refresh gold."""
    stage_batch(uploads, upload_id, store)
    merge_bronze(store, upload_id)
    if silver:
        refresh_silver(store)
    if gold and lookup is not None:
        refresh_gold(store, lookup)


def incremental_load(uploads: DataFrame, lookup: DataFrame, store: TableStore,
                     batches: list[int] | None = None) -> DataFrame:
    """Apply upload batches in ascending order to the layers a first load left."""
    validate_trip_schema(uploads.schema)
    for k in (batches if batches is not None else upload_ids(uploads)):
        apply_upload(uploads, k, store, lookup)
    return read_layer(store, GOLD, TRIPS)


def load_changed_upload(upload: DataFrame, upload_id: int, lookup: DataFrame, store: TableStore) -> DataFrame:
    """Load one upload whose columns may differ from those of stored bronze; returns the new bronze.

    New columns are added to bronze.  An upload that does not fit raises SchemaError before any
    table changes.
    """
    own = [c for c in upload.columns if c.lower() in ("upload_id", UPLOAD, VERSION, MONTH)]
    stored = read_layer(store, BRONZE, TRIPS).schema
    fitted = fit_columns(upload.drop(*own), stored)
    if len(fitted.columns) > len(stored):
        # A list is only ever added, never replaced, so a stopped run leaves a valid one.
        row = (len(fitted.columns), fitted.schema.json())
        store.append(store.spark.createDataFrame([row], "columns int, schema string"), BRONZE, COLUMNS)
    apply_upload(fitted.withColumn("upload_id", F.lit(upload_id)), upload_id, store, lookup)
    return read_layer(store, BRONZE, TRIPS)


def withdraw(uploads: DataFrame, upload_id: int, lookup: DataFrame, store: TableStore) -> DataFrame:
    """Take one of the loaded ``uploads`` out of all layers, as if it had never come; returns gold.

    Later uploads that share a (pickup, dropoff) pair with it are merged again without it, which
    brings in the rows it had kept out.  Its own part goes last, so a run that was stopped can be
    repeated.  An upload that brought no row to bronze changes nothing.
    """
    if upload_id == FIRST_LOAD:
        raise ValueError("the first load is not an upload; run trips_first_load to replace it")
    if upload_id in part_versions(store, BRONZE, TRIPS):
        own = store.read(BRONZE, TRIPS).where(F.col(UPLOAD) == upload_id).drop(UPLOAD, VERSION, MONTH)
        later = uploads.where(F.col("upload_id") > upload_id)
        for other in upload_ids(later.join(own.select(*MERGE_KEY).distinct(), MERGE_KEY, "left_semi")):
            stage_batch(uploads, other, store)
            merge_bronze(store, other, without=upload_id)
        _write_part(store, store.spark.createDataFrame([], own.schema), BRONZE, TRIPS, upload_id, "none", "lpep_pickup_datetime")
    refresh_silver(store)
    return refresh_gold(store, lookup)


def reload_zone_lookup(lookup: DataFrame, store: TableStore) -> DataFrame:
    """Replace the stored zone lookup and renew the zone names in all of gold; returns gold.

    A lookup that fails its check changes no table.
    """
    return refresh_gold(store, load_zone_lookup(lookup, store))


# ---------------------------------------------------------------- named jobs

def _sources(spark: SparkSession, data_dir: str, job: str):
    return (TableStore.for_job(spark, job), read_source(spark, data_dir, "trips"),
            read_source(spark, data_dir, "zone_lookup"))


def zone_lookup_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the zone lookup and copy it to the bronze, silver and gold layers."""
    store = TableStore.for_job(spark, "zone_lookup_load")
    return load_zone_lookup(read_source(spark, data_dir, "zone_lookup"), store)


def trips_first_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Full load of raw trips into bronze, silver, hourly revenue and gold; returns gold.

    The layers are kept in ``store_dir``, where ``add_upload`` finds them; without it, in a
    new folder for this run.
    """
    store, raw, lookup = _sources(spark, data_dir, "trips_first_load")
    if store_dir:
        store = TableStore(spark, store_dir)
    validate_trip_schema(raw.schema)
    gold_lookup = load_zone_lookup(lookup, store)
    return first_load(raw, gold_lookup, store)


def stored_gold(spark: SparkSession, store_dir: str) -> DataFrame:
    """Gold trips as the loads left them in ``store_dir``, for reports that need not derive them."""
    return read_layer(TableStore(spark, store_dir), GOLD, TRIPS)


def add_upload(spark: SparkSession, data_dir: str, store_dir: str, upload_id: int) -> DataFrame:
    """Merge one upload into the layers that an earlier load left in ``store_dir``; returns gold."""
    store = TableStore(spark, store_dir)
    if not store.exists(BRONZE, TRIPS):
        raise FileNotFoundError(f"no trips in {store_dir}; run trips_first_load first")
    uploads = read_source(spark, data_dir, "trip_uploads")
    return incremental_load(uploads, store.read(GOLD, LOOKUP), store, [upload_id])


def stage_upload_batch(spark: SparkSession, data_dir: str, upload_id: int = 1) -> DataFrame:
    """Clean upload batch ``upload_id`` into the staging table; returns the staged rows."""
    store = TableStore.for_job(spark, "stage_upload_batch")
    return stage_batch(read_source(spark, data_dir, "trip_uploads"), upload_id, store)


def merge_insert_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after merging every upload batch, in order, into the bronze of trips."""
    store, raw, _ = _sources(spark, data_dir, "merge_insert_bronze")
    load_bronze(raw, store)
    uploads = read_source(spark, data_dir, "trip_uploads")
    for k in upload_ids(uploads):
        apply_upload(uploads, k, store, None, silver=False, gold=False)
    return read_layer(store, BRONZE, TRIPS)


def merge_insert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current after each bronze merge; equals silver of the final bronze."""
    store, raw, _ = _sources(spark, data_dir, "merge_insert_silver")
    load_bronze(raw, store)
    refresh_silver(store)
    uploads = read_source(spark, data_dir, "trip_uploads")
    for k in upload_ids(uploads):
        apply_upload(uploads, k, store, None, silver=True, gold=False)
    return read_layer(store, SILVER, TRIPS).select(
        "VendorID", "pickup_datetime", "dropoff_datetime", "duration_min",
        "pickup_location_id", "dropoff_location_id", "distance_km", "average_speed_kph",
        "fare_amount", "price_per_km", "tip_amount", "total_amount", "Pickup_Time_Bin")


def trips_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load, then every upload batch through staging, merges and gold; returns gold."""
    store, raw, lookup = _sources(spark, data_dir, "trips_incremental_load")
    validate_trip_schema(raw.schema)
    gold_lookup = load_zone_lookup(lookup, store)
    first_load(raw, gold_lookup, store)
    return incremental_load(read_source(spark, data_dir, "trip_uploads"), gold_lookup, store)
