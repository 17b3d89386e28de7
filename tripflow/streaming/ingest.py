"""Streaming insert-only load of upload rows into bronze, silver and gold.

Micro-batches land first: each one's cleaned rows are written to
``landing/upload_id=k/batch=<id>`` with overwrite, so a replayed micro-batch
rewrites the same files and nothing is counted twice.  Uploads are then merged
exactly as the batch loads merge them.  While the stream runs, an upload is merged
once a later one has started to arrive; the end of the input merges the rest.  An
upload of which more rows land later, or that lands after later uploads, is merged
again with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.cleaning import drop_incomplete
from tripflow.plans import loads
from tripflow.schemas import validate_trip_schema
from tripflow.sources.tables import TableStore

LANDING = ("stream", "landing")
MERGED = ("stream", "merged_uploads")


def upload_stream(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Upload rows arriving at ``path``, a Parquet file or a folder of them, as a stream."""
    if not spark.read.schema(schema).parquet(path).inputFiles():
        raise FileNotFoundError(f"no upload files in {path}")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def land_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch's cleaned rows under its upload ids; idempotent per batch id."""
    cleaned = drop_incomplete(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))
    (store.writer(cleaned).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("upload_id", "batch").save(store.path(*LANDING)))


def landed_uploads(store: TableStore) -> dict[int, int]:
    """Number of micro-batches that brought rows of each upload."""
    if not store.exists(*LANDING):
        return {}
    parts = store.read(*LANDING).select("upload_id", "batch").distinct()
    return dict(parts.groupBy("upload_id").count().collect())


def merged_uploads(store: TableStore) -> dict[int, int]:
    """Number of micro-batches that each upload had when it was last merged."""
    if not store.exists(*MERGED):
        return {}
    return dict(store.read(*MERGED).groupBy("upload_id").agg(F.max("batches")).collect())


def landed_rows(store: TableStore) -> DataFrame:
    """Every landed, cleaned upload row with its upload_id (each micro-batch once)."""
    return store.read(*LANDING).drop("batch")


def merge_landed(store: TableStore, lookup: DataFrame, upload_id: int, batches: int) -> None:
    """Merge all landed rows of one upload into bronze and bring silver and gold up to date."""
    rows = landed_rows(store).where(F.col("upload_id") == upload_id).drop("upload_id")
    store.overwrite(rows, loads.BRONZE, loads.STAGE)
    loads.merge_bronze(store, upload_id)
    loads.refresh_silver(store)
    loads.refresh_gold(store, lookup)
    log = store.spark.createDataFrame([(upload_id, batches)], "upload_id bigint, batches bigint")
    store.append(log, *MERGED)


def merge_ready(store: TableStore, lookup: DataFrame, final: bool) -> None:
    """Merge, in ascending order, every upload that has landed rows not merged yet.

    Unless ``final``, the latest upload waits, as it is likely still arriving.
    """
    landed, merged = landed_uploads(store), merged_uploads(store)
    for upload_id in sorted(landed)[:None if final else -1]:
        if landed[upload_id] != merged.get(upload_id):
            merge_landed(store, lookup, upload_id, landed[upload_id])


def stream_ingest(spark: SparkSession, path: str, store: TableStore, lookup: DataFrame,
                  schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream all upload rows available at ``path`` into the store's layers; returns the final gold.

    Progress lives in the stream checkpoint and the landing/merge tables of
    ``store``; calling this again with the same store resumes where a stopped
    run left off.
    """
    validate_trip_schema(schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(store, batch, batch_id)
        merge_ready(store, lookup, final=False)

    query = (upload_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
             .writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{store.root}/_checkpoints/ingest")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    merge_ready(store, lookup, final=True)
    return loads.read_layer(store, loads.GOLD, loads.TRIPS)
