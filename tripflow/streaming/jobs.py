"""Streaming jobs over the upload rows of a data folder.

Each job reads the upload files as a stream with an ``availableNow`` trigger,
processes everything present, and returns its final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators.cleaning import drop_incomplete
from tripflow.operators.merge import flag_first_inserts
from tripflow.operators.quality import quality_counts
from tripflow.plans import loads
from tripflow.schemas import AIRPORT_IDS, MERGE_KEY
from tripflow.sources.tables import TableStore, read_source
from tripflow.streaming.ingest import landed_rows, stream_ingest, upload_stream


def uploads_at(data_dir: str) -> str:
    """Where the upload rows of a data folder arrive."""
    return f"{data_dir.rstrip('/')}/trip_uploads.parquet"


def _first_load(spark: SparkSession, data_dir: str, job: str):
    store = TableStore.for_job(spark, job)
    lookup = loads.load_zone_lookup(read_source(spark, data_dir, "zone_lookup"), store)
    loads.first_load(read_source(spark, data_dir, "trips"), lookup, store)
    schema = read_source(spark, data_dir, "trip_uploads").schema
    return store, lookup, schema


def trips_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load, then stream every upload row through the ordered insert-only merge; final gold."""
    store, lookup, schema = _first_load(spark, data_dir, "trips_stream_ingest")
    return stream_ingest(spark, uploads_at(data_dir), store, lookup, schema)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue kept current while uploads stream in, with the trip count per hour.

    Each merged upload replaces its own hourly state; the result sums all of them.
    """
    store, lookup, schema = _first_load(spark, data_dir, "stream_hourly_revenue")
    stream_ingest(spark, uploads_at(data_dir), store, lookup, schema)
    return (store.read(loads.GOLD, loads.HOURLY_STATE).groupBy("hour_of_day")
            .agg((F.sum("fare_sum").cast("double") / F.sum("n")).alias("avg_fare"),
                 F.sum("fare_sum").cast("double").alias("total_revenue"), F.sum("n").alias("trips")))


def stream_airport_dropoffs(spark: SparkSession, data_dir: str,
                            airport_ids=AIRPORT_IDS) -> DataFrame:
    """Count and revenue of upload trips the merge inserts that end at an airport, per slot.

    Counted from the exactly-once landing table with the set form of the
    ordered merge (a row of upload k is inserted when its key is in neither
    the first-load bronze nor an earlier upload), so a stop at any point
    neither loses nor repeats a count.
    """
    store, lookup, schema = _first_load(spark, data_dir, "stream_airport_dropoffs")
    stream_ingest(spark, uploads_at(data_dir), store, lookup, schema)
    history = drop_incomplete(read_source(spark, data_dir, "trips"))
    flagged = flag_first_inserts(history, landed_rows(store), MERGE_KEY)
    counted = flagged.where(F.col("inserted") & F.col("DOLocationID").isin(list(airport_ids)))
    return counted.groupBy(
        "DOLocationID", M.slot_start(F.hour("lpep_pickup_datetime")).alias("slot")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue"))


def _complete_to_table(spark: SparkSession, agg: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Run a streaming aggregation in complete mode, replacing a stored table each trigger."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(store.fmt).mode("overwrite").save(store.path("stream", name))

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read("stream", name)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str,
                               minutes: int = 30) -> DataFrame:
    """Pickups per zone in 30-minute event-time windows; late rows of any age still count.

    No watermark is set, so state keeps every (window, zone) cell: that is
    what counting arbitrarily late rows requires, and the state is bounded by
    the calendar times the zones, not by the rows.
    """
    store = TableStore.for_job(spark, "stream_zone_demand_windows")
    schema = read_source(spark, data_dir, "trip_uploads").schema
    rows = upload_stream(spark, uploads_at(data_dir), schema).where(
        F.col("PULocationID").isNotNull() & F.col("lpep_pickup_datetime").isNotNull())
    agg = (rows.groupBy(F.window("lpep_pickup_datetime", f"{minutes} minutes").alias("w"),
                        "PULocationID")
           .agg(F.count(F.lit(1)).alias("trips"))
           .select(F.col("w.start").alias("window_start"), "PULocationID", "trips"))
    return _complete_to_table(spark, agg, store, "zone_demand_windows")


def stream_upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule counts per upload batch, kept current as rows stream in."""
    store = TableStore.for_job(spark, "stream_upload_quality")
    schema = read_source(spark, data_dir, "trip_uploads").schema
    rows = upload_stream(spark, uploads_at(data_dir), schema).withColumnRenamed("upload_id", "batch")
    agg = quality_counts(rows, read_source(spark, data_dir, "zone_lookup"))
    return _complete_to_table(spark, agg, store, "upload_quality")
