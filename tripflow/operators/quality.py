"""Data-quality checks on raw trips and upload batches.

All checks are single aggregation passes (map-side partial aggregation) or
key-partitioned set operations; nothing is collected per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators.cleaning import drop_incomplete, incomplete_reasons
from tripflow.operators.dims import bounded_broadcast
from tripflow.operators.merge import flag_first_inserts
from tripflow.schemas import MERGE_KEY

def raw_rules() -> list:
    """(rule name, condition) for the completeness rules on raw rows."""
    return [
        ("missing_pickup", F.col("lpep_pickup_datetime").isNull()),
        ("missing_dropoff", F.col("lpep_dropoff_datetime").isNull()),
        ("missing_fare", F.col("fare_amount").isNull() | F.isnan("fare_amount")),
        ("missing_payment_type", F.col("payment_type").isNull()),
        ("missing_trip_type", F.col("trip_type").isNull()),
        ("missing_passenger_count", F.col("passenger_count").isNull()),
    ]


def quality_counts(raw: DataFrame, lookup: DataFrame, by: tuple[str, ...] = ("batch",)) -> DataFrame:
    """Rows breaking each rule per group of the columns ``by``, with the rows each rule was tested on.

    Raw rules are tested on every raw row, the silver rules on the silver
    metrics of the group's complete rows.  One aggregation pass
    (the lookup is a broadcast dimension), then unpivoted to
    (group, rule, rows, of) with zero counts kept.
    """
    rules = raw_rules()
    incomplete = F.lit(False)
    for _, cond in rules:
        incomplete = incomplete | cond
    ids = bounded_broadcast(lookup.select(F.col("LocationID").cast("bigint").alias("_id")).distinct())
    pu, do = ids.alias("pu"), ids.alias("do")
    df = (raw.join(pu, F.col("PULocationID").cast("bigint") == F.col("pu._id"), "left")
          .join(do, F.col("DOLocationID").cast("bigint") == F.col("do._id"), "left"))
    minutes = M.duration_minutes(F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime"))
    km = M.miles_to_km(F.col("trip_distance"))
    complete = ~incomplete
    silver_rules = [
        ("zero_minutes", minutes == 0),
        ("negative_minutes", minutes < 0),
        ("zero_km", km == 0),
        ("over_150_km", km > 150),
        ("negative_fare", F.col("fare_amount") < 0),
        ("null_pickup_id", F.col("PULocationID").isNull()),
        ("unknown_pickup_id", F.col("PULocationID").isNotNull() & F.col("pu._id").isNull()),
        ("unknown_dropoff_id", F.col("DOLocationID").isNotNull() & F.col("do._id").isNull()),
    ]
    aggs = [F.count(F.lit(1)).alias("n_raw"), F.count(F.when(complete, 1)).alias("n_complete")]
    aggs += [F.count(F.when(cond, 1)).alias(name) for name, cond in rules]
    aggs.append(F.count(F.when(incomplete, 1)).alias("incomplete"))
    aggs += [F.count(F.when(complete & cond, 1)).alias(name) for name, cond in silver_rules]
    per_group = df.groupBy(*by).agg(*aggs)
    raw_names = [n for n, _ in rules] + ["incomplete"]
    entries = ([F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows"), F.col("n_raw").alias("of"))
                for n in raw_names]
               + [F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows"),
                           F.col("n_complete").alias("of")) for n, _ in silver_rules])
    return (per_group.select(*by, F.explode(F.array(*entries)).alias("e"))
            .select(*by, "e.rule", "e.rows", "e.of"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows the completeness rule drops, with the names of the missing columns."""
    return (raw.withColumn("reasons", incomplete_reasons(raw)).where(F.size("reasons") > 0)
            .select("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                    "DOLocationID", "passenger_count", "trip_distance", "fare_amount",
                    "total_amount", "payment_type", "trip_type", "reasons"))


def merge_key_collisions(bronze: DataFrame) -> DataFrame:
    """(pickup, dropoff) pairs held by more than one row, with the number of distinct rows.

    Two aggregations: exact full-row repeats collapse first (NULLs and NaNs
    group together), then per key pair; both combine map-side, so a hot key
    costs no more than a cold one.
    """
    full = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (full.groupBy(*MERGE_KEY)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur two or more times, with their number of copies.

    Hashes of the rows are counted first, so that only rows whose hash comes again, few as a rule, are
    held and compared whole.
    """
    hashed = raw.withColumn("_row_hash", F.xxhash64(*raw.columns))
    again = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_row_hash")
    full = (hashed.join(again, "_row_hash", "left_semi")
            .groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")))
    return full.where(F.col("copies") > 1).select(
        "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "fare_amount", "total_amount", "copies")


def staged_uploads(uploads: DataFrame) -> DataFrame:
    """Every upload row that passes the completeness rule, upload_id kept."""
    return drop_incomplete(uploads)


def flagged_uploads(trips: DataFrame, uploads: DataFrame) -> DataFrame:
    """Staged upload rows flagged with whether the ordered bronze merge inserts them."""
    return flag_first_inserts(drop_incomplete(trips), staged_uploads(uploads), MERGE_KEY)


def unmatched_upload_rows(trips: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per batch, staged rows whose key bronze did not yet hold: exactly the merge's inserts."""
    return flagged_uploads(trips, uploads).where("inserted").select(
        "upload_id", "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
        "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
        "total_amount", "payment_type", "trip_type")


def upload_batch_summary(trips: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per upload batch: received, staged, inserted, already present, repeated keys, pickup range."""
    received = uploads.groupBy("upload_id").agg(F.count(F.lit(1)).alias("received"))
    flagged = flagged_uploads(trips, uploads)
    key_counts = flagged.groupBy("upload_id", *MERGE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("inserted"), 1)).alias("ins"),
        F.min("lpep_pickup_datetime").alias("lo"), F.max("lpep_pickup_datetime").alias("hi"))
    per_batch = key_counts.groupBy("upload_id").agg(
        F.sum("n").alias("staged"), F.sum("ins").alias("inserted"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_keys"),
        F.min("lo").alias("min_pickup"), F.max("hi").alias("max_pickup"))
    out = received.join(per_batch, "upload_id", "left")
    return out.select(
        "upload_id", "received", F.coalesce("staged", F.lit(0)).cast("bigint").alias("staged"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        (F.coalesce("staged", F.lit(0)) - F.coalesce("inserted", F.lit(0))).cast("bigint")
        .alias("already_present"),
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        "min_pickup", "max_pickup")


def late_upload_rows(trips: DataFrame, uploads: DataFrame, days: int = 7) -> DataFrame:
    """Staged rows whose pickup is more than ``days`` before the newest pickup bronze held.

    The newest pickup before batch k is the larger of the first load's newest
    pickup and the newest pickup inserted by batches before k: a running max
    over the (few) per-batch rows, joined back as a broadcast dimension.
    """
    flagged = flagged_uploads(trips, uploads)
    start_newest = drop_incomplete(trips).agg(F.max("lpep_pickup_datetime")).first()[0]
    per_batch = flagged.groupBy("upload_id").agg(
        F.max(F.when(F.col("inserted"), F.col("lpep_pickup_datetime"))).alias("ins_max"))
    before = Window.orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = per_batch.select(
        "upload_id",
        F.greatest(F.lit(None if start_newest is None else str(start_newest)).cast("timestamp_ntz"),
                   F.max("ins_max").over(before))
        .alias("newest"))
    lag = F.unix_timestamp("newest") - F.unix_timestamp("lpep_pickup_datetime")
    return (flagged.join(newest, "upload_id")
            .where(lag > days * 86400)
            .select("upload_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                    "fare_amount", F.floor(lag / 86400).cast("int").alias("lag_days"),
                    "inserted"))


def late_row_month_impact(late_rows: DataFrame) -> DataFrame:
    """Per upload and pickup month: late rows the merge inserts and the fare they add.

    These rows change months that earlier reports already covered; the
    aggregation runs over the late rows only.
    """
    return (late_rows.where(F.col("inserted"))
            .groupBy("upload_id", F.date_format(F.to_date("lpep_pickup_datetime"), "yyyy-MM")
                     .alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.sum("fare_amount").alias("fare_added"),
                 F.max("lag_days").alias("max_lag_days")))
