"""Data-quality and upload-merge analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators import quality as Q
from tripflow.operators.cleaning import drop_incomplete
from tripflow.operators.merge import newest_versions
from tripflow.plans.layers import (BRONZE_FILTER_SQL, BRONZE_TRIPS_SQL, GOLD_FROM_SILVER_SQL,
                                   duck_round, silver_cte)
from tripflow.schemas import TRIP_IDENTITY, check_trip_schema
from tripflow.sources.tables import TableStore, read_source


def trip_schema_check(spark: SparkSession, data_dir: str,
                      tables: tuple[str, ...] = ("trips", "trip_uploads")) -> DataFrame:
    """Per raw table and load column: the type found and whether the loads can use it."""
    rows = []
    for name in tables:
        schema = read_source(spark, data_dir, name).schema
        rows += [(name, col, found, ok) for col, found, ok in check_trip_schema(schema)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, found_type string, ok boolean")


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-break counts for the history (batch 0) and each upload batch."""
    trips = read_source(spark, data_dir, "trips").withColumn("batch", F.lit(0).cast("bigint"))
    uploads = read_source(spark, data_dir, "trip_uploads").withColumnRenamed("upload_id", "batch")
    raw = trips.unionByName(uploads.select(*trips.columns))
    return Q.quality_counts(raw, read_source(spark, data_dir, "zone_lookup"))


def vendor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-break counts of raw trips per meter vendor (NULL vendor as its own group)."""
    return Q.quality_counts(read_source(spark, data_dir, "trips"), read_source(spark, data_dir, "zone_lookup"),
                            ("VendorID",))


def vendor_month_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-break counts of raw trips per meter vendor and pickup month, to date a vendor's decline.

    Rows without a pickup time form a NULL month of their vendor.
    """
    trips = read_source(spark, data_dir, "trips").withColumn("pickup_month", M.month_of(F.col("lpep_pickup_datetime")))
    return Q.quality_counts(trips, read_source(spark, data_dir, "zone_lookup"), ("VendorID", "pickup_month"))


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete trips of the history (batch 0) and all uploads, each in its newest version."""
    trips = read_source(spark, data_dir, "trips").select(F.lit(0).cast("bigint").alias("batch"), "*")
    uploads = read_source(spark, data_dir, "trip_uploads").withColumnRenamed("upload_id", "batch")
    return newest_versions(drop_incomplete(trips.unionByName(uploads)), TRIP_IDENTITY, "batch")


def quarantine_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trips the loads drop, with reasons, to a quarantine table."""
    store = TableStore.for_job(spark, "quarantine_incomplete_trips")
    return store.overwrite(Q.quarantine(read_source(spark, data_dir, "trips")),
                           "bronze", "quarantine_trips")


def merge_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-key pairs shared by several bronze rows."""
    from tripflow.plans.layers import bronze_of
    return Q.merge_key_collisions(bronze_of(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows that occur more than once."""
    return Q.duplicate_rows(read_source(spark, data_dir, "trips"))


def unmatched_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload batch, the staged rows the ordered merge appends to bronze."""
    return Q.unmatched_upload_rows(read_source(spark, data_dir, "trips"),
                                   read_source(spark, data_dir, "trip_uploads"))


def upload_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, kept, inserted and already-present rows per upload batch."""
    return Q.upload_batch_summary(read_source(spark, data_dir, "trips"),
                                  read_source(spark, data_dir, "trip_uploads"))


def late_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows more than a week older than the newest loaded pickup."""
    return Q.late_upload_rows(read_source(spark, data_dir, "trips"),
                              read_source(spark, data_dir, "trip_uploads"))


def late_row_month_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late upload rows the merge inserts and the fare they add, per upload and pickup month."""
    return Q.late_row_month_impact(late_upload_rows(spark, data_dir))


# ---------------------------------------------------------------- SQL statements

_STAGED = f"SELECT * FROM trip_uploads WHERE {BRONZE_FILTER_SQL}"
_FLAGGED = f"""b0 AS ({BRONZE_TRIPS_SQL}),
st AS ({_STAGED}),
f AS (SELECT st.*,
             (st.upload_id = min(st.upload_id) OVER (PARTITION BY st.lpep_pickup_datetime, st.lpep_dropoff_datetime))
             AND NOT EXISTS (SELECT 1 FROM b0 WHERE b0.lpep_pickup_datetime = st.lpep_pickup_datetime
                                                AND b0.lpep_dropoff_datetime = st.lpep_dropoff_datetime) AS inserted
      FROM st)"""

UNMATCHED_UPLOAD_ROWS_SQL = f"""WITH {_FLAGGED}
SELECT upload_id, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type, trip_type
FROM f WHERE inserted"""

UPLOAD_BATCH_SUMMARY_SQL = f"""WITH {_FLAGGED},
k AS (SELECT upload_id, count(*) OVER (PARTITION BY upload_id, lpep_pickup_datetime, lpep_dropoff_datetime) AS n,
             inserted, lpep_pickup_datetime FROM f),
s AS (SELECT upload_id, count(*) AS staged, count(*) FILTER (WHERE inserted) AS inserted,
             count(*) FILTER (WHERE n > 1) AS repeated_keys, min(lpep_pickup_datetime) AS min_pickup,
             max(lpep_pickup_datetime) AS max_pickup FROM k GROUP BY 1),
r AS (SELECT upload_id, count(*) AS received FROM trip_uploads GROUP BY 1)
SELECT r.upload_id, r.received, coalesce(s.staged, 0) AS staged, coalesce(s.inserted, 0) AS inserted,
       coalesce(s.staged, 0) - coalesce(s.inserted, 0) AS already_present,
       coalesce(s.repeated_keys, 0) AS repeated_keys, s.min_pickup, s.max_pickup
FROM r LEFT JOIN s ON r.upload_id = s.upload_id"""

LATE_UPLOAD_ROWS_SQL = f"""WITH {_FLAGGED},
pb AS (SELECT upload_id, max(lpep_pickup_datetime) FILTER (WHERE inserted) AS ins_max FROM f GROUP BY 1),
nw AS (SELECT upload_id,
              greatest((SELECT max(lpep_pickup_datetime) FROM b0),
                       coalesce(max(ins_max) OVER (ORDER BY upload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                (SELECT max(lpep_pickup_datetime) FROM b0))) AS newest FROM pb)
SELECT f.upload_id, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, fare_amount,
       CAST(floor((epoch(newest) - epoch(lpep_pickup_datetime)) / 86400) AS INTEGER) AS lag_days, inserted
FROM f JOIN nw ON f.upload_id = nw.upload_id
WHERE epoch(newest) - epoch(lpep_pickup_datetime) > 604800"""

_ALL_COLS = ", ".join([
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "trip_type", "congestion_surcharge"])

DUPLICATE_TRIP_ROWS_SQL = f"""WITH g AS (SELECT {_ALL_COLS}, count(*) AS copies FROM trips GROUP BY ALL)
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount,
       total_amount, copies FROM g WHERE copies > 1"""

MERGE_KEY_COLLISIONS_SQL = f"""WITH b AS ({BRONZE_TRIPS_SQL}),
g AS (SELECT {_ALL_COLS}, count(*) AS n FROM b GROUP BY ALL)
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, sum(n) AS rows, count(*) AS distinct_rows
FROM g GROUP BY 1, 2 HAVING sum(n) > 1"""

QUARANTINE_INCOMPLETE_TRIPS_SQL = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, fare_amount, total_amount, payment_type, trip_type,
       list_filter([CASE WHEN lpep_pickup_datetime IS NULL THEN 'lpep_pickup_datetime' END,
                    CASE WHEN lpep_dropoff_datetime IS NULL THEN 'lpep_dropoff_datetime' END,
                    CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'fare_amount' END,
                    CASE WHEN payment_type IS NULL THEN 'payment_type' END,
                    CASE WHEN trip_type IS NULL THEN 'trip_type' END,
                    CASE WHEN passenger_count IS NULL THEN 'passenger_count' END], lambda x: x IS NOT NULL) AS reasons
FROM trips
WHERE lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL OR fare_amount IS NULL
   OR isnan(fare_amount) OR payment_type IS NULL OR trip_type IS NULL OR passenger_count IS NULL"""

# Final bronze after merging every upload in order: the first load plus the inserted rows.
FINAL_BRONZE_SQL = f"""WITH {_FLAGGED}
SELECT * FROM b0
UNION ALL
SELECT {_ALL_COLS} FROM f WHERE inserted"""

MERGE_INSERT_BRONZE_SQL = FINAL_BRONZE_SQL

STAGE_UPLOAD_BATCH_SQL = f"SELECT {_ALL_COLS} FROM trip_uploads WHERE upload_id = 1 AND {BRONZE_FILTER_SQL}"

MERGE_INSERT_SILVER_SQL = f"""WITH {silver_cte(FINAL_BRONZE_SQL)}
SELECT VendorID, pickup_datetime, dropoff_datetime, duration_min, pickup_location_id, dropoff_location_id,
       distance_km, average_speed_kph, fare_amount, price_per_km, tip_amount, total_amount, Pickup_Time_Bin
FROM silver"""

TRIPS_INCREMENTAL_LOAD_SQL = f"WITH {silver_cte(FINAL_BRONZE_SQL)}{GOLD_FROM_SILVER_SQL} SELECT * FROM gold"

STREAM_HOURLY_REVENUE_SQL = f"""WITH {silver_cte(FINAL_BRONZE_SQL)}
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, avg(fare_amount) AS avg_fare,
       sum(fare_amount) AS total_revenue, count(*) AS trips FROM silver GROUP BY 1"""

STREAM_AIRPORT_DROPOFFS_SQL = f"""WITH {_FLAGGED}
SELECT DOLocationID, CAST(hour(lpep_pickup_datetime) - hour(lpep_pickup_datetime) % 3 AS INTEGER) AS slot,
       count(*) AS trips, sum(fare_amount) AS revenue
FROM f WHERE inserted AND DOLocationID IN (1, 132, 138) GROUP BY 1, 2"""

STREAM_ZONE_DEMAND_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 30 MINUTE, lpep_pickup_datetime, TIMESTAMP '2000-01-01 00:00:00') AS window_start,
       PULocationID, count(*) AS trips
FROM trip_uploads WHERE PULocationID IS NOT NULL AND lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""

_KM_SQL = duck_round("(trip_distance * 1609.34) / 1000", 1)
_MIN_SQL = duck_round(
    "(floor(epoch(lpep_dropoff_datetime))::BIGINT - floor(epoch(lpep_pickup_datetime))::BIGINT) / 60", 0)


def _quality_sql(where: str, raw_sql: str | None = None, key: str = "batch") -> str:
    raw_sql = raw_sql or f"""SELECT 0::BIGINT AS batch, {_ALL_COLS} FROM trips
  UNION ALL SELECT upload_id, {_ALL_COLS} FROM trip_uploads"""
    return f"""WITH raw AS ({raw_sql}),
r AS (
  SELECT batch, PULocationID, DOLocationID, fare_amount,
         lpep_pickup_datetime IS NULL AS missing_pickup, lpep_dropoff_datetime IS NULL AS missing_dropoff,
         (fare_amount IS NULL OR isnan(fare_amount)) AS missing_fare, payment_type IS NULL AS missing_payment_type,
         trip_type IS NULL AS missing_trip_type, passenger_count IS NULL AS missing_passenger_count,
         CASE WHEN lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL THEN {_MIN_SQL} END AS m,
         {_KM_SQL} AS km
  FROM raw),
q AS (SELECT *, (missing_pickup OR missing_dropoff OR missing_fare OR missing_payment_type
                 OR missing_trip_type OR missing_passenger_count) AS incomplete,
             PULocationID IN (SELECT LocationID FROM zone_lookup) AS pu_known,
             DOLocationID IN (SELECT LocationID FROM zone_lookup) AS do_known FROM r),
a AS (SELECT batch, count(*) AS n_raw, count(*) FILTER (WHERE NOT incomplete) AS n_ok,
        count(*) FILTER (WHERE missing_pickup) AS missing_pickup,
        count(*) FILTER (WHERE missing_dropoff) AS missing_dropoff,
        count(*) FILTER (WHERE missing_fare) AS missing_fare,
        count(*) FILTER (WHERE missing_payment_type) AS missing_payment_type,
        count(*) FILTER (WHERE missing_trip_type) AS missing_trip_type,
        count(*) FILTER (WHERE missing_passenger_count) AS missing_passenger_count,
        count(*) FILTER (WHERE incomplete) AS incomplete,
        count(*) FILTER (WHERE NOT incomplete AND m = 0) AS zero_minutes,
        count(*) FILTER (WHERE NOT incomplete AND m < 0) AS negative_minutes,
        count(*) FILTER (WHERE NOT incomplete AND km = 0) AS zero_km,
        count(*) FILTER (WHERE NOT incomplete AND km > 150) AS over_150_km,
        count(*) FILTER (WHERE NOT incomplete AND fare_amount < 0) AS negative_fare,
        count(*) FILTER (WHERE NOT incomplete AND PULocationID IS NULL) AS null_pickup_id,
        count(*) FILTER (WHERE NOT incomplete AND PULocationID IS NOT NULL AND NOT pu_known) AS unknown_pickup_id,
        count(*) FILTER (WHERE NOT incomplete AND DOLocationID IS NOT NULL AND NOT do_known) AS unknown_dropoff_id
      FROM q GROUP BY batch)
SELECT batch AS {key}, rule, rows, "of" FROM (
  SELECT batch, unnest([
    {{'rule': 'missing_pickup', 'rows': missing_pickup, 'of': n_raw}},
    {{'rule': 'missing_dropoff', 'rows': missing_dropoff, 'of': n_raw}},
    {{'rule': 'missing_fare', 'rows': missing_fare, 'of': n_raw}},
    {{'rule': 'missing_payment_type', 'rows': missing_payment_type, 'of': n_raw}},
    {{'rule': 'missing_trip_type', 'rows': missing_trip_type, 'of': n_raw}},
    {{'rule': 'missing_passenger_count', 'rows': missing_passenger_count, 'of': n_raw}},
    {{'rule': 'incomplete', 'rows': incomplete, 'of': n_raw}},
    {{'rule': 'zero_minutes', 'rows': zero_minutes, 'of': n_ok}},
    {{'rule': 'negative_minutes', 'rows': negative_minutes, 'of': n_ok}},
    {{'rule': 'zero_km', 'rows': zero_km, 'of': n_ok}},
    {{'rule': 'over_150_km', 'rows': over_150_km, 'of': n_ok}},
    {{'rule': 'negative_fare', 'rows': negative_fare, 'of': n_ok}},
    {{'rule': 'null_pickup_id', 'rows': null_pickup_id, 'of': n_ok}},
    {{'rule': 'unknown_pickup_id', 'rows': unknown_pickup_id, 'of': n_ok}},
    {{'rule': 'unknown_dropoff_id', 'rows': unknown_dropoff_id, 'of': n_ok}}], recursive := true)
  FROM a {where})"""


TRIP_QUALITY_REPORT_SQL = _quality_sql("")
STREAM_UPLOAD_QUALITY_SQL = _quality_sql("WHERE batch >= 1")
VENDOR_QUALITY_REPORT_SQL = _quality_sql(
    "", f"SELECT VendorID AS batch, {_ALL_COLS} FROM trips", key="VendorID")

_VENDOR_MONTH = _quality_sql("", f"""SELECT struct_pack(vendor := VendorID,
  month := strftime(lpep_pickup_datetime, '%Y-%m')) AS batch, {_ALL_COLS} FROM trips""", key="g")
VENDOR_MONTH_QUALITY_SQL = f"""SELECT g.vendor AS VendorID, g.month AS pickup_month, rule, rows, "of"
FROM ({_VENDOR_MONTH})"""

LATEST_TRIP_VERSIONS_SQL = f"""
SELECT * FROM (SELECT 0::BIGINT AS batch, {_ALL_COLS} FROM trips
               UNION ALL SELECT upload_id, {_ALL_COLS} FROM trip_uploads)
WHERE {BRONZE_FILTER_SQL}
QUALIFY batch = max(batch) OVER (PARTITION BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
                                              PULocationID, DOLocationID)"""

LATE_ROW_MONTH_IMPACT_SQL = f"""WITH l AS ({LATE_UPLOAD_ROWS_SQL})
SELECT upload_id, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS late_rows,
       sum(fare_amount) AS fare_added, max(lag_days) AS max_lag_days
FROM l WHERE inserted GROUP BY 1, 2"""
