"""Jobs on layers that earlier runs left behind, known by table names.

A database of the catalog stands for one set of layers: its location is the folder that the loads
write to, and its tables ``bronze_trips``, ``silver_trips``, ``gold_trips``, ``gold_hourly_revenue``
and so on are the stored layers.  Later runs open the layers by the database's name.  With a lasting
catalog, such as a Hive metastore, the names outlive the session.

Every job takes the name of such a database.  Without one it first loads the source tables into a
new database of its own, as the earlier runs would have done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators import reports as R
from tripflow.operators.layers import gold_trips
from tripflow.plans import loads
from tripflow.plans.layers import GOLD_FROM_SILVER_SQL, silver_cte
from tripflow.plans.loads import (BRONZE, GOLD, HOURLY, LOOKUP, SILVER, STAGE, TRIPS, UPLOAD, VERSION, MONTH,
                                  read_layer)
from tripflow.plans.quality import FINAL_BRONZE_SQL, TRIPS_INCREMENTAL_LOAD_SQL
from tripflow.schemas import GOLD_COLUMNS
from tripflow.sources.tables import TableStore, open_database, read_source, register_tables, shared_dir

LAYERS = [(BRONZE, LOOKUP), (SILVER, LOOKUP), (GOLD, LOOKUP), (BRONZE, STAGE), (BRONZE, TRIPS), (SILVER, TRIPS),
          (GOLD, HOURLY), (GOLD, TRIPS)]

# The silver and gold derivations as lasting views.  A view is kept as text, so it cannot be made from
# the DataFrame operators of the same names; tests hold both to the same rows.
SILVER_VIEW = """CREATE OR REPLACE VIEW {db}.silver_view AS
SELECT *, round(try_divide(distance_km, duration_min) * 60, 1) AS average_speed_kph,
       round(try_divide(total_amount - tip_amount, distance_km), 2) AS price_per_km
FROM (SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
             concat_ws(':', lpad(hour(lpep_pickup_datetime), 2, '0'), lpad(minute(lpep_pickup_datetime), 2, '0'),
                       lpad(second(lpep_pickup_datetime), 2, '0')) AS pickup_time,
             concat_ws(':', lpad(hour(lpep_dropoff_datetime), 2, '0'), lpad(minute(lpep_dropoff_datetime), 2, '0'),
                       lpad(second(lpep_dropoff_datetime), 2, '0')) AS dropoff_time,
             round((unix_timestamp(lpep_dropoff_datetime) - unix_timestamp(lpep_pickup_datetime)) / 60, 0)
               AS duration_min,
             PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, passenger_count,
             trip_distance, round(trip_distance * 1609.34D / 1000, 1) AS distance_km, fare_amount, extra, mta_tax,
             tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, trip_type,
             congestion_surcharge,
             CAST(hour(lpep_pickup_datetime) - hour(lpep_pickup_datetime) % 3 AS INT) AS Pickup_Time_Bin
      FROM {db}.bronze_trips)"""
GOLD_VIEW = """CREATE OR REPLACE VIEW {db}.gold_view AS
SELECT VendorID, to_date(pickup_datetime) AS pickup_date, pickup_time, dropoff_time, duration_min,
       p.Zone AS pickup_location, pickup_location_id, dropoff_location_id, d.Zone AS dropoff_location,
       passenger_count, trip_distance, distance_km, average_speed_kph, fare_amount, price_per_km, tip_amount,
       total_amount, Pickup_Time_Bin, hour(pickup_datetime) AS hour_of_day
FROM {db}.silver_view
LEFT JOIN {db}.bronze_zone_lookup p ON pickup_location_id = p.LocationID
LEFT JOIN {db}.bronze_zone_lookup d ON dropoff_location_id = d.LocationID"""


def load_database(spark: SparkSession, data_dir: str, uploads: list[int] | None = None) -> str:
    """Load the lookup, the trip history and the given uploads (default: all) into a new database."""
    database = f"tripflow_{uuid.uuid4().hex[:12]}"
    store = open_database(spark, database, f"{shared_dir(spark)}/tripflow/{database}")
    loads.trips_first_load(spark, data_dir, store.root)
    if uploads != []:
        loads.incremental_load(read_source(spark, data_dir, "trip_uploads"), store.read(GOLD, LOOKUP), store, uploads)
    register_tables(store, database, LAYERS)
    return database


def add_upload_to_stored_layers(spark: SparkSession, data_dir: str, database: str | None = None,
                                upload_id: int | None = None) -> DataFrame:
    """Merge the newest upload into the layers of ``database``; returns the rows it adds to gold.

    History is read from the stored tables alone.  Adding an upload again changes no row.
    """
    uploads = read_source(spark, data_dir, "trip_uploads")
    if upload_id is None:
        upload_id = uploads.agg(F.max("upload_id")).first()[0]
    if database is None:
        database = load_database(spark, data_dir, [k for k in loads.upload_ids(uploads) if k != upload_id])
    store = open_database(spark, database)
    if upload_id is not None:
        loads.incremental_load(uploads, store.read(GOLD, LOOKUP), store, [upload_id])
        register_tables(store, database, LAYERS)
    return (spark.read.table(f"{database}.gold_trips").where(F.col(UPLOAD) == F.lit(upload_id))
            .drop(UPLOAD, VERSION, MONTH))


def load_changed_uploads(spark: SparkSession, database: str, uploads: dict[int, DataFrame]) -> DataFrame:
    """Load uploads with columns of their own into ``database``, in ascending order; returns bronze.

    Columns match by name, ignoring case.  New ones are added to ``bronze_trips``.
    """
    store = open_database(spark, database)
    for upload_id in sorted(uploads):
        loads.load_changed_upload(uploads[upload_id], upload_id, store.read(GOLD, LOOKUP), store)
        table = f"`{database}`.`bronze_trips`"
        named = {column.lower() for column in spark.read.table(table).columns}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in read_layer(store, BRONZE, TRIPS).schema.fields
               if f.name.lower() not in named]
        if new:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
    register_tables(store, database, LAYERS)
    return spark.read.table(f"{database}.bronze_trips").drop(UPLOAD, VERSION, MONTH)


def withdraw_upload(spark: SparkSession, data_dir: str, database: str | None = None,
                    upload_id: int = 2) -> DataFrame:
    """Take a wrongly loaded upload out of all layers of ``database``; returns gold without it.

    ``trip_uploads`` in ``data_dir`` holds the uploads that have been loaded.
    """
    database = database or load_database(spark, data_dir)
    store = open_database(spark, database)
    gold = loads.withdraw(read_source(spark, data_dir, "trip_uploads"), upload_id, store.read(GOLD, LOOKUP), store)
    register_tables(store, database, LAYERS)
    return gold


def reload_zone_lookup(spark: SparkSession, database: str, lookup: DataFrame) -> DataFrame:
    """Replace the zone lookup of ``database`` by a corrected one; returns gold with the new names."""
    store = open_database(spark, database)
    gold = loads.reload_zone_lookup(lookup, store)
    register_tables(store, database, LAYERS)
    return gold


def stored_layer_reports(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Six revenue and demand reports over the stored tables of ``database``, one row per report row."""
    database = database or load_database(spark, data_dir)
    lookup, silver, hourly, gold = [spark.read.table(f"{database}.{name}") for name in (
        "gold_zone_lookup", "silver_trips", "gold_hourly_revenue", "gold_trips")]
    by_hour = R.ranked(R.trips_by_hour(gold), [F.desc("trip_count"), F.asc("hour_of_day")])
    per_mile = R.ranked(R.price_per_mile_by_hour(gold), [F.asc("hour_of_day")])
    reports = [
        ("trips_by_hour", by_hour, "hour_of_day", None, "trip_count"),
        ("hours_by_revenue", R.hours_by_revenue(hourly), "hour_of_day", None, "total_revenue"),
        ("top_revenue_pickup_zones", R.top_revenue_zones(R.revenue_by_lookup_zone(gold, lookup)),
         "LocationID", "Zone", "total_revenue"),
        ("top_revenue_pickup_zones_silver", R.top_revenue_zones(R.revenue_by_lookup_zone(silver, lookup)),
         "LocationID", "Zone", "total_revenue"),
        ("top_revenue_pickup_locations", R.top_revenue_locations(gold), "pickup_location_id", None, "total_revenue"),
        ("price_per_mile_by_hour", per_mile, "hour_of_day", None, "avg_price_per_mile"),
    ]
    found = None
    for report, rows, item, name, value in reports:
        part = rows.select(F.lit(report).alias("report"), "rank", F.col(item).cast("bigint").alias("item"),
                           (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
                           F.col(value).cast("double").alias("value"))
        found = part if found is None else found.unionByName(part)
    return found


def stacked_layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold as lasting views over stored bronze; returns the gold view.

    The views are made before the uploads are merged into bronze, and show the merged rows.
    """
    database = load_database(spark, data_dir, [])
    create_views(spark, database)
    store = open_database(spark, database)
    uploads = read_source(spark, data_dir, "trip_uploads")
    for upload_id in loads.upload_ids(uploads):
        loads.apply_upload(uploads, upload_id, store, None, silver=False, gold=False)
    register_tables(store, database, [(BRONZE, TRIPS)])
    return spark.read.table(f"{database}.gold_view")


def create_views(spark: SparkSession, database: str) -> None:
    """Create or replace ``silver_view`` and ``gold_view`` in ``database``; no table changes."""
    for view in (SILVER_VIEW, GOLD_VIEW):
        spark.sql(view.format(db=f"`{database}`"))


def _month_digests(gold: DataFrame, side: str) -> DataFrame:
    """Rows per pickup month and two sums of row hashes, which tell equal sets of rows.

    Which values are null is hashed as well, since a hash skips nulls.  Rows are summed by date first, each
    hash in two halves whose sums fit a bigint; only the few dates need months and wide numbers.
    """
    values = [F.col(c) for c in GOLD_COLUMNS] + [F.col(c).isNull() for c in GOLD_COLUMNS]
    once = F.xxhash64(*values)
    hashes = [once, F.xxhash64(once)]
    halves = [half for one in hashes for half in (F.shiftright(one, 32), one.bitwiseAND(F.lit(0xFFFFFFFF)))]
    dates = gold.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(half).alias(f"half_{i}") for i, half in enumerate(halves)])
    return dates.groupBy(M.month_of(F.col("pickup_date")).alias("pickup_month")).agg(
        F.sum("rows").alias(f"{side}_rows"),
        F.struct(*[F.sum(F.col(f"half_{i}").cast("decimal(38,0)")) for i in range(len(halves))])
        .alias(f"{side}_digest"))


def compare_gold_with_silver(store: TableStore) -> DataFrame:
    """Per pickup month: rows of stored silver and gold, and whether gold is what silver gives.

    Each table is read once and summed where it is read, so no trip is shuffled.
    """
    expected = gold_trips(read_layer(store, SILVER, TRIPS), store.read(GOLD, LOOKUP))
    months = _month_digests(expected, "silver").join(
        _month_digests(read_layer(store, GOLD, TRIPS), "gold"), "pickup_month", "full")
    none = F.lit(0).cast("bigint")
    return months.select("pickup_month", F.coalesce("silver_rows", none).alias("silver_rows"),
                         F.coalesce("gold_rows", none).alias("gold_rows"),
                         (F.col("silver_rows").eqNullSafe(F.col("gold_rows"))
                          & F.col("silver_digest").eqNullSafe(F.col("gold_digest"))).alias("in_step"))


def gold_month_refresh_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads in order and compare stored silver and gold, month by month, after each one."""
    store = open_database(spark, load_database(spark, data_dir, []))
    uploads, lookup = read_source(spark, data_dir, "trip_uploads"), store.read(GOLD, LOOKUP)
    empty = spark.createDataFrame([], "upload_id bigint, pickup_month string, silver_rows bigint, gold_rows bigint, "
                                      "in_step boolean")
    audit = store.overwrite(empty, GOLD, "month_audit")
    for upload_id in loads.upload_ids(uploads):
        loads.apply_upload(uploads, upload_id, store, lookup)
        found = compare_gold_with_silver(store).withColumn("upload_id", F.lit(upload_id).cast("bigint"))
        audit = store.append(found.select(*audit.columns), GOLD, "month_audit")
    return audit


# ---------------------------------------------------------------- SQL statements

def _gold_sql(bronze_sql: str) -> str:
    return f"WITH {silver_cte(bronze_sql)}{GOLD_FROM_SILVER_SQL} SELECT * FROM gold"


ADD_UPLOAD_SQL = _gold_sql(FINAL_BRONZE_SQL.replace("SELECT * FROM b0\nUNION ALL\n", "")
                           + " AND upload_id = (SELECT max(upload_id) FROM trip_uploads)")
WITHDRAW_UPLOAD_SQL = _gold_sql(FINAL_BRONZE_SQL.replace(
    "FROM trip_uploads", "FROM (SELECT * FROM trip_uploads WHERE upload_id <> 2)"))
STACKED_LAYER_VIEWS_SQL = TRIPS_INCREMENTAL_LOAD_SQL

_REVENUE = "CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE)"
STORED_LAYER_REPORTS_SQL = f"""WITH {silver_cte(FINAL_BRONZE_SQL)}{GOLD_FROM_SILVER_SQL},
hours AS (SELECT hour_of_day AS item, count(*) AS trips, {_REVENUE} AS revenue,
                 avg(fare_amount / trip_distance) FILTER (WHERE trip_distance > 0) AS per_mile
          FROM gold GROUP BY 1),
zones AS (SELECT LocationID AS item, Zone AS name, {_REVENUE} AS revenue
          FROM gold LEFT JOIN zone_lookup ON pickup_location_id = LocationID GROUP BY 1, 2),
top_zones AS (SELECT row_number() OVER (ORDER BY revenue DESC, item NULLS LAST) AS rank, * FROM zones
              QUALIFY rank <= 10),
ids AS (SELECT pickup_location_id AS item, {_REVENUE} AS revenue FROM gold GROUP BY 1)
SELECT 'trips_by_hour' AS report, row_number() OVER (ORDER BY trips DESC, item) AS rank, item, NULL AS name,
       CAST(trips AS DOUBLE) AS value FROM hours
UNION ALL SELECT 'hours_by_revenue', row_number() OVER (ORDER BY revenue DESC, item), item, NULL, revenue FROM hours
UNION ALL SELECT 'top_revenue_pickup_zones', rank, item, name, revenue FROM top_zones
UNION ALL SELECT 'top_revenue_pickup_zones_silver', rank, item, name, revenue FROM top_zones
UNION ALL SELECT * FROM (SELECT 'top_revenue_pickup_locations',
       row_number() OVER (ORDER BY revenue DESC, item NULLS LAST) AS rank, item, NULL, revenue FROM ids
       QUALIFY rank <= 10)
UNION ALL SELECT 'price_per_mile_by_hour', row_number() OVER (ORDER BY item), item, NULL, per_mile
FROM hours WHERE per_mile IS NOT NULL"""

GOLD_MONTH_REFRESH_AUDIT_SQL = f"""WITH final AS (
  {FINAL_BRONZE_SQL.replace("SELECT * FROM b0", "SELECT 0 AS batch, * FROM b0").replace(
      "UNION ALL" + chr(10) + "SELECT ", "UNION ALL" + chr(10) + "SELECT upload_id, ")}),
months AS (SELECT batch, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n FROM final GROUP BY 1, 2)
SELECT u.upload_id, pickup_month, sum(n) AS silver_rows, sum(n) AS gold_rows, true AS in_step
FROM (SELECT DISTINCT upload_id FROM trip_uploads) u JOIN months ON batch <= u.upload_id GROUP BY 1, 2"""
