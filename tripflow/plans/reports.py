"""Report jobs over the layers, each with its DuckDB statement where one can state it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import metrics as M

from tripflow.operators import layers as L
from tripflow.operators import reports as R
from tripflow.plans.layers import (GOLD_CTE_SQL, SILVER_CTE_SQL, BRONZE_TRIPS_SQL, bronze_of,
                                   duck_round, gold_of, silver_of)
from tripflow.sources.tables import TableStore, read_source


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "zone_lookup")


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold trips per pickup hour, busiest hour first."""
    return R.trips_by_hour(gold_of(spark, data_dir))


def hours_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly revenue table ranked by total revenue."""
    return R.hours_by_revenue(L.hourly_revenue(silver_of(spark, data_dir)))


def revenue_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare revenue per lookup pickup zone over gold trips."""
    return R.revenue_by_lookup_zone(gold_of(spark, data_dir), _lookup(spark, data_dir))


def top_revenue_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lookup pickup zones with the most fare revenue (gold)."""
    return R.top_revenue_zones(revenue_by_pickup_zone(spark, data_dir))


def top_revenue_pickup_zones_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same top-ten ranking computed from silver trips."""
    return R.top_revenue_zones(R.revenue_by_lookup_zone(silver_of(spark, data_dir),
                                                        _lookup(spark, data_dir)))


def top_revenue_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten trip pickup ids with the most fare revenue, without the lookup."""
    return R.top_revenue_locations(gold_of(spark, data_dir))


def price_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-trip fare per mile by pickup hour."""
    return R.price_per_mile_by_hour(gold_of(spark, data_dir))


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips longer than 150 km."""
    return R.distance_outliers(silver_of(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips over 50 per km, longer than 1 km and 5 minutes."""
    return R.price_outliers(silver_of(spark, data_dir))


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips whose components do not add up to the total."""
    return R.fare_reconciliation(bronze_of(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance between pickup and dropoff boroughs."""
    return R.borough_flow_matrix(gold_of(spark, data_dir), _lookup(spark, data_dir))


def top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest pickup-to-dropoff zone pairs."""
    return R.top_zone_pairs(gold_of(spark, data_dir), _lookup(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, tips and mean fare per pickup date."""
    return R.daily_revenue(gold_of(spark, data_dir))


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per date with the seven-calendar-day total ending on it."""
    return R.rolling_revenue(gold_of(spark, data_dir), 7)


def daily_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change in fare revenue."""
    return R.daily_revenue_change(gold_of(spark, data_dir))


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and pickup id with share and rank in the month."""
    return R.monthly_zone_revenue(gold_of(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per weekday and hour."""
    return R.weekday_hour_demand(gold_of(spark, data_dir))


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour with the hour's share."""
    return R.zone_hourly_demand(gold_of(spark, data_dir))


def payment_mix_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment type shares per three-hour slot."""
    return R.payment_mix_by_slot(silver_of(spark, data_dir))


def tip_rate_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rate of card trips per slot."""
    return R.tip_rate_by_slot(silver_of(spark, data_dir))


def vendor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per vendor and date."""
    return R.vendor_daily_summary(silver_of(spark, data_dir))


def duration_percentiles_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of duration per slot."""
    return R.duration_percentiles_by_slot(silver_of(spark, data_dir))


def zone_surcharge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion surcharge and tolls per pickup zone."""
    return R.zone_surcharge_summary(silver_of(spark, data_dir))


def zone_speed_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per pickup zone and slot."""
    return R.zone_speed_by_slot(silver_of(spark, data_dir))


def dropoff_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date ending on another calendar date."""
    return R.dropoff_date_summary(silver_of(spark, data_dir))


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips whose pickup or dropoff id is NULL or unknown to the lookup."""
    return R.unknown_zone_trips(bronze_of(spark, data_dir), _lookup(spark, data_dir))


def zone_pair_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile trip duration per zone pair and slot."""
    return R.zone_pair_travel_time(silver_of(spark, data_dir))


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips faster than 120 km/h on average, a sign of meter or clock faults."""
    return R.speed_outliers(silver_of(spark, data_dir))


def silver_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by pickup month; report rows and revenue per partition.

    The rebalance gathers each month in a few files and gives a task a bounded share of the rows to sort.
    """
    store = TableStore.for_job(spark, "silver_monthly_partitions")
    silver = silver_of(spark, data_dir).withColumn(
        "pickup_month", M.month_of(F.col("pickup_datetime"))).hint("rebalance", F.col("pickup_month"))
    stored = store.overwrite(silver, "silver", "trips_by_month", partition_by=["pickup_month"])
    return (stored.groupBy(F.col("pickup_month").cast("string").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue")))


def peak_trips_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most trips underway at one moment, to size the fleet."""
    return R.peak_trips_underway(bronze_of(spark, data_dir))


# ---------------------------------------------------------------- SQL statements

TRIPS_BY_HOUR_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT hour_of_day, count(*) AS trip_count FROM gold GROUP BY 1 ORDER BY 2 DESC, 1"""

HOURS_BY_REVENUE_SQL = f"""WITH {SILVER_CTE_SQL},
h AS (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, avg(fare_amount) AS avg_fare,
             sum(fare_amount) AS total_revenue FROM silver GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, hour_of_day) AS INTEGER) AS rank,
       hour_of_day, avg_fare, total_revenue FROM h ORDER BY rank"""

REVENUE_BY_PICKUP_ZONE_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT z.LocationID, z.Zone, sum(g.fare_amount) AS total_revenue
FROM gold g LEFT JOIN zone_lookup z ON g.pickup_location_id = z.LocationID
GROUP BY 1, 2"""

TOP_REVENUE_PICKUP_ZONES_SQL = f"""WITH {GOLD_CTE_SQL},
r AS (SELECT z.LocationID, z.Zone, sum(g.fare_amount) AS total_revenue
      FROM gold g LEFT JOIN zone_lookup z ON g.pickup_location_id = z.LocationID GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, LocationID NULLS LAST) AS INTEGER) AS rank,
       LocationID, Zone, total_revenue FROM r ORDER BY rank LIMIT 10"""

TOP_REVENUE_PICKUP_ZONES_SILVER_SQL = f"""WITH {SILVER_CTE_SQL},
r AS (SELECT z.LocationID, z.Zone, sum(s.fare_amount) AS total_revenue
      FROM silver s LEFT JOIN zone_lookup z ON s.pickup_location_id = z.LocationID GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, LocationID NULLS LAST) AS INTEGER) AS rank,
       LocationID, Zone, total_revenue FROM r ORDER BY rank LIMIT 10"""

TOP_REVENUE_PICKUP_LOCATIONS_SQL = f"""WITH {GOLD_CTE_SQL},
r AS (SELECT pickup_location_id, sum(fare_amount) AS total_revenue FROM gold GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, pickup_location_id NULLS LAST) AS INTEGER) AS rank,
       pickup_location_id, total_revenue FROM r ORDER BY rank LIMIT 10"""

PRICE_PER_MILE_BY_HOUR_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT hour_of_day, avg(fare_amount / trip_distance) AS avg_price_per_mile
FROM gold WHERE trip_distance > 0 GROUP BY 1 ORDER BY 1"""

DISTANCE_OUTLIERS_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT pickup_datetime, dropoff_datetime, duration_min, pickup_location_id, dropoff_location_id,
       trip_distance, distance_km, average_speed_kph, fare_amount, price_per_km, total_amount
FROM silver WHERE distance_km > 150"""

PRICE_OUTLIERS_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT pickup_datetime, dropoff_datetime, duration_min, pickup_location_id, dropoff_location_id,
       distance_km, fare_amount, tip_amount, total_amount, price_per_km
FROM silver WHERE price_per_km > 50 AND distance_km > 1 AND duration_min > 5"""

_GRAND = ("fare_amount + tolls_amount + extra + improvement_surcharge + tip_amount + mta_tax"
          " + congestion_surcharge + coalesce(ehail_fee, 0)")
FARE_RECONCILIATION_SQL = f"""WITH b AS ({BRONZE_TRIPS_SQL}),
d AS (SELECT *, {_GRAND} AS grand_total, ({_GRAND}) - total_amount AS difference FROM b)
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
       {duck_round("grand_total", 2)} AS grand_total, {duck_round("difference", 2)} AS difference
FROM d WHERE abs(difference) >= 0.005"""

BOROUGH_FLOW_MATRIX_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT zp.Borough AS pickup_borough, zd.Borough AS dropoff_borough, count(*) AS trips,
       sum(g.fare_amount) AS revenue, avg(g.distance_km) AS mean_distance_km
FROM gold g LEFT JOIN zone_lookup zp ON g.pickup_location_id = zp.LocationID
LEFT JOIN zone_lookup zd ON g.dropoff_location_id = zd.LocationID GROUP BY 1, 2"""

TOP_ZONE_PAIRS_SQL = f"""WITH {GOLD_CTE_SQL},
p AS (SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(fare_amount) AS revenue
      FROM gold WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS rank, *
      FROM p ORDER BY rank LIMIT 20)
SELECT rank, pickup_location_id, dropoff_location_id, zp.Zone AS pickup_location,
       zd.Zone AS dropoff_location, trips, revenue
FROM t LEFT JOIN zone_lookup zp ON t.pickup_location_id = zp.LocationID
LEFT JOIN zone_lookup zd ON t.dropoff_location_id = zd.LocationID ORDER BY rank"""

DAILY_REVENUE_SQL = f"""WITH {GOLD_CTE_SQL}
SELECT pickup_date, count(*) AS trips, sum(fare_amount) AS revenue, sum(tip_amount) AS tips,
       sum(fare_amount) / count(*) AS mean_fare FROM gold GROUP BY 1"""

ROLLING_7DAY_REVENUE_SQL = f"""WITH {GOLD_CTE_SQL},
d AS (SELECT pickup_date, sum(fare_amount) AS revenue, count(*) AS trips FROM gold GROUP BY 1)
SELECT a.pickup_date, any_value(a.revenue) AS revenue, sum(b.revenue) AS revenue_7d, sum(b.trips) AS trips_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date"""

DAILY_REVENUE_CHANGE_SQL = f"""WITH {GOLD_CTE_SQL},
d AS (SELECT pickup_date, sum(fare_amount) AS revenue FROM gold GROUP BY 1)
SELECT a.pickup_date, a.revenue, b.revenue AS previous_revenue, a.revenue - b.revenue AS change,
       100 * (a.revenue - b.revenue) / NULLIF(b.revenue, 0) AS change_pct
FROM d a LEFT JOIN d b ON b.pickup_date = a.pickup_date - INTERVAL 1 DAY"""

MONTHLY_ZONE_REVENUE_SQL = f"""WITH {GOLD_CTE_SQL},
m AS (SELECT strftime(pickup_date, '%Y-%m') AS month, pickup_location_id,
             CAST(sum(CAST(fare_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
             count(*) AS trips FROM gold WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2)
SELECT month, pickup_location_id, revenue, trips,
       100 * revenue / NULLIF(sum(revenue) OVER (PARTITION BY month), 0) AS share,
       CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, pickup_location_id) AS INTEGER) AS rank
FROM m"""

WEEKDAY_HOUR_DEMAND_SQL = f"""WITH {GOLD_CTE_SQL},
c AS (SELECT CAST(isodow(pickup_date) AS INTEGER) AS weekday, hour_of_day, count(*) AS trips,
             sum(fare_amount) AS revenue FROM gold GROUP BY 1, 2),
d AS (SELECT CAST(isodow(pickup_date) AS INTEGER) AS weekday, count(DISTINCT pickup_date) AS days
      FROM gold GROUP BY 1)
SELECT c.weekday, hour_of_day, trips, revenue, days, trips / days AS mean_trips
FROM c JOIN d ON c.weekday = d.weekday"""

ZONE_HOURLY_DEMAND_SQL = f"""WITH {GOLD_CTE_SQL},
a AS (SELECT pickup_location_id, hour_of_day, count(*) AS trips FROM gold
      WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2)
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY pickup_location_id) AS share FROM a"""

PAYMENT_MIX_BY_SLOT_SQL = f"""WITH {SILVER_CTE_SQL},
a AS (SELECT Pickup_Time_Bin, payment_type, count(*) AS trips FROM silver GROUP BY 1, 2)
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY Pickup_Time_Bin) AS percent FROM a"""

TIP_RATE_BY_SLOT_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT Pickup_Time_Bin, count(*) AS trips, sum(tip_amount) / sum(fare_amount) AS tip_rate,
       avg(tip_amount) AS mean_tip, 100 * count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share
FROM silver WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1"""

VENDOR_DAILY_SUMMARY_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT VendorID, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(fare_amount) AS revenue, avg(duration_min) AS mean_duration_min FROM silver GROUP BY 1, 2"""

DURATION_PERCENTILES_BY_SLOT_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT Pickup_Time_Bin, count(*) AS trips, quantile_cont(duration_min, 0.5) AS p50_min,
       quantile_cont(duration_min, 0.9) AS p90_min FROM silver WHERE duration_min > 0 GROUP BY 1"""

ZONE_SURCHARGE_SUMMARY_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT pickup_location_id, count(*) AS trips, count(*) FILTER (WHERE congestion_surcharge > 0) AS surcharged,
       sum(congestion_surcharge) AS congestion_total, sum(tolls_amount) AS tolls_total
FROM silver WHERE pickup_location_id IS NOT NULL GROUP BY 1"""

ZONE_SPEED_BY_SLOT_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT pickup_location_id, Pickup_Time_Bin, count(*) AS trips, avg(average_speed_kph) AS mean_speed_kph,
       avg(distance_km) AS mean_distance_km FROM silver
WHERE pickup_location_id IS NOT NULL AND duration_min >= 1 AND average_speed_kph IS NOT NULL GROUP BY 1, 2"""

DROPOFF_DATE_SUMMARY_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE CAST(dropoff_datetime AS DATE) > CAST(pickup_datetime AS DATE)) AS next_day,
       count(*) FILTER (WHERE CAST(dropoff_datetime AS DATE) < CAST(pickup_datetime AS DATE)) AS earlier_day
FROM silver GROUP BY 1"""

UNKNOWN_ZONE_TRIPS_SQL = f"""WITH b AS ({BRONZE_TRIPS_SQL})
SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS trips, sum(fare_amount) AS revenue
FROM b WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, count(*), sum(fare_amount)
FROM b WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 2"""

SILVER_MONTHLY_PARTITIONS_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips, sum(fare_amount) AS revenue
FROM silver GROUP BY 1"""

ZONE_PAIR_TRAVEL_TIME_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT pickup_location_id, dropoff_location_id, Pickup_Time_Bin, count(*) AS trips,
       quantile_cont(duration_min, 0.5) AS p50_min, quantile_cont(duration_min, 0.9) AS p90_min,
       avg(distance_km) AS mean_distance_km
FROM silver WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND duration_min > 0
GROUP BY 1, 2, 3"""

TRIP_SPEED_OUTLIERS_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT pickup_datetime, dropoff_datetime, duration_min, pickup_location_id, dropoff_location_id,
       distance_km, average_speed_kph, fare_amount
FROM silver WHERE duration_min >= 1 AND average_speed_kph > 120"""

PEAK_TRIPS_UNDERWAY_SQL = f"""WITH t AS (
  SELECT lpep_pickup_datetime AS s, lpep_dropoff_datetime AS e FROM ({BRONZE_TRIPS_SQL})
  WHERE lpep_dropoff_datetime > lpep_pickup_datetime
    AND lpep_dropoff_datetime - lpep_pickup_datetime <= INTERVAL 24 HOUR),
moments AS (SELECT s AS m FROM t UNION
            SELECT CAST(CAST(e AS DATE) AS TIMESTAMP) FROM t WHERE CAST(e AS DATE) > CAST(s AS DATE)),
n AS (SELECT m, CAST(m AS DATE) AS date, count(*) AS trips FROM moments JOIN t ON s <= m AND m < e GROUP BY 1)
SELECT date, max(trips) AS peak_trips, arg_max(m, (trips, -epoch_us(m))) AS peak_start FROM n GROUP BY 1"""
