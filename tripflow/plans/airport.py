"""Airport study jobs: cohort, slot summaries, pickup rankings, breaks and map tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geometry import mercator_rings
from tripflow.operators import airports as A
from tripflow.operators import classify, shapes
from tripflow.operators.dims import bounded_broadcast, zone_attributes
from tripflow.plans.layers import GOLD_CTE_SQL, gold_of
from tripflow.plans.reports import top_revenue_pickup_zones
from tripflow.schemas import AIRPORT_IDS
from tripflow.sources.tables import TableStore, read_source


def _shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "zone_shapes")


def zone_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone name, borough and part count per shape LocationID."""
    return zone_attributes(_shapes(spark, data_dir))


def airport_zones_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport zones found in the shapes by exact name."""
    return A.airport_zones_by_name(_shapes(spark, data_dir))


def cohort_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.airport_cohort(gold_of(spark, data_dir), zone_attributes(_shapes(spark, data_dir)))


def airport_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible gold trips ending at the three airports, with names and slot label."""
    return cohort_of(spark, data_dir)


def cohort_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of distance and price per km over the cohort."""
    return A.column_profile(cohort_of(spark, data_dir))


def cohort_slot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort trips per three-hour slot."""
    return A.slot_share(cohort_of(spark, data_dir), spark)


def cohort_slot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot means of price per km, duration, speed, distance and total."""
    return A.slot_means(cohort_of(spark, data_dir), spark)


def airport_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort trips per airport and pickup zone."""
    return A.pickup_counts(cohort_of(spark, data_dir))


def pickup_zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cohort pickup zones with names and labels."""
    return A.pickup_zone_catalog(cohort_of(spark, data_dir))


def airport_pickup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty pickup zones per airport, ranked and named."""
    return A.pickup_report(A.named_pickup_counts(cohort_of(spark, data_dir)))


def _zone_counts(counts: DataFrame, shp: DataFrame) -> DataFrame:
    shape_ids = (shp.where(F.col("LocationID").isNotNull())
                 .select(F.col("LocationID").cast("int").alias("LocationID")).distinct())
    return A.zone_counts_with_zeros(counts.select("Dropoff_ID", "Pickup_ID", "Pickup_Amount"), shape_ids)


def pickup_count_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four natural-break classes of each airport's per-zone pickup counts, zeros included."""
    counts = _zone_counts(A.pickup_counts(cohort_of(spark, data_dir)), _shapes(spark, data_dir))
    return classify.natural_breaks(counts, "Dropoff_ID", "Pickup_Amount", 4)


def airport_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and means per airport and slot, all 24 cells."""
    return A.slot_profile(cohort_of(spark, data_dir), spark)


def airport_departures_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible trips leaving each airport per three-hour slot, all 24 cells."""
    return A.departures_by_slot(gold_of(spark, data_dir), spark)


def airport_borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each airport's trips per pickup borough."""
    return A.borough_share(cohort_of(spark, data_dir))


def choropleth(counts: DataFrame, shp: DataFrame, k: int = 4, top: int = 20) -> DataFrame:
    """Per airport and zone: count, natural-break class, centroid, top flag and airport flag.

    ``counts`` comes from ``named_pickup_counts``.  It is read several times, so pass a stored
    table, or trips are scanned once for each use.
    """
    zones = _zone_counts(counts, shp)
    breaks = classify.natural_breaks(zones, "Dropoff_ID", "Pickup_Amount", k)
    bounds = breaks.groupBy("Dropoff_ID").agg(
        F.sort_array(F.collect_list(F.struct("upper_bound", "class"))).alias("bounds"))
    flags = A.pickup_report(counts, k=top).select("Dropoff_ID", "Pickup_ID", F.lit(True).alias("_top"))
    attrs = zone_attributes(shp).select("LocationID", "zone")
    cents = shapes.zone_centroids(shp).select("LocationID", "centroid_x", "centroid_y")
    geo = bounded_broadcast(attrs.join(cents, "LocationID", "left"))
    out = (zones.join(bounds, "Dropoff_ID", "left")
           .join(flags, ["Dropoff_ID", "Pickup_ID"], "left")
           .join(geo, F.col("Pickup_ID") == F.col("LocationID"), "left"))
    return out.select(
        "Dropoff_ID", F.col("Pickup_ID").alias("LocationID"), "zone", "Pickup_Amount",
        classify.class_of(F.col("Pickup_Amount"), F.col("bounds")).alias("class"),
        "centroid_x", "centroid_y", F.coalesce("_top", F.lit(False)).alias("is_top20"),
        (F.col("Pickup_ID") == F.col("Dropoff_ID")).alias("is_airport"))


def airport_pickup_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-ready per-airport, per-zone pickup counts with classes and centroids; trips are scanned once."""
    store = TableStore.for_job(spark, "airport_pickup_choropleth")
    counts = store.overwrite(A.named_pickup_counts(cohort_of(spark, data_dir)), "airport", "pickup_counts")
    return choropleth(counts, _shapes(spark, data_dir))


def zone_overview(shp: DataFrame, top: DataFrame, airport_ids=AIRPORT_IDS) -> DataFrame:
    """Every shape zone with centroid, airport flag and top-revenue flag.

    ``top`` holds the LocationIDs to flag.  A zone whose parts cover no area has no centroid.
    """
    attrs = zone_attributes(shp).select("LocationID", "zone", "borough")
    cents = shapes.zone_centroids(shp).select("LocationID", "centroid_x", "centroid_y")
    top_ids = top.where(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("bigint").alias("_tid"), F.lit(True).alias("_top")).distinct()
    out = (attrs.join(cents, "LocationID", "left")
           .join(top_ids, F.col("LocationID").cast("bigint") == F.col("_tid"), "left"))
    return out.select("LocationID", "zone", "borough", "centroid_x", "centroid_y",
                      F.col("LocationID").isin(list(airport_ids)).alias("is_airport"),
                      F.coalesce("_top", F.lit(False)).alias("is_top_revenue"))


def zone_overview_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape zones with centroids, airport flags and top-revenue flags from the data."""
    return zone_overview(_shapes(spark, data_dir), top_revenue_pickup_zones(spark, data_dir))


def map_layers(chor: DataFrame, shp: DataFrame) -> DataFrame:
    """The polygon and the point layer of each airport's map, in web mercator.

    Rows of ``layer`` 'zone' hold a zone's merged rings in ``polygon``, those of ``layer`` 'centroid'
    its ``x`` and ``y``.  Both carry the pickup count, class and flags, so a renderer needs no other
    input.  Zones without a shape are in neither layer.
    """
    merged = shapes.merged_shapes(shp).select("LocationID", F.transform("geometry", mercator_rings).alias("_rings"))
    facts = ["Dropoff_ID", "LocationID", "zone", "Pickup_Amount", "class", "is_top20", "is_airport"]
    none = F.lit(None)
    rings = bounded_broadcast(merged)
    areas = chor.join(rings, "LocationID").select(
        F.lit("zone").alias("layer"), *facts, F.col("_rings").alias("polygon"),
        none.cast("double").alias("x"), none.cast("double").alias("y"))
    points = chor.where(F.col("centroid_x").isNotNull()).select(
        F.lit("centroid").alias("layer"), *facts, none.cast(areas.schema["polygon"].dataType).alias("polygon"),
        F.col("centroid_x").alias("x"), F.col("centroid_y").alias("y"))
    return areas.unionByName(points)


def zone_map_rendering_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon and point layers for drawing the airport pickup maps over a basemap."""
    store = TableStore.for_job(spark, "zone_map_rendering_data")
    chor = store.overwrite(airport_pickup_choropleth(spark, data_dir), "airport", "choropleth")
    return map_layers(chor, _shapes(spark, data_dir))


def airport_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole airport study and publish all its tables together.

    Trips are read twice: for the cohort, which is stored and feeds every airport table, and
    for revenue by zone, which covers all trips.  All tables go to a fresh run folder; the
    returned manifest lists each one with its row count.
    """
    store = TableStore.for_job(spark, "airport_analysis_run")
    publish = lambda name, table: store.overwrite(table, "airport", name)
    shp = _shapes(spark, data_dir)
    cohort = publish("cohort", cohort_of(spark, data_dir))
    counts = publish("airport_pickup_counts", A.named_pickup_counts(cohort))
    chor = publish("airport_pickup_choropleth", choropleth(counts, shp))
    tables = {
        "cohort_column_profile": A.column_profile(cohort),
        "cohort_slot_share": A.slot_share(cohort, spark),
        "cohort_slot_means": A.slot_means(cohort, spark),
        "pickup_zone_catalog": A.pickup_zone_catalog(cohort),
        "airport_pickup_report": A.pickup_report(counts),
        "airport_slot_profile": A.slot_profile(cohort, spark),
        "airport_borough_share": A.borough_share(cohort),
        "pickup_count_breaks": classify.natural_breaks(_zone_counts(counts, shp), "Dropoff_ID", "Pickup_Amount", 4),
        "zone_overview_map": zone_overview(shp, top_revenue_pickup_zones(spark, data_dir)),
        "zone_centroids": shapes.zone_centroids(shp),
        "zone_attributes": zone_attributes(shp),
        "airport_zones_by_name": A.airport_zones_by_name(shp),
        "zone_map_rendering_data": map_layers(chor, shp),
    }
    published = {"cohort": cohort, "airport_pickup_counts": counts, "airport_pickup_choropleth": chor}
    published |= {name: publish(name, table) for name, table in tables.items()}
    manifest = [(name, store.path("airport", name), table.count()) for name, table in published.items()]
    return spark.createDataFrame(manifest, "table_name string, path string, rows bigint")


# ---------------------------------------------------------------- SQL statements

_ATTRS_SQL = """attrs AS (
  SELECT LocationID, arg_min(zone, (zone IS NULL, zone, OBJECTID)) AS zone,
         arg_min(borough, (zone IS NULL, zone, OBJECTID)) AS borough, count(*) AS parts
  FROM zone_shapes WHERE LocationID IS NOT NULL GROUP BY LocationID)"""

ZONE_ATTRIBUTES_SQL = f"WITH {_ATTRS_SQL} SELECT LocationID, zone, borough, parts FROM attrs"

AIRPORT_ZONES_BY_NAME_SQL = """SELECT OBJECTID, LocationID, zone, borough FROM zone_shapes
WHERE zone IN ('Harbor Point Airport', 'Eastgate International Airport', 'Bayside Airport')"""

COHORT_CTE_SQL = f"""{GOLD_CTE_SQL},
{_ATTRS_SQL},
cohort AS (
  SELECT g.VendorID, g.pickup_date, g.pickup_time, g.dropoff_time, g.duration_min,
         g.pickup_location_id AS Pickup_ID, g.dropoff_location_id AS Dropoff_ID, g.passenger_count,
         g.trip_distance, g.distance_km, g.average_speed_kph, g.fare_amount, g.price_per_km,
         g.tip_amount, g.total_amount, g.Pickup_Time_Bin, g.hour_of_day,
         ap.zone AS Pickup_Zone, ap.borough AS Pickup_Borough,
         ad.zone AS Dropoff_Zone, ad.borough AS Dropoff_Borough,
         '[' || CAST(CAST(substr(g.pickup_time, 1, 2) AS INTEGER) // 3 * 3 AS VARCHAR) || ', '
             || CAST(CAST(substr(g.pickup_time, 1, 2) AS INTEGER) // 3 * 3 + 3 AS VARCHAR) || ')' AS Pickup_Time_Bin2
  FROM gold g
  LEFT JOIN attrs ap ON g.pickup_location_id = ap.LocationID
  LEFT JOIN attrs ad ON g.dropoff_location_id = ad.LocationID
  WHERE g.dropoff_location_id IN (1, 132, 138) AND g.duration_min >= 5 AND g.fare_amount >= 5
    AND g.distance_km < 150)"""

AIRPORT_COHORT_SQL = f"WITH {COHORT_CTE_SQL} SELECT * FROM cohort"

_SLOTS_SQL = """slots AS (SELECT s AS slot_start, '[' || CAST(s AS VARCHAR) || ', ' || CAST(s + 3 AS VARCHAR) || ')' AS Pickup_Time_Bin2
  FROM range(0, 24, 3) t(s))"""

COHORT_COLUMN_PROFILE_SQL = f"""WITH {COHORT_CTE_SQL}
SELECT 'distance_km' AS "column", count(distance_km) AS count, avg(distance_km) AS mean,
       stddev_samp(distance_km) AS std, min(distance_km) AS min,
       quantile_cont(distance_km, 0.25) AS p25, quantile_cont(distance_km, 0.5) AS p50,
       quantile_cont(distance_km, 0.75) AS p75, quantile_cont(distance_km, 0.99) AS p99,
       max(distance_km) AS max FROM cohort
UNION ALL
SELECT 'price_per_km', count(price_per_km), avg(price_per_km), stddev_samp(price_per_km), min(price_per_km),
       quantile_cont(price_per_km, 0.25), quantile_cont(price_per_km, 0.5), quantile_cont(price_per_km, 0.75),
       quantile_cont(price_per_km, 0.99), max(price_per_km) FROM cohort"""

COHORT_SLOT_SHARE_SQL = f"""WITH {COHORT_CTE_SQL}, {_SLOTS_SQL},
c AS (SELECT Pickup_Time_Bin2, count(*) AS n FROM cohort GROUP BY 1),
g AS (SELECT s.slot_start, s.Pickup_Time_Bin2, coalesce(c.n, 0) AS trips FROM slots s LEFT JOIN c USING (Pickup_Time_Bin2))
SELECT Pickup_Time_Bin2, trips, 100 * trips / NULLIF(sum(trips) OVER (), 0) AS percent
FROM g ORDER BY percent DESC NULLS LAST, slot_start"""

COHORT_SLOT_MEANS_SQL = f"""WITH {COHORT_CTE_SQL}, {_SLOTS_SQL},
m AS (SELECT Pickup_Time_Bin2, avg(price_per_km) AS mean_price_per_km, avg(duration_min) AS mean_duration_min,
             avg(average_speed_kph) AS mean_speed_kph, avg(distance_km) AS mean_distance_km,
             avg(total_amount) AS mean_total_amount FROM cohort GROUP BY 1)
SELECT s.Pickup_Time_Bin2, mean_price_per_km, mean_duration_min, mean_speed_kph, mean_distance_km,
       mean_total_amount FROM slots s LEFT JOIN m USING (Pickup_Time_Bin2) ORDER BY s.slot_start"""

AIRPORT_PICKUP_COUNTS_SQL = f"""WITH {COHORT_CTE_SQL}
SELECT Dropoff_ID, Pickup_ID, count(*) AS Pickup_Amount FROM cohort WHERE Pickup_ID IS NOT NULL GROUP BY 1, 2"""

PICKUP_ZONE_CATALOG_SQL = f"""WITH {COHORT_CTE_SQL}
SELECT Pickup_ID, min(Pickup_Zone) AS Pickup_Zone,
       CASE WHEN min(Pickup_Zone) IS NULL THEN CAST(Pickup_ID AS VARCHAR)
            ELSE CAST(Pickup_ID AS VARCHAR) || '_' || min(Pickup_Zone) END AS Pickup_ID_Zone
FROM cohort WHERE Pickup_ID IS NOT NULL GROUP BY 1"""

AIRPORT_PICKUP_REPORT_SQL = f"""WITH {COHORT_CTE_SQL},
c AS (SELECT Dropoff_ID, Pickup_ID, count(*) AS Pickup_Amount, min(Pickup_Zone) AS Pickup_Zone
      FROM cohort WHERE Pickup_ID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Dropoff_ID ORDER BY Pickup_Amount DESC, Pickup_ID) AS INTEGER) AS rank FROM c)
SELECT Dropoff_ID, rank, Pickup_ID, Pickup_Zone, Pickup_Amount FROM r WHERE rank <= 20"""

AIRPORT_SLOT_PROFILE_SQL = f"""WITH {COHORT_CTE_SQL}, {_SLOTS_SQL},
grid AS (SELECT a.id AS Dropoff_ID, s.* FROM (VALUES (1), (132), (138)) a(id), slots s),
m AS (SELECT Dropoff_ID, Pickup_Time_Bin2, count(*) AS n, avg(fare_amount) AS mean_fare,
             avg(price_per_km) AS mean_price_per_km, avg(duration_min) AS mean_duration_min,
             avg(average_speed_kph) AS mean_speed_kph FROM cohort GROUP BY 1, 2),
j AS (SELECT CAST(g.Dropoff_ID AS INTEGER) AS Dropoff_ID, g.slot_start, g.Pickup_Time_Bin2, coalesce(m.n, 0) AS trips,
             mean_fare, mean_price_per_km, mean_duration_min, mean_speed_kph
      FROM grid g LEFT JOIN m ON g.Dropoff_ID = m.Dropoff_ID AND g.Pickup_Time_Bin2 = m.Pickup_Time_Bin2)
SELECT Dropoff_ID, Pickup_Time_Bin2, trips, mean_fare, mean_price_per_km, mean_duration_min, mean_speed_kph,
       100 * trips / NULLIF(sum(trips) OVER (PARTITION BY Dropoff_ID), 0) AS share
FROM j ORDER BY Dropoff_ID, slot_start"""

AIRPORT_BOROUGH_SHARE_SQL = f"""WITH {COHORT_CTE_SQL},
a AS (SELECT Dropoff_ID, Pickup_Borough, count(*) AS trips, avg(fare_amount) AS mean_fare FROM cohort GROUP BY 1, 2)
SELECT Dropoff_ID, Pickup_Borough, trips, 100 * trips / sum(trips) OVER (PARTITION BY Dropoff_ID) AS share,
       mean_fare FROM a"""

AIRPORT_DEPARTURES_BY_SLOT_SQL = f"""WITH {GOLD_CTE_SQL}, {_SLOTS_SQL},
d AS (SELECT pickup_location_id AS Pickup_ID,
             '[' || CAST(CAST(substr(pickup_time, 1, 2) AS INTEGER) // 3 * 3 AS VARCHAR) || ', '
                 || CAST(CAST(substr(pickup_time, 1, 2) AS INTEGER) // 3 * 3 + 3 AS VARCHAR) || ')' AS Pickup_Time_Bin2,
             fare_amount, distance_km, duration_min
      FROM gold WHERE pickup_location_id IN (1, 132, 138) AND duration_min >= 5 AND fare_amount >= 5
        AND distance_km < 150),
m AS (SELECT Pickup_ID, Pickup_Time_Bin2, count(*) AS n, avg(fare_amount) AS mean_fare,
             avg(distance_km) AS mean_distance_km, avg(duration_min) AS mean_duration_min FROM d GROUP BY 1, 2),
grid AS (SELECT a.id AS Pickup_ID, s.* FROM (VALUES (1), (132), (138)) a(id), slots s),
j AS (SELECT CAST(g.Pickup_ID AS INTEGER) AS Pickup_ID, g.slot_start, g.Pickup_Time_Bin2, coalesce(m.n, 0) AS trips,
             mean_fare, mean_distance_km, mean_duration_min
      FROM grid g LEFT JOIN m ON g.Pickup_ID = m.Pickup_ID AND g.Pickup_Time_Bin2 = m.Pickup_Time_Bin2)
SELECT Pickup_ID, Pickup_Time_Bin2, trips, mean_fare, mean_distance_km, mean_duration_min,
       100 * trips / NULLIF(sum(trips) OVER (PARTITION BY Pickup_ID), 0) AS share
FROM j ORDER BY Pickup_ID, slot_start"""
