"""The airport study: plausible trips ending at the airports and their summaries.

The cohort stays a distributed DataFrame; every summary aggregates it and
only then meets small fixed dimensions (eight slots, three airports) that
are built from parameters, not from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators.dims import bounded_broadcast
from tripflow.schemas import AIRPORT_IDS, AIRPORT_NAMES

SLOT_LABEL = "Pickup_Time_Bin2"


def airport_zones_by_name(shapes: DataFrame, names=AIRPORT_NAMES) -> DataFrame:
    """Shape rows whose zone equals one of ``names`` exactly."""
    return (shapes.where(F.col("zone").isin(list(names)))
            .select("OBJECTID", "LocationID", "zone", "borough"))


def slots(spark: SparkSession, width: int = M.SLOT_WIDTH_HOURS) -> DataFrame:
    """The slot labels of a day, with their start hour."""
    return (spark.range(0, 24, width).select(F.col("id").cast("int").alias("slot_start"))
            .withColumn(SLOT_LABEL, M.slot_label(F.col("slot_start"), width)))


def airport_slots(spark: SparkSession, airport_ids=AIRPORT_IDS) -> DataFrame:
    """Every (airport, slot) cell: airports times slots, built from the parameters."""
    s = slots(spark)
    cells = [s.withColumn("Dropoff_ID", F.lit(a).cast("int")) for a in airport_ids]
    out = cells[0]
    for c in cells[1:]:
        out = out.unionByName(c)
    return out


SLOT_EDGES = (0, 3, 6, 9, 12, 15, 18, 21, 24)


def keep_locations(df: DataFrame, col: str, ids) -> DataFrame:
    """Rows whose ``col`` is one of ``ids``."""
    return df.where(F.col(col).isin(list(ids)))


def exclude_locations(df: DataFrame, col: str, ids) -> DataFrame:
    """Rows whose ``col`` is not one of ``ids``; NULL ids are kept."""
    return df.where(F.col(col).isNull() | ~F.col(col).isin(list(ids)))


def at_location(df: DataFrame, col: str, location_id: int) -> DataFrame:
    """Rows of one location."""
    return df.where(F.col(col) == F.lit(location_id))


def plausible_trips(df: DataFrame, min_minutes: float = 5, min_fare: float = 5,
                    max_km: float = 150) -> DataFrame:
    """Trips of at least ``min_minutes`` and ``min_fare`` and under ``max_km``; NULL fails."""
    return df.where((F.col("duration_min") >= min_minutes) & (F.col("fare_amount") >= min_fare)
                    & (F.col("distance_km") < max_km))


def zones_in(points: DataFrame, top: DataFrame, key: str, top_key: str | None = None) -> DataFrame:
    """Rows of ``points`` whose ``key`` occurs in ``top`` (a left semi join)."""
    top_key = top_key or key
    return points.join(top.select(F.col(top_key).alias("_k")), F.col(key) == F.col("_k"),
                       "left_semi")


def airport_cohort(gold: DataFrame, attrs: DataFrame, airport_ids=AIRPORT_IDS,
                   min_minutes: float = 5, min_fare: float = 5, max_km: float = 150) -> DataFrame:
    """Plausible gold trips ending at an airport, with shape zone/borough names and slot label.

    The airport filter and thresholds are plain predicates ahead of two
    broadcast joins to the zone attributes (one row per id, so the row count
    never grows).
    """
    cohort = plausible_trips(keep_locations(gold, "dropoff_location_id", airport_ids),
                             min_minutes, min_fare, max_km)
    cohort = cohort.withColumnsRenamed({"pickup_location_id": "Pickup_ID",
                                        "dropoff_location_id": "Dropoff_ID"})
    dim = bounded_broadcast(attrs.select("LocationID", "zone", "borough"))
    pu = dim.select(F.col("LocationID").alias("_pu"), F.col("zone").alias("Pickup_Zone"),
                    F.col("borough").alias("Pickup_Borough"))
    do = dim.select(F.col("LocationID").alias("_do"), F.col("zone").alias("Dropoff_Zone"),
                    F.col("borough").alias("Dropoff_Borough"))
    cohort = (cohort.join(pu, F.col("Pickup_ID") == F.col("_pu"), "left")
              .join(do, F.col("Dropoff_ID") == F.col("_do"), "left"))
    label = M.bin_values(M.hour_from_clock(F.col("pickup_time")), SLOT_EDGES)
    return cohort.select(
        "VendorID", "pickup_date", "pickup_time", "dropoff_time", "duration_min", "Pickup_ID",
        "Dropoff_ID", "passenger_count", "trip_distance", "distance_km", "average_speed_kph",
        "fare_amount", "price_per_km", "tip_amount", "total_amount", "Pickup_Time_Bin",
        "hour_of_day", "Pickup_Zone", "Pickup_Borough", "Dropoff_Zone", "Dropoff_Borough",
        label.alias(SLOT_LABEL))


def column_profile(df: DataFrame, columns=("distance_km", "price_per_km"),
                   percentiles=(0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Count, mean, sample deviation, min, percentiles and max of each column.

    One aggregation pass for all columns; percentiles are exact with linear
    interpolation at (n - 1)p, from Spark's value -> count percentile state.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.percentile(F.col(c), F.array(*[F.lit(p) for p in percentiles]))
                 .alias(f"{c}__p"),
                 F.max(c).alias(f"{c}__max")]
    one = df.agg(*aggs)
    names = [f"p{round(p * 100):d}" for p in percentiles]
    entries = []
    for c in columns:
        fields = [F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"),
                  F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                  F.col(f"{c}__min").alias("min")]
        fields += [F.col(f"{c}__p")[i].alias(n) for i, n in enumerate(names)]
        fields.append(F.col(f"{c}__max").alias("max"))
        entries.append(F.struct(*fields))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def slot_share(cohort: DataFrame, spark: SparkSession) -> DataFrame:
    """Percentage of cohort trips per slot, every slot present, largest first."""
    counts = cohort.groupBy(SLOT_LABEL).agg(F.count(F.lit(1)).alias("n"))
    grid = slots(spark).join(counts, SLOT_LABEL, "left")
    total = F.sum("trips").over(Window.partitionBy())
    out = (grid.withColumn("trips", F.coalesce("n", F.lit(0)).cast("bigint"))
           .withColumn("percent", F.when(total > 0, 100 * F.col("trips") / total)))
    return (out.orderBy(F.desc_nulls_last("percent"), "slot_start")
            .select(SLOT_LABEL, "trips", "percent"))


def slot_means(cohort: DataFrame, spark: SparkSession) -> DataFrame:
    """Mean price per km, duration, speed, distance and total per slot, every slot present."""
    means = cohort.groupBy(SLOT_LABEL).agg(
        F.avg("price_per_km").alias("mean_price_per_km"),
        F.avg("duration_min").alias("mean_duration_min"),
        F.avg("average_speed_kph").alias("mean_speed_kph"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.avg("total_amount").alias("mean_total_amount"))
    return (slots(spark).join(means, SLOT_LABEL, "left").orderBy("slot_start")
            .drop("slot_start"))


def pickup_counts(cohort: DataFrame) -> DataFrame:
    """Cohort trips per (airport, pickup id); NULL pickup ids are left out."""
    return (cohort.where(F.col("Pickup_ID").isNotNull())
            .groupBy("Dropoff_ID", "Pickup_ID").agg(F.count(F.lit(1)).alias("Pickup_Amount")))


def named_pickup_counts(cohort: DataFrame) -> DataFrame:
    """Like ``pickup_counts``, with the name of each pickup zone: all that the airport maps need of the trips."""
    return (cohort.where(F.col("Pickup_ID").isNotNull()).groupBy("Dropoff_ID", "Pickup_ID")
            .agg(F.count(F.lit(1)).alias("Pickup_Amount"), F.min("Pickup_Zone").alias("Pickup_Zone")))


def pickup_zone_catalog(cohort: DataFrame) -> DataFrame:
    """Distinct cohort pickup ids with their shape zone name and an id_name label."""
    cat = (cohort.where(F.col("Pickup_ID").isNotNull())
           .groupBy("Pickup_ID").agg(F.min("Pickup_Zone").alias("Pickup_Zone")))
    return cat.withColumn("Pickup_ID_Zone", M.zone_label(F.col("Pickup_ID"), F.col("Pickup_Zone")))


def pickup_report(counts: DataFrame, airport_ids=AIRPORT_IDS, k: int = 20) -> DataFrame:
    """The ``k`` pickup zones sending most cohort trips to each airport, ranked and named.

    ``counts`` comes from ``named_pickup_counts``.  The ranking window runs over at most one
    row per zone and airport, and Spark limits each airport's window group to ``k`` rows.
    """
    w = Window.partitionBy("Dropoff_ID").orderBy(F.desc("Pickup_Amount"), F.asc("Pickup_ID"))
    top = (keep_locations(counts, "Dropoff_ID", airport_ids)
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return top.select("Dropoff_ID", F.col("rank").cast("int").alias("rank"), "Pickup_ID",
                      "Pickup_Zone", "Pickup_Amount")


def slot_profile(cohort: DataFrame, spark: SparkSession, airport_ids=AIRPORT_IDS) -> DataFrame:
    """Trips, mean fare/price/duration/speed and share per (airport, slot), all 24 cells."""
    agg = cohort.groupBy("Dropoff_ID", SLOT_LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.avg("fare_amount").alias("mean_fare"),
        F.avg("price_per_km").alias("mean_price_per_km"),
        F.avg("duration_min").alias("mean_duration_min"),
        F.avg("average_speed_kph").alias("mean_speed_kph"))
    grid = airport_slots(spark, airport_ids).join(agg, ["Dropoff_ID", SLOT_LABEL], "left")
    grid = grid.withColumn("trips", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("trips").over(Window.partitionBy("Dropoff_ID"))
    return (grid.withColumn("share", F.when(total > 0, 100 * F.col("trips") / total))
            .orderBy("Dropoff_ID", "slot_start")
            .select("Dropoff_ID", SLOT_LABEL, "trips", "mean_fare", "mean_price_per_km",
                    "mean_duration_min", "mean_speed_kph", "share"))


def borough_share(cohort: DataFrame) -> DataFrame:
    """Share of each airport's cohort trips per pickup borough, with the mean fare."""
    agg = cohort.groupBy("Dropoff_ID", "Pickup_Borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"))
    total = F.sum("trips").over(Window.partitionBy("Dropoff_ID"))
    return agg.select("Dropoff_ID", "Pickup_Borough", "trips",
                      (100 * F.col("trips") / total).alias("share"), "mean_fare")


def zone_counts_with_zeros(counts: DataFrame, shape_ids: DataFrame,
                           airport_ids=AIRPORT_IDS) -> DataFrame:
    """Per airport, one count per shape id (0 when it sent none) and per counted id without shape."""
    per_airport = None
    for a in airport_ids:
        part = shape_ids.select(F.lit(a).cast("int").alias("Dropoff_ID"),
                                F.col("LocationID").alias("Pickup_ID"))
        per_airport = part if per_airport is None else per_airport.unionByName(part)
    scoped = counts.where(F.col("Dropoff_ID").isin(list(airport_ids)))
    full = per_airport.join(scoped, ["Dropoff_ID", "Pickup_ID"], "full")
    return full.withColumn("Pickup_Amount", F.coalesce("Pickup_Amount", F.lit(0)).cast("bigint"))


def departures_by_slot(gold: DataFrame, spark: SparkSession, airport_ids=AIRPORT_IDS,
                       min_minutes: float = 5, min_fare: float = 5, max_km: float = 150) -> DataFrame:
    """Plausible trips leaving each airport per slot: trips, means and share, all 24 cells."""
    dep = plausible_trips(keep_locations(gold, "pickup_location_id", airport_ids),
                          min_minutes, min_fare, max_km)
    dep = dep.withColumn(SLOT_LABEL, M.bin_values(M.hour_from_clock(F.col("pickup_time")), SLOT_EDGES))
    agg = dep.groupBy(F.col("pickup_location_id").alias("Pickup_ID"), SLOT_LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.avg("fare_amount").alias("mean_fare"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.avg("duration_min").alias("mean_duration_min"))
    grid = airport_slots(spark, airport_ids).withColumnRenamed("Dropoff_ID", "Pickup_ID")
    grid = grid.join(agg, ["Pickup_ID", SLOT_LABEL], "left").withColumn(
        "trips", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("trips").over(Window.partitionBy("Pickup_ID"))
    return (grid.withColumn("share", F.when(total > 0, 100 * F.col("trips") / total))
            .orderBy("Pickup_ID", "slot_start")
            .select("Pickup_ID", SLOT_LABEL, "trips", "mean_fare", "mean_distance_km",
                    "mean_duration_min", "share"))
