"""Revenue and demand reports over silver and gold trips.

Every report aggregates first (partial aggregation on the map side, so a hot
pickup zone is combined before the shuffle) and only then joins dimensions or
applies windows, which therefore see aggregated rows, never trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators.dims import bounded_broadcast


def ranked(df: DataFrame, order: list, k: int | None = None, name: str = "rank") -> DataFrame:
    """Add a distinct 1-based rank in ``order``; keep ranks up to ``k`` when given.

    With ``k`` the top rows are taken first (a bounded top-k), so the
    single-partition ranking window only ever sees ``k`` rows.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def first_rows(df: DataFrame, order: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-n, never a full sort to the driver)."""
    return df.orderBy(*order).limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(col).distinct()


def trips_by_hour(gold: DataFrame) -> DataFrame:
    """Trips per pickup hour, busiest first (ties by hour)."""
    return (gold.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.desc("trip_count"), "hour_of_day"))


def hours_by_revenue(hourly: DataFrame) -> DataFrame:
    """The hourly revenue table ranked by total revenue (at most 24 rows)."""
    order = [F.desc("total_revenue"), F.asc("hour_of_day")]
    return (ranked(hourly, order).select("rank", "hour_of_day", "avg_fare", "total_revenue")
            .orderBy("rank"))


def revenue_by_lookup_zone(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fare revenue per lookup (LocationID, Zone); unmatched pickups form one NULL group.

    Trips are summed per pickup id first (at most one row per id reaches the
    join), then matched to the lookup and summed again.
    """
    per_id = trips.groupBy("pickup_location_id").agg(M.exact_sum("fare_amount").alias("rev"))
    dim = bounded_broadcast(lookup.select(F.col("LocationID").cast("bigint").alias("LocationID"),
                                          "Zone"))
    joined = per_id.join(dim, F.col("pickup_location_id").cast("bigint") == F.col("LocationID"),
                         "left")
    return joined.groupBy("LocationID", "Zone").agg(F.sum("rev").cast("double").alias("total_revenue"))


def top_revenue_zones(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lookup zones with most revenue, ties by LocationID (NULLs last)."""
    order = [F.desc("total_revenue"), F.asc_nulls_last("LocationID")]
    return ranked(revenue, order, k).select("rank", "LocationID", "Zone", "total_revenue")


def top_revenue_locations(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trip pickup ids with most revenue, no lookup; NULL ids form one group."""
    rev = gold.groupBy("pickup_location_id").agg(M.exact_sum("fare_amount").cast("double").alias("total_revenue"))
    order = [F.desc("total_revenue"), F.asc_nulls_last("pickup_location_id")]
    return ranked(rev, order, k).select("rank", "pickup_location_id", "total_revenue")


def price_per_mile_by_hour(gold: DataFrame) -> DataFrame:
    """Mean of per-trip fare / miles by hour, over trips with positive distance."""
    return (gold.where(F.col("trip_distance") > 0)
            .groupBy("hour_of_day")
            .agg(F.avg(M.fare_per_mile(F.col("fare_amount"), F.col("trip_distance")))
                 .alias("avg_price_per_mile"))
            .orderBy("hour_of_day"))


def distance_outliers(silver: DataFrame, km: float = 150.0) -> DataFrame:
    """Silver trips longer than ``km`` (exactly ``km`` is not listed)."""
    return silver.where(F.col("distance_km") > km).select(
        "pickup_datetime", "dropoff_datetime", "duration_min", "pickup_location_id",
        "dropoff_location_id", "trip_distance", "distance_km", "average_speed_kph",
        "fare_amount", "price_per_km", "total_amount")


def price_outliers(silver: DataFrame, per_km: float = 50.0, min_km: float = 1.0,
                   min_minutes: float = 5.0) -> DataFrame:
    """Silver trips over ``per_km`` per km that are longer than ``min_km`` and ``min_minutes``."""
    return silver.where((F.col("price_per_km") > per_km) & (F.col("distance_km") > min_km)
                        & (F.col("duration_min") > min_minutes)).select(
        "pickup_datetime", "dropoff_datetime", "duration_min", "pickup_location_id",
        "dropoff_location_id", "distance_km", "fare_amount", "tip_amount", "total_amount",
        "price_per_km")


def fare_reconciliation(bronze: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Bronze trips whose charge components do not add up to total_amount."""
    grand = (F.col("fare_amount") + F.col("tolls_amount") + F.col("extra")
             + F.col("improvement_surcharge") + F.col("tip_amount") + F.col("mta_tax")
             + F.col("congestion_surcharge") + F.coalesce(F.col("ehail_fee"), F.lit(0.0)))
    df = bronze.withColumn("grand_total", grand).withColumn(
        "difference", F.col("grand_total") - F.col("total_amount"))
    return (df.where(F.abs("difference") >= tolerance)
            .select("lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                    "DOLocationID", "total_amount",
                    F.round("grand_total", 2).alias("grand_total"),
                    F.round("difference", 2).alias("difference")))


def borough_flow_matrix(gold: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips, revenue and mean km per (pickup borough, dropoff borough).

    Aggregated per zone pair first, so at most one row per pair meets the
    two broadcast borough lookups.
    """
    pairs = gold.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("rev"),
        F.sum("distance_km").alias("km"), F.count("distance_km").alias("km_n"))
    dim = bounded_broadcast(lookup.select(F.col("LocationID").cast("bigint").alias("id"),
                                          "Borough"))
    pu, do = dim.alias("pu"), dim.alias("do")
    joined = (pairs.join(pu, F.col("pickup_location_id").cast("bigint") == F.col("pu.id"), "left")
              .join(do, F.col("dropoff_location_id").cast("bigint") == F.col("do.id"), "left"))
    return (joined.groupBy(F.col("pu.Borough").alias("pickup_borough"),
                           F.col("do.Borough").alias("dropoff_borough"))
            .agg(F.sum("n").alias("trips"), F.sum("rev").alias("revenue"),
                 (F.sum("km") / F.sum("km_n")).alias("mean_distance_km")))


def top_zone_pairs(gold: DataFrame, lookup: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup id, dropoff id) pairs with names and revenue."""
    pairs = (gold.where(F.col("pickup_location_id").isNotNull()
                        & F.col("dropoff_location_id").isNotNull())
             .groupBy("pickup_location_id", "dropoff_location_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue")))
    order = [F.desc("trips"), F.asc("pickup_location_id"), F.asc("dropoff_location_id")]
    top = ranked(pairs, order, k)
    names = bounded_broadcast(lookup.select(F.col("LocationID").cast("bigint").alias("id"), "Zone"))
    pu, do = names.alias("pu"), names.alias("do")
    return (top.join(pu, F.col("pickup_location_id").cast("bigint") == F.col("pu.id"), "left")
            .join(do, F.col("dropoff_location_id").cast("bigint") == F.col("do.id"), "left")
            .select("rank", "pickup_location_id", "dropoff_location_id",
                    F.col("pu.Zone").alias("pickup_location"),
                    F.col("do.Zone").alias("dropoff_location"), "trips", "revenue"))


def daily_totals(gold: DataFrame) -> DataFrame:
    """Trips, fare revenue and tips per pickup date."""
    return gold.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"))


def daily_revenue(gold: DataFrame) -> DataFrame:
    """Trips, revenue, tips and mean fare per pickup date."""
    return daily_totals(gold).withColumn("mean_fare", F.col("revenue") / F.col("trips"))


def _with_days_before(daily: DataFrame, days: int, *columns) -> DataFrame:
    """Aggregate ``columns`` per date over its daily row and those of the ``days`` - 1 days before.

    Each daily row is fanned out to the dates it contributes to, as ``day``: a distributed
    aggregation that reads the trips once, and empty calendar days simply add nothing.
    """
    spread = daily.withColumn("day", F.explode(F.sequence("pickup_date", F.date_add("pickup_date", days - 1))))
    own = F.count(F.when(F.col("day") == F.col("pickup_date"), 1))
    return spread.groupBy("day").agg(own.alias("_own"), *columns).where("_own > 0").drop("_own")


def rolling_revenue(gold: DataFrame, days: int = 7) -> DataFrame:
    """Revenue per date with revenue and trips over the ``days`` calendar days ending on it."""
    own = F.max(F.when(F.col("day") == F.col("pickup_date"), F.col("revenue")))
    return _with_days_before(
        daily_totals(gold), days, own.alias("revenue"), F.sum("revenue").alias("revenue_7d"),
        F.sum("trips").alias("trips_7d")).withColumnRenamed("day", "pickup_date")


def daily_revenue_change(gold: DataFrame) -> DataFrame:
    """Revenue per date against the calendar day before (NULL when that day had no trips)."""
    own = F.col("day") == F.col("pickup_date")
    pairs = _with_days_before(
        daily_totals(gold), 2, F.max(F.when(own, F.col("revenue"))).alias("revenue"),
        F.max(F.when(~own, F.col("revenue"))).alias("previous_revenue"))
    change = F.col("revenue") - F.col("previous_revenue")
    return pairs.select(
        F.col("day").alias("pickup_date"), "revenue", "previous_revenue", change.alias("change"),
        F.when(F.col("previous_revenue") != 0,
               100 * change / F.col("previous_revenue")).alias("change_pct"))


def monthly_zone_revenue(gold: DataFrame) -> DataFrame:
    """Revenue per (month, pickup id) with share of the month and rank within it."""
    agg = (gold.where(F.col("pickup_location_id").isNotNull())
           .groupBy(F.date_format("pickup_date", "yyyy-MM").alias("month"), "pickup_location_id")
           .agg(M.exact_sum("fare_amount").cast("double").alias("revenue"), F.count(F.lit(1)).alias("trips")))
    month = Window.partitionBy("month")
    total = F.sum("revenue").over(month)
    return agg.select(
        "month", "pickup_location_id", "revenue", "trips",
        F.when(total != 0, 100 * F.col("revenue") / total).alias("share"),
        F.row_number().over(month.orderBy(F.desc("revenue"), F.asc("pickup_location_id")))
        .alias("rank"))


def weekday_hour_demand(gold: DataFrame) -> DataFrame:
    """Trips and revenue per (weekday 1=Monday, hour), with the mean per active day.

    Trips are counted per date and hour first; the dates of a weekday are then counted at
    the first hour of each.
    """
    hours = gold.groupBy("pickup_date", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue"))
    first = F.row_number().over(Window.partitionBy("pickup_date").orderBy("hour_of_day")) == 1
    cells = (hours.withColumn("_first", first.cast("long"))
             .groupBy((F.weekday("pickup_date") + 1).alias("weekday"), "hour_of_day")
             .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), F.sum("_first").alias("_dates")))
    return (cells.withColumn("days", F.sum("_dates").over(Window.partitionBy("weekday")))
            .withColumn("mean_trips", F.col("trips") / F.col("days"))
            .select("weekday", "hour_of_day", "trips", "revenue", "days", "mean_trips"))


def zone_hourly_demand(gold: DataFrame) -> DataFrame:
    """Trips per (pickup id, hour) with the hour's share of the zone's trips."""
    agg = (gold.where(F.col("pickup_location_id").isNotNull())
           .groupBy("pickup_location_id", "hour_of_day").agg(F.count(F.lit(1)).alias("trips")))
    zone_total = F.sum("trips").over(Window.partitionBy("pickup_location_id"))
    return agg.withColumn("share", 100 * F.col("trips") / zone_total)


def payment_mix_by_slot(silver: DataFrame) -> DataFrame:
    """Share of each payment type within each three-hour slot."""
    agg = silver.groupBy("Pickup_Time_Bin", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    slot_total = F.sum("trips").over(Window.partitionBy("Pickup_Time_Bin"))
    return agg.withColumn("percent", 100 * F.col("trips") / slot_total)


def tip_rate_by_slot(silver: DataFrame) -> DataFrame:
    """Tip rate (ratio of sums), mean tip and tipped share of card trips per slot."""
    card = silver.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return card.groupBy("Pickup_Time_Bin").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
        F.avg("tip_amount").alias("mean_tip"),
        (100 * F.count(F.when(F.col("tip_amount") > 0, 1)) / F.count(F.lit(1)))
        .alias("tipped_share"))


def vendor_daily_summary(silver: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per (vendor, pickup date)."""
    return silver.groupBy("VendorID", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue"),
        F.avg("duration_min").alias("mean_duration_min"))


def duration_percentiles_by_slot(silver: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of positive durations per slot.

    Spark's exact percentile keeps a value -> count map per group and merges
    the maps partially, so its state grows with the distinct (rounded)
    durations, not with the trips.
    """
    pct = F.percentile(F.col("duration_min"), F.array(F.lit(0.5), F.lit(0.9)))
    return (silver.where(F.col("duration_min") > 0).groupBy("Pickup_Time_Bin")
            .agg(F.count(F.lit(1)).alias("trips"), pct.alias("p"))
            .select("Pickup_Time_Bin", "trips", F.col("p")[0].alias("p50_min"),
                    F.col("p")[1].alias("p90_min")))


def zone_surcharge_summary(silver: DataFrame) -> DataFrame:
    """Congestion surcharge and tolls collected per pickup id."""
    return (silver.where(F.col("pickup_location_id").isNotNull())
            .groupBy("pickup_location_id").agg(
                F.count(F.lit(1)).alias("trips"),
                F.count(F.when(F.col("congestion_surcharge") > 0, 1)).alias("surcharged"),
                F.sum("congestion_surcharge").alias("congestion_total"),
                F.sum("tolls_amount").alias("tolls_total")))


def zone_speed_by_slot(silver: DataFrame) -> DataFrame:
    """Mean speed and distance per (pickup id, slot) over trips of at least a minute."""
    return (silver.where(F.col("pickup_location_id").isNotNull() & (F.col("duration_min") >= 1)
                         & F.col("average_speed_kph").isNotNull())
            .groupBy("pickup_location_id", "Pickup_Time_Bin").agg(
                F.count(F.lit(1)).alias("trips"),
                F.avg("average_speed_kph").alias("mean_speed_kph"),
                F.avg("distance_km").alias("mean_distance_km")))


def dropoff_date_summary(silver: DataFrame) -> DataFrame:
    """Trips per pickup date and how many end on a later or earlier calendar date."""
    pd_, dd = F.to_date("pickup_datetime"), F.to_date("dropoff_datetime")
    return silver.groupBy(pd_.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(dd > pd_, 1)).alias("next_day"),
        F.count(F.when(dd < pd_, 1)).alias("earlier_day"))


def unknown_zone_trips(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Bronze trips per role and pickup/dropoff id that is NULL or not in the lookup.

    Trips are summed per pair of ids first, so they are read once for both roles.
    """
    ids = bounded_broadcast(lookup.select(F.col("LocationID").cast("bigint").alias("_id")))
    pairs = bronze.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue"))
    roles = F.array(*(F.struct(F.lit(role).alias("role"), F.col(column).cast("bigint").alias("location_id"))
                      for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID"))))
    per_id = (pairs.select(F.inline(roles), "trips", "revenue").groupBy("role", "location_id")
              .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")))
    return (per_id.join(ids, F.col("location_id") == F.col("_id"), "left_anti")
            .select("role", F.col("location_id").cast("int").alias("location_id"), "trips", "revenue"))


def zone_pair_travel_time(silver: DataFrame) -> DataFrame:
    """Exact median and 90th percentile duration and mean km per (pickup, dropoff, slot).

    The exact percentile state is a value -> count map per group, merged
    map-side, so a busy pair costs its distinct rounded durations, not its trips.
    """
    pct = F.percentile(F.col("duration_min"), F.array(F.lit(0.5), F.lit(0.9)))
    return (silver.where(F.col("pickup_location_id").isNotNull()
                         & F.col("dropoff_location_id").isNotNull() & (F.col("duration_min") > 0))
            .groupBy("pickup_location_id", "dropoff_location_id", "Pickup_Time_Bin")
            .agg(F.count(F.lit(1)).alias("trips"), pct.alias("p"),
                 F.avg("distance_km").alias("mean_distance_km"))
            .select("pickup_location_id", "dropoff_location_id", "Pickup_Time_Bin", "trips",
                    F.col("p")[0].alias("p50_min"), F.col("p")[1].alias("p90_min"),
                    "mean_distance_km"))


def speed_outliers(silver: DataFrame, max_kph: float = 120.0, min_minutes: float = 1.0) -> DataFrame:
    """Silver trips of at least ``min_minutes`` whose average speed exceeds ``max_kph``."""
    return (silver.where((F.col("duration_min") >= min_minutes)
                         & (F.col("average_speed_kph") > max_kph))
            .select("pickup_datetime", "dropoff_datetime", "duration_min", "pickup_location_id",
                    "dropoff_location_id", "distance_km", "average_speed_kph", "fare_amount"))


def peak_trips_underway(bronze: DataFrame, longest: str = "24 hours") -> DataFrame:
    """Per date, the most trips underway at one moment and the first moment with that many.

    A trip counts from its pickup to just before its dropoff; trips of no length or over ``longest``
    (at most a day) do not.  Each trip is cut at midnight, so dates are independent.  Starts and ends
    are added up per moment first: a date's running sum sees at most one row for each second,
    however many trips there are.
    """
    start, end = F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")
    midnight = F.date_add(F.to_date(start), 1).cast("timestamp_ntz")

    def change(moment: Column, by: int, when: Column | None = None) -> Column:
        found = F.struct(moment.alias("moment"), F.lit(by).alias("change"))
        return found if when is None else F.when(when, found)

    changes = F.array(change(start, 1), change(end, -1, end != midnight), change(midnight, 1, end > midnight))
    moments = (bronze.where((end > start) & (end - start <= F.expr(f"interval {longest}")))
               .select(F.explode(changes).alias("c")).where(F.col("c").isNotNull())
               .groupBy("c.moment").agg(F.sum("c.change").alias("change"))
               .withColumn("date", F.to_date("moment")))
    per_date = Window.partitionBy("date")
    running = moments.withColumn("underway", F.sum("change").over(per_date.orderBy("moment")))
    return (running.withColumn("peak_trips", F.max("underway").over(per_date))
            .where(F.col("underway") == F.col("peak_trips"))
            .groupBy("date").agg(F.max("peak_trips").alias("peak_trips"), F.min("moment").alias("peak_start")))
