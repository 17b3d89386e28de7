"""How cabs move: waits between rides, rides recorded twice, and where a cab ends up in the long run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.operators.dims import BROADCAST_MAX_ROWS
from tripflow.sources.tables import TableStore

PICKUP, DROPOFF = "lpep_pickup_datetime", "lpep_dropoff_datetime"


def next_pickup_waits(bronze: DataFrame) -> DataFrame:
    """For every trip with a dropoff after its pickup, the next pickup in the dropoff's zone and the wait for it.

    Dropoffs and pickups of a zone are put in order hour by hour, so that a busy zone is spread over
    many tasks.  What an hour lacks comes from a small table: the first pickup after each hour.
    """
    hour = F.floor(F.unix_timestamp("at") / 3600)
    none = F.lit(None).cast("timestamp_ntz")
    dropoffs = bronze.where(F.col(DROPOFF) > F.col(PICKUP)).select(
        F.col("DOLocationID").alias("zone"), F.col(DROPOFF).alias("at"), PICKUP, none.alias("pickup"))
    pickups = bronze.where(F.col("PULocationID").isNotNull()).select(
        F.col("PULocationID").alias("zone"), F.col(PICKUP).alias("at"), none.alias(PICKUP), F.col(PICKUP).alias("pickup"))
    events = dropoffs.unionByName(pickups).withColumn("hour", hour)

    # Rows of the same second count as later ones too, as ordered windows include ties.
    from_then_on = Window.partitionBy("zone", "hour").orderBy(F.desc("at"))
    later_hours = Window.partitionBy("zone").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    after_hour = (events.groupBy("zone", "hour").agg(F.min("pickup").alias("first"))
                  .select("zone", "hour", F.min("first").over(later_hours).alias("after_hour")))
    found = (events.withColumn("in_hour", F.min("pickup").over(from_then_on)).where(F.col(PICKUP).isNotNull())
             .join(after_hour, ["zone", "hour"], "left").withColumn("next_pickup", F.coalesce("in_hour", "after_hour")))
    wait = (F.unix_timestamp("next_pickup") - F.unix_timestamp("at")) / 60
    return found.select(PICKUP, F.col("at").alias(DROPOFF), F.col("zone").alias("DOLocationID"), "next_pickup",
                        wait.alias("wait_min"))


def near_repeats(bronze: DataFrame, seconds: int = 120) -> DataFrame:
    """Pairs of trips of one vendor between the same zones whose times differ by at most ``seconds``.

    Rows alike in vendor, zones and times are one trip.  Pickup times are cut into bands of
    ``seconds``; partners lie in the same or the next band, so trips only meet those close to them.
    """
    route = ["VendorID", "PULocationID", "DOLocationID"]
    trips = (bronze.where(F.col("PULocationID").isNotNull()).groupBy(*route, PICKUP, DROPOFF)
             .agg(F.max("fare_amount").alias("fare"))
             .withColumn("band", F.floor(F.unix_timestamp(PICKUP) / seconds)))
    rename = lambda which: {PICKUP: f"{which}_pickup", DROPOFF: f"{which}_dropoff", "fare": f"{which}_fare"}
    first = trips.withColumnsRenamed(rename("first")).withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    second = trips.withColumnsRenamed(rename("second"))
    apart = lambda what: F.unix_timestamp(f"second_{what}") - F.unix_timestamp(f"first_{what}")
    in_order = (F.col("first_pickup") < F.col("second_pickup")) | (
        (F.col("first_pickup") == F.col("second_pickup")) & (F.col("first_dropoff") < F.col("second_dropoff")))
    return (first.join(second, [*route, "band"])
            .where(in_order & (apart("pickup") <= seconds) & (F.abs(apart("dropoff")) <= seconds))
            .select(*route, "first_pickup", "first_dropoff", "second_pickup", "second_dropoff", "first_fare", "second_fare"))


def zone_importance(bronze: DataFrame, store: TableStore, follow: float = 0.85, steps_stored: int = 4,
                    tolerance: float = 1e-8) -> DataFrame:
    """Share of its steps that a cab spends in each zone if it keeps taking trips.

    With probability ``follow`` the cab takes a random trip out of its zone; otherwise, and where no
    trip starts, it goes to a random zone.  Trips are reduced once to counts per pair of zones; each
    step then moves weights along those pairs.  Every ``steps_stored`` steps the weights are written
    to ``store``, until no zone's share changes by more than ``tolerance``.
    """
    pairs = (bronze.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
             .groupBy(F.col("PULocationID").alias("from"), F.col("DOLocationID").alias("to"))
             .agg(F.count(F.lit(1)).alias("trips")))
    pairs = store.overwrite(pairs, "importance", "pairs")
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("from").alias("zone"), F.col("trips").alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("to").alias("zone"), F.lit(0).alias("out"), F.col("trips").alias("in")))).alias("end"))
    zones = store.overwrite(ends.groupBy("end.zone").agg(F.sum("end.out").alias("trips_out"), F.sum("end.in").alias("trips_in")),
                            "importance", "zones")
    moves = store.overwrite(pairs.join(zones, F.col("from") == F.col("zone")).select(
        "from", "to", (follow * F.col("trips") / F.col("trips_out")).alias("share")), "importance", "moves")

    n = zones.count()
    still = zones.select("zone", F.lit(0.0).alias("weight"))
    # One weight for each zone: sent to the moves where that is few.
    send = F.broadcast if n <= BROADCAST_MAX_ROWS else lambda weights: weights
    weights, turn = zones.select("zone", F.lit(1 / max(n, 1)).alias("weight")), 0
    while True:
        before = weights
        for _ in range(steps_stored):
            moved = moves.join(send(weights), F.col("zone") == F.col("from")).select(
                F.col("to").alias("zone"), (F.col("weight") * F.col("share")).alias("weight"))
            moved = moved.unionByName(still).groupBy("zone").agg(F.sum("weight").alias("weight"))
            # All weights add up to 1; what no trip carries goes to all zones alike.
            jumps = (1 - F.sum("weight").over(Window.partitionBy())) / max(n, 1)
            weights = moved.select("zone", (F.col("weight") + jumps).alias("weight"))
        weights, turn = store.overwrite(weights, "importance", f"step_{turn}"), turn + 1
        change = weights.join(before.withColumnRenamed("weight", "before"), "zone").agg(
            F.max(F.abs(F.col("weight") - F.col("before")))).first()[0]
        if change is None or change <= tolerance:
            break
    return zones.join(weights, "zone").select(
        F.col("zone").alias("LocationID"), "trips_out", "trips_in", F.col("weight").alias("importance"))


def publishable_groups(trips: DataFrame, store: TableStore, least: int = 5) -> DataFrame:
    """Trips summed up so coarsely that every published place and time covers at least ``least`` of them.

    ``trips`` has location ids, boroughs, ``period_start`` (a date), ``Pickup_Time_Bin``, ``fare`` and ``km``.
    Groups too small to publish are joined into coarser ones: boroughs for zones, then whole days, then
    months.  Only the small groups go on to the next level, never the trips themselves.  What is still
    too small at the last level is withheld.
    """
    boroughs = ["pickup_borough", "dropoff_borough"]
    levels = [["pickup_location_id", "dropoff_location_id", *boroughs, "period_start", "Pickup_Time_Bin"],
              [*boroughs, "period_start", "Pickup_Time_Bin"], [*boroughs, "period_start"], [*boroughs, "period_start"]]
    rest = trips.select(*levels[0], F.lit(1).alias("trips"), "fare", "km")
    published = None
    for level, keys in enumerate(levels, 1):
        if level == len(levels):
            rest = rest.withColumn("period_start", F.trunc("period_start", "month"))
        groups = store.overwrite(rest.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("trips", "fare", "km"))),
                                 "publication", f"level_{level}")
        blank = lambda name: F.col(name) if name in keys else F.lit(None).cast("int").alias(name)
        done = groups.where(F.col("trips") >= least).select(
            F.lit(level).alias("level"), *map(blank, levels[0]), "trips",
            (F.col("fare") / F.col("trips")).alias("mean_fare"), (F.col("km") / F.col("trips")).alias("mean_km"))
        published = done if published is None else published.unionByName(done)
        rest = groups.where(F.col("trips") < least)
    return published


def month_summaries(bronze: DataFrame) -> DataFrame:
    """Small mergeable summaries of bronze trips per ``batch`` and pickup month.

    ``durations`` gives quantiles of the minutes driven and ``routes`` the number of pairs of zones.
    """
    pair = F.shiftleft(F.col("PULocationID").cast("long"), 32) + F.col("DOLocationID")
    minutes = M.duration_minutes(F.col(PICKUP), F.col(DROPOFF)).cast("double")
    return bronze.groupBy("batch", M.month_of(F.col(PICKUP)).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double(minutes, 800).alias("durations"),
        F.hll_sketch_agg(pair, 14).alias("routes"))


def range_figures(summaries: DataFrame, months: list[str], batches: list[int]) -> DataFrame:
    """Trips, median duration and routes for every range of ``months``, with all batches and with each one left out.

    Each summary is sent to the ranges that it belongs to and merged there; trips are not read.
    """
    ranges = [(first, last, left_out) for i, first in enumerate(months) for last in months[i:] for left_out in [0, *batches]]
    grid = summaries.sparkSession.createDataFrame(ranges, "from_month string, to_month string, left_out long")
    span = lambda first, last: F.struct(F.lit(first).alias("from_month"), F.lit(last).alias("to_month"))
    spans = F.array(*(span(first, last) for i, first in enumerate(months) for last in months[i:]))
    inside = F.filter(spans, lambda one: (one["from_month"] <= F.col("month")) & (F.col("month") <= one["to_month"]))
    kept = F.filter(F.array(F.lit(0).cast("long"), *(F.lit(batch).cast("long") for batch in batches)),
                    lambda left_out: (left_out == 0) | (left_out != F.col("batch")))
    merged = (summaries.withColumn("left_out", F.explode(kept)).withColumn("span", F.explode(inside))
              .groupBy("span.from_month", "span.to_month", "left_out")
              .agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("durations").alias("durations"),
                   F.hll_union_agg("routes").alias("routes")))
    return grid.join(merged, ["from_month", "to_month", "left_out"], "left").select(
        "from_month", "to_month", "left_out", F.coalesce("trips", F.lit(0)).alias("trips"),
        median_of(F.col("durations")).alias("median_min"),
        F.coalesce(F.hll_sketch_estimate("routes").cast("double"), F.lit(0.0)).alias("routes"))


def median_of(sketch: Column) -> Column:
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))
