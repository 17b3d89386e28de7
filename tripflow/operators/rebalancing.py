"""Which empty cabs should move where, so that zones left with too many cover those left with too few."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.functions.python import ship_by_value
from tripflow.operators.dims import bounded_broadcast

PERIOD = ["pickup_date", "slot"]


def cheapest_moves(surplus: np.ndarray, shortage: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Units moved from each row to each column at the lowest total cost.

    ``surplus`` and ``shortage`` are positive whole numbers with equal sums, ``cost`` has no
    negative entry.  One row after the other sends its units along the cheapest paths, which may
    redirect units of earlier rows; prices of rows and columns keep all remaining costs at zero or more.
    """
    rows, columns = cost.shape
    moved = np.zeros((rows, columns), np.int64)
    left, room = surplus.astype(np.int64), shortage.astype(np.int64)
    row_price, column_price = np.zeros(rows), cost.min(axis=0, initial=np.inf)
    for start in range(rows):
        while left[start]:
            path_cost, sender = np.full(columns, np.inf), np.full(columns, -1)
            closed = np.zeros(columns, bool)
            row_cost, reached_by = np.full(rows, np.inf), np.full(rows, -1)
            row_cost[start], fresh, so_far = 0, np.array([start]), 0.0
            while True:
                if len(fresh):
                    onward = so_far + cost[fresh] - row_price[fresh, None] - column_price
                    nearest = onward.argmin(axis=0)
                    onward = onward[nearest, np.arange(columns)]
                    better = (onward < path_cost) & ~closed
                    path_cost[better], sender[better] = onward[better], fresh[nearest[better]]
                end = int(np.where(closed, np.inf, path_cost).argmin())
                so_far = path_cost[end]
                if room[end]:
                    break
                closed[end] = True
                fresh = np.flatnonzero((moved[:, end] > 0) & np.isinf(row_cost))
                row_cost[fresh], reached_by[fresh] = so_far, end
            seen = np.isfinite(row_cost)
            row_price[seen] += so_far - row_cost[seen]
            column_price[closed] -= so_far - path_cost[closed]
            path, column = [], end
            while True:
                row = sender[column]
                path.append((row, column))
                if row == start:
                    break
                column = reached_by[row]
            units = min(left[start], room[end], *(moved[row, reached_by[row]] for row, _ in path[:-1]))
            for row, column in path:
                moved[row, column] += units
                if row != start:
                    moved[row, reached_by[row]] -= units
            left[start] -= units
            room[end] -= units
    return moved


def zone_balances(bronze: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per pickup date and three-hour slot, trips ending less trips starting in each zone, without zones in balance.

    Trips count if both of their zones have a centroid; the centroid is kept with the balance.
    """
    known = bounded_broadcast(centroids.where("centroid_x IS NOT NULL AND centroid_y IS NOT NULL")
                              .select(F.col("LocationID").alias("zone"), "centroid_x", "centroid_y"))
    pickup = F.col("lpep_pickup_datetime")
    hour = M.hour_from_clock(M.time_of_day(pickup))
    routes = (bronze.groupBy(F.to_date(pickup).alias("pickup_date"), M.slot_start(hour).alias("slot"),
                             "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips")))
    for end in ("PULocationID", "DOLocationID"):
        routes = routes.join(known.select(F.col("zone").alias(end)), end, "left_semi")
    ends = F.explode(F.array(F.struct(F.col("DOLocationID").cast("int").alias("zone"), F.col("trips").alias("cabs")),
                             F.struct(F.col("PULocationID").cast("int").alias("zone"), (-F.col("trips")).alias("cabs"))))
    balances = routes.select(*PERIOD, ends.alias("end")).groupBy(*PERIOD, "end.zone").agg(F.sum("end.cabs").alias("cabs"))
    return balances.where("cabs <> 0").join(known, "zone")


def empty_cab_moves(bronze: DataFrame, centroids: DataFrame) -> DataFrame:
    """Moves of empty cabs that bring every zone into balance over the fewest kilometres.

    ``centroids`` has ``LocationID``, ``centroid_x`` and ``centroid_y`` in metres.  Trips are summed up
    before a date and slot goes to one task, which therefore sees at most one row per zone.
    """
    ship_by_value(sys.modules[__name__])

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("zone")
        over, under = rows[rows["cabs"] > 0], rows[rows["cabs"] < 0]
        km = np.hypot(*(over[axis].to_numpy()[:, None] - under[axis].to_numpy() for axis in ("centroid_x", "centroid_y"))) / 1000
        moved = cheapest_moves(over["cabs"].to_numpy(), -under["cabs"].to_numpy(), km)
        sender, receiver = np.nonzero(moved)
        return pd.DataFrame({
            "pickup_date": rows["pickup_date"].iloc[0], "slot": rows["slot"].iloc[0],
            "from_id": over["zone"].to_numpy()[sender], "to_id": under["zone"].to_numpy()[receiver],
            "cabs": moved[sender, receiver], "km": km[sender, receiver]})

    return zone_balances(bronze, centroids).groupBy(*PERIOD).applyInPandas(
        solve, "pickup_date date, slot int, from_id int, to_id int, cabs long, km double")
