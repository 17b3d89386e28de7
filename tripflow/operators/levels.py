"""Cutting daily counts into stretches of steady demand."""

from __future__ import annotations

import datetime as dt
import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.python import ship_by_value

# Totals closer than this count as equal.
TIE = 1e-6


def cut_levels(counts: np.ndarray, least_days: int, penalty: float) -> list[int]:
    """Starts of the runs into which ``counts`` are best cut, each at least ``least_days`` long.

    A run of d days with s events costs s - s ln(s / d), its misfit to a steady Poisson rate, and
    ``penalty``.  Of equally cheap cuts the one with fewest runs wins, then that with the earliest starts.
    """
    n = len(counts)
    sums = np.concatenate([[0.0], np.cumsum(counts)])
    cost, runs, following = np.full(n + 1, math.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for start in range(n - least_days, -1, -1):
        ends = np.arange(start + least_days, n + 1)
        events, days = sums[ends] - sums[start], ends - start
        rate = np.where(events > 0, events, days) / days
        total = events - events * np.log(rate) + penalty + cost[ends]
        near = ends[total < total.min() + TIE] if np.isfinite(total.min()) else ends[:0]
        if len(near):
            following[start] = near[np.argmin(runs[near])]
            cost[start] = total[following[start] - start - least_days]
            runs[start] = runs[following[start]] + 1
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def demand_levels(bronze: DataFrame, first: dt.date, last: dt.date, least_days: int = 14) -> DataFrame:
    """Lasting levels of each pickup zone's daily trips from ``first`` to ``last``, days without trips included.

    Trips are counted per zone and day first; a task then sees one number for each day of a zone.
    """
    ship_by_value(sys.modules[__name__])
    days = (last - first).days + 1
    if days < least_days:
        raise ValueError(f"{days} days hold no run of {least_days}")
    day = F.to_date("lpep_pickup_datetime")
    daily = (bronze.where(F.col("PULocationID").isNotNull() & day.between(F.lit(first), F.lit(last)))
             .groupBy("PULocationID", F.datediff(day, F.lit(first)).alias("day")).agg(F.count(F.lit(1)).alias("trips")))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[rows["day"].to_numpy()] = rows["trips"].to_numpy()
        starts = cut_levels(counts, least_days, 2 * math.log(days))
        ends = [*starts[1:], days]
        pickups = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "PULocationID": rows["PULocationID"].iloc[0],
            "level_start": [first + dt.timedelta(a) for a in starts], "level_end": [first + dt.timedelta(b - 1) for b in ends],
            "pickups": pickups, "daily_mean": [s / (b - a) for s, a, b in zip(pickups, starts, ends)]})

    return daily.groupBy("PULocationID").applyInPandas(
        solve, "PULocationID int, level_start date, level_end date, pickups long, daily_mean double")
