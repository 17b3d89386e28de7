"""Waits, near repeats, importance, publication, month figures and demand levels."""

import datetime as dt
import itertools
import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tripflow.operators import levels, movement
from tripflow.plans import movement as jobs
from tripflow.plans.layers import BRONZE_FILTER_SQL
from tripflow.sources.tables import TableStore, read_source


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.next_pickup_waits, jobs.NEXT_PICKUP_WAITS_SQL),
    (jobs.near_repeat_trips, jobs.NEAR_REPEAT_TRIPS_SQL),
    (jobs.trips_for_publication, jobs.TRIPS_FOR_PUBLICATION_SQL),
], ids=["waits", "repeats", "publication"])
def test_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def bronze(spark, rows):
    """Trips as (vendor, pickup zone, dropoff zone, pickup, dropoff, fare), times in seconds of one day."""
    at = lambda seconds: dt.datetime(2024, 3, 31) + dt.timedelta(seconds=seconds)
    return spark.createDataFrame([(v, a, b, at(x), at(y), fare) for v, a, b, x, y, fare in rows],
                                 "VendorID int, PULocationID int, DOLocationID int, lpep_pickup_datetime timestamp_ntz,"
                                 " lpep_dropoff_datetime timestamp_ntz, fare_amount double")


def test_waits_cross_hours_without_pickups(spark):
    got = {(row.DOLocationID, row.wait_min) for row in movement.next_pickup_waits(bronze(spark, [
        (1, 5, 7, 0, 100, 1.0), (1, 7, 8, 100 + 7 * 3600, 100 + 8 * 3600, 1.0), (1, 7, 5, 99, 99, 1.0),
        (1, None, 8, 9 * 3600, 9 * 3600 + 1, 1.0), (1, 8, 8, 100 + 8 * 3600, 5, 1.0)])).collect()}
    assert got == {(7, 420.0), (8, 0.0), (8, None)}


def test_near_repeats_meet_across_bands(spark):
    rows = [(1, 5, 7, 119, 500, 1.0), (1, 5, 7, 239, 400, 2.0), (1, 5, 7, 119, 500, 3.0), (1, 5, 7, 240, 400, 2.0),
            (2, 5, 7, 119, 500, 1.0), (1, 5, 7, 119, 379, 9.0), (1, None, 7, 119, 500, 1.0), (1, None, 7, 120, 500, 1.0)]
    got = [(row.first_pickup.second + 60 * row.first_pickup.minute, row.second_pickup.second + 60 * row.second_pickup.minute,
            row.first_fare, row.second_fare) for row in movement.near_repeats(bronze(spark, rows)).collect()]
    assert sorted(got) == [(119, 239, 3.0, 2.0), (119, 239, 9.0, 2.0), (239, 240, 2.0, 2.0)]


def test_importance(spark, scratch_dir):
    trips = [(1, 2)] * 3 + [(2, 3), (3, 2), (3, 3), (3, 4), (5, None), (6, 6)]
    got = {row.LocationID: row for row in movement.zone_importance(
        bronze(spark, [(1, a, b, 0, 1, 1.0) for a, b in trips]), TableStore(spark, scratch_dir)).collect()}
    zones = [1, 2, 3, 4, 6]
    # Solved as a system of equations instead of step by step.
    move = np.full((5, 5), 0.2)
    for i, zone in enumerate(zones):
        out = [zones.index(b) for a, b in trips if a == zone and b]
        if out:
            move[i] = 0.03 + 0.85 * np.bincount(out, minlength=5) / len(out)
    share = np.linalg.lstsq(np.vstack([move.T - np.eye(5), np.ones(5)]), np.array([0] * 5 + [1.0]), rcond=None)[0]
    assert [got[zone].importance for zone in zones] == pytest.approx(share, abs=1e-7) and len(got) == 5
    assert (got[2].trips_out, got[2].trips_in) == (1, 4)
    pair = movement.zone_importance(bronze(spark, [(1, 1, 2, 0, 1, 1.0)]), TableStore(spark, scratch_dir + "/pair"))
    assert {row.LocationID: round(row.importance, 6) for row in pair.collect()} == {1: 0.350877, 2: 0.649123}


def test_month_figures_are_close_to_exact_ones(spark, sf001, scratch_dir):
    con = duckdb.connect()
    con.execute(f"""CREATE TABLE t AS SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS month, batch, PULocationID * 1000 + DOLocationID AS route,
        round((epoch(lpep_dropoff_datetime) - epoch(lpep_pickup_datetime)) / 60) AS minutes FROM (
        SELECT *, 0 AS batch FROM '{sf001}/trips.parquet' UNION ALL BY NAME
        SELECT * EXCLUDE upload_id, upload_id AS batch FROM '{sf001}/trip_uploads.parquet') WHERE {BRONZE_FILTER_SQL}""")
    rows = jobs.month_range_figures(spark, sf001).collect()
    assert len(rows) == 21 * 5
    for row in rows:
        n, routes, low, high = con.execute(
            """SELECT count(*), count(DISTINCT route), count(*) FILTER (minutes < $4), count(*) FILTER (minutes <= $4) FROM t
               WHERE month BETWEEN $1 AND $2 AND ($3 = 0 OR batch <> $3)""",
            [row.from_month, row.to_month, row.left_out, row.median_min]).fetchone()
        assert row.trips == n and abs(row.routes - routes) <= 0.05 * routes
        assert n == 0 and row.median_min is None or low - 0.01 * n - 1 <= n / 2 <= high + 0.01 * n + 1


def test_storing_summaries_again_changes_nothing(spark, odd, scratch_dir):
    store = TableStore(spark, scratch_dir)
    trips = read_source(spark, odd, "trips").withColumn("batch", F.lit(0).cast("long"))
    count = lambda: jobs.store_month_summaries(trips, store).agg(F.sum("trips")).first()[0]
    assert count() == count() > 0


def best_cut(counts, least, penalty):
    """The cheapest cut, by trying all of them."""
    n, found = len(counts), []
    for k in range(n // least):
        for inner in itertools.combinations(range(1, n), k):
            edges = [0, *inner, n]
            if min(b - a for a, b in zip(edges, edges[1:])) >= least:
                sums = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
                cost = sum(penalty + (s - s * math.log(s / d) if s else 0) for s, d in sums)
                found.append((round(cost, 6), len(edges), edges[:-1]))
    return min(found)[2]


def test_levels_are_the_cheapest_cut():
    draw = random.Random(2)
    for _ in range(60):
        counts = [draw.choice([0, 0, 1, 9]) for _ in range(draw.randrange(3, 13))]
        penalty = draw.choice([0.1, 1, 4])
        assert levels.cut_levels(np.array(counts), 3, penalty) == best_cut(counts, 3, penalty)
    assert levels.cut_levels(np.full(180, 7), 14, 2 * math.log(180)) == [0]


def test_levels_cover_all_days(spark, sf0001):
    rows = jobs.zone_demand_levels(spark, sf0001).orderBy("PULocationID", "level_start").collect()
    for _, zone in itertools.groupby(rows, lambda row: row.PULocationID):
        zone = list(zone)
        assert zone[0].level_start == jobs.FIRST_DAY and zone[-1].level_end == jobs.LAST_DAY
        assert all(b.level_start - a.level_end == dt.timedelta(1) for a, b in zip(zone, zone[1:]))
        assert all((row.level_end - row.level_start).days >= 13 for row in zone)
