"""Moves of empty cabs against all possible plans, and their balance on the stored trips."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tests.oracle import duck
from tripflow.operators.rebalancing import cheapest_moves, empty_cab_moves
from tripflow.operators.shapes import zone_centroids
from tripflow.plans import movement as jobs
from tripflow.plans.layers import BRONZE_TRIPS_SQL
from tripflow.sources.tables import read_source


def test_cheapest_of_all_plans():
    dice = random.Random(5)
    for _ in range(200):
        units = dice.randint(1, 6)
        senders, receivers = ([dice.randint(0, 3) for _ in range(units)] for _ in range(2))
        over, under = sorted(set(senders)), sorted(set(receivers))
        cost = np.array([[dice.choice([0.0, 1.0, dice.random() * 9]) for _ in under] for _ in over])
        surplus, shortage = (np.array([all_.count(one) for one in ones]) for all_, ones in ((senders, over), (receivers, under)))
        moved = cheapest_moves(surplus, shortage, cost)
        assert (moved >= 0).all() and (moved.sum(1) == surplus).all() and (moved.sum(0) == shortage).all()
        least = min(sum(cost[over.index(a), under.index(b)] for a, b in zip(senders, order))
                    for order in set(itertools.permutations(receivers)))
        assert (moved * cost).sum() == pytest.approx(least)


def test_no_plan_of_many_units_can_be_improved():
    """A plan is cheapest if no round trip through its moves saves anything."""
    make = np.random.default_rng(3)
    surplus, places = make.integers(1, 500, 40), make.random((90, 2))
    shortage = make.multinomial(surplus.sum() - 50, np.full(50, 0.02)) + 1
    cost = np.hypot(*(places[:40, None] - places[None, 40:]).transpose(2, 0, 1))
    moved = cheapest_moves(surplus, shortage, cost)
    assert (moved.sum(1) == surplus).all() and (moved.sum(0) == shortage).all()
    # Cheapest way from row to row: out over any column, back where units can be withdrawn.
    back = np.where(moved > 0, -cost, np.inf)
    between = (cost[:, None, :] + back[None, :, :]).min(axis=2)
    for via in range(len(surplus)):
        between = np.minimum(between, between[:, [via]] + between[[via], :])
    assert between.diagonal().min() > -1e-9


def moves(spark, trips, centroids):
    at = lambda hour: dt.datetime(2024, 3, 31, hour)
    bronze = spark.createDataFrame([(at(hour), a, b) for hour, a, b in trips],
                                   "lpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int")
    zones = spark.createDataFrame(centroids, "LocationID int, centroid_x double, centroid_y double")
    return {tuple(row)[1:] for row in empty_cab_moves(bronze, zones).collect()}


def test_small_days(spark):
    places = [(1, 0.0, 0.0), (2, 3000.0, 4000.0), (3, 0.0, 1000.0), (9, None, None)]
    assert moves(spark, [(2, 1, 2), (2, 1, 2), (0, 2, 1)], places) == {(0, 2, 1, 1, 5.0)}
    # Slots are planned apart; balanced zones, unknown zones and zones without a centroid move nothing.
    assert moves(spark, [(2, 1, 2), (3, 2, 1), (5, 3, 3), (5, 1, 9), (5, 8, 1), (5, None, 1)], places) == {
        (0, 2, 1, 1, 5.0), (3, 1, 2, 1, 5.0)}
    assert moves(spark, [], places) == set() == moves(spark, [(2, 1, 2)], [])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_moves_bring_zones_into_balance(spark, request, which):
    data_dir = request.getfixturevalue(which)
    known = {row.LocationID for row in zone_centroids(read_source(spark, data_dir, "zone_shapes")).collect()
             if row.centroid_x is not None}
    trips = duck(data_dir, f"""SELECT CAST(lpep_pickup_datetime AS DATE) AS day, hour(lpep_pickup_datetime) // 3 * 3 AS slot,
                               PULocationID AS a, DOLocationID AS b FROM ({BRONZE_TRIPS_SQL}) WHERE PULocationID IS NOT NULL""")
    balance, sends, receives = {}, set(), set()
    for day, slot, a, b in trips.itertuples(index=False):
        if a in known and b in known:
            for zone, change in ((a, -1), (b, 1)):
                balance[day.date(), slot, zone] = balance.get((day.date(), slot, zone), 0) + change
    for row in jobs.empty_cab_moves(spark, data_dir).collect():
        sender, receiver = (row.pickup_date, row.slot, row.from_id), (row.pickup_date, row.slot, row.to_id)
        assert row.cabs > 0 and row.km >= 0
        balance[sender] -= row.cabs
        balance[receiver] += row.cabs
        sends.add(sender)
        receives.add(receiver)
    assert sends and not sends & receives and not any(balance.values())
