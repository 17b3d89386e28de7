"""Neighbouring zones against hand-worked squares and a comparison of all edges."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tripflow.operators.borders import neighbours
from tripflow.operators.shapes import to_web_mercator
from tripflow.plans.geometry import zone_neighbours
from tripflow.sources.tables import read_source

SCHEMA = "OBJECTID long, LocationID int, geometry array<array<struct<x:double,y:double>>>"


def square(*corners):
    x0, y0, x1, y1 = map(float, corners)
    return [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]


def found(spark, rows, reach=200.0):
    shapes = spark.createDataFrame([(i, zone, rings) for i, (zone, rings) in enumerate(rows)], SCHEMA)
    return {(r.zone_a, r.zone_b): (r.gap_m, r.border_m) for r in neighbours(shapes, reach, project=False).collect()}


def test_squares(spark):
    assert found(spark, [(1, [square(0, 0, 4, 4)]), (2, [square(4, 0, 8, 4)[::-1]])]) == {(1, 2): (0, 4)}
    assert found(spark, [(1, [square(0, 0, 4, 4)]), (2, [square(7, 8, 9, 9)])]) == {(1, 2): (5, 0)}
    assert found(spark, [(2, [square(0, 0, 4, 4)]), (1, [square(204, 0, 208, 4)]), (3, [square(409, 0, 410, 4)])]) == {(1, 2): (200, 0)}


def test_holes_and_overlaps(spark):
    big, hole, deep = square(0, 0, 90000, 70000), square(30000, 30000, 40000, 40000), square(34000, 34000, 35000, 35000)
    # Zone 2 fills the hole, 3 lies deep inside zone 2, and 4 deep inside zone 1.
    got = found(spark, [(1, [big, hole[::-1]]), (2, [hole]), (3, [deep]), (4, [square(9000, 9000, 9500, 9500)])])
    assert got == {(1, 2): (0, 40000), (2, 3): (0, 0), (1, 4): (0, 0)}
    # Edges that cross without a vertex nearby.
    assert found(spark, [(1, [square(0, 5000, 20000, 6000)]), (2, [square(9000, 0, 10000, 20000)])]) == {(1, 2): (0, 0)}


def test_odd_rows(spark):
    plain = [(1, [square(0, 0, 4, 4)]), (1, [square(0, 0, 4, 4)]), (2, [square(4, 0, 8, 4)])]
    odd = [(None, [square(0, 0, 4, 4)]), (5, None), (6, []), (7, [None, [], [(1.0, 1.0)], [(None, 2.0), (3.0, None)]])]
    assert found(spark, plain + odd) == {(1, 2): (0, 4)}
    assert found(spark, []) == {}


def edges_of(rings):
    return [(a, b) for ring in rings for a, b in zip(ring, ring[1:])]


def to_edge(p, a, b):
    d = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    t = 0 if d == 0 else max(0, min(1, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / d))
    return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))


def test_given_shapes_match_a_comparison_of_all_edges(spark, sf0001):
    shapes = read_source(spark, sf0001, "zone_shapes").where(F.col("LocationID") <= 60)
    zones = {}
    for row in to_web_mercator(shapes).collect():
        zones.setdefault(row.LocationID, []).extend(edges_of([[(p.x, p.y) for p in ring] for ring in row.geometry]))
    got = {(r.zone_a, r.zone_b): (r.gap_m, r.border_m) for r in neighbours(shapes).collect()}
    box = {z: [f(p[i] for e in edges for p in e) for i in (0, 1) for f in (min, max)] for z, edges in zones.items()}
    compared = 0
    for a, b in itertools.combinations(sorted(zones), 2):
        (ax0, ax1, ay0, ay1), (bx0, bx1, by0, by1) = box[a], box[b]
        if max(bx0 - ax1, ax0 - bx1, by0 - ay1, ay0 - by1) > 200:
            assert (a, b) not in got
            continue
        gap = min(min(to_edge(p, *f), to_edge(q, *e)) for e in zones[a] for f in zones[b] for p, q in zip(e, f))
        # Where borders cross or one zone holds the other, edge ends alone don't give the gap.
        if (a, b) in got and got[a, b][0] > 1e-6 or (a, b) not in got:
            assert gap == pytest.approx(got[a, b][0], abs=1e-6) if (a, b) in got else gap > 200
        common = {frozenset(e) for e in zones[a]} & {frozenset(e) for e in zones[b]}
        assert got.get((a, b), (0, 0))[1] == pytest.approx(sum(math.dist(*e) for e in common if len(e) == 2), abs=1e-6)
        compared += 1
    assert compared > 20


def test_job_returns_each_pair_once(spark, sf0001):
    pairs = zone_neighbours(spark, sf0001).collect()
    assert len({(r.zone_a, r.zone_b) for r in pairs}) == len(pairs) > 0
