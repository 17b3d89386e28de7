"""Simplified shapes against removing one vertex after the other from all rings."""

import random

import pytest

from tripflow.operators.simplify import simplified_shapes
from tripflow.plans.geometry import zone_shapes_simplified
from tripflow.sources.tables import TableStore, read_source

SCHEMA = "OBJECTID long, LocationID int, geometry array<array<struct<x:double,y:double>>>"


def simplify(spark, rows, least_area):
    shapes = spark.createDataFrame([(i, i, rings) for i, rings in enumerate(rows)], SCHEMA)
    got = simplified_shapes(shapes, TableStore.for_job(spark, "test"), least_area, project=False).collect()
    return [row.geometry and [ring and [tuple(p) for p in ring] for ring in row.geometry]
            for row in sorted(got, key=lambda row: row.OBJECTID)]


def one_by_one(rows, least_area):
    rings = [ring[:-1] for row in rows for ring in row]

    def neighbours():
        near = {}
        for ring in rings:
            for i, p in enumerate(ring):
                near.setdefault(p, set()).add(frozenset((ring[i - 1], ring[(i + 1) % len(ring)])))
        return near

    fixed = {p for p, found in neighbours().items() if len(found) > 1}
    while True:
        fixed |= {p for ring in rings if len(set(ring)) <= 3 for p in ring}
        sizes = []
        for p, found in neighbours().items():
            if p not in fixed:
                (ax, ay), (bx, by) = (list(next(iter(found))) * 2)[:2]
                sizes.append((abs(ax * (by - p[1]) + bx * (p[1] - ay) + p[0] * (ay - by)) / 2, p))
        if not sizes or min(sizes)[0] >= least_area:
            break
        rings = [[p for p in ring if p != min(sizes)[1]] for ring in rings]
    left = iter(rings)
    return [[(ring := next(left)) + ring[:1] for _ in row] for row in rows]


def patchwork(dice, side=3):
    """Squares with wobbly common borders; some have an island, as a hole filled by another zone."""
    bent = {}

    def border(a, b):
        if (b, a) in bent:
            return bent[b, a][::-1]
        if (a, b) not in bent:
            steps = sorted(dice.sample(range(1, 20), dice.choice([0, 0, 1, 3, 6])))
            bent[a, b] = [(float(a[0] + (b[0] - a[0]) * s // 20 + dice.randint(-2, 2)),
                           float(a[1] + (b[1] - a[1]) * s // 20 + dice.randint(-2, 2))) for s in steps]
        return bent[a, b]

    rows = []
    for i in range(side):
        for j in range(side):
            x, y = 20 * i, 20 * j
            corners = [(x, y), (x, y + 20), (x + 20, y + 20), (x + 20, y)]
            ring = [p for a, b in zip(corners, corners[1:] + corners[:1]) for p in [(float(a[0]), float(a[1])), *border(a, b)]]
            turn = dice.randrange(len(ring))
            ring = ring[turn:] + ring[:turn]
            row = [ring + ring[:1]]
            if dice.random() < 0.5:
                island = [(x + 8.0, y + 8.0), (x + 8.0, y + 11.0), (x + 10.0, y + 13.0), (x + 12.0, y + 12.0), (x + 12.0, y + 8.0)]
                row.append(island[::-1] + island[-1:])
                rows.append([island[2:] + island[:3]])
            rows.append(row)
    return rows


@pytest.mark.parametrize("seed,least_area", [(1, 3), (2, 12), (3, 1000), (4, 1000)])
def test_same_as_one_by_one(spark, seed, least_area):
    rows = patchwork(random.Random(seed))
    got = simplify(spark, rows, least_area)
    assert got == one_by_one(rows, least_area)
    assert sum(map(len, sum(got, []))) < sum(map(len, sum(rows, [])))


def test_rings_that_stop_each_other(spark):
    """Thin strips side by side without fixed corners in between: one keeps vertices for the next."""
    strips = []
    for i in range(5):
        low, high = [[(float(x), float(10 * k + (x * x * (k + 3)) % 7)) for x in range(0, 40, 10)] for k in (i, i + 1)]
        strips.append([low + high[::-1] + low[:1]])
    assert simplify(spark, strips, 1e9) == one_by_one(strips, 1e9)


def test_odd_shapes(spark):
    square = [(0.0, 0.0), (0.0, 4.0), (1.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]
    thin = square[:2] + square[3:]
    assert simplify(spark, [[square], [square], None, [], [None, [], square]], 1) == [[thin], [thin], None, [], [None, [], thin]]
    unknown = [(0.0, 0.0), (0.0, 4.0), (None, 2.0), (4.0, 4.0), (4.0, 2.0), (4.0, 0.0), (0.0, 0.0)]
    assert simplify(spark, [[unknown]], 1) == [[unknown[:4] + unknown[5:]]]
    assert simplify(spark, [[square[:-1]], [[(1.0, 1.0)]]], 1) == [[thin[:-1]], [[(1.0, 1.0)]]]
    assert simplify(spark, [], 1) == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_shapes_keep_common_borders(spark, request, which):
    data_dir = request.getfixturevalue(which)
    full = {row.OBJECTID: row.geometry for row in read_source(spark, data_dir, "zone_shapes").collect()}
    got = {row.OBJECTID: row for row in zone_shapes_simplified(spark, data_dir).collect()}
    assert got.keys() == full.keys()
    assert sum(row.vertices_after for row in got.values()) < sum(row.vertices_before for row in got.values())
    left = {tuple(p) for row in got.values() for ring in row.geometry for p in ring}
    for key, row in got.items():
        assert row.vertices_after == sum(map(len, row.geometry)) and row.vertices_before == sum(map(len, full[key]))
        for ring, thinned in zip(full[key], row.geometry, strict=True):
            kept = [tuple(p) for p in ring[:-1] if tuple(p) in left]
            assert [tuple(p) for p in thinned] == kept + kept[:1]
