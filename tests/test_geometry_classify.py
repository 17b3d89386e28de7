"""Natural breaks against brute force; centroids, projections and shape rules on known shapes."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.functions.geometry import LambertConic
from tripflow.operators import classify, shapes
from tripflow.plans.geometry import CONIC

GEOM = "OBJECTID bigint, LocationID int, zone string, borough string, geometry array<array<struct<x:double,y:double>>>"


def sq(x0, y0, x1, y1, clockwise=True):
    pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    pts = [(float(x), float(y)) for x, y in pts]
    return pts if clockwise else pts[::-1]


def brute(values, k):
    vals = sorted(values)
    distinct = sorted(set(vals))
    k = min(k, len(distinct))
    best = None
    for cut in itertools.combinations(range(len(distinct) - 1), k - 1):
        bounds = [distinct[c] for c in cut] + [distinct[-1]]
        err, lo = 0.0, -math.inf
        for b in bounds:
            cls = [v for v in vals if lo < v <= b]
            m = sum(cls) / len(cls)
            err += sum((v - m) ** 2 for v in cls)
            lo = b
        if best is None or err < best[0] - 1e-9:
            best = (err, bounds)
    return best


def test_fisher_example():
    vals = [0, 0, 0, 1, 1, 2, 10, 11, 12, 30, 31, 60]
    d, w = np.unique(vals, return_counts=True)
    ends, sse = classify.fisher_breaks(d, w, 4)
    assert [int(d[e]) for e in ends] == [2, 12, 31, 60]
    assert sse == pytest.approx(5.833333, abs=1e-6)


@pytest.mark.parametrize("seed", range(8))
def test_fisher_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    vals = list(rng.integers(0, 40, size=int(rng.integers(1, 14))))
    d, w = np.unique(vals, return_counts=True)
    ends, sse = classify.fisher_breaks(d, w, 4)
    err, bounds = brute(vals, 4)
    assert sse == pytest.approx(err, abs=1e-6)
    assert [int(d[e]) for e in ends] == bounds


def test_natural_breaks_on_spark(spark):
    rows = [(1, v) for v in [0, 0, 0, 1, 1, 2, 10, 11, 12, 30, 31, 60]] + [(2, 5), (2, 5)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    out = {(r.g, r["class"]): r for r in classify.natural_breaks(df, "g", "v", 4).collect()}
    assert [out[(1, c)].upper_bound for c in range(4)] == [2, 12, 31, 60]
    assert [out[(1, c)].zones for c in range(4)] == [6, 3, 2, 1]
    assert out[(2, 0)].upper_bound == 5 and out[(2, 0)].zones == 2 and (2, 1) not in out


def test_centroids_known_shapes(spark):
    notch = [(0.0, 0.0), (0.0, 4.0), (2.0, 4.0), (2.0, 2.0), (4.0, 2.0), (4.0, 0.0), (0.0, 0.0)]
    rows = [
        (1, 1, "a", "b", [sq(0, 0, 4, 4)]),
        (2, 2, "a", "b", [notch]),
        (3, 3, "a", "b", [sq(0, 0, 4, 4), sq(1, 1, 2, 2, clockwise=False)]),
        (4, 4, "a", "b", [sq(0, 0, 2, 2)]),
        (5, 4, "a", "b", [sq(10, 0, 14, 4, clockwise=False)]),
    ]
    df = spark.createDataFrame(rows, GEOM)
    got = {r.LocationID: r for r in shapes.zone_centroids(df, project=False).collect()}
    assert got[1].area == pytest.approx(16) and (got[1].centroid_x, got[1].centroid_y) == pytest.approx((2, 2))
    assert got[2].area == pytest.approx(12) and got[2].centroid_x == pytest.approx(5 / 3)
    assert got[3].area == pytest.approx(15) and got[3].centroid_y == pytest.approx(2.033333, abs=1e-6)
    assert got[4].area == pytest.approx(20) and (got[4].centroid_x, got[4].centroid_y) == pytest.approx((9.8, 1.8))


def test_web_mercator_points(spark):
    df = spark.createDataFrame([(1, 1, "z", "b", [[(180.0, 0.0), (-74.0, 40.7)]])], GEOM)
    v = {r.seq: r for r in shapes.web_mercator_vertices(df).collect()}
    assert (v[0].x, v[0].y) == pytest.approx((20037508.343, 0), abs=1e-3)
    assert (v[1].x, v[1].y) == pytest.approx((-8237642.319, 4968191.930), abs=1e-3)


def test_conic_inverse_known_point(spark):
    lon, lat = LambertConic(**CONIC).inverse(F.lit(1894410.9), F.lit(1564649.5))
    r = spark.range(1).select(lon.alias("lon"), lat.alias("lat")).first()
    assert r.lon == pytest.approx(-75, abs=1e-6) and r.lat == pytest.approx(35, abs=1e-6)


def test_conic_round_trip(spark):
    cone = LambertConic(**CONIC)
    df = spark.createDataFrame([(-74.25, 40.5), (-73.7, 40.9), (-120.0, 10.0)], "lon double, lat double")
    x, y = cone.forward(F.col("lon"), F.col("lat"))
    back_lon, back_lat = cone.inverse(F.col("x"), F.col("y"))
    out = df.select("lon", "lat", x.alias("x"), y.alias("y")).select(
        "lon", "lat", back_lon.alias("blon"), back_lat.alias("blat")).collect()
    for r in out:
        assert r.blon == pytest.approx(r.lon, abs=1e-9) and r.blat == pytest.approx(r.lat, abs=1e-9)


def test_shape_rules(spark):
    rows = [
        (1, 1, "ok", "b", [sq(0, 0, 4, 4), sq(1, 1, 2, 2, clockwise=False)]),
        (2, None, "no id", "b", [sq(0, 0, 1, 1)]),
        (3, 3, "empty", "b", []),
        (4, 4, "short", "b", [[(0.0, 0.0), (1.0, 1.0), (0.0, 0.0)]]),
        (5, 5, "open", "b", [[(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0)]]),
        (6, 6, "ccw outer", "b", [sq(0, 0, 1, 1, clockwise=False)]),
        (7, 7, "cw hole", "b", [sq(0, 0, 4, 4), sq(1, 1, 2, 2)]),
    ]
    df = spark.createDataFrame(rows, GEOM)
    got = {(r.OBJECTID, r.rule): r.ring for r in shapes.shape_violations(df).collect()}
    assert (2, "null_id") in got and (3, "empty") in got
    assert got[(4, "short_ring")] == 0 and got[(5, "open_ring")] == 0
    assert got[(6, "outer_orientation")] == 0 and got[(7, "hole_orientation")] == 1
    assert not [k for k in got if k[0] == 1]


def test_to_web_mercator_from_conic_equals_from_lonlat(spark):
    cone = LambertConic(**CONIC)
    rows = [(1, 1, "z", "b", [sq(-74.2, 40.5, -74.1, 40.6), sq(-74.18, 40.52, -74.15, 40.55, clockwise=False)])]
    lonlat = spark.createDataFrame(rows, GEOM)
    conic = lonlat.withColumn("geometry", F.transform("geometry", lambda r: F.transform(
        r, lambda p: F.struct(cone.forward(p["x"], p["y"])[0].alias("x"),
                              cone.forward(p["x"], p["y"])[1].alias("y")))))
    a = shapes.to_web_mercator(lonlat).first().geometry
    b = shapes.to_web_mercator(conic, source=cone).first().geometry
    for ra, rb in zip(a, b):
        for pa, pb in zip(ra, rb):
            assert pa.x == pytest.approx(pb.x, abs=1e-3) and pa.y == pytest.approx(pb.y, abs=1e-3)


def test_zone_without_rings_has_area_zero(spark):
    from tripflow.operators.shapes import zone_centroids
    kind = "OBJECTID bigint, LocationID int, geometry array<array<struct<x:double,y:double>>>"
    got = zone_centroids(spark.createDataFrame([(1, 7, []), (2, 8, None)], kind)).collect()
    assert sorted(map(tuple, got)) == [(7, 0.0, None, None), (8, 0.0, None, None)]


def test_breaks_of_large_close_counts_are_exact():
    import numpy as np
    from tripflow.operators.classify import fisher_breaks
    near = np.array([0, 1, 2, 10, 11, 30, 31, 33])
    for base in (0, 10**9):
        ends, error = fisher_breaks(near + base, np.ones(8), 3)
        assert ends == [2, 4, 7] and abs(error - (2 + 0.5 + 14 / 3)) < 1e-9
