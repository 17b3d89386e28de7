"""Map projection and planar ring expressions on (x, y) structs and columns.

Web mercator uses the WGS84 sphere radius; the Lambert conformal conic
(two standard parallels) follows Snyder, Map Projections: A Working Manual
(1987).  All are built-in column expressions, evaluated inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0


def mercator_x(lon: Column) -> Column:
    """Web mercator easting in metres of a longitude in degrees."""
    return F.lit(EARTH_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    """Web mercator northing in metres of a latitude in degrees."""
    return F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def mercator_point(p: Column) -> Column:
    """A longitude/latitude (x, y) struct reprojected to web mercator."""
    return F.struct(mercator_x(p["x"]).alias("x"), mercator_y(p["y"]).alias("y"))


def mercator_rings(geometry: Column) -> Column:
    """Every vertex of an array of rings reprojected to web mercator."""
    return F.transform(geometry, lambda ring: F.transform(ring, mercator_point))


def ring_moments(ring: Column) -> Column:
    """Struct (area, cx, cy) of a closed ring: signed shoelace area and centroid.

    The first vertex is subtracted before multiplying, which keeps precision
    for coordinates in the millions.  A zero-area ring gives NULL centroid.
    """
    n = F.size(ring)
    x0, y0 = ring[0]["x"], ring[0]["y"]
    rel = F.transform(ring, lambda p: F.struct((p["x"] - x0).alias("x"), (p["y"] - y0).alias("y")))
    a = F.slice(rel, 1, n - 1)
    b = F.slice(rel, 2, n - 1)
    edges = F.zip_with(a, b, lambda p, q: F.struct(
        (p["x"] * q["y"] - q["x"] * p["y"]).alias("c"),
        (p["x"] + q["x"]).alias("sx"), (p["y"] + q["y"]).alias("sy")))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    acc = F.aggregate(edges, zero, lambda s, e: F.struct(
        (s["a"] + e["c"]).alias("a"), (s["mx"] + e["sx"] * e["c"]).alias("mx"),
        (s["my"] + e["sy"] * e["c"]).alias("my")))
    area = acc["a"] / 2
    cx = F.when(area != 0, acc["mx"] / (6 * area) + x0)
    cy = F.when(area != 0, acc["my"] / (6 * area) + y0)
    return F.struct(area.alias("area"), cx.alias("cx"), cy.alias("cy"))


def ring_signed_area(ring: Column) -> Column:
    """Signed shoelace area of a closed ring (negative when clockwise)."""
    return ring_moments(ring)["area"]


class LambertConic:
    """Two-standard-parallel Lambert conformal conic on an ellipsoid (Snyder 1987).

    Angles in degrees, distances in metres; no false easting or northing.
    """

    def __init__(self, a: float, e2: float, lat1: float, lat2: float, lat0: float, lon0: float,
                 iterations: int = 8):
        self.a, self.e2, self.e = a, e2, math.sqrt(e2)
        self.lon0 = lon0
        self.iterations = iterations
        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2)) if lat1 != lat2 \
            else math.sin(p1)
        self.F = m1 / (self.n * t1 ** self.n)
        self.rho0 = a * self.F * t0 ** self.n

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        """(longitude, latitude) in degrees of projected (x, y) columns."""
        n, e = self.n, self.e
        sign = 1.0 if n > 0 else -1.0
        dy = F.lit(self.rho0) - y
        rho = F.lit(sign) * F.sqrt(x * x + dy * dy)
        t = F.pow(rho / F.lit(self.a * self.F), F.lit(1.0 / n))
        theta = F.atan2(F.lit(sign) * x, F.lit(sign) * dy)
        lon = F.degrees(theta / F.lit(n)) + F.lit(self.lon0)
        phi = F.lit(math.pi / 2) - 2 * F.atan(t)
        for _ in range(self.iterations):
            es = F.lit(e) * F.sin(phi)
            phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), F.lit(e / 2)))
        return lon, F.degrees(phi)

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Projected (x, y) in metres of longitude/latitude columns in degrees."""
        phi = F.radians(lat)
        es = F.lit(self.e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(self.e / 2))
        rho = F.lit(self.a * self.F) * F.pow(t, F.lit(self.n))
        theta = F.lit(self.n) * F.radians(lon - F.lit(self.lon0))
        return rho * F.sin(theta), F.lit(self.rho0) - rho * F.cos(theta)


def conic_point_to_lonlat(cone: LambertConic, p: Column) -> Column:
    """A conic (x, y) struct as a longitude/latitude (x, y) struct."""
    lon, lat = cone.inverse(p["x"], p["y"])
    return F.struct(lon.alias("x"), lat.alias("y"))


def rings_to_web_mercator(geometry: Column, source: LambertConic | None = None) -> Column:
    """Every vertex of an array of rings in web mercator, from longitude/latitude
    (``source`` None) or from a Lambert conformal conic."""
    if source is None:
        return mercator_rings(geometry)
    return F.transform(geometry, lambda ring: F.transform(
        ring, lambda p: mercator_point(conic_point_to_lonlat(source, p))))
