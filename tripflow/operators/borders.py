"""Which zones lie next to each other: common borders and the gaps between zones.

Edges only meet edges of the same grid cell, so no zone is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import geometry as G

CELL = 500.0
# Cells double in size from level to level; the last one is wider than any map.
LEVELS = 21
PAIR = ["zone_a", "zone_b"]


def _edges(ring: Column) -> Column:
    """The edges of a closed ring, each from (ax, ay) to (bx, by), with the ends' source coordinates."""
    names = {"x": "x", "y": "y", "sx": "source_x", "sy": "source_y"}
    return F.zip_with(F.slice(ring, 1, F.size(ring) - 1), F.slice(ring, 2, F.size(ring) - 1), lambda a, b: F.struct(
        *[p[name].alias(f"{end}{field}") for end, p in (("a", a), ("b", b)) for name, field in names.items()]))


def zone_edges(shapes: DataFrame, project: bool = True) -> DataFrame:
    """One row per shape row with its ``zone``, all ``edges`` of its rings and a ``start`` of each ring."""
    def point(p: Column) -> Column:
        x, y = (G.mercator_x(p["x"]), G.mercator_y(p["y"])) if project else (p["x"], p["y"])
        return F.struct(x.alias("x"), y.alias("y"), p["x"].alias("sx"), p["y"].alias("sy"))

    def known(ring: Column) -> Column:
        return F.filter(ring, lambda p: p["x"].isNotNull() & p["y"].isNotNull())

    rings = F.filter(F.transform(F.filter("geometry", lambda r: r.isNotNull()), known), lambda r: F.size(r) > 1)
    return (shapes.where(F.col("LocationID").isNotNull())
            .select(F.col("LocationID").cast("int").alias("zone"),
                    F.transform(rings, lambda r: F.transform(r, point)).alias("rings"))
            .where(F.size("rings") > 0)
            .select("zone", F.flatten(F.transform("rings", _edges)).alias("edges"),
                    F.transform("rings", lambda r: F.struct(r[0]["x"].alias("x"), r[0]["y"].alias("y"))).alias("starts")))


Point = tuple[Column, Column]


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _point_to_edge(p: Point, a: Point, b: Point) -> Column:
    """Distance of a point from an edge."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    along = F.try_divide((p[0] - a[0]) * dx + (p[1] - a[1]) * dy, dx * dx + dy * dy)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
    return _length(p[0] - a[0] - along * dx, p[1] - a[1] - along * dy)


def _side(a: Point, b: Point, p: Point) -> Column:
    """On which side of the line through a and b a point lies: -1, 0 or 1."""
    return F.signum((b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]))


def edge_distance(a: Point, b: Point, c: Point, d: Point) -> Column:
    """Shortest distance between the edges from a to b and from c to d, 0 where they cross."""
    cross = (_side(a, b, c) * _side(a, b, d) < 0) & (_side(c, d, a) * _side(c, d, b) < 0)
    return F.when(cross, 0.0).otherwise(F.least(_point_to_edge(a, c, d), _point_to_edge(b, c, d),
                                                _point_to_edge(c, a, b), _point_to_edge(d, a, b)))


def _cells(x0: Column, x1: Column, y0: Column, y1: Column, size: Column) -> Column:
    """Cells of the given size that a rectangle touches."""
    columns = F.sequence(F.floor(x0 / size), F.floor(x1 / size))
    rows = F.sequence(F.floor(y0 / size), F.floor(y1 / size))
    return F.flatten(F.transform(columns, lambda i: F.transform(rows, lambda j: F.struct(i.alias("i"), j.alias("j")))))


def _in_cells(edges: DataFrame, margin: float, prefix: str) -> DataFrame:
    """Each edge once per cell that comes within ``margin`` of it; its columns start with ``prefix``.

    An edge is followed in steps of at most one cell, so a long one takes cells in proportion to its length.
    """
    steps = F.greatest(F.lit(1), F.ceil(_length(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")) / CELL))

    def span(axis: str) -> tuple[Column, Column]:
        start, end = F.col(f"a{axis}"), F.col(f"b{axis}")
        at = [start + (end - start) * step / F.col("steps") for step in (F.col("step"), F.col("step") + 1)]
        return F.least(*at) - margin, F.greatest(*at) + margin

    own = ["zone", "ax", "ay", "bx", "by"]
    return (edges.select(*own, steps.alias("steps")).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
            .select(*[F.col(c).alias(prefix + c) for c in own], F.inline(_cells(*span("x"), *span("y"), F.lit(CELL)))))


def near_zones(edges: DataFrame, reach: float) -> DataFrame:
    """Pairs of zones with edges at most ``reach`` apart, and the shortest distance between their edges."""
    # The margin is a little wider than the reach, as steps along an edge are rounded.
    pairs = _in_cells(edges, reach + 1, "p_").join(_in_cells(edges, 0.0, "q_"), ["i", "j"])
    ends = [(F.col(f"{side}_{end}x"), F.col(f"{side}_{end}y")) for side in "pq" for end in "ab"]
    return (pairs.where(F.col("p_zone") < F.col("q_zone"))
            .select(F.col("p_zone").alias("zone_a"), F.col("q_zone").alias("zone_b"), edge_distance(*ends).alias("gap_m"))
            .where(F.col("gap_m") <= reach).groupBy(*PAIR).agg(F.min("gap_m").alias("gap_m")))


def enclosing_zones(parts: DataFrame) -> DataFrame:
    """Pairs of zones of which one has a ring that starts inside the other's area.

    Where borders come nowhere near each other, this finds all zones that overlap.  A part is kept in
    cells about as large as itself, at most four, and a point looks into its cell of every size.
    """
    xs, ys = F.transform("edges", lambda e: e["ax"]), F.transform("edges", lambda e: e["ay"])
    box = {"x0": F.array_min(xs), "x1": F.array_max(xs), "y0": F.array_min(ys), "y1": F.array_max(ys)}
    extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(CELL))
    size = CELL * F.pow(F.lit(2.0), F.col("level"))
    areas = (parts.withColumns(box).withColumn("level", F.ceil(F.log2(extent / CELL)).cast("int"))
             .select(F.col("zone").alias("outer"), "edges", *box, "level",
                     F.inline(_cells(F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1"), size))))
    x, y = F.col("x"), F.col("y")
    points = (parts.select("zone", F.inline("starts"))
              .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
              .withColumns({"i": F.floor(x / size), "j": F.floor(y / size)}))

    def right_of_point(e: Column) -> Column:
        crossing = e["ax"] + F.try_divide((e["bx"] - e["ax"]) * (y - e["ay"]), e["by"] - e["ay"])
        return ((e["ay"] > y) != (e["by"] > y)) & (crossing > x)

    inside = F.size(F.filter("edges", right_of_point)) % 2 == 1
    boxed = x.between(F.col("x0"), F.col("x1")) & y.between(F.col("y0"), F.col("y1"))
    return (points.join(areas, ["level", "i", "j"]).where((F.col("zone") != F.col("outer")) & boxed & inside)
            .select(F.least("zone", "outer").alias("zone_a"), F.greatest("zone", "outer").alias("zone_b")).distinct())


def common_borders(edges: DataFrame) -> DataFrame:
    """Pairs of zones whose rings contain the same edges, in either direction, and their total length."""
    ends = F.array_sort(F.array(*[F.struct(F.col(f"{end}source_x").alias("x"), F.col(f"{end}source_y").alias("y"))
                                  for end in "ab"]))
    length = _length(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    own = edges.groupBy("zone", ends.alias("ends")).agg(F.max(length).alias("length"))
    other = own.select(F.col("zone").alias("zone_b"), "ends")
    return (own.withColumnRenamed("zone", "zone_a").join(other, "ends").where(F.col("zone_a") < F.col("zone_b"))
            .groupBy(*PAIR).agg(F.sum("length").alias("border_m")))


def neighbours(shapes: DataFrame, reach: float = 200.0, project: bool = True) -> DataFrame:
    """Pairs of zones at most ``reach`` metres apart: ``gap_m`` between them, ``border_m`` in common.

    Zones that touch or overlap have gap 0.  A zone in another's hole is outside of it.  Rows without
    id are left out, as are vertices without coordinates.
    """
    parts = zone_edges(shapes, project)
    edges = parts.select("zone", F.inline("edges"))
    gaps = near_zones(edges, reach).unionByName(enclosing_zones(parts).withColumn("gap_m", F.lit(0.0)))
    return (gaps.groupBy(*PAIR).agg(F.min("gap_m").alias("gap_m")).join(common_borders(edges), PAIR, "left")
            .select(*PAIR, "gap_m", F.coalesce("border_m", F.lit(0.0)).alias("border_m")))
