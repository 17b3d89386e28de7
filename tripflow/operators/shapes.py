"""Zone shape tables: vertices, reprojection, centroids, merged parts and validation.

Shapes are one row per polygon record with ``geometry`` as an array of
closed rings (first ring outer, later rings holes) of (x, y) structs.
Ring-level work uses array functions on each row; zone-level results are
aggregations by LocationID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import geometry as G
from tripflow.operators.dims import zone_attributes


def vertices(shapes: DataFrame, keep=("OBJECTID", "LocationID")) -> DataFrame:
    """One row per vertex: ``keep`` columns, ring, seq (0-based) and the (x, y) point."""
    rings = shapes.select(*keep, F.posexplode("geometry").alias("ring", "pts"))
    return rings.select(*keep, F.col("ring").cast("int").alias("ring"),
                        F.posexplode("pts").alias("seq", "p")).select(
        *keep, "ring", F.col("seq").cast("int").alias("seq"), "p")


def web_mercator_vertices(shapes: DataFrame) -> DataFrame:
    """Every vertex reprojected from longitude/latitude to web mercator metres."""
    v = vertices(shapes)
    return v.select("OBJECTID", "LocationID", "ring", "seq",
                    G.mercator_x(F.col("p.x")).alias("x"), G.mercator_y(F.col("p.y")).alias("y"))


def to_web_mercator(shapes: DataFrame, source: G.LambertConic | None = None) -> DataFrame:
    """Shapes with ``geometry`` reprojected to web mercator from longitude/latitude or a conic."""
    return shapes.withColumn("geometry", G.rings_to_web_mercator(F.col("geometry"), source))


def ring_table(shapes: DataFrame, project: bool = True) -> DataFrame:
    """One row per ring with its signed area and centroid (optionally in web mercator)."""
    geom = G.mercator_rings(F.col("geometry")) if project else F.col("geometry")
    rings = shapes.select("OBJECTID", "LocationID", F.posexplode_outer(geom).alias("ring", "pts"))
    return rings.select("OBJECTID", "LocationID", "ring", G.ring_moments(F.col("pts")).alias("m"))


def zone_centroids(shapes: DataFrame, project: bool = True) -> DataFrame:
    """Area and area-weighted centroid per LocationID, all its rows together.

    Outer rings add their absolute area and holes subtract theirs, whatever
    the ring orientation.  A zone whose net area is 0, or that has no rings, gets area 0 and a NULL centroid.
    """
    rings = ring_table(shapes.where(F.col("LocationID").isNotNull()), project)
    w = F.when(F.col("ring") == 0, F.abs("m.area")).otherwise(-F.abs("m.area"))
    weighted = rings.select("LocationID", w.alias("w"),
                            (w * F.col("m.cx")).alias("wx"), (w * F.col("m.cy")).alias("wy"))
    agg = weighted.groupBy("LocationID").agg(F.coalesce(F.sum("w"), F.lit(0.0)).alias("area"), F.sum("wx").alias("sx"),
                                             F.sum("wy").alias("sy"))
    return agg.select(F.col("LocationID").cast("int").alias("LocationID"), "area",
                      F.when(F.col("area") != 0, F.col("sx") / F.col("area")).alias("centroid_x"),
                      F.when(F.col("area") != 0, F.col("sy") / F.col("area")).alias("centroid_y"))


def merged_shapes(shapes: DataFrame) -> DataFrame:
    """One multi-part geometry per LocationID, parts in ascending OBJECTID.

    The per-id list is bounded by the shape rows of one zone (a handful),
    never by trips.
    """
    parts = (shapes.where(F.col("LocationID").isNotNull())
             .groupBy("LocationID")
             .agg(F.sort_array(F.collect_list(F.struct("OBJECTID", "geometry"))).alias("rows"),
                  F.count(F.lit(1)).alias("parts"),
                  F.sum(F.aggregate(F.col("geometry"), F.lit(0).cast("bigint"),
                                    lambda s, r: s + F.size(r))).alias("vertices")))
    attrs = zone_attributes(shapes).select("LocationID", "zone", "borough")
    return (parts.withColumn("LocationID", F.col("LocationID").cast("int"))
            .join(attrs, "LocationID", "left")
            .select("LocationID", "zone", "borough", "parts",
                    F.col("vertices").cast("bigint").alias("vertices"),
                    F.transform("rows", lambda r: r["geometry"]).alias("geometry")))


def _first_ring(flags) -> F.Column:
    """0-based index of the first true flag in an array, NULL if none."""
    pos = F.array_position(flags, True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def shape_violations(shapes: DataFrame) -> DataFrame:
    """(OBJECTID, rule, ring) for every polygon rule a shape row breaks.

    Rules: null_id, empty, short_ring (< 4 vertices), open_ring, null_vertex,
    outer_orientation (first ring not clockwise) and hole_orientation (a
    later ring not counter-clockwise), by signed area.
    """
    geom = F.col("geometry")
    rings_idx = F.sequence(F.lit(0), F.size(geom) - 1)
    short = F.transform(geom, lambda r: F.size(r) < 4)
    open_ = F.transform(geom, lambda r: (F.size(r) > 0) & ~(
        (r[0]["x"] == F.element_at(r, -1)["x"]) & (r[0]["y"] == F.element_at(r, -1)["y"])))
    nullv = F.transform(geom, lambda r: F.exists(r, lambda p: p.isNull() | p["x"].isNull()
                                                 | p["y"].isNull()))
    areas = F.transform(geom, lambda r: F.when(F.size(r) >= 3, G.ring_signed_area(r)))
    holes_bad = F.transform(rings_idx, lambda i: (i > 0) & ~F.coalesce(areas[i] > 0, F.lit(False)))
    nonempty = geom.isNotNull() & (F.size(geom) > 0)
    checks = [
        ("null_id", F.col("LocationID").isNull(), F.lit(None).cast("int")),
        ("empty", ~nonempty, F.lit(None).cast("int")),
        ("short_ring", nonempty & F.exists(short, lambda b: b), _first_ring(short)),
        ("open_ring", nonempty & F.exists(open_, lambda b: b), _first_ring(open_)),
        ("outer_orientation", nonempty & ~F.coalesce(areas[0] < 0, F.lit(False)), F.lit(0)),
        ("hole_orientation", nonempty & F.exists(holes_bad, lambda b: b), _first_ring(holes_bad)),
        ("null_vertex", nonempty & F.exists(nullv, lambda b: b), _first_ring(nullv)),
    ]
    found = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), ring.alias("ring")))
                      for rule, cond, ring in checks])
    return (shapes.select("OBJECTID", F.explode(F.filter(found, lambda e: e.isNotNull())).alias("v"))
            .select("OBJECTID", "v.rule", "v.ring"))


def name_check(lookup: DataFrame, attrs: DataFrame) -> DataFrame:
    """Compare lookup and shape zone names per LocationID (full outer join of two dimensions)."""
    lk = lookup.select(F.col("LocationID").cast("bigint").alias("LocationID"),
                       F.col("Zone").alias("lookup_zone"), F.lit(True).alias("_in_lookup"))
    sh = attrs.select(F.col("LocationID").cast("bigint").alias("LocationID"),
                      F.col("zone").alias("shape_zone"), F.lit(True).alias("_in_shapes"))
    j = lk.join(sh, "LocationID", "full")

    def norm(c):
        return F.lower(F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " "))))
    status = (F.when(F.col("_in_lookup").isNull(), "shapes_only")
              .when(F.col("_in_shapes").isNull(), "lookup_only")
              .when(F.col("lookup_zone") == F.col("shape_zone"), "same")
              .when(norm(F.col("lookup_zone")) == norm(F.col("shape_zone")), "case_or_space")
              .otherwise("differs"))
    return j.select("LocationID", "lookup_zone", "shape_zone", status.alias("status"))
