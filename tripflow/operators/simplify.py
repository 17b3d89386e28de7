"""Thinner zone shapes for fast maps, without gaps between neighbouring zones.

Borders are cut into lines where three or more outlines meet.  A line is thinned once, whichever zones
it belongs to, so that all of them lose the same vertices.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import geometry as G
from tripflow.functions.python import ship_by_value
from tripflow.sources.tables import TableStore

RING = ["row", "ring"]
# A removal's turn among those of all lines; the vertex that held the line up makes it unique.
TURN = "struct<area:double,x:double,y:double,step:int>"


def thin_line(line: list[tuple[float, float, float, float]], loop: bool, least_area: float) -> list[tuple]:
    """Vertices that a line loses, as (x, y, turn), always the one with the smallest triangle first.

    Each vertex is (metres east, metres north, x, y).  The ends of a line stay; a loop has none.
    A removal that had to wait for a larger one takes that one's turn.
    """
    count = len(line)
    left, right = [(i - 1) % count for i in range(count)], [(i + 1) % count for i in range(count)]

    def area(i: int) -> float:
        (x, y), (ax, ay), (bx, by) = line[i][:2], line[left[i]][:2], line[right[i]][:2]
        return abs((ax - x) * (by - y) - (bx - x) * (ay - y)) / 2

    inner = range(count) if loop else range(1, count - 1)
    areas = {i: area(i) for i in inner}
    heap = [(areas[i], *line[i][2:], i) for i in inner]
    heapq.heapify(heap)
    lost, latest = [], (-1.0, 0.0, 0.0)
    while heap and heap[0][0] < least_area:
        *size, i = heapq.heappop(heap)
        if areas.get(i) != size[0]:
            continue
        del areas[i]
        latest = max(latest, tuple(size))
        lost.append((*line[i][2:], (*latest, len(lost))))
        right[left[i]], left[right[i]] = right[i], left[i]
        for near in {left[i], right[i]} & areas.keys():
            areas[near] = area(near)
            heapq.heappush(heap, (areas[near], *line[near][2:], near))
    return lost


def ring_places(rings: DataFrame) -> DataFrame:
    """Every vertex of every ring with its two neighbours; a closed ring's last position repeats its first."""
    around = (rings.where(F.size("points") > F.col("closed").cast("int"))
              .select(*RING, F.slice("points", F.lit(1), F.size("points") - F.col("closed").cast("int")).alias("here")))
    last = F.size("here") - 1
    before = F.concat(F.slice("here", -1, 1), F.slice("here", F.lit(1), last))
    after = F.concat(F.slice("here", F.lit(2), last), F.slice("here", 1, 1))
    zipped = F.arrays_zip("here", before.alias("before"), after.alias("after"))
    return (around.select(*RING, F.posexplode(zipped).alias("seq", "v"))
            .select(*RING, "seq", F.col("v")["here"].alias("here"), F.col("v")["before"].alias("before"),
                    F.col("v")["after"].alias("after")))


def border_lines(places: DataFrame) -> DataFrame:
    """Lines of vertices that have the same two neighbours wherever they occur, for each ring that holds them.

    ``line`` is a vertex that names the line, the same for all rings; ``vertices`` are in the ring's order.
    """
    neighbours = F.sort_array(F.array("before", "after"))
    same = Window.partitionBy("here.x", "here.y")
    known = F.lit(True)
    for point in ("here", "before", "after"):
        known &= F.col(f"{point}.x").isNotNull() & F.col(f"{point}.y").isNotNull()
    marked = (places.withColumn("near", neighbours)
              .withColumn("stays", ~(known & F.min("near").over(same).eqNullSafe(F.max("near").over(same)))))
    ring = Window.partitionBy(*RING)
    stops = F.col("stays").cast("int")
    numbered = (marked.withColumn("part", F.sum(stops).over(ring.orderBy("seq")))
                .withColumn("parts", F.sum(stops).over(ring)).withColumn("length", F.count(F.lit(1)).over(ring)))
    # What comes before the first fixed vertex continues the line after the last one.
    start = F.col("part") == 0
    return (numbered.where(~F.col("stays"))
            .select(*RING, F.when(start, F.col("parts")).otherwise(F.col("part")).alias("part"),
                    (F.col("parts") == 0).alias("loop"), "here",
                    F.struct(F.when(start, F.col("seq") + F.col("length")).otherwise(F.col("seq")).alias("at"),
                             "here", "before", "after").alias("vertex"))
            .groupBy(*RING, "part", "loop")
            .agg(F.min("here").alias("line"), F.sort_array(F.collect_list("vertex")).alias("vertices")))


def line_removals(lines: DataFrame, least_area: float, project: bool) -> DataFrame:
    """Vertices that each line would lose on its own, with their turn."""
    ship_by_value(sys.modules[__name__])
    once = lines.groupBy("line").agg(F.min_by(F.struct("loop", "vertices"), F.struct(*RING, "part")).alias("one"))
    inner = F.transform("one.vertices", lambda v: v["here"])
    whole = F.when(F.col("one.loop"), inner).otherwise(F.concat(
        F.array(F.col("one.vertices")[0]["before"]), inner, F.array(F.element_at("one.vertices", -1)["after"])))
    east, north = (G.mercator_x, G.mercator_y) if project else (lambda x: x, lambda y: y)
    flat = once.select("line.x", "line.y", "one.loop", whole.alias("whole")).select(
        "x", "y", "loop", F.transform("whole", lambda p: east(p["x"])).alias("east"),
        F.transform("whole", lambda p: north(p["y"])).alias("north"),
        F.col("whole.x").alias("xs"), F.col("whole.y").alias("ys"))

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lost = [(row.x, row.y, x, y, *turn) for row in batch.itertuples() for x, y, turn in thin_line(
                list(zip(row.east, row.north, row.xs, row.ys)), row.loop, least_area)]
            yield pd.DataFrame(lost, columns=["line_x", "line_y", "x", "y", "area", "at_x", "at_y", "step"])

    found = flat.mapInPandas(thin, "line_x double, line_y double, x double, y double,"
                                   " area double, at_x double, at_y double, step int")
    return found.select(F.struct(F.col("line_x").alias("x"), F.col("line_y").alias("y")).alias("line"), "x", "y",
                        F.struct("area", "at_x", "at_y", "step").cast(TURN).alias("turn"))


def last_turns(removals: DataFrame, members: DataFrame, spare: DataFrame, store: TableStore) -> DataFrame:
    """The last turn at which each line may lose a vertex before one of its rings is down to three.

    A ring that stops keeps vertices of its neighbours, which may then stop later.  Each pass settles at
    least the earliest stop that was still open; most shapes have none or few.
    """
    stops, passes = members.select("line", F.lit(None).cast(TURN).alias("stop")).distinct(), 0
    order = Window.partitionBy(*RING).orderBy("turn")
    never = F.lit(None).cast(TURN)
    at_once = F.struct(F.lit(-2.0), F.lit(0.0), F.lit(0.0), F.lit(0)).cast(TURN)
    while True:
        allowed = removals.join(stops, "line").where("stop IS NULL OR turn <= stop").select("line", "turn")
        full = (allowed.join(members, "line").withColumn("lost", F.row_number().over(order))
                .join(spare, RING).where("lost = spare").select(*RING, F.col("turn").alias("end")))
        ends = spare.join(full, RING, "left").select(
            *RING, F.when(F.col("spare") <= 0, at_once).otherwise(F.coalesce("end", never)).alias("end"))
        found = store.overwrite(members.join(ends, RING).groupBy("line").agg(F.min("end").alias("stop")),
                                "simplify", f"stops_{passes}")
        changed = found.join(stops.withColumnRenamed("stop", "before"), "line").where("NOT stop <=> before")
        settled = changed.isEmpty()
        stops, passes = found, passes + 1
        if settled:
            return stops


def simplified_shapes(shapes: DataFrame, store: TableStore, least_area: float = 5000.0, project: bool = True) -> DataFrame:
    """Shapes without the vertices whose triangle with their neighbours is smaller than ``least_area`` square metres.

    Vertices where borders meet stay, and so do three vertices of each ring.  ``geometry`` is in degrees, or
    in metres without ``project``.  A vertex without coordinates stays with its neighbours; shapes and
    rings without vertices come back as they are, and repeated rows each give a row.
    """
    rows = store.overwrite(shapes.select("OBJECTID", F.col("LocationID").cast("int").alias("LocationID"), "geometry",
                                         F.monotonically_increasing_id().alias("row")), "simplify", "rows")
    rings = rows.select("row", F.posexplode("geometry").alias("ring", "points")).withColumn(
        "closed", F.coalesce((F.size("points") > 1) & (F.get("points", F.lit(0)) == F.get("points", F.size("points") - 1)),
                             F.lit(False)))
    places = store.overwrite(ring_places(rings), "simplify", "places")
    lines = store.overwrite(border_lines(places), "simplify", "lines")
    removals = store.overwrite(line_removals(lines, least_area, project), "simplify", "removals")
    spare = places.groupBy(*RING).agg((F.count_distinct("here") - 3).alias("spare"))
    stops = last_turns(removals, lines.select("line", *RING).distinct(), spare, store)
    gone = removals.join(stops, "line").where("stop IS NULL OR turn <= stop").select("x", "y")

    left = (places.select(*RING, "seq", "here", F.col("here.x").alias("x"), F.col("here.y").alias("y"))
            .join(gone, ["x", "y"], "left_anti").groupBy(*RING)
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("seq", "here"))), lambda v: v["here"]).alias("left")))
    closing = F.when(F.col("closed"), F.concat("left", F.slice("left", 1, 1))).otherwise(F.col("left"))
    thinned = (rings.join(left, RING, "left").select("row", F.struct("ring", F.coalesce(closing, "points").alias("points")).alias("r"))
               .groupBy("row").agg(F.transform(F.sort_array(F.collect_list("r")), lambda r: r["points"]).alias("thinned")))
    size = lambda geometry: F.aggregate(F.coalesce(geometry, F.array()), F.lit(0).cast("long"),
                                        lambda total, ring: total + F.coalesce(F.array_size(ring), F.lit(0)))
    return rows.join(thinned, "row", "left").select(
        "OBJECTID", "LocationID", size(F.col("geometry")).alias("vertices_before"),
        size(F.col("thinned")).alias("vertices_after"), F.coalesce("thinned", "geometry").alias("geometry"))
