"""Polygon shapefile sets (.shp geometry, .shx index, .dbf attributes, .prj CRS) as a table.

Follows the published ESRI Shapefile Technical Description (1998) and the
dBASE III table layout.  The folder listing (paths and lengths only) gives
each set's record count, since every .shx index entry is 8 bytes; the
records are then split into ranges and each task reads just its byte ranges
of the index, the geometry file and the fixed-width attribute records.  A
large shapefile therefore decodes across many tasks, and nothing passes
through the driver but the file list.  Attribute values come out as text in
a map and are typed by the caller with ordinary casts.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.python import ship_by_value

POLYGON = 5

SIBLINGS = ("shp", "shx", "dbf", "prj")
HEADER = 100

DECODED_SCHEMA = ("stem string, record int, attrs map<string,string>, "
                  "geometry array<array<struct<x:double,y:double>>>, crs string")


class ShapefileError(ValueError):
    """A shapefile set is incomplete or holds something other than polygons."""


def _open(path: str):
    """A seekable binary reader for a file URI or path, on any filesystem pyarrow knows."""
    from pyarrow import fs
    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return fs.LocalFileSystem().open_input_file(local)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _read_at(f, offset: int, size: int) -> bytes:
    f.seek(offset)
    return f.read(size)


def decode_polygon(content: bytes, record: int) -> list[list[tuple[float, float]]]:
    """Rings of one polygon record's content (shape type onwards)."""
    shape_type = struct.unpack_from("<i", content, 0)[0]
    if shape_type != POLYGON:
        raise ShapefileError(f"record {record} has shape type {shape_type}, not a polygon")
    num_parts, num_points = struct.unpack_from("<ii", content, 36)
    parts = list(struct.unpack_from(f"<{num_parts}i", content, 44))
    coords = struct.unpack_from(f"<{2 * num_points}d", content, 44 + 4 * num_parts)
    bounds = parts + [num_points]
    return [[(coords[2 * j], coords[2 * j + 1]) for j in range(bounds[p], bounds[p + 1])]
            for p in range(num_parts)]


def dbf_layout(head: bytes) -> tuple[int, int, int, list[tuple[str, str, int]]]:
    """(records, header length, record length, fields) of a dBASE header."""
    num_records, header_len, record_len = struct.unpack_from("<IHH", head, 4)
    fields, pos = [], 32
    while pos < header_len - 1 and head[pos] != 0x0D:
        name = head[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, chr(head[pos + 11]), head[pos + 16]))
        pos += 32
    return num_records, header_len, record_len, fields


def decode_dbf_record(raw: bytes, fields, encoding: str = "utf-8") -> dict[str, str | None]:
    """One fixed-width record (deletion flag first); trailing pad spaces removed from text."""
    at, row = 1, {}
    for name, ftype, length in fields:
        text = raw[at:at + length].decode(encoding)
        at += length
        text = text.rstrip(" ") if ftype == "C" else text.strip()
        row[name] = None if (ftype != "C" and text == "") else text
    return row


def decode_range(paths: dict[str, str], start: int, stop: int) -> pd.DataFrame:
    """Records start..stop-1 (0-based) of one shapefile set."""
    with _open(paths["shx"]) as shx:
        index = _read_at(shx, HEADER + 8 * start, 8 * (stop - start))
    entries = [struct.unpack_from(">ii", index, 8 * i) for i in range(stop - start)]
    first = entries[0][0] * 2
    last = entries[-1][0] * 2 + 8 + entries[-1][1] * 2
    with _open(paths["shp"]) as shp:
        block = _read_at(shp, first, last - first)
    with _open(paths["dbf"]) as dbf:
        head = _read_at(dbf, 0, 32)
        header_len = struct.unpack_from("<H", head, 8)[0]
        _, header_len, record_len, fields = dbf_layout(_read_at(dbf, 0, header_len))
        rows = _read_at(dbf, header_len + start * record_len, (stop - start) * record_len)
    with _open(paths["prj"]) as prj:
        crs = prj.read().decode("utf-8").strip()
    records, attrs, geoms = [], [], []
    for i, (offset_words, length_words) in enumerate(entries):
        at = offset_words * 2 - first + 8
        rec = start + i + 1
        geoms.append([[{"x": x, "y": y} for x, y in ring]
                      for ring in decode_polygon(block[at:at + length_words * 2], rec)])
        attrs.append(decode_dbf_record(rows[i * record_len:(i + 1) * record_len], fields))
        records.append(rec)
    return pd.DataFrame({"record": records, "attrs": attrs, "geometry": geoms, "crs": crs})


def _decode_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            out = decode_range(dict(row.paths), int(row.start), int(row.stop))
            out.insert(0, "stem", row.stem)
            yield out


def read_shapefiles(spark: SparkSession, folder: str, records_per_task: int = 20_000) -> DataFrame:
    """Every shapefile set in ``folder``: (stem, record, attrs, geometry, crs).

    Fails when a set lacks one of its .shp, .shx, .dbf or .prj files.
    """
    ship_by_value(sys.modules[__name__])
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{[sS][hH][pP],[sS][hH][xX],[dD][bB][fF],[pP][rR][jJ]}")
               .load(folder).select("path", "length"))
    named = listing.select(
        F.regexp_extract("path", r"([^/]+)\.[A-Za-z]+$", 1).alias("stem"),
        F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1)).alias("ext"), "path", "length")
    sets = named.groupBy("stem").agg(
        F.map_from_entries(F.collect_list(F.struct("ext", "path"))).alias("paths"),
        F.max(F.when(F.col("ext") == "shx", F.col("length"))).alias("shx_length"))
    incomplete = sets.where(~F.forall(F.array(*[F.lit(e) for e in SIBLINGS]),
                                      lambda e: F.array_contains(F.map_keys("paths"), e)))
    missing = incomplete.select("stem").limit(5).collect()
    if missing:
        raise ShapefileError("incomplete shapefile sets: " + ", ".join(r.stem for r in missing))
    n = ((F.col("shx_length") - HEADER) / 8).cast("long")
    chunks = (sets.where(n > 0)
              .select("stem", "paths", n.alias("n"),
                      F.explode(F.sequence(F.lit(0).cast("long"), n - 1,
                                           F.lit(records_per_task).cast("long"))).alias("start"))
              .withColumn("stop", F.least(F.col("start") + records_per_task, F.col("n")))
              .drop("n"))
    return chunks.repartition(F.col("stem"), F.col("start")).mapInPandas(_decode_chunks, DECODED_SCHEMA)


def zone_shapes_from_files(decoded: DataFrame) -> DataFrame:
    """Typed zone shape columns from decoded taxi-zone shapefile records."""
    a = F.col("attrs")
    return decoded.select(
        a["OBJECTID"].cast("bigint").alias("OBJECTID"),
        a["Shape_Leng"].cast("double").alias("Shape_Leng"),
        a["Shape_Area"].cast("double").alias("Shape_Area"),
        a["zone"].alias("zone"), a["LocationID"].cast("int").alias("LocationID"),
        a["borough"].alias("borough"), "geometry", "crs")
