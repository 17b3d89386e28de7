"""Zone geometry jobs: reprojection, centroids, merged parts, validation and name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geometry import LambertConic
from tripflow.operators import shapes as S
from tripflow.operators.borders import neighbours
from tripflow.operators.dims import zone_attributes
from tripflow.operators.simplify import simplified_shapes
from tripflow.sources.tables import TableStore, read_source

# Conic parameters of the stored stand-in projection: Clarke 1866 ellipsoid
# semi-major axis and eccentricity squared, standard parallels, origin.
CONIC = dict(a=6378206.4, e2=0.00676866, lat1=33.0, lat2=45.0, lat0=23.0, lon0=-96.0)


def _shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "zone_shapes")


def zone_shapes_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shape vertex reprojected to web mercator metres."""
    return S.web_mercator_vertices(_shapes(spark, data_dir))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and area-weighted centroid of each zone in web mercator."""
    return S.zone_centroids(_shapes(spark, data_dir))


def zone_shapes_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One multi-part geometry per zone id."""
    return S.merged_shapes(_shapes(spark, data_dir))


def zone_shape_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape rows breaking the polygon rules."""
    return S.shape_violations(_shapes(spark, data_dir))


def zone_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones at most 200 m apart, with the gap between them and the length of their common border."""
    return neighbours(_shapes(spark, data_dir))


def zone_shapes_simplified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shapes with fewer vertices whose common borders still fit together."""
    return simplified_shapes(_shapes(spark, data_dir), TableStore.for_job(spark, "zone_shapes_simplified"))


def shape_lookup_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names of the lookup and the shapes compared id by id."""
    return S.name_check(read_source(spark, data_dir, "zone_lookup"),
                        zone_attributes(_shapes(spark, data_dir)))


def conic_to_lonlat(conic_vertices: DataFrame, params: dict = CONIC) -> DataFrame:
    """Invert Lambert conformal conic (x, y) vertex rows back to longitude/latitude."""
    lon, lat = LambertConic(**params).inverse(F.col("x"), F.col("y"))
    return conic_vertices.select("OBJECTID", "ring", "seq", lon.alias("lon"), lat.alias("lat"))


# ---------------------------------------------------------------- SQL statements

ZONE_SHAPES_WEB_MERCATOR_SQL = """
WITH r AS (SELECT OBJECTID, LocationID, unnest(range(len(geometry))) AS ring, geometry FROM zone_shapes),
v AS (SELECT OBJECTID, LocationID, ring, unnest(range(len(geometry[ring + 1]))) AS seq, geometry[ring + 1] AS pts FROM r)
SELECT OBJECTID, CAST(LocationID AS INTEGER) AS LocationID, CAST(ring AS INTEGER) AS ring, CAST(seq AS INTEGER) AS seq,
       6378137 * radians(pts[seq + 1].x) AS x, 6378137 * ln(tan(pi() / 4 + radians(pts[seq + 1].y) / 2)) AS y
FROM v"""

SHAPE_LOOKUP_NAME_CHECK_SQL = """
WITH attrs AS (
  SELECT LocationID, arg_min(zone, (zone IS NULL, zone, OBJECTID)) AS zone
  FROM zone_shapes WHERE LocationID IS NOT NULL GROUP BY LocationID),
j AS (SELECT coalesce(l.LocationID, a.LocationID) AS LocationID, l.Zone AS lookup_zone, a.zone AS shape_zone,
             l.LocationID IS NOT NULL AS in_l, a.LocationID IS NOT NULL AS in_s
      FROM zone_lookup l FULL JOIN attrs a ON l.LocationID = a.LocationID)
SELECT CAST(LocationID AS BIGINT) AS LocationID, lookup_zone, shape_zone,
       CASE WHEN NOT in_l THEN 'shapes_only' WHEN NOT in_s THEN 'lookup_only'
            WHEN lookup_zone = shape_zone THEN 'same'
            WHEN lower(upper(trim(regexp_replace(lookup_zone, '\\s+', ' ', 'g'))))
               = lower(upper(trim(regexp_replace(shape_zone, '\\s+', ' ', 'g')))) THEN 'case_or_space'
            ELSE 'differs' END AS status
FROM j"""
