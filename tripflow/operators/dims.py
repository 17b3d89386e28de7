"""Dimension handling: size-checked broadcast and zone attribute tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task; larger ones
# are left to Spark's shuffle joins.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is within ``max_rows``.

    The count runs on the (small) dimension only; beyond the bound the join
    falls back to whatever Spark picks, so a grown dimension never floods
    executor memory.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def zone_attributes(shapes: DataFrame) -> DataFrame:
    """One row of zone name and borough per shape LocationID.

    Zones drawn in several rows are merged: the name and borough come from
    the row with the smallest zone name (code point order, NULLs last, then
    smallest OBJECTID), and ``parts`` counts the rows.
    """
    pick = F.min(F.struct(F.col("zone").isNull().alias("no_zone"), F.col("zone"),
                          F.col("OBJECTID"), F.col("borough")))
    return (shapes.where(F.col("LocationID").isNotNull())
            .groupBy("LocationID")
            .agg(pick.alias("m"), F.count(F.lit(1)).alias("parts"))
            .select(F.col("LocationID").cast("int").alias("LocationID"),
                    F.col("m.zone").alias("zone"), F.col("m.borough").alias("borough"),
                    "parts"))


def lookup_names(lookup: DataFrame, id_col: str, value_col: str, alias: str) -> DataFrame:
    """Two-column slice of the lookup keyed by ``id_col`` (bigint) for a role join."""
    return lookup.select(F.col("LocationID").cast("bigint").alias(id_col),
                         F.col(value_col).alias(alias))


def attach_lookup(df: DataFrame, lookup: DataFrame, fact_id: str, value_col: str,
                  alias: str) -> DataFrame:
    """Left-join one lookup column onto ``df`` by exact id; unknown ids get NULL.

    The lookup is a dimension keyed by LocationID, so it is broadcast after a
    size check and the fact side never shuffles.
    """
    key = f"_{alias}_key"
    dim = bounded_broadcast(lookup_names(lookup, key, value_col, alias))
    return (df.join(dim, F.col(fact_id).cast("bigint") == F.col(key), "left")
            .drop(key))
