"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.tables import TableStore


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns ``a`` and ``b`` without nulls, in any direction and with
    repeats.  Returns ``node`` and ``component``; nodes without a link to another node
    are not listed.

    Each round ties all larger neighbours of a node to its smallest one, then all
    smaller ones.  This halves long chains and ends with one star for each component.
    Every round is written to the shared folder, so a lost executor costs one round.
    """
    store = TableStore.for_job(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        links = store.overwrite(links, "round", str(turn))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(smallest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(smallest, "a")
        links = (tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
