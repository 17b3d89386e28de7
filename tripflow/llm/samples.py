"""Bounded, repeatable samples of labelled rows to train models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int, total: int) -> DataFrame:
    """At most ``per_label`` rows of each label and ``total`` rows in all.

    Rows with the smallest hash of ``key`` are taken, so the same table gives the same
    sample.  Rows without a label or key are left out; of a key's rows with one label, one counts.
    """
    rows = rows.select(label, key).distinct()
    hashed = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull()).withColumn("_hash", F.xxhash64(key))
    # A common label is ranked in parts first, so that no task sees all of its rows.
    part = F.row_number().over(Window.partitionBy(label, F.pmod("_hash", F.lit(PARTS))).orderBy("_hash", key))
    place = F.row_number().over(Window.partitionBy(label).orderBy("_hash", key))
    return (hashed.withColumn("_place", part).where(F.col("_place") <= per_label)
            .withColumn("_place", place).where(F.col("_place") <= per_label)
            .orderBy("_place", "_hash", key, label).limit(total).drop("_hash", "_place"))


def texts_of(docs: DataFrame, sample: DataFrame, label: str) -> DataFrame:
    """``label`` and ``text`` of each sampled ``doc_id``; of documents that share an id, the smallest text.

    Where ``docs`` has the label itself, it must match too.  The sample's size is fixed, so it can be
    broadcast, and the result has no more rows than it.
    """
    keys = ["doc_id", *({label} & set(docs.columns))]
    return (docs.select(*keys, "text").join(F.broadcast(sample), keys)
            .groupBy("doc_id", label).agg(F.min("text").alias("text")).select(label, "text"))
