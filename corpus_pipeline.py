"""From crawled documents to shuffled training shards.

Poor text goes first, then near-duplicates, then passages of test sets; the rest is mixed by
source and dealt out to shards.  Every stage is written as Parquet before the next one reads it, so
a lost executor costs one stage at most.

    run(spark, "hdfs:///corpus")    # a folder with documents, labels and benchmark tables
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, mixing, quality, sharding, simhash
from tripflow.llm.queries import LEAST_QUALITY, SHARDS, SOURCE_WEIGHTS, train_quality
from tripflow.sources.tables import TableStore, read_source, steps_removed


def count_characters(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with texts that were cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble poor examples more than good ones."""
    scored = quality.score_quality(docs, train_quality(spark, sf_dir), "_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_test_sets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of the benchmark's items; drop documents made mostly of them."""
    return count_characters(decontamination.remove_overlaps(docs, read_source(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut and drop documents so that sources have their target weights."""
    return count_characters(mixing.write_mix(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard and slot of a shuffled order."""
    return sharding.assign_shards(docs, SHARDS, ["doc_id", "n_chars"])


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_test_sets),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the sharded corpus.

    Only the corpus itself stays in the shared folder; what led to it is removed.
    """
    result = TableStore.for_job(spark, "corpus")
    docs = read_source(spark, sf_dir, "documents")
    with steps_removed():
        stages = TableStore.for_job(spark, "corpus-stages")
        for number, (_, stage) in enumerate(STAGES, 1):
            store = result if number == len(STAGES) else stages
            with steps_removed():
                docs = store.overwrite(stage(spark, docs, sf_dir), "stages", str(number))
    return docs
