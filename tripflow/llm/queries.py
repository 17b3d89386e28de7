"""The operators applied to the tables of a data folder, each with its usual settings.

Every function takes the session and the folder and returns one row per document,
conversation or search result, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (chat, decontamination, language, licenses, mixing, neighbours, personal, quality, repeats, runs,
                          search, sharding, simhash)
from tripflow.sources.tables import TableStore, read_source

SHARDS = 8
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# Documents scored lower than this are poor text.
LEAST_QUALITY = 0.3


def id_remainder(divisor: int) -> Column:
    """A fixed split of documents by id: the remainder of the id's checksum."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(divisor))


def test_set_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in test items, and in which."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_overlaps(docs, read_source(spark, data_dir, "benchmark"))
    n_hit = decontamination.overlap_words()
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("overlap_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def conversation_formats(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted examples."""
    return chat.conversation_digests(turns)


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for shards of equal numbers of rows."""
    docs = read_source(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).cast("long").alias("text_crc32"))
    return sharding.assign_shards(rows, SHARDS, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_source(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = read_source(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    # Texts are counted once; the mix reads the sizes several times.
    sizes = TableStore.for_job(spark, "sizes").overwrite(sizes, "steps", "sizes")
    return mixing.mix_sources(sizes, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it is in."""
    groups = simhash.near_duplicates(read_source(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def train_quality(spark: SparkSession, data_dir: str) -> dict:
    """Examples of good and poor text, without the fifth of the documents kept for testing."""
    labels = read_source(spark, data_dir, "labels").where(id_remainder(5) != 0)
    return quality.train_examples(read_source(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the split that tells how good the scores are."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, train_quality(spark, data_dir))
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_languages(docs.where(id_remainder(4) != 2))
    return language.identify_language(docs.drop("lang"), model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_source(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    rest = repeats.remove_repeats(read_source(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


BENCHMARK_SEARCH_SQL = """
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS documents, sum(n)::BIGINT AS words FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term),
items AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + 90 * n * documents // words))))::BIGINT AS score
    FROM items JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL),
ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one, and digests of all runs and of the text without them."""
    found = runs.find_runs(docs.select("doc_id", "text"))
    longest = runs.longest_run(F.col("runs"))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    length, period = -longest["less"], longest["period"]
    return runs.collapse_runs(found).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest["start"].alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda run: F.concat(line(run), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2(F.col("text"), 256).alias("collapsed_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document, and how many of each exact format."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, keep_text=False)
    line = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    exact = F.filter("spans", lambda span: span["kind"].isin(*personal.FORMATS))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.FORMATS),
                        F.sha2(F.array_join(F.transform(exact, line), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", line), ",").alias("spans"))
