"""Ranked lexical search turned around: documents stream past an index of the queries.

Queries are few and documents many, so the queries' terms are inverted and broadcast, and no
index of the documents is ever built.  Each task counts the terms of its documents, scores the
queries that hold them and keeps the best few documents of every query in a heap.  The heaps of
all tasks, a few rows for each query, are then merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.text import WORD_PATTERN, small_batches, split_words, utf8

# Share of a document's length, in percent, by which long documents are held back.
LENGTH_PERCENT = 90
# (query, term) pairs in one index, about 4 bytes each.  More queries are searched in several
# passes, so a task never holds a larger index.
BLOCK_POSTINGS = 20_000_000
# Heaps are merged in this many parts first, so that no task sees those of all tasks.
MERGE_PARTS = 64

HITS = "query int, doc_id long, score long"
COUNTS = "term string, documents long, words long"


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """Distinct terms of each query; texts that share an id are one query."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lowered, F.lit(f"({WORD_PATTERN})"), F.lit(1))
    return (queries.select(F.col(query_id).alias("query_id"), F.explode(words).alias("term"))
            .groupBy("query_id").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def count_terms(docs: DataFrame, text: str, terms: set[str]) -> tuple[dict[str, int], int, int]:
    """Documents that hold each of ``terms``, documents that hold any word, and all their words."""
    wanted = docs.sparkSession.sparkContext.broadcast({term.encode() for term in terms})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, words = Counter(), 0, 0
        for batch in small_batches(batches):
            for body in utf8(batch[text]):
                if found := split_words(body or b""):
                    documents += 1
                    words += len(found)
                    held.update(wanted.value.intersection(found))
        yield pa.RecordBatch.from_arrays([
            pa.array([None, *(term.decode() for term in held)], pa.string()),
            pa.array([documents, *held.values()], pa.int64()),
            pa.array([words] + [0] * len(held), pa.int64())], names=["term", "documents", "words"])

    counted = docs.select(text).mapInArrow(count, COUNTS)
    rows = counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    frequency = {row.term: row.documents for row in rows}
    return frequency, frequency.pop(None, 0), sum(row.words for row in rows)


def build_index(terms: list[list[str]], frequency: dict[str, int], documents: int) -> dict[bytes, tuple[int, np.ndarray]]:
    """Weight of each term that occurs, and the queries that hold it."""
    postings: dict[str, list[int]] = {}
    for query, words in enumerate(terms):
        for word in words:
            if word in frequency:
                postings.setdefault(word, []).append(query)
    weight = lambda word: math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[word] + 1)))
    return {word.encode(): (weight(word), np.array(queries, np.int32)) for word, queries in postings.items()}


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, *, text: str = "text", query_id: str = "item_id",
                   query_text: str = "text", block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """The ``k`` documents that match each query best.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``.  Returns the query's id, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores go by ascending ``doc_id``, nulls last.  Scores are whole
    numbers: rare terms weigh more, repeats count less and less, long documents are held back.

    Queries that match nothing, null or empty ones included, have no rows.  Texts under one query
    id are one query, and null is an id like any other.  Repeated documents are ranked one by one.
    Documents without words neither match nor count in the statistics.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    found = query_terms(queries, query_id, query_text)
    blocks = -(-(found.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_postings)
    part = F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1)))
    ranked = None
    for block in range(max(blocks, 1)):
        rows = found.where(part == block).collect()
        hits = search_block(docs, [row.terms for row in rows], k)
        names = spark.createDataFrame([(i, row.query_id) for i, row in enumerate(rows)],
                                      f"query int, query_id {queries.schema[query_id].dataType.simpleString()}")
        hits = hits.join(F.broadcast(names), "query").select(F.col("query_id").alias(query_id), "rank", "doc_id", "score")
        ranked = hits if ranked is None else ranked.unionByName(hits)
    return ranked


def search_block(docs: DataFrame, terms: list[list[str]], k: int) -> DataFrame:
    """``query`` (place in ``terms``), ``rank``, ``doc_id`` and ``score`` of the best documents."""
    frequency, documents, words = count_terms(docs, "text", {term for one in terms for term in one})
    index = docs.sparkSession.sparkContext.broadcast(build_index(terms, frequency, documents))
    n_queries = len(terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = index.value
        heaps: list[list[tuple[int, float]]] = [[] for _ in range(n_queries)]
        # Lowest score that can still enter each heap.
        least = np.ones(n_queries, np.int64)
        for batch in small_batches(batches):
            for doc_id, body in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                found = split_words(body or b"")
                held = [(postings[word], tf) for word, tf in Counter(found).items() if word in postings]
                if not held:
                    continue
                m = 100 - LENGTH_PERCENT + LENGTH_PERCENT * len(found) * documents // words
                parts = [weight * (1_000_000_000 * tf // (1000 * tf + 8 * m)) for (weight, _), tf in held]
                # Sums of whole numbers are exact in doubles up to 2^53, some 400,000 terms of one query.
                scores = np.bincount(np.concatenate([queries for (_, queries), _ in held]),
                                     np.repeat(parts, [len(queries) for (_, queries), _ in held]), n_queries)
                entry = -math.inf if doc_id is None else -doc_id
                for query in np.flatnonzero(scores >= least).tolist():
                    heap, hit = heaps[query], (int(scores[query]), entry)
                    if len(heap) < k:
                        heapq.heappush(heap, hit)
                    elif hit > heap[0]:
                        heapq.heapreplace(heap, hit)
                    if len(heap) == k:
                        least[query] = heap[0][0]
        hits = [(query, None if entry == -math.inf else -entry, score)
                for query, heap in enumerate(heaps) for score, entry in heap]
        columns = zip(*hits) if hits else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64()))],
            names=["query", "doc_id", "score"])

    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.row_number().over(Window.partitionBy("query", "part").orderBy(*best_first))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*best_first))
    return (docs.mapInArrow(search, HITS).withColumn("part", F.spark_partition_id() % MERGE_PARTS)
            .withColumn("rank", part).where(F.col("rank") <= k)
            .withColumn("rank", rank).where(F.col("rank") <= k).drop("part"))
