"""Nearest vectors by cross-polytope hashing.

Unit vectors are turned by fast pseudo-random rotations (signs and Hadamard transforms) and
assigned to the nearest signed axis.  Near vectors often share an axis; each of several tables
uses another rotation.  A query also looks at the axes that are nearly as near (multiprobe).
Whatever shares one of them in any table is a candidate and is ranked by its exact distance.

Queries are sent to the vectors in blocks of fixed size, so the vectors are never shuffled, no
group of similar vectors meets in one task, and only the best results of each task are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.sources.tables import TableStore

TABLES = 16
PROBES = 8
ROUNDS = 3
# Queries that are sent to all tasks at once.
QUERY_BLOCK = 8_192
# Vectors that a task compares at once.
ROW_BLOCK = 2_048


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return rows


def rotation_signs(dimension: int, seed: int) -> np.ndarray:
    """Random signs for each table and round, as wide as the next power of two."""
    width = 1 << max(0, dimension - 1).bit_length()
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (TABLES, ROUNDS, width))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Vectors of one direction each, turned for one table."""
    turned = np.zeros((len(vectors), signs.shape[1]), np.float32)
    turned[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in signs:
        turned = hadamard(turned * row)
    return turned


def nearest_axis(turned: np.ndarray) -> np.ndarray:
    """Number of the nearest signed axis: twice the axis, plus one on its negative side."""
    axis = np.abs(turned).argmax(axis=1)
    return 2 * axis + (turned[np.arange(len(turned)), axis] < 0)


def probed_axes(turned: np.ndarray, probes: int) -> np.ndarray:
    """Which signed axes each query looks at: its ``probes`` nearest ones."""
    closeness = np.stack((turned, -turned), axis=2).reshape(len(turned), -1)
    probes = min(probes, closeness.shape[1])
    looked = np.zeros(closeness.shape, bool)
    np.put_along_axis(looked, np.argpartition(-closeness, probes - 1, axis=1)[:, :probes], True, axis=1)
    return looked


def usable(vector: Column) -> Column:
    """Whether a vector has a direction and only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def search_block(rows: DataFrame, queries: list, dimension: int, k: int, probes: int, seed: int) -> DataFrame:
    """``query`` (place in ``queries``), its id, and ``rank``, ``vec_id`` and ``score`` of its ``k`` nearest rows.

    With no ``probes``, queries are compared with all rows instead of those on the same axes.
    """
    signs = rotation_signs(dimension, seed)
    points = np.array([query.vector for query in queries], np.float64)
    shared = rows.sparkSession.sparkContext.broadcast({
        "ids": np.array([query.id for query in queries], np.int64), "points": points, "signs": signs,
        "looked": [probed_axes(rotate(points, table), probes) for table in signs] if probes else []})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        n = len(block["ids"])
        best = [(np.empty(0), np.empty(0, np.int64))] * n
        for batch in batches:
            for start in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(start, ROW_BLOCK)
                ids, vectors = part["id"].to_numpy(), as_matrix(part["vector"])
                met = np.full((n, len(ids)), not block["looked"])
                for table, looked in zip(block["signs"], block["looked"]):
                    met |= looked[:, nearest_axis(rotate(vectors, table))]
                met &= ids != block["ids"][:, None]
                for i, candidates in enumerate(met):
                    found = np.flatnonzero(candidates)
                    distance = np.sqrt(((vectors[found] - block["points"][i]) ** 2).sum(axis=1))
                    old, names = best[i]
                    if len(old) == k:
                        near = distance <= old[-1]
                        distance, found = distance[near], found[near]
                    distance, names = np.concatenate([old, distance]), np.concatenate([names, ids[found]])
                    order = np.lexsort((names, distance))[:k]
                    best[i] = distance[order], names[order]
        sizes = [len(names) for _, names in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(n), sizes)), pa.array(np.repeat(block["ids"], sizes)),
             pa.array(np.concatenate([names for _, names in best])), pa.array(np.concatenate([d for d, _ in best]))],
            ["query", "query_id", "vec_id", "score"])

    found = rows.mapInArrow(search, "query long, query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query", "query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, probes: int = PROBES, seed: int = 0, *,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query, by Euclidean distance.

    ``is_query`` tells which rows of ``vectors`` are queries.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (the distance), nearest first, ties by id.  Distances are exact; a
    near vector can be missed, less often with more ``probes``.  Queries that meet fewer than ``k``
    vectors on their axes are compared with all of them.  Null or zero vectors, those with null
    or non-finite components, another length than most queries or a null id take no part.  Every row
    is a candidate but those with the query's own id.
    """
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                           is_query.alias("is_query")).where(F.col("id").isNotNull() & usable(F.col("vector"))))
    queries = rows.where("is_query")
    n, dimension = queries.agg(F.count(F.lit(1)), F.mode(F.size("vector"), True)).first()
    rows = rows.where(F.size("vector") == (dimension or 0)).drop("is_query")
    queries = queries.where(F.size("vector") == (dimension or 0))
    blocks = -(-n // QUERY_BLOCK)
    if not blocks:
        return rows.selectExpr("id query_id", "1 rank", "id vec_id", "0D score").where("false")
    store = TableStore.for_job(vectors.sparkSession, "neighbours")
    found = []
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).orderBy("id").collect()
        if not block:
            continue
        result = store.overwrite(search_block(rows, block, dimension, k, probes, seed), "block", str(i))
        full = {row.query for row in result.where(F.col("rank") == k).select("query").collect()}
        if lacking := [query for place, query in enumerate(block) if place not in full]:
            result = result.join(result.where(F.col("rank") == k).select("query"), "query", "left_semi").unionByName(
                search_block(rows, lacking, dimension, k, 0, seed))
        found.append(result.drop("query"))
    return reduce(DataFrame.unionByName, found)
