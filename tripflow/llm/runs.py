"""Finding passages that repeat at a fixed distance, like menus, tables of one value or stuck generators.

A run is a stretch of words that equals itself shifted by its period.  Periods are handled in octaves.
For each octave a document is cut into overlapping tiles, and each tile is solved on its own: from its
boundary, Z-functions give how far every shift of the octave keeps matching to the right and to the
left.  Fragments of matching stretches are then brought together by document and period, and
stitched to whole runs.  A tile is four times as long as its octave's spacing, so work grows with a
document's length times the number of octaves, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.text import merge_spans, replace_column, small_batches, utf8
from tripflow.sources.tables import TableStore

# Fewest words of a run.
MIN_LENGTH = 12

FRAGMENTS = "array<struct<period:long,start:long,end:long>>"
RUNS = "array<struct<start:long,length:long,period:long>>"
# An odd number, so that its powers can be divided out again modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2^64."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


@lru_cache(maxsize=65536)
def prime_factors(n: int) -> tuple[int, ...]:
    found, divisor = [], 2
    while divisor * divisor <= n:
        if n % divisor == 0:
            found.append(divisor)
            while n % divisor == 0:
                n //= divisor
        divisor += 1
    return tuple(found + [n] * (n > 1))


def z_function(words: list[int]) -> list[int]:
    """How many words from each place on equal those at the start."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        size = min(z[i - left], right - i) if i < right else 0
        if i + size >= right:
            while i + size < n and words[size] == words[i + size]:
                size += 1
            left, right = i, i + size
        z[i] = size
    return z


def octaves(n: int, min_length: int) -> Iterator[tuple[int, int]]:
    """(spacing of boundaries, smallest period) of each octave for ``n`` words.

    An octave's periods are smaller than twice its spacing.  Every run of at least ``min_length``
    words goes on matching for at least one spacing, so it passes over a boundary.
    """
    spacing, period = max(1, min_length // 2), 1
    while 2 * period <= n:
        yield spacing, period
        period, spacing = 2 * spacing, 2 * spacing


def boundaries(sums: np.ndarray, spacing: int, period: int) -> list[int]:
    """Boundaries of an octave's tiles that can hold a run.

    Where a fragment spans a spacing, half of that matches right before or right after the
    boundary.  Checksums of so many words, from their running sums, leave out all tiles where nothing matches.
    """
    half = -(-spacing // 2)
    if len(sums) <= half:
        return []
    codes = (sums[half:] - sums[:-half]) * powers(INVERSE, 1 << len(sums).bit_length())[:len(sums) - half]

    def recurring(codes: np.ndarray) -> np.ndarray:
        """Numbers of the blocks, a spacing long, whose first code comes again one of the octave's periods later."""
        blocks = np.zeros((len(codes) // spacing + 2, spacing), np.uint64)
        blocks.reshape(-1)[:len(codes)] = codes
        found = (blocks[1:] == blocks[:-1, :1]).any(axis=1)
        if period < spacing:
            found |= (blocks[:-1, 1:] == blocks[:-1, :1]).any(axis=1)
        return np.flatnonzero(found)

    after, before = recurring(codes).tolist(), (recurring(codes[spacing - half:]) + 1).tolist()
    return [block * spacing for block in sorted({*after, *before})]


def solve_tile(words: list[int], at: int, spacing: int, period: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the stretches around boundary ``at`` that equal themselves shifted.

    A stretch ends at most one spacing from the boundary; the next tile carries it on.  Periods
    that are a multiple of a smaller one are left out.
    """
    ahead = words[at:at + 3 * spacing]
    right = z_function(ahead)
    behind = words[max(0, at - spacing):at][::-1]
    # -1 is no word, so matches end there.
    back = words[max(0, at - spacing):at + 2 * spacing][::-1]
    left = z_function(behind + [-1] + back)[len(behind) + 1:]
    for shift in range(period, min(2 * spacing, len(ahead) + 1)):
        after = min(right[shift], spacing) if shift < len(ahead) else 0
        # The words before ``at + shift``, read backwards.
        place = min(len(words), at + 2 * spacing) - at - shift
        before = left[place] if 0 <= place < len(left) else 0
        if before + after < spacing:
            continue
        if any(right[shift // prime] >= shift - shift // prime for prime in prime_factors(shift)):
            continue
        yield shift, at - before, at + after


def find_fragments(text: bytes, min_length: int) -> list[dict[str, int]]:
    """Stretches of words that equal those one period later, tile by tile."""
    numbers: dict[bytes, int] = {}
    words = [numbers.setdefault(word, len(numbers)) for word in text.split()]
    if len(words) < min_length or len(numbers) == len(words):
        return []
    mixed = (np.array(words, np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mixed * powers(BASE, 1 << len(words).bit_length())[:len(words)], out=sums[1:])
    return [{"period": shift, "start": start, "end": end}
            for spacing, period in octaves(len(words), min_length)
            for at in boundaries(sums, spacing, period) if at < len(words)
            for shift, start, end in solve_tile(words, at, spacing, period)]


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, *, key: str = "doc_id", text: str = "text",
              runs: str = "runs") -> DataFrame:
    """Add the runs of each text as ``runs``, an array of (start, length, period) by start, then period.

    Words are what stands between ASCII white space, numbered from 0.  A run has at least
    ``min_length`` words and two periods, no smaller period, and no neighbouring word that carries
    it on.  Null, empty and short texts have no runs.  Repeated rows are treated alike, a null ``key``
    is a key like any other, and a column named ``runs`` is replaced.
    """
    found = docs.withColumn(runs, F.array().cast(FRAGMENTS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            fragments = [find_fragments(body or b"", min_length) for body in utf8(batch[text])]
            yield replace_column(batch, runs, pa.array(fragments, batch.schema.field(runs).type))

    # Written once, since rows with and without fragments go separate ways.
    found = TableStore.for_job(docs.sparkSession, "runs").overwrite(
        found.mapInArrow(scan, found.schema), "steps", "fragments")
    some = F.size(runs) > 0
    body = F.xxhash64(text)
    # Equal rows have equal fragments, so stitching may see them several times.
    fragments = found.where(some).select(F.col(key).alias("_run_key"), body.alias("_run_body"), F.inline(runs))
    whole = stitch(fragments, ["_run_key", "_run_body"], min_length)
    whole = whole.groupBy("_run_key", "_run_body").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("_runs"))
    joined = found.where(some).join(whole, F.col(key).eqNullSafe(F.col("_run_key")) & (body == F.col("_run_body")), "left")
    none = F.array().cast(RUNS)
    return (joined.withColumn(runs, F.coalesce("_runs", none)).select(docs.drop(runs).columns + [runs])
            .unionByName(found.where(~some).withColumn(runs, none)))


def stitch(fragments: DataFrame, keys: list[str], min_length: int) -> DataFrame:
    """Whole runs (``start``, ``length``, ``period``) from overlapping fragments of each key and period."""
    in_order = Window.partitionBy(*keys, "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("start") <= reached, 0).otherwise(1)
    length = F.max("end") - F.min("start") + F.col("period")
    return (fragments.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_order))
            .groupBy(*keys, "period", "_run").agg(F.min("start").alias("start"), length.alias("length"))
            .where((F.col("length") >= min_length) & (F.col("length") >= 2 * F.col("period")))
            .drop("_run"))


def collapse_runs(docs: DataFrame, *, text: str = "text", runs: str = "runs") -> DataFrame:
    """Keep the first period of every run and join the words that are left by single spaces.

    ``runs`` is as ``find_runs`` gives it.  A null text becomes an empty one.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept = []
            for body, found in zip(utf8(batch[text]), batch[runs].to_pylist()):
                words = (body or b"").split()
                spans = merge_spans([[run["start"] + run["period"], run["start"] + run["length"]] for run in found or ()])
                for start, end in reversed(spans):
                    del words[start:end]
                kept.append(b" ".join(words))
            kind = batch.schema.field(text).type
            yield replace_column(batch, text, pa.array(kept, pa.binary()).cast(kind))

    return docs.mapInArrow(collapse, docs.schema)


def longest_run(runs: Column) -> Column:
    """The run with most words; of equal ones the first, then that with the smallest period."""
    return F.array_min(F.transform(runs, lambda run: F.struct(
        (-run["length"]).alias("less"), run["start"].alias("start"), run["period"].alias("period"))))
