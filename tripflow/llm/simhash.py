"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints within a few bits of each other are found without comparing all pairs.
They are parted into one segment more than the bits that may differ, so that linked
fingerprints agree in one segment at least; that segment decides where they meet.  There
they are sorted by their rank in the Gray code, which puts similar bit patterns side by
side.  Neighbours are gathered in nodes that keep only the bits all of them share, nodes in
higher nodes, and whole groups are left out once their shared bits differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.text import small_batches, utf8
from tripflow.sources.tables import TableStore

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Children of an index node.
FANOUT = 8
# Pairs of nodes that are compared at once.
PAIRS_AT_ONCE = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over all runs of ``shingle_words`` words, as a signed number.

    Words are what stands between white space, with ASCII letters in lower case.  A bit is
    set if more than half of the runs' hashes have it.  Shorter texts are one run; a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])]
    ones, size = np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(hashes), size):
        part = np.array(hashes[i:i + size], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Shared bits and mask of every node, from the codes up to a few top nodes."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        bits, mask = levels[-1]
        more = -len(bits) % FANOUT
        bits = np.concatenate([bits, np.repeat(bits[-1:], more)]).reshape(-1, FANOUT)
        mask = np.concatenate([mask, np.repeat(mask[-1:], more)]).reshape(-1, FANOUT)
        shared = np.bitwise_and.reduce(mask, axis=1) & ~np.bitwise_or.reduce(bits ^ bits[:, :1], axis=1)
        levels.append((bits[:, 0] & shared, shared))
    return levels


def join_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked codes the same label, the smallest of their group."""
    while len(a):
        one, other = labels[a], labels[b]
        apart = one != other
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def near_codes(codes: np.ndarray, top_bits: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all distinct codes within ``max_distance`` bits of each other.

    Only codes that agree in their ``top_bits`` first bits are compared.  Returns each linked
    code with a code of its group, not all pairs: groups already joined aren't compared again.
    """
    codes = codes[np.argsort(gray_rank(codes), kind="stable")]
    head = ~np.uint64(0) << np.uint64(64 - top_bits)
    levels, n = index_levels(codes), len(codes)
    labels = np.arange(n)
    top = len(levels[-1][0])
    todo = [(len(levels) - 1, *np.triu_indices(top))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            todo += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        bits, mask = levels[level]
        differ = (bits[a] ^ bits[b]) & mask[a] & mask[b]
        near = (np.bitwise_count(differ) <= max_distance) & (differ & head == 0)
        a, b = a[near], b[near]
        if not level:
            join_groups(labels, a, b)
            continue
        width = FANOUT ** level
        starts = np.arange(0, n, width)
        low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
        apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[apart], b[apart]
        size = len(levels[level - 1][0])
        child = np.arange(FANOUT)
        first = np.repeat(a[:, None] * FANOUT + child, FANOUT, axis=1).ravel()
        second = np.tile(b[:, None] * FANOUT + child, (1, FANOUT)).ravel()
        real = (first < size) & (second < size) & (first <= second if level > 1 else first < second)
        first, second = first[real], second[real]
        # Near the diagonal first: what is joined there need not be compared elsewhere.
        close = second - first < FANOUT
        todo += [(level - 1, first[~close], second[~close]), (level - 1, first[close], second[close])]
    linked = np.flatnonzero(labels != np.arange(n))
    return codes[linked], codes[labels[linked]]


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one column ``fingerprint`` of distinct numbers without null.
    """
    segments = max_distance + 1
    cuts = [64 * i // segments for i in range(segments + 1)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch["segment"].to_numpy(), batch["fingerprint"].to_numpy()) for batch in batches]
        if not parts:
            return
        segment, codes = (np.concatenate(column) for column in zip(*parts))
        for i in range(segments):
            own = codes[segment == i].astype(np.uint64)
            if len(own) < 2:
                continue
            # Turn the codes so that the segment on which they were dealt comes first.
            left, right = np.uint64(cuts[i]), np.uint64((64 - cuts[i]) % 64)
            turned = (own << left) | (own >> right) if cuts[i] else own
            found = near_codes(turned, cuts[i + 1] - cuts[i], max_distance)
            a, b = ((x >> left) | (x << right) if cuts[i] else x for x in found)
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64))], ["a", "b"])

    value = F.lit(None).cast("long")
    for i in range(segments):
        width = cuts[i + 1] - cuts[i]
        part = F.shiftrightunsigned("fingerprint", 64 - cuts[i + 1]).bitwiseAND(F.lit((1 << width) - 1))
        value = F.when(F.col("segment") == i, part).otherwise(value)
    dealt = (prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(segments)))).alias("segment"))
             .repartition("segment", value))
    return dealt.mapInArrow(search, "a long, b long")


def group_fingerprints(docs: DataFrame, keys: list[str], first: Column, shingle_words: int,
                       max_distance: int) -> DataFrame:
    """``keys`` and ``fingerprint`` of every row, and ``first`` of its group of near-duplicates.

    ``first`` is the minimum of an expression over ``keys`` in the whole group.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = [fingerprint(text or b"", shingle_words) for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[key] for key in keys), pa.array(prints, pa.int64())],
                                             [*keys, "fingerprint"])

    kinds = "".join(f"{key} {docs.schema[key].dataType.simpleString()}, " for key in keys)
    store = TableStore.for_job(docs.sparkSession, "simhash")
    prints = store.overwrite(docs.select(*keys, "text").mapInArrow(hashed, f"{kinds}fingerprint long"),
                             "steps", "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(first).alias("_first"))
    groups = connected_components(link_fingerprints(firsts.select("fingerprint"), max_distance))
    members = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("_first").alias("first"))
    named = store.overwrite(members.join(smallest, "component").select("fingerprint", "first"), "steps", "groups")
    return prints.join(named, "fingerprint").select(*keys, "fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and group of every document.

    Documents are linked if their fingerprints differ in ``max_distance`` bits or fewer, and
    groups are what links reach.  ``docs`` has ``doc_id`` and ``text``.  Returns one row for
    each of its rows: ``doc_id``, ``fingerprint`` (a signed number) and ``component_id``, the
    smallest ``doc_id`` of the group (null if all are null).  Null, empty and blank texts have
    fingerprint 0 and are linked like any other.
    """
    groups = group_fingerprints(docs, ["doc_id"], F.col("doc_id"), shingle_words, max_distance)
    return groups.withColumnRenamed("first", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id.

    Returns all columns of ``docs``.  Ids may be null, which come last, or repeat; of equal
    ids any one row stays.
    """
    # Row numbers are stored with the rows, as they can differ when rows are read again.
    rows = TableStore.for_job(docs.sparkSession, "rows").overwrite(
        docs.withColumn("_row", F.monotonically_increasing_id()), "steps", "rows")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = group_fingerprints(rows, ["doc_id", "_row"], first, shingle_words, max_distance)
    return rows.join(groups.where("_row <> first._row").select("_row"), "_row", "left_anti").select(docs.columns)
