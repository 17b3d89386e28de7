"""Removing long passages that occur more than once anywhere in a corpus.

Two equal passages have neighbouring suffixes in the corpus's suffix array, with a common prefix
of the passage's length.  The suffix array is built column by column for many short stretches of
text at once: each round puts one more symbol in front of every stretch, sorts the stretches by it
(the last column of their Burrows-Wheeler transform) and updates the common prefixes.

Stretches are chosen so that no equal passages are missed and few others are sorted.  Every
passage has an anchor: the short byte sequence in it with the smallest hash.  Equal passages have
equal anchors at the same place, so a passage whose anchor occurs once is unique.  Only the
passages around repeated anchors are cut out, dealt out by anchor and sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import merge_spans, small_batches, utf8
from tripflow.sources.tables import TableStore

# Bytes of a passage; shorter repeats stay.
LENGTH = 200
# Bytes of an anchor.
ANCHOR = 32
# Stretches that are sorted together.
STRETCHES = 50_000
# An anchor found more often is not sorted in one task; its passages are counted one by one.
COMMON = 200_000

SPANS = "doc long, size int, start int, end int"


def byte_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every sequence of ``width`` bytes; the width is a power of two."""
    hashes, span = codes.astype(np.uint64) + np.uint64(1), 1
    while span < width:
        hashes = hashes[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + hashes[span:]
        hashes ^= hashes >> np.uint64(29)
        span *= 2
    return hashes


def find_anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchors of all passages of a text: hash, place, and first and last start of their passages."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = byte_hashes(np.frombuffer(text, np.uint8), ANCHOR)
    # The smallest hash in a window and, among equal ones, the first.
    least = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    window, span = length - ANCHOR + 1, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if window > span:
        least = np.minimum(least[:span - window], least[window - span:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.flatnonzero(np.diff(anchor)) + 1
    first, last = np.concatenate([[0], change]), np.concatenate([change - 1, [len(anchor) - 1]])
    return hashes[anchor[first]].view(np.int64), anchor[first], first, last


def range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of ``values[first..last]`` for each pair of bounds."""
    size = last - first + 1
    level = np.frexp(size)[1] - 1
    table = np.empty((int(level.max(initial=0)) + 1, len(values)), values.dtype)
    table[0] = values
    for k in range(len(table) - 1):
        width = 1 << k
        np.minimum(table[k, :-width], table[k, width:], out=table[k + 1, :-width])
    return np.minimum(table[level, first], table[level, last + 1 - (1 << level)])


def repeated_starts(stretches: list[bytes], offsets: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which passages of the stretches also occur in another stretch.

    ``offsets`` tells how many bytes stand before the anchor in each stretch; all anchors are put in
    one column, and passages are compared with those that start in the same column.  Returns a mark for
    each stretch and start.
    """
    n, head = len(stretches), int(offsets.max())
    sizes = np.array([len(stretch) for stretch in stretches])
    starts = head - offsets
    ends = starts + sizes
    columns = np.zeros((int(ends.max()), n), np.uint8)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)
    columns[place, np.repeat(np.arange(n), sizes)] = np.frombuffer(b"".join(stretches), np.uint8)
    found = np.zeros((n, head + 1), bool)
    by_end = np.argsort(-ends, kind="stable")
    inside = 0
    # Stretches in the order of their suffixes from this column on, and the length of the prefix
    # that each suffix has in common with the one before, up to ``length``.
    order, common = np.empty(0, np.int64), np.empty(0, np.min_scalar_type(length))
    for column in range(len(columns) - 1, -1, -1):
        entering = by_end[inside:np.searchsorted(-ends[by_end], -column)]
        if len(entering):
            inside += len(entering)
            order = np.concatenate([entering, order])
            common = np.concatenate([np.zeros(len(entering), common.dtype), common])
        if column < head:
            stay = np.flatnonzero(starts[order] <= column)
            if not len(stay):
                break
            if len(stay) < len(order):
                common = np.concatenate([common[:1], range_minimum(common, stay[:-1] + 1, stay[1:])])
                order = order[stay]
        symbols = columns[column, order]
        turn = np.argsort(symbols, kind="stable")
        order, symbols = order[turn], symbols[turn]
        same = np.flatnonzero(symbols[1:] == symbols[:-1])
        longer = np.zeros_like(common)
        longer[same + 1] = np.minimum(range_minimum(common, turn[same] + 1, turn[same + 1]), length - 1) + 1
        common = longer
        if column <= head:
            twin = common >= length
            found[order, column - starts[order]] = twin | np.append(twin[1:], False)
    return found


def mark_runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of every run of marks."""
    edge = np.diff(np.pad(marks, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    return row, first, np.nonzero(edge == -1)[1] - 1


def anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """Anchors of all texts: ``anchor``, digest of its passages, and where they stand."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, digests = [], []
            for text in utf8(batch["text"]):
                anchor, place, first, last = find_anchors(text, length)
                found.append((anchor, first << 24 | last - first << 12 | place - first))
                digests += [xxhash.xxh3_64_intdigest(text[a:b])
                            for a, b in zip(first.tolist(), (last + length).tolist())]
            sizes = [len(anchor) for anchor, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([anchor for anchor, _ in found])),
                 pa.array(np.array(digests, np.uint64).view(np.int64)),
                 pa.array(np.repeat(batch["doc"].to_numpy(), sizes)),
                 pa.array(np.repeat(batch["size"].to_numpy(), sizes)),
                 pa.array(np.concatenate([spot for _, spot in found]))],
                ["anchor", "digest", "doc", "size", "spot"])

    return texts.mapInArrow(scan, "anchor long, digest long, doc long, size int, spot long")


def sort_stretches(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated spans of the stretches around anchors that have different surroundings."""
    def spans_of(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        row, first, last = mark_runs(repeated_starts(
            table["body"].to_pylist(), table["offset"].to_numpy(), length))
        begin = table["start"].to_numpy()[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(table["doc"].to_numpy()[row]), pa.array(table["size"].to_numpy()[row]),
             pa.array((begin + first).astype(np.int32)), pa.array((begin + last + length).astype(np.int32))],
            ["doc", "size", "start", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(part.num_rows for part in held) < STRETCHES:
                continue
            # The last anchor's stretches may go on in the next batch.
            anchors = batch["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield spans_of([*held[:-1], batch.slice(0, cut)])
                held = [batch.slice(cut)]
        if held:
            yield spans_of(held)

    dealt = stretches.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(search, SPANS)


def count_passages(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated spans of stretches, by counting each passage's digest.

    For anchors so common that their stretches should not meet in one task.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row in batch.to_pylist():
                body = row["body"]
                starts = range(len(body) - length + 1)
                digests = [xxhash.xxh3_128_digest(body[i:i + length]) for i in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array([row["doc"]] * len(starts), pa.int64()),
                     pa.array([row["size"]] * len(starts), pa.int32()),
                     pa.array([row["start"] + i for i in starts], pa.int32())], ["passage", "doc", "size", "start"])

    passages = stretches.mapInArrow(split, "passage binary, doc long, size int, start int")
    repeated = passages.groupBy("passage").count().where("count > 1").select("passage")
    return passages.join(repeated, "passage", "left_semi").selectExpr("doc", "size", "start", f"start + {length} as end")


def remove_repeats(docs: DataFrame, length: int = LENGTH, common: int = COMMON, *, text: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes found more than once.

    Texts are compared as UTF-8 bytes, as they came in; both copies of a repeat go, and a repeat can lie
    within one text.  ``docs`` has ``doc_id`` and the text; returns ``doc_id``, ``n_bytes``, ``spans`` (what
    was removed, as start and end in bytes) and ``kept`` (the remaining bytes) for each row.  Null texts are
    empty; shorter texts stay whole; repeated rows are repeats of each other.  ``length`` is at most 2048 and at
    least twice an anchor.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id", body).alias("doc"), F.octet_length(body).alias("size"),
                        body.alias("text"))
    anchors = anchor_table(texts.select("doc", "size", "text").where(F.col("size") >= length), length)
    repeated = (anchors.groupBy("anchor")
                .agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
                .where("n > 1").selectExpr("anchor", "low <> high as mixed", f"n > {common} as common"))
    store = TableStore.for_job(docs.sparkSession, "repeats")
    spots = store.overwrite(anchors.drop("digest").join(repeated, "anchor"), "steps", "spots")
    first, last = F.expr("cast(spot >> 24 as int)"), F.expr("cast((spot >> 24) + ((spot >> 12) & 4095) as int)")
    # Where all passages around an anchor are the same, nothing needs to be sorted.
    spans = spots.where("not mixed").select("doc", "size", first.alias("start"), (last + length).alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc, size, body, marks in zip(batch["doc"].to_pylist(), batch["size"].to_pylist(),
                                              utf8(batch["text"]), batch["marks"].to_pylist()):
                for mark in marks:
                    start, offset = mark["spot"] >> 24, mark["spot"] & 4095
                    end = start + (mark["spot"] >> 12 & 4095) + length
                    rows.append((mark["anchor"], mark["common"], doc, size, start, offset, body[start:end]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 7,
                    [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()])],
                ["anchor", "common", "doc", "size", "start", "offset", "body"])

    # Repeated rows have equal marks and spans; as sets, these don't grow with the number of copies.
    marks = (spots.where("mixed").groupBy("doc", "size")
             .agg(F.collect_set(F.struct("anchor", "common", "spot")).alias("marks")))
    stretches = texts.join(marks, ["doc", "size"]).select("doc_id", "doc", "size", "text", "marks").mapInArrow(
        cut, "anchor long, common boolean, doc long, size int, start int, offset int, body binary")
    if spots.where("mixed and common").isEmpty():
        spans = spans.unionByName(sort_stretches(stretches, length))
    else:
        stretches = store.overwrite(stretches, "steps", "stretches")
        spans = (spans.unionByName(sort_stretches(stretches.where("not common"), length))
                 .unionByName(count_passages(stretches.where("common"), length)))
    removed = spans.groupBy("doc", "size").agg(F.collect_set(F.struct("start", "end")).alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, gone = utf8(batch["text"]), []
            for row, found in enumerate(batch["found"].to_pylist()):
                runs = merge_spans([[span["start"], span["end"]] for span in found or ()])
                gone.append([{"start": a, "end": b} for a, b in runs])
                edges = [0, *(edge for run in runs for edge in run), len(kept[row])]
                kept[row] = b"".join(kept[row][a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["size"].cast(pa.int64()),
                 pa.array(gone, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(removed, ["doc", "size"], "left").select("doc_id", "doc", "size", "text", "found")
            .mapInArrow(remove, f"doc_id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"))
