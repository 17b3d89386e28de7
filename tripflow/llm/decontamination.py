"""Removing passages of test sets from training text.

The words of all test items go into one generalised suffix automaton.  Every
training text is streamed through it once; the automaton keeps the length of the
longest item passage that ends at the current word, so overlaps are found in one
step per word however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import WORD_TABLE, merge_spans, replace_column, small_batches, split_words, utf8
from tripflow.sources.tables import TableStore

# Words that two texts must share in a row to count as overlap.
WINDOW = 10
# Share of overlapping words above which a document is dropped, not cut.
MAX_COVERAGE = 0.5
# Characters of test items in one automaton.  Larger test sets are searched for
# in several passes, so a task never holds more than one automaton of this size.
BLOCK_CHARS = 1_000_000

SPANS = "array<struct<start:int,end:int>>"
ADDED = ("n_words", "overlaps", "overlap_items")


def build_automaton(items: list[tuple[str | None, bytes]], window: int = WINDOW) -> dict:
    """Generalised suffix automaton of the items' words, as plain lists and dicts.

    ``marks[state]`` lists (length, item ids) of the windows whose last word
    leads to that state; ``least[state]`` is the shortest matching length at which
    a window ends there.  Items shorter than ``window`` are one window.
    """
    step: list[dict[bytes, int]] = [{}]
    link, length = [-1], [0]

    def add_state(size: int, edges: dict, suffix: int) -> int:
        step.append(edges)
        length.append(size)
        link.append(suffix)
        return len(step) - 1

    def split_state(last: int, word: bytes, old: int) -> int:
        copy = add_state(length[last] + 1, dict(step[old]), link[old])
        while last >= 0 and step[last].get(word) == old:
            step[last][word] = copy
            last = link[last]
        link[old] = copy
        return copy

    texts = [(item, split_words(text)) for item, text in items]
    for _, words in texts:
        last = 0
        for word in words:
            known = step[last].get(word)
            if known is not None:
                last = known if length[known] == length[last] + 1 else split_state(last, word, known)
                continue
            new, at = add_state(length[last] + 1, {}, 0), last
            while at >= 0 and word not in step[at]:
                step[at][word] = new
                at = link[at]
            if at >= 0:
                known = step[at][word]
                link[new] = known if length[known] == length[at] + 1 else split_state(at, word, known)
            last = new

    marks: dict[int, dict[int, set]] = {}
    shortest = window
    for item, words in texts:
        size, state = min(window, len(words)), 0
        if not words:
            continue
        shortest = min(shortest, size)
        for i, word in enumerate(words):
            state = step[state][word]
            if i + 1 >= size:
                holder = state
                while length[link[holder]] >= size:
                    holder = link[holder]
                marks.setdefault(holder, {}).setdefault(size, set()).add(item)
    never = 1 << 30
    least = [never] * len(step)
    for state in sorted(range(1, len(step)), key=length.__getitem__):
        least[state] = min([least[link[state]], *marks.get(state, ())])
    return {"step": step, "link": link, "length": length, "least": least,
            "marks": {state: list(sizes.items()) for state, sizes in marks.items()},
            "shortest": shortest, "vocabulary": {word for _, words in texts for word in words}}


def find_overlaps(words: list[bytes], automaton: dict) -> tuple[list[list[int]], set]:
    """Word spans that lie in windows of the automaton's items, and those items."""
    known, shortest = automaton["vocabulary"], automaton["shortest"]
    spans: list[list[int]] = []
    items: set = set()
    # A window needs that many known words in a row, one of which stands at a
    # multiple of the length; text between unknown words is skipped.
    at, n = shortest - 1, len(words)
    while at < n:
        if words[at] not in known:
            at += shortest
            continue
        start, end = at, at + 1
        while start and words[start - 1] in known:
            start -= 1
        while end < n and words[end] in known:
            end += 1
        if end - start >= shortest:
            follow(words, start, end, automaton, spans, items)
        at = end + shortest
    return spans, items


def follow(words: list[bytes], start: int, end: int, automaton: dict,
           spans: list[list[int]], items: set) -> None:
    """Stream ``words[start:end]`` through the automaton and add what it finds."""
    step, link, length = automaton["step"], automaton["link"], automaton["length"]
    least, marks = automaton["least"], automaton["marks"]
    state = matched = 0
    for i in range(start, end):
        word = words[i]
        while word not in step[state]:
            state = link[state]
            matched = length[state]
        state = step[state][word]
        matched += 1
        if matched < least[state]:
            continue
        longest, at = 0, state
        while at > 0:
            for size, found in marks.get(at, ()):
                if size <= matched:
                    longest = max(longest, size)
                    items |= found
            at = link[at]
        first = i + 1 - longest
        while spans and spans[-1][1] >= first:
            first = min(first, spans.pop()[0])
        spans.append([first, i + 1])


def cut_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the given word spans and what separates them from the next word."""
    starts = [m.start() for m in re.finditer(rb"[^ ]+", text.translate(WORD_TABLE))]
    starts.append(len(text))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:starts[start]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def item_blocks(items: DataFrame, item_id: str, text: str, block_chars: int) -> list[Column]:
    """Conditions that part the items into blocks of about ``block_chars`` characters."""
    total = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    part = F.pmod(F.xxhash64(F.col(item_id).cast("string"), text), F.lit(blocks))
    return [part == i for i in range(blocks)]


def mark_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, *, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  block_chars: int = BLOCK_CHARS, prefix: str = "") -> DataFrame:
    """Add how much of each document also stands in test items.

    Adds ``n_words``, ``overlaps`` (word spans covered by windows of ``window``
    words that an item holds too, ends exclusive) and ``overlap_items`` (ids of
    those items as strings, distinct and sorted), replacing columns of those
    names; ``prefix`` goes before each name.  Items of fewer words count as one window; items without words never
    match, items without an id match but are not listed.  A null or empty text
    has no words and no overlaps.  Repeated rows are treated alike.
    """
    spark = docs.sparkSession
    n_words, overlaps, overlap_items = (prefix + name for name in ADDED)
    marked = docs.withColumns({
        n_words: F.lit(0).cast("long"), overlaps: F.array().cast(SPANS),
        overlap_items: F.array().cast("array<string>")})
    parts = item_blocks(items, item_id, item_text, block_chars)
    store = TableStore.for_job(spark, "overlaps") if len(parts) > 1 else None
    for i, part in enumerate(parts):
        rows = items.where(part).select(F.col(item_id).cast("string"), F.col(item_text).cast("binary"))
        automaton = spark.sparkContext.broadcast(
            build_automaton([(item, bytes(body)) for item, body in rows.collect() if body], window))

        def scan(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                counts, spans, ids = [], batch[overlaps].to_pylist(), batch[overlap_items].to_pylist()
                for row, body in enumerate(utf8(batch[text])):
                    words = split_words(body or b"")
                    counts.append(len(words))
                    found, names = find_overlaps(words, automaton.value)
                    if found:
                        old = [[span["start"], span["end"]] for span in spans[row]]
                        spans[row] = [{"start": a, "end": b} for a, b in merge_spans(old + found)]
                        ids[row] = sorted({*ids[row], *(names - {None})})
                for name, values in ((n_words, counts), (overlaps, spans), (overlap_items, ids)):
                    batch = replace_column(batch, name, pa.array(values, batch.schema.field(name).type))
                yield batch

        marked = marked.mapInArrow(scan, marked.schema)
        if store:
            marked = store.overwrite(marked, "pass", str(i))
    return marked


def overlap_words(prefix: str = "") -> Column:
    """Number of words inside the spans that ``mark_overlaps`` found."""
    return F.aggregate(f"{prefix}overlaps", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                    max_coverage: float = MAX_COVERAGE, *, text: str = "text", **options) -> DataFrame:
    """Cut test passages out of the documents and drop those made mostly of them.

    Spans of ``window`` or more words shared with an item are cut from the text.
    Documents with more than ``max_coverage`` of their words in such spans are
    dropped.  All other rows and columns stay as they are, null texts included.
    """
    prefix = "_test_set_"
    marked = mark_overlaps(docs, items, window, text=text, prefix=prefix, **options)
    kept = marked.where(overlap_words(prefix) <= max_coverage * F.col(f"{prefix}n_words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = utf8(batch[text])
            for row, spans in enumerate(batch[f"{prefix}overlaps"].to_pylist()):
                if spans:
                    texts[row] = cut_spans(texts[row], [[s["start"], s["end"]] for s in spans])
            kind = batch.schema.field(text).type
            yield replace_column(batch, text, pa.array(texts, pa.binary()).cast(kind))

    return kept.mapInArrow(cut, kept.schema).drop(*(prefix + name for name in ADDED))
