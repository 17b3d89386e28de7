"""Splitting text into words, for operators that run Python on executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Letters and digits count as word characters, as does every non-ASCII
# character.  ASCII letters are lower-cased, all other bytes become spaces.
WORD_TABLE = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

# The same rule as a Java regular expression, for SQL functions.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Runs of anything but ASCII white space.
TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text, without punctuation."""
    return text.translate(WORD_TABLE).split()


def utf8(column: pa.Array) -> list[bytes | None]:
    """The values of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to hold fewer texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def replace_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with the values of one column exchanged."""
    at = batch.schema.get_field_index(name)
    return batch.set_column(at, batch.schema.field(at), values)


def merge_spans(spans: list[list[int]]) -> list[list[int]]:
    """The union of spans, in order and without overlaps."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged
