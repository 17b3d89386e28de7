"""Text quality by the votes of similar labelled documents.

Texts are vectors of terms, reduced to their latent semantic dimensions by a singular value
decomposition of labelled examples.  Poor text differs from good text in form, whatever its
language or topic, so terms are pairs of neighbouring characters by kind, the share of words that
repeat the one before, and the length.  Every document is compared with all labelled vectors, in blocks;
its nearest ones vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.samples import labelled_sample, texts_of
from tripflow.llm.text import small_batches, utf8

# Labelled documents that vote: at most so many of each label.
EXAMPLES_PER_LABEL = 4_096
DIMENSIONS = 48
NEIGHBOURS = 25
# Documents that are compared at once.
BLOCK = 256
CHUNK = 1 << 20

# Kinds of characters: lower case, upper case, digit, other than ASCII, control characters and
# blanks but for the line feed; each punctuation mark is a kind of its own.
KINDS = np.zeros(256, np.int32)
for _byte in range(256):
    _char = chr(_byte)
    KINDS[_byte] = (0 if _char.islower() and _byte < 128 else 1 if _char.isupper() and _byte < 128 else
                    2 if _char.isdigit() and _byte < 128 else 3 if _byte >= 128 else 4 if _byte == 10 else
                    5 if _byte <= 32 or _byte == 127 else 6)
KINDS[KINDS == 6] = np.arange(6, 6 + (KINDS == 6).sum())
N_KINDS = int(KINDS.max()) + 1
LENGTHS = 40
REPEATS = 8
N_PAIRS = N_KINDS * N_KINDS
N_TERMS = N_PAIRS + LENGTHS + REPEATS + 1


def term_counts(text: bytes) -> np.ndarray:
    """How often each term occurs in a text, on a logarithmic scale."""
    counts = np.zeros(N_TERMS, np.float32)
    codes = np.frombuffer(text, np.uint8)
    for start in range(0, len(codes) - 1, CHUNK):
        kinds = KINDS[codes[start:start + CHUNK + 1]]
        counts[:N_PAIRS] += np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_PAIRS)
    counts[N_PAIRS + min(len(text).bit_length(), LENGTHS - 1)] = 1
    # Every word counts for the part of the text's words, in eighths, that repeat.
    words = text.split()
    repeated = sum(map(eq, words, words[1:]))
    counts[N_PAIRS + LENGTHS + REPEATS * repeated // max(1, len(words))] = len(words)
    return np.log1p(counts)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def fit_examples(terms: np.ndarray, labels: np.ndarray) -> dict:
    """Latent dimensions of the examples' term counts, and the examples' places in them."""
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = unit_rows(terms * rarity)
    _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    axes = rarity[:, None] * directions[:, :-DIMENSIONS - 1:-1].astype(np.float32)
    return {"axes": axes, "vectors": unit_rows(terms @ axes), "labels": labels.astype(np.float32)}


def vote(terms: np.ndarray, examples: dict) -> np.ndarray:
    """Share of the nearest examples' weight that says 1."""
    cosines = unit_rows(terms @ examples["axes"]) @ examples["vectors"].T
    k = min(NEIGHBOURS, cosines.shape[1])
    nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
    near = np.take_along_axis(cosines, nearest, axis=1)
    # The similarity in excess of the farthest voter's counts, so that close ones decide.
    weight = np.clip(near - near.min(axis=1, keepdims=True), 0, None) + 1e-6
    return (weight * examples["labels"][nearest]).sum(axis=1) / weight.sum(axis=1)


def train_examples(docs: DataFrame, labels: DataFrame, label: str = "quality",
                   per_label: int = EXAMPLES_PER_LABEL) -> dict | None:
    """Learn from labelled documents: at most ``per_label`` of each label, 0 and 1.

    ``labels`` has ``doc_id`` and the label.  Other labels, nulls and ids without a document are
    left out; a null text is empty.  None if no labelled document is left.
    """
    chosen = labelled_sample(labels.select("doc_id", label).where(F.col(label).isin(0, 1)), label, "doc_id",
                             per_label, 2 * per_label)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [term_counts(text or b"") for text in utf8(batch["text"])]
            places = [np.flatnonzero(row) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([place.astype(np.int32).tobytes() for place in places], pa.binary()),
                 pa.array([row[place].tobytes() for row, place in zip(rows, places)], pa.binary())],
                ["label", "places", "counts"])

    rows = (texts_of(docs, chosen, label).select(F.col(label).cast("int").alias("label"), "text")
            .mapInArrow(count, "label int, places binary, counts binary").collect())
    if not rows:
        return None
    terms = np.zeros((len(rows), N_TERMS), np.float32)
    for i, row in enumerate(rows):
        terms[i, np.frombuffer(row.places, np.int32)] = np.frombuffer(row.counts, np.float32)
    return fit_examples(terms, np.array([row.label for row in rows]))


def score_quality(docs: DataFrame, examples: dict | None, score: str = "score") -> DataFrame:
    """Add how likely each document is good text, from 0 to 1, judged by its whole text.

    Replaces a column named like ``score``.  Null and empty texts are compared by their length
    alone.  Equal texts get equal scores.  Without examples nothing is known: every score is 0.5.
    """
    if examples is None:
        return docs.withColumn(score, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                terms = np.stack([term_counts(text or b"") for text in utf8(part["text"])])
                at = part.schema.get_field_index(score)
                yield part.set_column(at, part.schema.field(at), pa.array(vote(terms, shared.value).astype(float)))

    rows = docs.withColumn(score, F.lit(0.0))
    return rows.mapInArrow(judge, rows.schema)
