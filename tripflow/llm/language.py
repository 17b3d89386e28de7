"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its letter sequences, which are hashed to a fixed
number of rows.  Embeddings and softmax weights are learned together by stochastic gradient
descent.  Part of the sample is kept back to calibrate: it sets how sharp the probabilities are,
and below which probability a prediction is to be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.samples import labelled_sample, texts_of
from tripflow.llm.text import small_batches, utf8

# Documents to learn from: at most so many of each language, and in all.
EXAMPLES_PER_LANGUAGE = 1_000
EXAMPLES = 4_000
BUCKETS = 8_192
DIMENSIONS = 16
STEPS = 1_500
BATCH = 64
RATE = 0.5
# Share of the accepted predictions that should be right.
PRECISION = 0.99
CHUNK = 1 << 20
UNKNOWN = "und"

# ASCII letters in lower case; bytes of other characters stay, all else becomes a space.
LETTER_TABLE = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in bytes(range(256)).lower())


def has_letter(text: bytes) -> bool:
    """Whether a text holds any letter of any script."""
    letters = text.translate(LETTER_TABLE, bytes(range(128, 256)))
    return bool(letters.strip()) or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def subword_shares(text: bytes) -> np.ndarray:
    """Share of each hash bucket in the sequences of 2 to 4 bytes of a text's words."""
    counts = np.zeros(BUCKETS, np.int64)
    codes = np.frombuffer(b" " + b" ".join(text.translate(LETTER_TABLE).split()) + b" ", np.uint8)
    for start in range(0, len(codes), CHUNK):
        part = codes[start:start + CHUNK + 3].astype(np.uint32)
        hashed = part
        for n in (1, 2, 3):
            hashed = hashed[:-1] * np.uint32(0x01000193) ^ part[n:]
            spread = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            counts += np.bincount(spread[:CHUNK].astype(np.int64), minlength=BUCKETS)
    return (counts / max(1, counts.sum())).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities from scores, row by row."""
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_softmax(shares: np.ndarray, targets: np.ndarray, n_labels: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each bucket for each language, and the languages' offsets, by gradient descent."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, n_labels)).astype(np.float32)
    offsets = np.zeros(n_labels, np.float32)
    # Shares are small; scaled by the number of buckets, steps have a useful size.
    scale = np.float32(np.sqrt(BUCKETS))
    for step in range(STEPS):
        rate = np.float32(RATE * (1 - step / STEPS))
        rows = rng.integers(0, len(shares), BATCH)
        inputs = shares[rows] * scale
        hidden = inputs @ embeddings
        error = softmax(hidden @ weights + offsets)
        error[np.arange(BATCH), targets[rows]] -= 1
        error /= BATCH
        steps = (inputs.T @ (error @ weights.T), hidden.T @ error, error.sum(axis=0))
        # Short texts have few subwords with large shares; long steps are cut so that none overshoots.
        for values, slope in zip((embeddings, weights, offsets), steps):
            values -= rate * slope / max(np.float32(1), np.linalg.norm(slope))
    return scale * embeddings @ weights, offsets


def calibrate(scores: np.ndarray, targets: np.ndarray, precision: float) -> tuple[float, float]:
    """Sharpness that makes the true languages likeliest, and the least probability to accept."""
    rows = np.arange(len(targets))
    sharpness = min(np.geomspace(0.1, 20, 60),
                    key=lambda s: -np.log(softmax(scores * s)[rows, targets] + 1e-12).sum())
    likely = softmax(scores * sharpness)
    best = likely.max(axis=1)
    order = np.argsort(-best)
    right = np.cumsum((likely.argmax(axis=1) == targets)[order]) / (rows + 1)
    good = np.flatnonzero(right >= precision)
    return float(sharpness), float(best[order[good[-1]]]) if len(good) else 1.0


def train_languages(docs: DataFrame, examples: int = EXAMPLES, per_language: int = EXAMPLES_PER_LANGUAGE,
                    precision: float = PRECISION) -> dict | None:
    """Learn the languages of ``docs`` from ``doc_id``, ``text`` and ``lang``.

    Takes at most ``per_language`` documents of each language and ``examples`` in all; every fifth
    one is kept back to calibrate.  Rows without a language and texts without a letter are left out;
    None if no other rows are left.
    """
    chosen = labelled_sample(docs.select("doc_id", "lang"), "lang", "doc_id", per_language, examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [subword_shares(text).astype(np.float16).tobytes() if has_letter(text) else None
                    for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], ["lang", "shares"])

    rows = (texts_of(docs.where("text is not null"), chosen, "lang").mapInArrow(count, "lang string, shares binary")
            .where("shares is not null").collect())
    if not rows:
        return None
    rows.sort(key=lambda row: (bytes(row.shares), row.lang))
    names = sorted({row.lang for row in rows})
    shares = np.frombuffer(b"".join(bytes(row.shares) for row in rows), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    targets = np.array([names.index(row.lang) for row in rows])
    held = np.random.default_rng(1).permutation(len(rows)) % 5 == 0
    if held.all():
        held[:] = False
    scores, offsets = fit_softmax(shares[~held], targets[~held], len(names))
    check = held if held.any() else ~held
    sharpness, least = calibrate(shares[check] @ scores + offsets, targets[check], precision)
    return {"names": names, "scores": scores * np.float32(sharpness), "offsets": offsets * np.float32(sharpness),
            "least": least}


def identify_language(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add the language of every document, judged by its whole text.

    Adds ``lang_pred``, ``score`` (its calibrated probability) and ``accepted`` (whether that is high
    enough to rely on), replacing columns of those names.  A null text or one without a letter gets
    ``und`` with score 0 and is not accepted, and so does every text without a model.  Equal texts get
    equal results.
    """
    rows = docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    if model is None:
        return rows
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches):
            names, scores = [], []
            for text in utf8(batch["text"]):
                if not text or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                likely = softmax((subword_shares(text) @ model["scores"] + model["offsets"])[None])[0]
                names.append(model["names"][likely.argmax()])
                scores.append(min(1.0, float(likely.max())))
            accepted = [name != UNKNOWN and score >= model["least"] for name, score in zip(names, scores)]
            for name, values in (("lang_pred", names), ("score", scores), ("accepted", accepted)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    return rows.mapInArrow(judge, rows.schema)
