"""Runs of repeating words against a search through all periods."""

import hashlib
import random

from tests.llm.frames import by_id, documents
from tripflow.llm import queries, runs


def all_runs(words, min_length=runs.MIN_LENGTH):
    """Every run, by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(min_length, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def invented_texts():
    """Random words of few kinds, some of them stuck in loops with a flaw here and there."""
    draw = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "a b " * 300, "é x é x\t" * 9]
    for n in [13, 24, 40, 100, 333, 700] * 6:
        words = [draw.choice("abcdefgh"[:draw.choice([2, 3, 8])]) for _ in range(n)]
        for _ in range(draw.randrange(3)):
            period, at = draw.randrange(1, n // 2), draw.randrange(n // 2)
            for i in range(at + period, min(n, at + draw.randrange(2, 9) * period)):
                words[i] = words[i - period]
        if n % 2:
            words[draw.randrange(n)] = "flaw"
        texts.append(" ".join(words))
    return texts


def test_all_runs_are_found(spark):
    texts = invented_texts()
    docs = documents(spark, texts).selectExpr("*", "'x' as runs")
    for min_length in (12, 5, 1):
        got = by_id(runs.find_runs(docs, min_length))
        for i, text in enumerate(texts):
            assert [tuple(run) for run in got[i].runs] == all_runs((text or "").encode().split(), min_length), (min_length, text)


def test_run_digests(spark):
    texts = invented_texts()
    docs = documents(spark, texts)
    repeated = docs.where("doc_id = 7").withColumn("doc_id", docs.doc_id + None)
    frame = queries.run_digests(docs.unionByName(docs.where("doc_id = 6")).unionByName(repeated).unionByName(repeated))
    rows = frame.collect()
    assert len(rows) == len(texts) + 3 and sum(row.doc_id is None for row in rows) == 2
    for row in rows:
        words = (texts[7 if row.doc_id is None else row.doc_id] or "").encode().split()
        found = all_runs(words)
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        start, length, period = min(found, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(found), start, length, period)
        assert row.exponent_milli == (1000 * length // period if found else None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in found)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert queries.run_digests(docs.where("false")).count() == 0
