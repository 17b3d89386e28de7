"""Personal data: exact formats against plain patterns, and what the judge adds to them."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.frames import by_id, documents
from tripflow.llm import personal, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_right(kind, body):
    digits = re.sub("[^0-9]", "", body)
    return {"email": True, "ip": kind != "ip" or all(int(part) < 256 for part in body.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def exact_spans(text):
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(
        (match.start(), i, kind, match.end()) for i, kind in enumerate(PATTERNS)
        for match in re.finditer(PATTERNS[kind], text or "") if is_right(kind, match[0]))]


def test_exact_formats(spark, tmp_path):
    # Invented data; the numbers belong to nobody.
    draw = random.Random(3)
    pieces = ["a@b.c", "_d@e.f", "x.y", "@", "1.2.3.4", ".5.6.7.8", "0300.1.1.1", "4111 1111-1111 1111", "41111111111111112",
              "+1 (555) 010-9999", "+49", " ", "  ", "-", "é", "😀", "7", "\n", "+", "(", "word"]
    texts = [None, "", "a" * 50_000, "1" * 50_000, "a@" + "b." * 20_000, "1 " * 30_000, "x@y.z " * 3_000, "+1" + "(" * 30_000]
    texts += ["".join(draw.choices(pieces, k=draw.randrange(1, 40))) for _ in range(300)]
    docs = documents(spark, texts).selectExpr("*", "1 as spans")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.personal_data(spark, str(tmp_path)).collect():
        want = exact_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(span.startswith(kind) for span in want) for kind in PATTERNS]
        assert set(want) <= set(row.spans.split(",")) | {""}
    assert personal.find_personal_data(docs.where("false")).count() == 0


def test_judge_finds_numbers_without_a_plus(spark):
    # Invented numbers and order codes; the texts teach which of them people write after a plus.
    draw = random.Random(4)
    number = lambda: f"1 (555) 010-{draw.randrange(10_000):04}"
    texts = [text for _ in range(300) for text in (f"Please call +{number()} today", f"order={draw.randrange(10**11, 10**12)}x")]
    texts += [f"Please call {number()} today", "order=123456789012x", "On 2024-01-15 10 20 30 we met"]
    got = by_id(personal.find_personal_data(documents(spark, texts)).withColumn(
        "redacted", personal.redact(F.col("text"), F.col("spans"))))
    assert got[600].redacted == "Please call [number] today" and got[0].redacted == "Please call [phone] today"
    assert got[600].spans[0].score < 1 and got[601].redacted == texts[601] and got[602].redacted == texts[602]


def test_rare_data_among_many_other_numbers_is_learned(spark):
    # Invented numbers and order codes: so few phone numbers that a part of all proposals would not do to learn them.
    draw = random.Random(5)
    number = lambda: f"1 (555) 010-{draw.randrange(10_000):04}"
    orders = " ".join(f"order={draw.randrange(10**11, 10**12)}x" for _ in range(100))
    texts = [f"Please call {number()} today"] + [f"Please call +{number()} today" for _ in range(36)] + [orders] * 650
    got = by_id(personal.find_personal_data(documents(spark, texts)))
    assert [span.kind for span in got[0].spans] == ["number"] and got[0].spans[0].score < 1
    assert not got[40].spans or all(span.kind in personal.FORMATS for span in got[40].spans)
