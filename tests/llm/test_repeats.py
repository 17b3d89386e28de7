import random
from collections import Counter

from tests.llm.frames import by_id, documents
from tripflow.llm.repeats import remove_repeats


def brute_force(texts, length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        yield bytes(b for b, out in zip(text, gone) if not out), sum(gone)


def test_matches_brute_force(spark):
    rnd = random.Random(1)
    speak = lambda n: " ".join(rnd.choice(["the", "é", "lion", "ing ", "q" * 30]) + str(rnd.randint(0, 300)) for _ in range(n))
    shared = [speak(60) for _ in range(6)]
    texts = [None, "", "a" * 1000, "a" * 250 + speak(30), "ab" * 400] + [speak(100)] * 3
    for _ in range(50):
        start = rnd.randint(0, 50)
        texts.append(speak(rnd.randint(0, 80)) + rnd.choice(shared)[start:start + rnd.randint(100, 500)]
                     + speak(rnd.randint(0, 80)) + rnd.choice(shared))
    # With a low limit for common anchors, their passages are counted instead of sorted.
    for length, common in ((200, 200_000), (200, 10), (64, 200_000)):
        got = by_id(remove_repeats(documents(spark, texts), length, common))
        for i, (kept, gone) in enumerate(brute_force(texts, length)):
            assert bytes(got[i].kept) == kept
            assert sum(span.end - span.start for span in got[i].spans) == gone


def test_nothing_to_remove(spark):
    assert remove_repeats(documents(spark, ["x"]).where("false")).count() == 0
    assert bytes(by_id(remove_repeats(documents(spark, ["short", "short"])))[0].kept) == b"short"


def test_many_copies_of_a_row_and_their_surroundings(spark):
    passage = "".join(f"{i * i} " for i in range(80))
    texts = [f"{passage}{'before ' * 40}", f"{'after ' * 40}{passage}"]
    docs = documents(spark, texts)
    copies = docs.where("doc_id = 0").selectExpr("*", "explode(sequence(1, 1000)) as copy").drop("copy")
    got = remove_repeats(copies.unionByName(docs.where("doc_id = 1"))).groupBy("doc_id", "kept").count().collect()
    want = [kept for kept, _ in brute_force([texts[0]] * 2 + [texts[1]], 200)]
    assert {(row.doc_id, bytes(row.kept), row["count"]) for row in got} == {(0, want[0], 1_000), (1, want[2], 1)}
