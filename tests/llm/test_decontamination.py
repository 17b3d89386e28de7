import random
import re

from tests.llm.frames import by_id, documents
from tripflow.llm.decontamination import mark_overlaps, remove_overlaps


def words_of(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        parts = words_of(body)
        size = min(window, len(parts))
        windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_brute_force_in_one_or_several_passes(spark):
    rnd = random.Random(3)
    speak = lambda n: " ".join(rnd.choice(["The", "cat", "É", "on", "a", "b2", "mat,"]) for _ in range(n))
    items = [(i, speak(rnd.randint(1, 30))) for i in range(3, 25)] + [(90, ""), (91, "cat-on a"), (91, "b2 b2 b2 b2")]
    texts = [None, "", "  ", "?!"] + [speak(rnd.randint(0, 60)) for _ in range(60)]
    table = spark.createDataFrame(items, "item_id long, text string")
    for window, block in ((4, 10**6), (10, 10**6), (6, 150)):
        got = by_id(mark_overlaps(documents(spark, texts), table, window, block_chars=block))
        for i, text in enumerate(texts):
            hit = sum(span.end - span.start for span in got[i].overlaps)
            assert (got[i].n_words, hit, got[i].overlap_items) == brute_force(text, items, window)


def test_cuts_passages_and_drops_what_is_made_of_them(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean = "Nothing of the kind, at all."
    texts = [None, "", clean, item, f"{clean} {item}! {clean} {clean}"]
    items = spark.createDataFrame([(1, item), (2, None), (None, item)], "item_id long, text string")
    docs = documents(spark, texts).selectExpr("doc_id", "text", "'kept' as overlaps")
    got = by_id(remove_overlaps(docs, items))
    assert sorted(got) == [0, 1, 2, 4]
    assert got[4].text == f"{clean} {clean} {clean}" and got[2].text == clean and got[0].text is None
    assert {row.overlaps for row in got.values()} == {"kept"}


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert mark_overlaps(none, items).count() == 0
    assert by_id(mark_overlaps(documents(spark, ["a b"]), items))[0].overlaps == []
