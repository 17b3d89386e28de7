import random
from collections import Counter

import numpy as np
import xxhash

from tests.llm.frames import by_id, documents
from tripflow.llm.components import connected_components
from tripflow.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates


def groups_of(n, linked):
    """Smallest member reachable from each of n nodes, by brute force."""
    label = list(range(n))
    while True:
        new = [min([label[i], *(label[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == label:
            return label
        label = new


def test_fingerprint_by_its_definition():
    text = "One two\tTHREE  four five\nsix É two three four five six"
    words = text.encode().lower().split()
    for shingle in (2, 4, 50):
        runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode(), shingle) % 2**64 == expected
    assert fingerprint(b" \n") == 0


def test_links_join_what_brute_force_joins(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = base[rng.integers(0, 40, 400)]
    for _ in range(3):
        codes = codes ^ np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)
    codes = np.unique(codes)
    label = groups_of(len(codes), lambda i, j: int(codes[i] ^ codes[j]).bit_count() <= 4)
    prints = spark.createDataFrame([(int(c),) for c in codes.astype(np.int64)], "fingerprint long")
    found = {row.node: row.component for row in connected_components(link_fingerprints(prints)).collect()}
    pairs = {(found.get(int(c), int(c)), label[i]) for i, c in enumerate(codes.astype(np.int64))}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_components_of_chains_and_cycles(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200)]
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_one_document_of_each_group_stays(spark):
    rnd = random.Random(5)
    long = " ".join(str(rnd.random()) for _ in range(900))
    texts = [None, "", "alone here with words", long, long, long + " end", "alone here with other words"]
    docs = documents(spark, texts).selectExpr("*", "'x' as component_id")
    assert {i: row.component_id for i, row in by_id(near_duplicates(docs)).items()} == {
        0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6}
    kept = by_id(drop_near_duplicates(docs))
    assert sorted(kept) == [0, 2, 3, 6] and kept[3].component_id == "x"
    assert near_duplicates(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rnd = random.Random(6)
    a, b, c, d, e = (" ".join(str(rnd.random()) for _ in range(50)) for _ in range(5))
    rows = [(1, a), (None, a), (None, b), (2, c), (2, c), (3, c), (3, d), (None, e), (None, e)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), (2, c), (3, d), (None, e)])
