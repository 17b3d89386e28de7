"""The stages of the corpus pipeline, run together on a small corpus."""

import pathlib
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, path, docs, items, labels):
    spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in docs], SCHEMA).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(7)
    # Invented prose and junk.
    prose = lambda n: " ".join(draw.choice(["river", "stone", "walks", "under", "bright", "the", "of", "window"]) + draw.choice(["", "s", ","])
                               + str(draw.randrange(99)) * (draw.random() < 0.3) for _ in range(n)) + "."
    docs = [(i, prose(80), "ab"[i % 2]) for i in range(60)] + [(100 + i, "#$%& " * 60 + str(i), "a") for i in range(30)]
    passage = prose(15)
    docs += [(200, docs[0][1], "a"), (201, f"{prose(40)} {passage} {prose(40)}", "a"), (None, None, None)]
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 0) for i in range(30)]
    write_corpus(spark, tmp_path, docs, [("item", passage)], labels)
    shared = pathlib.Path(spark.conf.get("spark.checkpoint.dir"), "tripflow")
    before = set(shared.glob("*"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(shared.glob("*")) - before) == 1
    rows = got.collect()
    ids = {row.doc_id for row in rows}
    # The mix wants more of source a than there is and less of source b.
    assert not ids & set(range(100, 130)) and 200 not in ids and set(range(0, 60, 2)) <= ids
    assert all(passage not in (row.text or "") for row in rows) and 201 in ids
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(8) for slot in range(sum(row.shard == shard for row in rows))]


def test_no_documents(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
