"""Learned operators: accuracy on documents that took no part in training."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.frames import by_id, documents, folder
from tripflow.llm import language, quality, queries, samples


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quality_of_held_out_documents(spark, name):
    labels = spark.read.parquet(f"{folder(name)}/labels.parquet").where("quality is not null")
    held = queries.quality_scores(spark, folder(name)).where("held_out").join(labels, "doc_id").toPandas()
    right = pd.crosstab(held.quality, held.predicted)
    assert right.loc[0, 0] >= 0.8 * right.loc[0].sum() and right.loc[1, 1] >= 0.98 * right.loc[1].sum()
    assert held.score.between(0, 1).all()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_language_of_held_out_documents(spark, name):
    docs = spark.read.parquet(f"{folder(name)}/documents.parquet").where("lang is not null and text is not null")
    held = queries.document_languages(spark, folder(name)).where("held_out").join(docs, "doc_id").toPandas()
    assert (held.lang == held.lang_pred).mean() >= 0.98


def test_texts_without_words_or_letters(spark):
    docs = documents(spark, [None, "", "12 %!", "–", "Ж", "the cat and the dog"]).selectExpr("*", "'x' as score")
    model = language.train_languages(spark.createDataFrame(
        [(i, text, lang) for i in range(20) for text, lang in (("the cat and a dog", "en"), ("der Hund und ein Ei", "de"))]
        + [(50, "the", None), (None, "the", "en"), (51, None, "en"), (52, "1", "en")], "doc_id long, text string, lang string"))
    got = by_id(language.identify_language(docs, model))
    assert [got[i].lang_pred for i in range(4)] == ["und"] * 4 and got[0].score == 0 and not got[0].accepted
    assert got[4].lang_pred in ("de", "en") and got[5].lang_pred == "en"
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (3, None), (9, 1), (None, 1)], "doc_id long, quality int")
    scored = by_id(quality.score_quality(docs, quality.train_examples(docs, labels)))
    assert all(0 <= row.score <= 1 for row in scored.values()) and len(scored) == 6


def test_without_rows_or_labels(spark, tmp_path):
    docs = documents(spark, ["one", None]).selectExpr("*", "cast(null as string) as lang", "'web' as source")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for name, rows in (("none", docs.where("false")), ("unlabelled", docs)):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scored = queries.quality_scores(spark, f"{tmp_path}/{name}").collect()
        named = queries.document_languages(spark, f"{tmp_path}/{name}").collect()
        assert len(scored) == len(named) == rows.count()
        assert all(row.score == 0.5 for row in scored) and all(row.lang_pred == "und" for row in named)


def test_repeated_rows_count_once_in_samples(spark):
    docs = documents(spark, ["good text here"] * 2).withColumn("lang", F.lit("en"))
    many = docs.selectExpr("*", "explode(sequence(1, 1000)) as copy").drop("copy")
    sample = samples.labelled_sample(many, "lang", "doc_id", 10, 10)
    assert sample.count() == 2 and samples.texts_of(many, sample, "lang").count() == 2
