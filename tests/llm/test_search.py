"""Ranked search against its SQL statement, and on rows that match nothing."""

import duckdb
import pytest

from tests.llm.frames import documents, folder
from tripflow.llm import queries, search


def in_duckdb(path):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return sorted(con.execute(queries.BENCHMARK_SEARCH_SQL).fetchall(), key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_best_documents_of_each_item(spark, name):
    got = queries.benchmark_search(spark, folder(name)).select("item_id", "rank", "doc_id", "score")
    assert sorted(map(tuple, got.collect()), key=str) == in_duckdb(folder(name))


def test_ties_repeats_and_nulls(spark):
    docs = documents(spark, ["red fox", "red fox", "RED, fox!", None, "", "...", "blue " * 500 + "fox"]).selectExpr("*", "1 as rank")
    docs = docs.unionByName(docs.where("doc_id = 1")).unionByName(docs.where("doc_id = 0").withColumn("doc_id", docs.doc_id + None))
    items = spark.createDataFrame([("a", "fox red red"), ("b", None), ("c", ""), ("d", "green"), (None, "fox"), ("a", "blue")],
                                  "item_id string, text string")
    for postings in (search.BLOCK_POSTINGS, 1):
        got = search.rank_documents(docs, items, k=5, block_postings=postings).orderBy("item_id", "rank").collect()
        assert [row.doc_id for row in got if row.item_id == "a"][:5] == [0, 1, 1, 2, None] or got[5].doc_id == 6
        assert {row.item_id for row in got} == {"a", None}
        assert [row["rank"] for row in got] == [1, 2, 3, 4, 5] * 2
    nothing = search.rank_documents(docs.where("false"), items)
    assert nothing.count() == 0 and search.rank_documents(docs, items.where("false")).columns == nothing.columns
