"""Small operators: bins, location filters, semi joins, catalog tables and views."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripflow.functions.metrics import bin_values, slot_label, slot_start
from tripflow.operators import airports as A
from tripflow.operators.reports import distinct_values, first_rows
from tripflow.sources.tables import overwrite_table, publish_view, query_view, read_table


@pytest.mark.parametrize("edges", [[0, 3, 6, 9, 12, 15, 18, 21, 24], [0, 3, 3, 10], [2.5, 7.5]])
def test_bin_values_match_pandas_cut(spark, edges):
    values = [-1, 0, 1, 2.5, 3, 5, 7.5, 9.99, 10, 23, 24, 30, None]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "v double")
    got = [r[0] for r in df.select(bin_values(F.col("v"), edges)).collect()]
    cut = pd.cut(pd.Series(values, dtype=float), sorted(set(edges)), right=False)
    exp = [None if pd.isna(c) else f"[{c.left:g}, {c.right:g})" for c in cut]
    norm = [None if g is None else g.replace(".0,", ",").replace(".0)", ")") for g in got]
    assert norm == exp


def test_bins_agree_with_slot_labels(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    rows = df.select(bin_values(F.col("h"), A.SLOT_EDGES).alias("a"),
                     slot_label(slot_start(F.col("h"))).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_location_filters_keep_nulls_only_when_excluding(spark):
    df = spark.createDataFrame([(1,), (132,), (5,), (None,)], "id int")
    assert sorted(r.id for r in A.keep_locations(df, "id", (1, 132)).collect()) == [1, 132]
    assert {r.id for r in A.exclude_locations(df, "id", (1, 132)).collect()} == {5, None}
    assert [r.id for r in A.at_location(df, "id", 5).collect()] == [5]


def test_plausible_trips_thresholds(spark):
    df = spark.createDataFrame([(5.0, 5.0, 149.9), (4.0, 9.0, 10.0), (9.0, 4.99, 10.0), (9.0, 9.0, 150.0),
                                (None, 9.0, 10.0), (9.0, float("nan"), 10.0)],
                               "duration_min double, fare_amount double, distance_km double")
    assert A.plausible_trips(df).count() == 2   # NaN >= 5 is true in Spark; the loads drop NaN fares earlier


def test_zones_in_semi_join(spark):
    pts = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 2.0)], "LocationID int, x double")
    top = spark.createDataFrame([(2, 10), (2, 11), (9, 1)], "Pickup_ID int, n int")
    assert [r.LocationID for r in A.zones_in(pts, top, "LocationID", "Pickup_ID").collect()] == [2]


def test_first_rows_and_distinct(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "k int, v int")
    assert [r.v for r in first_rows(df, [F.desc("v")], 3).collect()] == [9, 8, 7]
    assert sorted(r.k for r in distinct_values(df, "k").collect()) == [0, 1, 2]


def test_catalog_table_and_views(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    publish_view(df, "layer_view")
    stacked = publish_view(query_view(spark, "layer_view").where("id > 1"), "layer_view_2")
    assert [r.v for r in query_view(spark, "layer_view_2").collect()] == ["b"]
    spark.sql("CREATE DATABASE IF NOT EXISTS bronze")
    overwrite_table(df, "bronze.small_table")
    overwrite_table(stacked, "bronze.small_table")
    assert [r.id for r in read_table(spark, "bronze.small_table").collect()] == [2]
