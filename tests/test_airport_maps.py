"""Map tables of the airport study against rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tripflow.functions import metrics as M
from tripflow.plans import airport
from tripflow.schemas import AIRPORT_IDS

RING = "array<array<struct<x:double,y:double>>>"


def square(x, y, side=1.0):
    return [[(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]]


@pytest.fixture(scope="module")
def shp(spark):
    """Airports 1 and 132, zones 2 to 25, zone 30 in two parts and zone 31 without area."""
    rows = [(i, f"Zone {i}", i, "East", square(float(i), 0.0)) for i in [1, 132, *range(2, 26)]]
    rows += [(200, "Split b", 30, "West", square(40.0, 0.0)), (201, "Split a", 30, "North", square(42.0, 0.0)),
             (202, "Flat", 31, None, [[(50.0, 0.0), (51.0, 0.0), (50.0, 0.0)]])]
    return spark.createDataFrame(rows, f"OBJECTID long, zone string, LocationID int, borough string, geometry {RING}")


def metres(degrees):
    return degrees * 20037508.342789244 / 180


def test_choropleth(spark, shp):
    # Zone 2 sends 2 trips to airport 1, zone 3 sends 3, ... and zone 99, which has no shape, sends 500.
    counts = spark.createDataFrame(
        [(1, i, i, f"Zone {i}") for i in range(2, 26)] + [(1, 99, 500, None), (1, 1, 1, "Zone 1"), (132, 2, 7, "Zone 2")],
        "Dropoff_ID int, Pickup_ID int, Pickup_Amount long, Pickup_Zone string")
    got = {(row.Dropoff_ID, row.LocationID): row for row in airport.choropleth(counts, shp).collect()}
    ids = {1, 132, 30, 31, *range(2, 26)}
    assert set(got) == {(a, i) for a in AIRPORT_IDS for i in ids} | {(1, 99)}
    # The twenty zones with most trips: 99, then 25 down to 7.
    assert {i for (a, i), row in got.items() if a == 1 and row.is_top20} == {99, *range(7, 26)}
    assert {i for (a, i), row in got.items() if a == 132 and row.is_top20} == {2}
    assert {key for key, row in got.items() if row.is_airport} == {(a, a) for a in AIRPORT_IDS if a in ids}
    assert got[1, 99].zone is None and got[1, 99].centroid_x is None and got[1, 99]["class"] == 3
    assert got[1, 30].zone == "Split a" and got[1, 30].Pickup_Amount == 0 and got[1, 30]["class"] == 0
    assert got[1, 30].centroid_x == pytest.approx(metres(41.5))
    assert got[1, 31].centroid_x is None and got[1, 31].zone == "Flat"
    # Airport 132 has two different counts, so two classes; the third airport only zeros, so one.
    assert got[132, 2]["class"] == 1 and {row["class"] for (a, _), row in got.items() if a == AIRPORT_IDS[2]} == {0}
    layers = airport.map_layers(spark.createDataFrame(list(got.values()), airport.choropleth(counts, shp).schema), shp)
    found = {(row.layer, row.Dropoff_ID, row.LocationID): row for row in layers.collect()}
    assert len(found) == 3 * len(ids) + 3 * (len(ids) - 1)
    assert len(found["zone", 1, 30].polygon) == 2 and found["zone", 1, 30].x is None
    assert found["zone", 1, 2].polygon[0][0][0].x == pytest.approx(metres(2))
    assert found["centroid", 1, 2].x == pytest.approx(metres(2.5)) and found["centroid", 1, 2].polygon is None


def test_zone_overview(spark, shp):
    top = spark.createDataFrame([(5,), (30,), (None,), (99,), (5,)], "LocationID long")
    rows = airport.zone_overview(shp, top).collect()
    got = {row.LocationID: row for row in rows}
    assert len(rows) == len(got) == 28
    assert {i for i, row in got.items() if row.is_top_revenue} == {5, 30}
    assert {i for i, row in got.items() if row.is_airport} == {1, 132}
    assert (got[30].zone, got[30].borough) == ("Split a", "North")
    assert got[31].centroid_x is None and got[5].centroid_x == pytest.approx(metres(5.5))


def test_airport_maps_scan_trips_once(spark, sf0001):
    before = airport.airport_pickup_choropleth(spark, sf0001)
    assert not any("trips.parquet" in path for path in before.inputFiles())


def test_analysis_run_publishes_what_the_single_jobs_return(spark, sf0001):
    manifest = {row.table_name: row for row in airport.airport_analysis_run(spark, sf0001).collect()}
    assert len(manifest) == 16
    for name, job in (("airport_pickup_choropleth", airport.airport_pickup_choropleth),
                      ("airport_pickup_report", airport.airport_pickup_report)):
        stored, single = spark.read.parquet(manifest[name].path), job(spark, sf0001)
        assert manifest[name].rows == single.count() and stored.exceptAll(single).isEmpty()


def test_zone_labels_can_be_split_again(spark):
    names = [(7, "East_Side_Park"), (8, ""), (9, None), (10, "_"), (None, "x")]
    labels = spark.createDataFrame(names, "id int, name string").withColumn("label", M.zone_label(F.col("id"), F.col("name")))
    split_id, name = M.split_zone_label(F.col("label"))
    assert [tuple(row) for row in labels.select(split_id, name).collect()] == [*names[:4], (None, None)]
