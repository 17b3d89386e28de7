"""Demand alerts: the job against SQL, and a stream stopped midway."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from tripflow.sources.tables import TableStore, read_source
from tripflow.streaming import alerts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(alerts.demand_surge_alerts(spark, data_dir), duck(data_dir, alerts.DEMAND_SURGE_ALERTS_SQL))


def test_restart_and_arrival_order_change_nothing(spark, sf0001, scratch_dir, monkeypatch):
    uploads = read_source(spark, sf0001, "trip_uploads")
    uploads.repartition(4).write.parquet(f"{scratch_dir}/uploads")
    usual = alerts.usual_demand(read_source(spark, sf0001, "trips"), dt.date(2024, 1, 1), dt.date(2024, 5, 31))
    store, raise_alerts, calls = TableStore(spark, f"{scratch_dir}/store"), alerts.surge_alerts, []

    def stop_once(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return raise_alerts(*args)

    def run():
        return alerts.stream_alerts(spark, f"{scratch_dir}/uploads", uploads.schema, usual, store, max_files_per_trigger=1)

    monkeypatch.setattr(alerts, "surge_alerts", stop_once)
    with pytest.raises(Exception, match="stopped"):
        run()
    assert_same(run(), duck(sf0001, alerts.DEMAND_SURGE_ALERTS_SQL))


def test_levels(spark):
    at = lambda second: dt.datetime(2024, 3, 10, 2, 0, second)
    columns = "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int"
    trips = [(1, at(i // 2), None, 7, i) for i in range(6)] * 2 + [(1, at(i), None, 8, i) for i in range(4)] + [(1, None, None, 7, 1), (1, at(9), None, None, 1)]
    usual = spark.createDataFrame([(7, 6, 2, 1.0), (7, 5, 2, 50.0)], "PULocationID int, weekday int, hour int, usual double")
    row, = alerts.surge_alerts(spark.createDataFrame(trips, columns), usual).collect()
    assert tuple(row) == (7, dt.datetime(2024, 3, 10, 2), 1.0, 5, 6, at(2))
