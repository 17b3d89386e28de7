"""The command-line runner finds every job by name."""

import pytest

from tripflow.__main__ import find_job, job_names, main
from tripflow.operators.reports import trips_by_hour
from tripflow.plans.loads import stored_gold
from tripflow.plans.quality import unmatched_upload_rows


def test_every_listed_name_resolves():
    names = job_names()
    assert "top_revenue_pickup_zones" in names and "zone_lookup_load" in names
    assert "trips_stream_ingest" in names
    assert all(find_job(n) is not None for n in names)


def test_runs_a_job_to_a_folder(spark, sf0001, scratch_dir):
    assert main(["trips_by_hour", sf0001, "--output", f"{scratch_dir}/out"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 24


def test_adds_one_upload_to_stored_layers_and_reports_from_them(spark, sf0001, scratch_dir):
    store = f"{scratch_dir}/layers"
    assert main(["trips_first_load", sf0001, "--store", store, "--show", "1"]) == 0
    before = stored_gold(spark, store).count()
    assert main(["add_upload", sf0001, "--store", store, "--upload", "1", "--show", "1"]) == 0
    added = unmatched_upload_rows(spark, sf0001).where("upload_id = 1").count()
    report = trips_by_hour(stored_gold(spark, store))
    assert added > 0 and report.agg({"trip_count": "sum"}).first()[0] == before + added


def test_rejects_options_that_a_job_lacks_or_misses(sf0001):
    for arguments in (["trips_by_hour", sf0001, "--upload", "1"], ["add_upload", sf0001, "--upload", "1"]):
        with pytest.raises(SystemExit):
            main(arguments)
