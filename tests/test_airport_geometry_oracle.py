"""Airport study and geometry jobs agree with their DuckDB statements."""

import pytest

from tests.oracle import assert_same, duck
from tripflow.plans import airport as PA
from tripflow.plans import geometry as PG

CASES = [
    (PA.zone_attributes_job, PA.ZONE_ATTRIBUTES_SQL, False),
    (PA.airport_zones_by_name, PA.AIRPORT_ZONES_BY_NAME_SQL, False),
    (PA.airport_cohort, PA.AIRPORT_COHORT_SQL, False),
    (PA.cohort_column_profile, PA.COHORT_COLUMN_PROFILE_SQL, False),
    (PA.cohort_slot_share, PA.COHORT_SLOT_SHARE_SQL, True),
    (PA.cohort_slot_means, PA.COHORT_SLOT_MEANS_SQL, True),
    (PA.airport_pickup_counts, PA.AIRPORT_PICKUP_COUNTS_SQL, False),
    (PA.pickup_zone_catalog, PA.PICKUP_ZONE_CATALOG_SQL, False),
    (PA.airport_pickup_report, PA.AIRPORT_PICKUP_REPORT_SQL, False),
    (PA.airport_slot_profile, PA.AIRPORT_SLOT_PROFILE_SQL, True),
    (PA.airport_borough_share, PA.AIRPORT_BOROUGH_SHARE_SQL, False),
    (PA.airport_departures_by_slot, PA.AIRPORT_DEPARTURES_BY_SLOT_SQL, True),
    (PG.zone_shapes_web_mercator, PG.ZONE_SHAPES_WEB_MERCATOR_SQL, False),
    (PG.shape_lookup_name_check, PG.SHAPE_LOOKUP_NAME_CHECK_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql), ordered=ordered, abs_tol=1e-4)
