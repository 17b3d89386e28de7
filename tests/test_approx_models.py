"""Approximate summaries stay within their stated bounds; models meet their accuracy bars."""

import numpy as np
from pyspark.sql import functions as F

from tripflow.plans import approx, models
from tripflow.plans.airport import cohort_of
from tripflow.plans.layers import gold_of, silver_of


def test_approx_percentiles_within_rank_error(spark, sf001):
    got = {r.column: r for r in approx.approx_cohort_percentiles(spark, sf001).collect()}
    cohort = cohort_of(spark, sf001)
    for col in ("distance_km", "price_per_km"):
        vals = np.sort(np.array([r[0] for r in cohort.select(col).dropna().collect()]))
        n = len(vals)
        assert got[col]["count"] == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[col][name]
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert v in vals
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_median_by_zone_within_rank_error(spark, sf001):
    got = {r.pickup_location_id: r for r in approx.approx_duration_median_by_zone(spark, sf001).collect()}
    s = silver_of(spark, sf001).where(F.col("pickup_location_id").isNotNull() & (F.col("duration_min") > 0))
    exact = {}
    for r in s.select("pickup_location_id", "duration_min").collect():
        exact.setdefault(r[0], []).append(r[1])
    assert set(got) == set(exact)
    for k, v in exact.items():
        vals = np.sort(v)
        n = len(vals)
        m = got[k].median_min
        lo, hi = np.searchsorted(vals, m, "left"), np.searchsorted(vals, m, "right")
        assert got[k].trips == n and lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_distinct_pairs_and_heavy_hitters(spark, sf001):
    gold = gold_of(spark, sf001).where(F.col("pickup_location_id").isNotNull()
                                       & F.col("dropoff_location_id").isNotNull())
    exact = {r[0]: r[1] for r in gold.groupBy("pickup_date").agg(
        F.count_distinct("pickup_location_id", "dropoff_location_id")).collect()}
    for r in approx.approx_daily_distinct_pairs(spark, sf001).collect():
        assert abs(r.distinct_pairs - exact[r.pickup_date]) <= 0.05 * exact[r.pickup_date]
    n = gold.count()
    pairs = {(r[0], r[1]): r[2] for r in gold.groupBy("pickup_location_id", "dropoff_location_id").count().collect()}
    hh = {(r[0], r[1]): r[2] for r in approx.approx_zone_pair_heavy_hitters(spark, sf001).collect()}
    for k, c in pairs.items():
        if 100 * c >= n:
            assert k in hh
        if 100 * c < 0.9 * n:
            assert k not in hh
    for k, est in hh.items():
        assert abs(est - pairs[k]) <= 0.001 * n


def test_fare_model_accuracy(spark, sf001):
    scored = models.fare_estimate_model(spark, sf001)
    mae = scored.agg(F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount")))).first()[0]
    assert scored.count() > 0 and mae <= 1.0


def test_duration_model_beats_median(spark, sf001):
    from tripflow.operators import models as MD
    from tripflow.plans.layers import bronze_of
    train, _ = MD.split_by_time(MD.eligible_trips(bronze_of(spark, sf001)))
    median = train.select(F.percentile("duration", 0.5)).first()[0]
    scored = models.trip_duration_model(spark, sf001)
    mae, base = scored.agg(F.avg(F.abs(F.col("predicted_min") - F.col("actual_min"))),
                           F.avg(F.abs(F.lit(median) - F.col("actual_min")))).first()
    assert mae <= 0.8 * base
