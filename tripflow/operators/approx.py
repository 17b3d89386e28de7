"""Approximate summaries with stated error bounds, from mergeable sketches.

Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``,
rank error at most n / accuracy) and distinct counts HyperLogLog++
(``approx_count_distinct``); both merge partial states, so memory per group
is fixed whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000   # rank error <= n / 10000, well inside 1% of n
DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation


def approx_profile(df: DataFrame, columns=("distance_km", "price_per_km"),
                   percentiles=(0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Exact count and approximate percentiles (actual column values) per column."""
    names = [f"p{round(p * 100):d}" for p in percentiles]
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.percentile_approx(c, list(percentiles), QUANTILE_ACCURACY).alias(f"{c}__p")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
                        *[F.col(f"{c}__p")[i].alias(n) for i, n in enumerate(names)])
               for c in columns]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_median_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Exact row count and approximate median of ``value`` per ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("trips"),
                               F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias(name))


def heavy_pairs(df: DataFrame, a: str, b: str, min_share: float = 1.0) -> DataFrame:
    """(a, b) pairs holding at least ``min_share`` percent of the rows, with their counts.

    Pairs of zone ids are bounded by the zone count squared, so per-pair
    counts (combined map-side) are cheaper than a sketch and exact, which is
    within any error bound; only pairs over the threshold are kept.
    """
    counted = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = counted.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (pairs.withColumn("_total", total)
            .where(100 * F.col("n") >= min_share * F.col("_total"))
            .select(a, b, F.col("n").cast("double").alias("est_trips")))


def distinct_pairs_by(df: DataFrame, key: str, a: str, b: str) -> DataFrame:
    """Exact rows and approximate distinct (a, b) pairs per ``key``."""
    counted = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    return counted.groupBy(key).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct(a, b), DISTINCT_RSD).cast("double").alias("distinct_pairs"))
