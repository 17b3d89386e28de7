"""Shuffling rows into equal shards by a permutation that can be computed.

Every row gets a global number.  A keyed Feistel network permutes these numbers;
numbers that leave the range are permuted again until they return (cycle
walking).  The new position alone gives shard and slot, and ``row_at`` leads back
from a shard and slot to the row number, without any stored order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets in which rows are numbered.  The number is fixed, so the order does
# not depend on the cluster; the table of bucket sizes stays small.
BUCKETS = 16_384
ROUNDS = 6


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD1B54A32D192ED03)
    return x ^ (x >> np.uint64(32))


def round_keys(seed: int) -> np.ndarray:
    """One 64-bit key for each round of the network."""
    return mix_bits(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**63) * np.uint64(ROUNDS + 1))


def walk(numbers: np.ndarray, n: int, seed: int, back: bool = False) -> np.ndarray:
    """Permute ``numbers`` within 0 to n - 1, or undo the permutation."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = round_keys(seed)
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix_bits(left + key) & mask), left
            else:
                left, right = right, left ^ (mix_bits(right + key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def place_of(row_number: int, n: int, shards: int, seed: int) -> tuple[int, int]:
    """Shard and slot of the row with that number among ``n`` rows."""
    slot, shard = divmod(int(walk(np.array([row_number]), n, seed)[0]), shards)
    return shard, slot


def row_at(shard: int, slot: int, n: int, shards: int, seed: int) -> int:
    """Number of the row that lies in that shard and slot."""
    return int(walk(np.array([slot * shards + shard]), n, seed, back=True)[0])


def number_rows(rows: DataFrame, keys: list[str], number: str, total: str) -> DataFrame:
    """Add a gapless global row number from 0, and the number of rows.

    Rows are ordered by hash bucket and then by ``keys`` (nulls first), so no task
    ever sorts more than one bucket.  Rows that agree in all keys follow each other in
    any order.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(everything).alias(total))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    # At most BUCKETS rows of three numbers are broadcast.
    return (bucketed.withColumn(number, within.cast("long") - 1)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(number, F.col(number) + F.col("_before"))
            .drop("_bucket", "_before"))


def assign_shards(rows: DataFrame, shards: int, keys: list[str], seed: int = 0) -> DataFrame:
    """Shuffle all rows into ``shards`` shards whose sizes differ by one row at most.

    Adds ``shard`` and ``slot`` (gapless from 0 in each shard), replacing columns of
    those names.  The same rows, keys, seed and number of shards give the same result
    on any cluster.  ``keys`` should tell rows apart; rows with equal keys, nulls
    included, each get a place of their own.  An empty table stays empty.
    """
    @F.pandas_udf("long")
    def permuted(number: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(walk(number.to_numpy(), int(total.iloc[0]), seed) if len(number) else number)

    numbered = number_rows(rows, keys, "_number", "_total")
    return (numbered.withColumn("_position", permuted("_number", "_total"))
            .withColumn("shard", F.pmod("_position", F.lit(shards)).cast("int"))
            .withColumn("slot", F.expr(f"_position div {int(shards)}"))
            .drop("_number", "_total", "_position"))
