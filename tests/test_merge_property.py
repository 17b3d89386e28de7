"""The set form of the ordered insert-only merge equals applying batches one by one."""

import datetime as dt
import random

import pytest

from tripflow.operators.merge import flag_first_inserts
from tripflow.schemas import MERGE_KEY

SCHEMA = "upload_id bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, v int"
HIST = "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, v int"


def key(i):
    base = dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 5, days=i // 5)
    return base, base + dt.timedelta(minutes=10)


def sequential(history, batches):
    """Brute force: merge batch after batch into a growing target."""
    present = {(p, d) for p, d, _ in history}
    inserted = []
    for k in sorted({b[0] for b in batches}):
        rows = [b for b in batches if b[0] == k]
        new = [b for b in rows if (b[1], b[2]) not in present]
        inserted += new
        present |= {(b[1], b[2]) for b in new}
    return sorted(inserted)


@pytest.mark.parametrize("seed", range(6))
def test_set_merge_equals_sequential(spark, seed):
    rnd = random.Random(seed)
    history = [(*key(rnd.randrange(12)), i) for i in range(rnd.randrange(0, 8))]
    batches = [(rnd.randrange(1, 5), *key(rnd.randrange(15)), 100 + i) for i in range(rnd.randrange(1, 30))]
    h = spark.createDataFrame(history, HIST)
    b = spark.createDataFrame(batches, SCHEMA)
    got = sorted(tuple(r[:4]) for r in flag_first_inserts(h, b, MERGE_KEY).where("inserted")
                 .select("upload_id", *MERGE_KEY, "v").collect())
    assert got == sequential(history, batches)
