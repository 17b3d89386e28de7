"""Removal of the tables that a job only needed on its way."""

import os

import pytest

from tripflow.sources.tables import TableStore, steps_removed


def test_only_steps_of_the_block_go(spark):
    rows = spark.range(3)
    kept = TableStore.for_job(spark, "kept")
    with steps_removed():
        outer = TableStore.for_job(spark, "outer")
        with steps_removed():
            inner = TableStore.for_job(spark, "inner")
            step = inner.overwrite(rows, "steps", "rows")
            outer.overwrite(step, "steps", "rows")
            TableStore.for_job(spark, "unused")
        assert not os.path.exists(inner.root)
        result = kept.overwrite(outer.read("steps", "rows"), "result", "rows")
    assert not os.path.exists(outer.root) and result.count() == 3


def test_steps_go_after_an_error(spark):
    with pytest.raises(KeyError), steps_removed():
        store = TableStore.for_job(spark, "failing")
        store.overwrite(spark.range(3), "steps", "rows")
        raise KeyError
    assert not os.path.exists(store.root)
    assert os.path.exists(TableStore.for_job(spark, "later").overwrite(spark.range(1), "steps", "rows").inputFiles()[0][7:])
