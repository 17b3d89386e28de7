"""Helpers for the few operators that run Python on executors."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Serialise ``module``'s functions into the tasks that use them.

    Executors then need only numpy, pandas and pyarrow, not this package on
    their path.
    """
    cloudpickle.register_pickle_by_value(module)
