"""Completeness rule of the loads and the quarantine of rows it drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schemas import REQUIRED_COLUMNS


def _missing(df: DataFrame, name: str) -> Column:
    floating = isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows in which every required column is present (NaN counts as missing).

    Everything else stays: NULL locations, negative amounts, repeats and
    extra columns.  The predicate is a plain filter, so IS NOT NULL reaches
    the Parquet scan.
    """
    keep = F.lit(True)
    for name in required:
        keep = keep & ~_missing(df, name)
    return df.where(keep)


def incomplete_reasons(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> Column:
    """Array of the required column names missing in a row, in rule order."""
    flags = F.array(*[F.when(_missing(df, name), F.lit(name)) for name in required])
    return F.filter(flags, lambda x: x.isNotNull())


def incomplete_rows(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The rows drop_incomplete removes, each with its ``reasons``."""
    return (df.withColumn("reasons", incomplete_reasons(df, required))
            .where(F.size("reasons") > 0))
