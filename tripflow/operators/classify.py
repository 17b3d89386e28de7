"""Natural-break classes (Fisher's exact optimal grouping) per group.

Values are first reduced by Spark to (group, value, multiplicity); only the
distinct values of one group reach a task.  For counts that sum to N there
are at most sqrt(2N) + 1 distinct values, so the per-group dynamic program
(O(k m^2) for m distinct values) stays small however many trips there are.
"""

from __future__ import annotations

import sys
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.python import ship_by_value


def fisher_breaks(values: np.ndarray, weights: np.ndarray, k: int):
    """Optimal classes of sorted distinct ``values`` with multiplicities ``weights``.

    Returns (class end indices, minimum total squared error).  Classes are
    contiguous value ranges; k is reduced to the number of distinct values.
    Among equal optima the smallest upper bounds win, earliest class first.
    """
    m = len(values)
    k = max(1, min(k, m))
    # Exact fractions: large counts that lie close together would cancel in doubles.
    w = [int(n) for n in weights]
    x = [Fraction(v) for v in values.tolist()]
    cw = [0, *accumulate(w)]
    cx = [0, *accumulate(n * v for n, v in zip(w, x))]
    cxx = [0, *accumulate(n * v * v for n, v in zip(w, x))]

    def sse(i, j):  # values i..j inclusive
        s = cx[j + 1] - cx[i]
        return cxx[j + 1] - cxx[i] - Fraction(s * s, cw[j + 1] - cw[i])

    inf = float("inf")
    # g[c][i]: least error of splitting values i..m-1 into c classes
    g = [[inf] * (m + 1) for _ in range(k + 1)]
    g[0][m] = 0
    for c in range(1, k + 1):
        for i in range(m - 1, -1, -1):
            best = inf
            for j in range(i, m - c + 1):
                rest = g[c - 1][j + 1]
                if rest == inf:
                    continue
                v = sse(i, j) + rest
                if v < best:
                    best = v
            g[c][i] = best
    ends, i = [], 0
    for c in range(k, 0, -1):
        target = g[c][i]
        for j in range(i, m - c + 1):
            rest = g[c - 1][j + 1]
            if rest == inf:
                continue
            v = sse(i, j) + rest
            if v == target:
                ends.append(j)
                i = j + 1
                break
    return ends, float(g[k][0])


def natural_breaks(df: DataFrame, group: str, value: str, k: int = 4) -> DataFrame:
    """Classes per ``group``: (group, class, upper_bound, zones, sse).

    ``zones`` is the number of input rows in the class, ``sse`` the group's
    minimum total within-class squared deviation.
    """
    ship_by_value(sys.modules[__name__])
    distinct = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))
    group_type = df.schema[group].dataType.simpleString()

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(value)
        vals = pdf[value].to_numpy()
        wts = pdf["_w"].to_numpy()
        ends, total = fisher_breaks(vals, wts, k)
        rows, start = [], 0
        for c, end in enumerate(ends):
            rows.append((pdf[group].iloc[0], c, int(vals[end]), int(wts[start:end + 1].sum()), total))
            start = end + 1
        return pd.DataFrame(rows, columns=[group, "class", "upper_bound", "zones", "sse"])

    schema = f"{group} {group_type}, class int, upper_bound bigint, zones bigint, sse double"
    return distinct.groupBy(group).applyInPandas(solve, schema)


def class_of(value: F.Column, bounds: F.Column) -> F.Column:
    """Lowest class whose upper bound is at least ``value``, from a sorted array of
    (upper_bound, class) structs."""
    return F.filter(bounds, lambda b: b["upper_bound"] >= value)[0]["class"]
