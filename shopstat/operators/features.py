"""Feature preparation: encodings, scalings, bins and row features.

Fitted transforms (levels, means, ranges, polynomial bases) are learned with one
aggregation and returned as plain column expressions, so applying them to new
rows is a projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstat.operators.quantiles import exact_quantiles


def learn_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values in binary sort order (a categorical column's levels are few)."""
    return [r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col).collect()]


def dummy_columns(col: str, levels: Sequence[str], prefix: str | None = None, as_type: str = "double",
                  null_to_null: bool = False) -> list[Column]:
    """Indicators for every level but the first; an unseen level is 0 in all of them."""
    prefix = prefix or col
    out = []
    for lv in list(levels)[1:]:
        ind = (F.col(col) == F.lit(lv)).cast(as_type)
        if not null_to_null:
            ind = F.coalesce(ind, F.lit(0).cast(as_type))
        out.append(ind.alias(f"{prefix}_{lv}"))
    return out


def sum_contrast_columns(col: str, levels: Sequence[str], prefix: str | None = None, as_type: str = "int") -> list[Column]:
    """Sum-to-zero coding: one column per level but the last, which is -1 in every column."""
    prefix = prefix or col
    levels = list(levels)
    last = levels[-1]
    out = []
    for lv in levels[:-1]:
        expr = F.when(F.col(col).isNull(), None).when(F.col(col) == lv, 1).when(F.col(col) == last, -1).otherwise(0)
        out.append(expr.cast(as_type).alias(f"{prefix}_{lv}"))
    return out


def standardize_columns(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> list[Column]:
    """(x - mean) / population std, 0.0 for a constant column; learned in one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = df.agg(*aggs).collect()[0]
    out = []
    for c in cols:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        if s:
            expr = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        else:
            expr = F.when(F.col(c).isNotNull(), F.lit(0.0))
        out.append(expr.alias(f"{prefix}{c}"))
    return out


def min_max_columns(df: DataFrame, cols: Sequence[str], prefix: str = "s_") -> list[Column]:
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
    r = df.agg(*aggs).collect()[0]
    out = []
    for c in cols:
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        if lo is not None and hi > lo:
            expr = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
        else:
            expr = F.when(F.col(c).isNotNull(), F.lit(0.0))
        out.append(expr.alias(f"{prefix}{c}"))
    return out


def impute_mean_column(df: DataFrame, col: str) -> tuple[Column, Column]:
    """(filled value, was_missing) with NaN treated as missing."""
    present = F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double"))
    m = df.agg(F.avg(F.when(present, F.col(col).cast("double")))).collect()[0][0]
    return F.when(present, F.col(col).cast("double")).otherwise(F.lit(m)), ~present


def right_closed_cut(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the (lo, hi] bin holding the value; null outside every bin."""
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def median_of(df: DataFrame, col: str) -> float | None:
    rows = exact_quantiles(df, col, [0.5]).collect()
    return rows[0]["quantile"] if rows else None


def orthogonal_polynomial(df: DataFrame, col: str, degree: int) -> list[Column]:
    """Orthonormal polynomial basis of degree 1..d over the rows (as R's ``poly``), learned once.

    From one aggregation of power sums of the standardized column, the basis is
    the Cholesky-orthonormalized monomials: each column is orthogonal to the
    constant and to lower degrees, has unit length over the rows and a positive
    leading coefficient.
    """
    r = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s"), F.count(col).alias("n")).collect()[0]
    m, s = r["m"], r["s"] or 1.0
    t = (F.col(col).cast("double") - F.lit(m)) / F.lit(s)
    sums = df.agg(*[F.sum(F.pow(t, F.lit(k))).alias(f"p{k}") for k in range(2 * degree + 1)]).collect()[0]
    p = [float(sums[f"p{k}"]) for k in range(2 * degree + 1)]
    gram = np.array([[p[i + j] for j in range(degree + 1)] for i in range(degree + 1)])
    chol = np.linalg.cholesky(gram)
    coef = np.linalg.inv(chol).T  # columns: monomial coefficients of each orthonormal polynomial
    powers = [F.pow(t, F.lit(k)) for k in range(degree + 1)]
    out = []
    for d in range(1, degree + 1):
        expr = F.lit(0.0)
        for k in range(d + 1):
            expr = expr + powers[k] * F.lit(float(coef[k, d]))
        out.append(expr.alias(f"orth_{d}"))
    return out
