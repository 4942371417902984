"""Column profiles: summaries, frequencies, missing values, correlations, histograms.

Each profile is one or two aggregations over the table; wide summaries are
computed in a single pass with one aggregate per column (or column pair), and
quantiles come from ``exact_quantiles``. Plots of the original notebooks are
re-aimed as the tables behind them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstat.operators.quantiles import BROADCAST_ROWS, exact_quantiles
from shopstat.workspace import solid

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def _long(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    return df.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    long = _long(df, cols)
    long = long.withColumn("value", F.when(F.isnan("value"), None).otherwise(F.col("value")))
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"])
    wide = q.groupBy("column_name").pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.withColumnsRenamed({"0.25": "p25", "0.5": "p50", "0.75": "p75"})
    return basic.join(wide, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_categorical(df: DataFrame, cols: dict[str, "F.Column"]) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest) and its frequency per column."""
    names = list(cols)
    long = df.select(*[c.cast("string").alias(n) for n, c in cols.items()]).unpivot(
        [], names, "column_name", "value"
    ).filter(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count("value").alias("unique"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("_top"),
    )
    all_cols = df.sparkSession.createDataFrame([(n,) for n in names], "column_name STRING")
    return all_cols.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        F.col("_top.value").alias("top"),
        F.col("_top.n").alias("freq"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).collect()[0][0] or 0
    share = F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select("value", "n", share.alias("share")).orderBy(F.desc("n"), "value")


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, missing (null, or NaN in floating columns) and share per top-level column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f.name))
    one = df.agg(*aggs)
    long = one.unpivot(["_rows"], [f.name for f in df.schema.fields], "column_name", "missing")
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
        F.col("missing").cast("bigint").alias("missing"),
        F.when(F.col("_rows") > 0, F.col("missing") / F.col("_rows")).alias("share"),
    ).withColumnRenamed("share", "missing_share")


def _masked_products(batches, cols, shift):
    import numpy as np

    p = len(cols)
    for pdf in batches:
        x = pdf[cols].to_numpy(dtype=float) - shift
        m = ~np.isnan(x)
        x0 = np.where(m, x, 0.0)
        mf = m.astype(float)
        parts = [x0.T @ x0, x0.T @ mf, (x0 * x0).T @ mf, mf.T @ mf]
        yield pd.DataFrame({"v": [np.concatenate([q.ravel() for q in parts]).tolist()]}) if len(x) else \
            pd.DataFrame({"v": [np.zeros(4 * p * p).tolist()]})


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows.

    Each task reduces its rows to four small matrices (cross-products of the
    zero-filled, mean-shifted columns, and the same weighted by the other
    column's presence); MLlib's ``Summarizer`` adds them up. Only these
    p x p matrices leave the executors, whatever the row count.
    """
    import numpy as np
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    from shopstat.session import ship_package

    cols = list(cols)
    p = len(cols)
    clean = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols])
    means = clean.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in cols])
    ship_package(df.sparkSession)
    parts = clean.mapInPandas(lambda it: _masked_products(it, cols, shift), "v ARRAY<DOUBLE>")
    total = parts.select(array_to_vector("v").alias("v")).agg(Summarizer.sum(F.col("v")).alias("s")).collect()[0]["s"]
    xx, xm, x2m, mm = np.asarray(total.toArray()).reshape(4, p, p)
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            n = mm[i, j]
            sa, sb, saa, sbb, sab = xm[i, j], xm[j, i], x2m[i, j], x2m[j, i], xx[i, j]
            va, vb = n * saa - sa * sa, n * sbb - sb * sb
            r = None
            if n >= 2 and va > 1e-12 * max(1.0, n * saa) and vb > 1e-12 * max(1.0, n * sbb):
                r = 1.0 if i == j else float(max(-1.0, min(1.0, (n * sab - sa * sb) / math.sqrt(va * vb))))
            out.append((a, b, int(round(n)), r))
    return df.sparkSession.createDataFrame(out, "col_a STRING, col_b STRING, n BIGINT, correlation DOUBLE")


def target_correlations(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        both = F.col(c).isNotNull() & F.col(target).isNotNull()
        aggs.append(F.corr(F.when(both, F.col(c).cast("double")), F.when(both, F.col(target).cast("double"))).alias(c))
    one = df.agg(*aggs)
    long = one.unpivot([], list(cols), "column_name", "correlation")
    from pyspark.sql import Window

    w = Window.orderBy(F.desc_nulls_last("correlation"), "column_name")
    return long.withColumn("rank", F.row_number().over(w))


def equal_width_bins(df: DataFrame, col: str, bins: int = 10):
    """(lo, width) of ``bins`` equal-width bins over the column's range; a constant column gets width 1/bins."""
    r = df.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi")).collect()[0]
    lo, hi = r["lo"], r["hi"]
    if lo is None:
        return None, None
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, (hi - lo) / bins


def bin_index(x, lo: float, width: float, bins: int = 10):
    idx = F.floor((x.cast("double") - F.lit(lo)) / F.lit(width)).cast("int")
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    lo, width = equal_width_bins(df, col, bins)
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("bigint").alias("n"))
    counts = df.select(bin_index(F.col(col), lo, width, bins).alias("bin")).filter(F.col("bin").isNotNull())
    counts = counts.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    ).orderBy("bin")


def box_summary(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group; rows without a group are a group of their own."""
    # in a struct, a null group equals itself, so the joins keep it
    vals = df.select(F.struct(by).alias(by), F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    q = exact_quantiles(vals, "_v", [0.25, 0.5, 0.75], by=[by])

    def at(p):
        return F.max(F.when(F.col("prob") == p, F.col("quantile")))

    wide = solid(q.groupBy(by).agg(
        at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"), F.max("n").alias("n")
    ).withColumn("iqr", F.col("q3") - F.col("q1")))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # one row per group: broadcast while that stays small, so the rows of a large group stay where they are
    joined = vals.join(F.broadcast(wide) if wide.count() <= BROADCAST_ROWS else wide, by)
    stats = joined.groupBy(by).agg(
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("outliers"),
    )
    return wide.join(stats, by).select(
        F.col(by)[by].alias(by), F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def pairwise_density(df: DataFrame, cols: Sequence[str], by: str, bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts for each column pair and class (the table behind a scatter matrix)."""
    cols = list(cols)
    edges = {c: equal_width_bins(df, c, bins) for c in cols}
    binned = df.select(by, *[bin_index(F.col(c), *edges[c], bins).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    cells = binned.select(
        by,
        F.inline(F.array(*[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
            for a, b in pairs
        ])),
    ).filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return cells.groupBy("col_a", "col_b", F.col(by).alias(by), "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))
