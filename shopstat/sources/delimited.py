"""Delimited statistics files: comma-separated with a header, or whitespace-separated.

Both readers turn a missing-value marker into null, give an unnamed first
column (a row label written by a data-frame library) a name, and type each
column by a pass over the data (``inferSchema`` for CSV, ``try_cast`` to
integer, then double, for whitespace tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, na_value: str = "?", key_col: str = "row_label") -> DataFrame:
    df = (
        spark.read.option("header", True).option("inferSchema", True).option("nullValue", na_value)
        .option("mode", "FAILFAST").csv(path)
    )
    first = df.columns[0]
    if first in ("", "_c0") or first.startswith("Unnamed"):
        df = df.withColumnRenamed(first, key_col)
    return df


def _typed(col: str):
    as_long = F.col(col).try_cast("bigint")
    as_double = F.col(col).try_cast("double")
    return as_long, as_double


def read_whitespace_table(spark: SparkSession, path: str, na_value: str = "?", key_col: str = "row_label") -> DataFrame:
    """Fields split on runs of white space (quoted fields kept whole); header on the first line."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    fields = F.regexp_extract_all(F.col("value"), F.lit(r'"[^"]*"|\S+'), 0)
    split = lines.select(F.transform(fields, lambda s: F.regexp_replace(s, r'^"|"$', "")).alias("f"))
    header = split.limit(1).collect()[0]["f"]
    body = split.filter(F.col("f") != F.array(*[F.lit(h) for h in header]))
    names = list(header)
    offset = 0
    width = body.select(F.max(F.size("f"))).collect()[0][0] or len(names)
    if width == len(names) + 1:
        names = [key_col] + names
    elif width != len(names):
        raise ValueError("rows and header disagree on the number of fields")
    raw = body.select(*[
        F.when(F.element_at("f", i + 1 + offset) == na_value, None).otherwise(F.element_at("f", i + 1 + offset)).alias(n)
        for i, n in enumerate(names)
    ])
    checks = []
    for n in names:
        as_long, as_double = _typed(n)
        present = F.col(n).isNotNull()
        checks += [F.bool_and(~present | as_long.isNotNull()).alias(f"l_{n}"),
                   F.bool_and(~present | as_double.isNotNull()).alias(f"d_{n}")]
    kinds = raw.agg(*checks).collect()[0]
    out = []
    for n in names:
        if kinds[f"l_{n}"]:
            out.append(F.col(n).try_cast("bigint").alias(n))
        elif kinds[f"d_{n}"]:
            out.append(F.col(n).try_cast("double").alias(n))
        else:
            out.append(F.col(n))
    return raw.select(*out)
