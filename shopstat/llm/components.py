"""Connected components of a graph given as pairs of ids, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstat.llm.frames import kept_table


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (``a``, ``b``: long) as ``id`` and ``component``, the smallest id reachable.

    Ids without an edge do not appear; null ids and loops are ignored. Each round links every
    larger neighbour of an id, and then every smaller one, to the smallest id around it, until all
    trees are stars. A round is two aggregations and two joins; an id with very many edges is one
    row on one side of the join, and Spark splits its rows on the other side. Rounds grow with the
    logarithm of the longest path. Each round is written out, so a lost executor repeats one round.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        pairs = kept_table(pairs, "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select("b", "a"))
        far = (
            both.join(_lowest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        low = _lowest(far)
        pairs = (
            far.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low).distinct()
        )
