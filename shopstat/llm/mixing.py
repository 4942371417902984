"""Mixing sources to target weights by fitting each source's word budget exactly.

A source first gives as many whole copies as fit its target. Of the budget that remains, most is
met by documents in a seeded random order, up to a point found from three rounds of sums. What several
of the longest documents could fill is left open: these words are a bounded-knapsack problem over the
counts of document sizes, solved by dynamic programming; the sizes it asks for are filled by the next
documents in the seeded order. A small source, where one copy more of some documents does not meet the
budget, may take them from not at all to the most times allowed.
Which documents are taken is decided by a small table, one row for each source, so the texts
themselves are neither shuffled nor collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstat.llm.frames import kept_table
from shopstat.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
# The seeded order is a number of 62 bits. Each round of sums looks at ten more of them, so that it adds up
# at most 1024 steps a source, however many documents the source has.
ORDER_BITS, STEP_BITS, ROUNDS = 62, 10, 3
# The knapsack gets as many words as this many of the source's longest documents have. If it misses a target by
# more than this share, it may also change how often whole documents are repeated.
ROOM, MISSED = 4, 0.001
SUMS = 10_000_000  # sums that are told apart; larger budgets are met in coarser steps


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def seeded_order(seed: int) -> F.Column:
    """A number from 0 to 2^62 - 1 for each document, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - ORDER_BITS)


def source_targets(totals: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``totals`` (``source``, ``source_size``) with the words each source is to give, ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn and share the total of all
    sizes. No target goes over ``most`` times its source's size; the excess is shared by weight among
    the others. In order of the level at which a source is full, those before the final level are full.
    """
    turn = Window.orderBy(F.col("source").isNull(), "source")
    full = Window.orderBy("level", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(full), F.lit(0))
    share = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    return (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("level", most * F.col("source_size") / F.col("weight"))
        .withColumn("reach", left / share).withColumn("is_full", F.col("level") <= F.col("reach"))
        .withColumn("common", F.max(F.when(~F.col("is_full"), F.col("reach"))).over(everything))
        .select(
            "source", "source_size",
            F.when(F.col("is_full"), most * F.col("source_size")).otherwise(F.col("weight") * F.col("common")).alias("target"),
        )
    )


def fill_budget(budget: int, counts: dict[int, int]) -> dict[int, int]:
    """How many documents of each size come nearest to ``budget``; of two as near, those that stay below it.

    ``counts`` has the documents of each size. They are added in lots of 1, 2, 4, ...; ``lot_of`` keeps the
    lot with which each sum was first reached, from which the choice is read off backwards. The walk ends
    as soon as the budget is met. Beyond SUMS words, sizes are rounded to the steps that sums are counted in.
    """
    unit = budget // SUMS + 1
    budget //= unit
    sizes = {s: n for s, n in counts.items() if s > 0 and n > 0}
    steps = {s: max(1, round(s / unit)) for s in sizes}
    top = budget + min(steps.values(), default=0)
    lot_of, lots = np.full(top + 1, -1), [(0, 0)]
    lot_of[0] = 0
    for size in sorted((s for s in sizes if steps[s] <= top), reverse=True):
        left, lot = min(sizes[size], top // steps[size]), 1
        while left and lot_of[budget] < 0:
            lot = min(lot, left)
            way = steps[size] * lot
            new = np.flatnonzero((lot_of[:-way] >= 0) & (lot_of[way:] < 0)) + way
            lot_of[new] = len(lots)
            lots.append((size, lot))
            left, lot = left - lot, 2 * lot
    reached = np.flatnonzero(lot_of >= 0)
    at, chosen = int(reached[np.argmin(np.abs(reached - budget))]), {}
    while at:
        size, lot = lots[lot_of[at]]
        chosen[size] = chosen.get(size, 0) + lot
        at -= steps[size] * lot
    return chosen


def fill_source(budget: int, target: float, copies: int, most: int, counts: dict[int, int]) -> dict[int, int]:
    """How often documents of each size are taken in all, where that isn't ``copies`` times each.

    ``budget`` is what they give beyond their copies. One copy more of some is tried first.
    """
    once = fill_budget(budget, counts)
    missed = abs(budget - sum(s * n for s, n in once.items()))
    if missed > MISSED * target:
        whole = budget + copies * sum(s * n for s, n in counts.items())
        free = fill_budget(whole, {s: most * n for s, n in counts.items()})
        if abs(whole - sum(s * n for s, n in free.items())) < missed:
            return {s: free.get(s, 0) for s in counts}
    return {s: copies * counts[s] + n for s, n in once.items()}


def _cut(rows: DataFrame, plan: DataFrame, bits: int) -> DataFrame:
    """``plan`` with ``cut`` raised to the last order at which its documents still fit in ``budget``."""
    here = F.shiftright("order", bits)
    group = F.col("s.source").eqNullSafe(F.col("p.source"))
    within = (F.col("order") >= F.col("cut")) & (F.col("order") < F.col("until"))
    sums = rows.alias("s").join(plan.alias("p"), group & within).groupBy("p.source", here.alias("step")).agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("step"))
    over = (
        sums.withColumn("so_far", so_far).alias("s").join(plan.alias("p"), group).where("so_far > budget")
        .groupBy("p.source").agg(F.min(F.struct("step", (F.col("so_far") - F.col("size")).alias("before"))).alias("over"))
    )
    cut = F.shiftleft("over.step", bits)
    return plan.alias("s").join(over.alias("p"), group, "left").select(
        "s.source", "source_size", "target", "copies", "room",
        (F.col("budget") - F.coalesce("over.before", F.lit(0))).alias("budget"),
        F.coalesce(cut, "cut").alias("cut"), F.coalesce(cut + (1 << bits), "cut").alias("until"),
    )


def mixture_plan(rows: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """What each source gives, from ``rows`` (``source``, ``size``, ``order``), one row for each document.

    Every document of the source is taken ``copies`` times, and once more if its order is below ``cut``.
    Of the others, those of a size that ``picks`` names are taken ``low`` times, and once more if their
    order is at most ``last``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.max("size").alias("longest"))
    size = F.col("s.source_size")
    copies = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("long")
    targets = source_targets(totals.drop("longest"), weights, most).alias("s").join(totals.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
    plan = targets.select("s.source", "s.source_size", "target", "longest", copies.alias("copies"))
    budget = F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long")
    plan = plan.withColumn("room", F.least(budget, ROOM * F.col("longest"))).select(
        "source", "source_size", "target", "copies", "room", (budget - F.col("room")).alias("budget"),
        F.lit(0).cast("long").alias("cut"), F.lit(1 << ORDER_BITS).cast("long").alias("until"),
    )
    plan = kept_table(plan, "mixture-plan")
    for number in range(1, ROUNDS + 1):
        plan = kept_table(_cut(rows, plan, ORDER_BITS - number * STEP_BITS), "mixture-plan")
    group = F.col("s.source").eqNullSafe(F.col("p.source"))
    rest = rows.where("size > 0").alias("s").join(plan.alias("p"), group & (F.col("order") >= F.col("cut")))

    fields = pa.schema([("source", pa.string()), ("size", pa.int64()), ("low", pa.int64()), ("wanted", pa.int64())])

    def fit(source: pa.Table) -> pa.Table:
        first, counts = source.slice(0, 1).to_pylist()[0], dict(zip(source["size"].to_pylist(), source["count"].to_pylist()))
        takes = fill_source(first["budget"], first["target"], first["copies"], most, counts)
        rows = [{"source": first["source"], "size": s, "low": n // counts[s], "wanted": n % counts[s]} for s, n in takes.items()]
        return pa.Table.from_pylist(rows, fields)

    open_budget = (F.col("budget") + F.col("room")).alias("budget")
    wanted = kept_table(
        rest.groupBy("p.source", "size", "target", "copies", open_budget).count().groupBy("source")
        .applyInArrow(fit, "source STRING, size LONG, low LONG, wanted LONG"),
        "mixture-sizes",
    )
    highest = wanted.agg(F.max("wanted")).first()[0] or 0
    turn = Window.partitionBy("source", "size").orderBy("order")
    last = (
        rest.select("p.source", "size", "order").alias("s").join(wanted.where("wanted > 0").alias("p"), group & (F.col("s.size") == F.col("p.size")))
        .select("s.source", "s.size", "order", "wanted").withColumn("turn", F.row_number().over(turn))
        .where(F.col("turn") <= highest).where("turn <= wanted")
        .groupBy("source", "size").agg(F.max("order").alias("last"))
    )
    picks = (
        wanted.alias("s").join(last.alias("p"), group & (F.col("s.size") == F.col("p.size")), "left")
        .select("s.source", F.struct("s.size", F.struct("low", F.coalesce("last", F.lit(-1)).alias("last")).alias("take")).alias("pick"))
        .groupBy("source").agg(F.map_from_entries(F.collect_list("pick")).alias("picks"))
    )
    return plan.alias("s").join(picks.alias("p"), group, "left").select("s.source", "source_size", "target", "copies", "cut", "picks")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` with the words that the mix takes of each document.

    Adds ``mix_size`` (words of the text; null: 0), ``mix_source_size``, ``mix_target`` (both of the
    document's source) and ``mix_taken`` (words taken, repeats counted, a multiple of the size), which
    take the place of earlier columns of these names.
    A document is taken whole or not at all, at most ``most`` times. Null is a source like any other.
    Texts without words take nothing. Rows that repeat a ``doc_id`` share one place in the order and
    so are taken together, in which case a source may miss its target by them.
    """
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_taken")
    sized = docs.withColumn("mix_size", word_count())
    rows = kept_table(sized.select("source", F.col("mix_size").alias("size"), seeded_order(seed).alias("order")), "document-sizes")
    plan = kept_table(mixture_plan(rows, weights, most), "mixture-plan").select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
        F.struct("copies", "cut", "picks").alias("mix_plan"),
    )
    order, pick = seeded_order(seed), F.element_at("plan.mix_plan.picks", F.col("docs.mix_size"))
    picked = pick["low"] + (order <= pick["last"]).cast("long")
    times = F.when(order < F.col("plan.mix_plan.cut"), F.col("plan.mix_plan.copies") + 1).otherwise(F.coalesce(picked, "plan.mix_plan.copies"))
    joined = sized.alias("docs").join(plan.alias("plan"), F.col("docs.source").eqNullSafe(F.col("plan.mix_source")))
    return joined.select("docs.*", "plan.mix_source_size", "plan.mix_target", (F.col("docs.mix_size") * times).alias("mix_taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with the same columns."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    taken = mix_sources(rows, weights, most, seed).where("mix_taken > 0")
    repeats = F.array_repeat(F.lit(0), (F.col("mix_taken") / F.col("mix_size")).cast("int"))
    return taken.select("row", F.explode(repeats)).select("row.*")
