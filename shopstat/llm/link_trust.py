"""Blocking and allowing pages by address rules, and hosts without a rule by the company they keep.

Rules decide the pages they fit. From the hosts of allowed pages trust spreads along links, and from the
hosts of blocked pages distrust spreads against them: who links to bad hosts is suspect. Both are
personalised PageRanks over the graph of hosts. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstat.llm.frames import kept_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
# The share of a host's score that moves on along links, and the pages by which a settled score may still move in a round.
FOLLOW, SETTLED = 0.85, 1e-4
# A host is busy if it has more than this share of all pages, so there are fewer than a thousand busy hosts.
BUSY_SHARE = 0.001


def address(url: Column) -> Column:
    """What follows the first "://", up to a query or fragment; empty if there is none."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^?#]*", 0)


def host_of(address: Column) -> Column:
    return F.translate(F.regexp_extract(address, r"^[^/]*", 0), CAPITALS, CAPITALS.lower())


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` of each ``url``; both are empty without "://"."""
    parts = pages.select("page_id", address(F.col("url")).alias("address")).withColumn("host", host_of(F.col("address")))
    return parts.select("page_id", "host", F.substring("address", F.length("host") + 1, F.length("address")).alias("path"))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and the ``rules`` for it or a domain above it, each with its length, text, path and verdict."""
    domains = F.transform(
        F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), ".")
    )
    parts = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct(F.length("rule").alias("length"), "rule", F.expr("substring(rule, instr(rule, '/'))").alias("path"), "verdict").alias("found"),
    )
    return (
        hosts.select("host", F.split("host", r"\.").alias("labels")).select("host", F.explode(domains).alias("domain"))
        .join(parts, "domain").groupBy("host").agg(F.collect_list("found").alias("rules"))
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts as ``source``, ``target`` and their number; a relative link stays on its host."""
    links = pages.select(host_of(address(F.col("url"))).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
    outside = F.when(F.col("link").startswith("//"), F.concat(F.lit(":"), F.col("link"))).when(F.col("link").rlike(r"(?i)^https?://"), F.col("link"))
    target = F.when(outside.isNull(), F.col("source")).otherwise(host_of(address(outside)))
    return links.select("source", target.alias("target")).where("source <> '' AND target <> ''").groupBy("source", "target").count()


def spread_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along ``links`` and of distrust against them.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``seed``; the seeds of a kind are what it
    restarts from. A host from which nothing leads on keeps its score. Rounds go on until no host's
    score moves by more than SETTLED; what moves shrinks by FOLLOW a round, so their number grows with the
    logarithm of the seeds. Each round is written out.
    """
    ways = links.selectExpr("'trust' AS kind", "source AS host", "target AS next", "count").union(
        links.selectExpr("'distrust'", "target", "source", "count")
    )
    totals = ways.groupBy("kind", "host").agg(F.sum("count").alias("total"))
    share = F.col("count") / F.col("total")
    ways = kept_table(ways.join(totals, ["kind", "host"]).select("kind", "host", "next", share.alias("share")), "host-links")
    scores = kept_table(seeds.select("kind", "host", "seed", F.col("seed").alias("score")), "host-scores")
    change = SETTLED + 1
    while change > SETTLED:
        moved = scores.where("score > 0").join(ways, ["kind", "host"], "left").select(
            "kind", F.coalesce("next", "host").alias("host"), F.lit(0.0).alias("seed"), F.lit(0.0).alias("score"),
            (F.col("score") * F.coalesce("share", F.lit(1.0))).alias("gain"),
        )
        after = (
            scores.withColumn("gain", F.lit(0.0)).union(moved).groupBy("kind", "host")
            .agg(F.sum("seed").alias("seed"), F.sum("score").alias("before"), F.sum("gain").alias("gain"))
            .withColumn("score", (1 - FOLLOW) * F.col("seed") + FOLLOW * F.col("gain"))
        )
        after = kept_table(after, "host-scores")
        change = after.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
        scores = after.select("kind", "host", "seed", "score")
    return scores.select("kind", "host", "score")


def with_host_facts(pages: DataFrame, facts: DataFrame, busy: DataFrame) -> DataFrame:
    """``pages`` with the columns of ``facts`` (one row a host, or none) for their ``host``.

    The facts on ``busy`` hosts, of which there are few, go to every task, so that no task has to take
    all pages of one host.
    """
    known = F.broadcast(busy.join(facts, "host", "left"))
    others = pages.join(F.broadcast(busy), "host", "left_anti").join(facts, "host", "left")
    return pages.join(known, "host").unionByName(others)


def judged_pages(pages: DataFrame, rules: DataFrame, least: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` ("allow" or "block") of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``rule`` ("domain/path") and ``verdict``.
    A rule fits pages of its domain and the domains below it whose path starts with the rule's; the
    longest fitting one decides. Where none fits, the host decides: its share of pages that are blocked,
    after distrust has spread, less the share that is allowed, blocks it from ``least`` on. A host
    that no score has reached, and a page without a host, is allowed. Null HTML has no links.
    """
    parts = with_host_and_path(pages)
    hosts = kept_table(parts.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    busy = hosts.where(F.col("pages") > BUSY_SHARE * (hosts.agg(F.sum("pages")).first()[0] or 0)).select("host")
    found = with_host_facts(parts, kept_table(host_rules(hosts, rules), "host-rules"), busy)
    fitting = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    ruled = kept_table(found.select("page_id", "host", "path", fitting.alias("found")), "ruled-pages")
    decided = ruled.where("found IS NOT NULL").groupBy(
        F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host"
    ).agg(F.count("*").cast("double").alias("seed"))
    scores = spread_scores(decided, host_links(pages))
    signed = F.when(F.col("kind") == "distrust", F.col("score")).otherwise(-F.col("score"))
    blocked = (
        scores.groupBy("host").agg(F.sum(signed).alias("distrust")).join(hosts, "host")
        .select("host", (F.col("distrust") >= least * F.col("pages")).alias("blocked"))
    )
    by_host = F.when(F.col("blocked"), "block").otherwise("allow")
    return with_host_facts(ruled, kept_table(blocked, "host-verdicts"), busy).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict")
    )
