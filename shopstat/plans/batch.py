"""Loading and refresh jobs: served table copies, the purchase state merge and the nightly batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat import workspace
from shopstat.functions.columns import money
from shopstat.operators.commerce import unique_purchases
from shopstat.plans import shop
from shopstat.sources.tables import read_table, schema_of, table_path
from shopstat.streaming.jobs import ingest_purchase_feed

SERVED_TABLES = ["shoppers", "categories", "products", "purchases"]


def reload_shop_tables(spark: SparkSession, base: str, tables=tuple(SERVED_TABLES)) -> DataFrame:
    """Replace each served table in full with the input read under its declared schema.

    Each table is written as a new version and only then made current, so a
    failure leaves the previous copy in service. Rows are copied unchanged,
    repeats included, so reloading the same input gives the same tables.
    """
    rows = []
    for name in tables:
        df = read_table(spark, base, name)
        path = workspace.write_version(df, workspace.job_dir(spark, "served", name, source=base))
        rows.append((name, spark.read.schema(schema_of(name)).parquet(path).count()))
    return spark.createDataFrame(rows, "table_name STRING, rows_written BIGINT")


def purchase_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the feed's newest records into the exported purchases; the feed wins per transaction.

    Written as a new version of the purchase state table; rerunning on the same
    inputs writes an identical version.
    """
    cols = ["transaction_id", "user_id", "timestamp", "total", "status"]
    table = unique_purchases(read_table(spark, base, "purchases"), ["user_id", "timestamp", "total", "status"]).select(
        "transaction_id", "user_id", "timestamp", money(F.col("total")).alias("total"), "status"
    )
    feed = ingest_purchase_feed(spark, base).select(*cols)
    merged = (
        table.join(feed.select("transaction_id"), "transaction_id", "left_anti").withColumn("source", F.lit("table"))
        .unionByName(feed.withColumn("source", F.lit("feed")))
    )
    path = workspace.write_version(merged, workspace.job_dir(spark, "tables", "purchase_state", source=base))
    return spark.read.parquet(path)


INPUTS = ("shoppers", "categories", "products", "web_sessions", "purchases", "carts")
ANALYSES = [
    ("also_bought_pairs", shop.also_bought_pairs),
    ("product_affinity_top_pairs", shop.product_affinity_top_pairs),
    ("cohort_quantity_matrix", shop.cohort_quantity_matrix),
    ("customer_lifetime_value", shop.customer_lifetime_value),
    ("funnel_stage_users", shop.funnel_stage_users),
    ("monthly_transaction_trend", shop.monthly_transaction_trend),
    ("weekday_transaction_trend", shop.weekday_transaction_trend),
]


def shop_batch_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Nightly batch: loaders first, then every analysis writes its result folder.

    Each finished step leaves a marker holding its row count. A rerun skips
    marked steps and finishes the rest, so a stopped run resumes and a
    completed run changes nothing until the input tables change.
    """
    inputs = workspace.content_tag(spark, *(table_path(base, name) for name in INPUTS))
    done_dir = workspace.job_dir(spark, "batch", f"done-{inputs}", source=base)

    def step(name: str, run) -> int:
        marker = f"{done_dir}/{name}"
        text = workspace.read_text_file(spark, marker)
        if text is not None:
            return int(text)
        rows = run()
        workspace.mark_done(spark, marker, str(rows))
        return rows

    step("reload_shop_tables", lambda: reload_shop_tables(spark, base).count())
    step("load_session_index", lambda: shop.load_session_index(spark, base).count())
    out = [(name, step(name, lambda fn=fn: fn(spark, base).count())) for name, fn in ANALYSES]
    return spark.createDataFrame(out, "result_name STRING, rows BIGINT")
