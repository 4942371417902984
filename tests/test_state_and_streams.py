"""Stateful jobs: restartable streams, idempotent loads, resumable batch, ordered helpers across partitions."""

import json
import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstat.operators.relational import lag_ordered, rows_at_positions
from shopstat.plans import batch, shop
from shopstat.sources.tables import read_table
from shopstat.streaming.upsert import run_latest_state


def _feed_brute_force(base):
    t = pq.read_table(f"{base}/purchase_feed.parquet").to_pandas()
    best = {}
    for lid, p in zip(t.line_id, t.payload):
        try:
            o = json.loads(p)
        except (TypeError, ValueError):
            continue
        if not isinstance(o, dict) or not isinstance(o.get("transaction_id"), str) or not o["transaction_id"]:
            continue
        if any(not isinstance(o.get(f), (int, float)) or isinstance(o.get(f), bool) for f in ("subtotal", "discount", "total")):
            continue
        if not isinstance(o.get("items"), list):
            continue
        try:
            datetime.fromisoformat(o["timestamp"])
            upd = datetime.fromisoformat(o["updated_at"])
        except (TypeError, ValueError):
            continue
        k = (upd, lid)
        if o["transaction_id"] not in best or best[o["transaction_id"]][0] < k:
            best[o["transaction_id"]] = (k, o)
    return best


def _split_feed(spark, base, parts):
    """A copy of the feed table split into several files by line id, to stream them one at a time."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = read_table(spark, base, "purchase_feed")
    bounds = feed.agg(F.min("line_id"), F.max("line_id")).collect()[0]
    step = (bounds[1] - bounds[0]) // parts + 1
    files = []
    for i in range(parts):
        lo = bounds[0] + i * step
        chunk = feed.filter((F.col("line_id") >= lo) & (F.col("line_id") < lo + step)).toPandas()
        path = f"{folder}/part{i}"
        chunk.to_parquet(path + ".parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
        files.append(path + ".parquet")
    return folder, files


def test_state_is_merged_only_from_several_batches(spark, tmp_path):
    """Keys that repeat in a batch, over batches, or are null keep one row each, however many batches there were."""
    schema = "id STRING, at INT, what STRING"
    batches = [[("a", 1, "old"), ("a", 2, "new"), (None, 1, "x"), (None, 2, "y"), ("b", 5, "kept")], [("a", 3, "newest"), ("b", 4, "late")]]
    wanted = [{("a", "new"), (None, "y"), ("b", "kept")}, {("a", "newest"), (None, "y"), ("b", "kept")}]
    for rows, want, merges in zip(batches, wanted, (False, True)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rows")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/rows")
        state = run_latest_state(stream, "id", ["at"], f"{tmp_path}/state", f"{tmp_path}/checkpoint")
        assert ("Exchange" in state._jdf.queryExecution().executedPlan().toString()) == merges
        found = [(r.id, r.what) for r in state.collect()]
        assert len(found) == len(want) and set(found) == want


def test_session_index_reload_is_idempotent(spark, small):
    first = sorted(map(tuple, shop.load_session_index(spark, small).collect()))
    second = sorted(map(tuple, shop.load_session_index(spark, small).collect()))
    assert first == second
    hist = shop.user_session_history(spark, small).collect()
    assert [r.row_key for r in hist] == sorted(r.row_key for r in hist)
    assert all(r.row_key.startswith(shop.KIOSK_USER + "#") for r in hist)


def test_batch_refresh_resumes_and_is_idempotent(spark, small):
    first = {r.result_name: r.rows for r in batch.shop_batch_refresh(spark, small).collect()}
    again = {r.result_name: r.rows for r in batch.shop_batch_refresh(spark, small).collect()}
    assert first == again
    assert first["product_affinity_top_pairs"] == shop.product_affinity_top_pairs(spark, small).count()


def test_reload_tables_keeps_every_row(spark, small):
    out = {r.table_name: r.rows_written for r in batch.reload_shop_tables(spark, small).collect()}
    for name, n in out.items():
        assert n == pq.ParquetFile(f"{small}/{name}.parquet").metadata.num_rows


def test_lag_and_positions_cross_partitions(spark):
    rows = [("a", i, float(i)) for i in range(300)] + [("b", i, float(-i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k STRING, t INT, v DOUBLE").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        lagged = {(r.k, r.t): r.prev for r in lag_ordered(df, ["k"], ["t"], "v", "prev").collect()}
        picked = {r.pos: (r.k, r.t) for r in rows_at_positions(df, ["k", "t"], positions=[0, 299, 300], stride=100,
                                                                  start=100).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert lagged[("a", 0)] is None and lagged[("b", 0)] is None
    assert all(lagged[("a", i)] == float(i - 1) for i in range(1, 300))
    assert all(lagged[("b", i)] == float(-(i - 1)) for i in range(1, 200))
    assert picked == {0: ("a", 0), 100: ("a", 100), 200: ("a", 200), 299: ("a", 299), 300: ("b", 0), 400: ("b", 100)}


def test_index_counts_equal_counts_over_the_built_index(spark, odd):
    from shopstat.operators import commerce as C

    sessions = read_table(spark, odd, "web_sessions")
    direct = {tuple(r) for r in C.index_rows_per_user(sessions).collect()}
    built = {tuple(r) for r in C.sessions_per_user(C.session_index(sessions)).collect()}
    assert direct == built
