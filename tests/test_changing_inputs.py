"""Tables stored as folders, result files with damage, inputs that change between runs, and crowded neighbours."""

import datetime
import json

import numpy as np
from pyspark.sql import functions as F

from shopstat import workspace
from shopstat.operators.commerce import session_index
from shopstat.operators.neighbors import knn_join
from shopstat.plans import shop
from shopstat.sources.increments import segments
from shopstat.sources.tables import read_table
from tests.helpers import rows


def test_session_history_follows_new_sessions(spark, small, tmp_path):
    base, table = str(tmp_path), f"{tmp_path}/web_sessions.parquet"
    sessions = spark.read.parquet(f"{small}/web_sessions.parquet")
    sessions.limit(50).coalesce(1).write.parquet(table)
    few = shop.user_session_history(spark, base).count()
    sessions.coalesce(1).write.mode("append").parquet(table)
    counts = {r.user_id: r.session_count for r in shop.sessions_per_user(spark, base).collect()}
    assert few < shop.user_session_history(spark, base).count() == counts[shop.KIOSK_USER]


def test_nearest_rows_among_many_equal_ones(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([np.full(3000, 0.5), rng.random(9000).round(4)])
    train = spark.createDataFrame([(i, i, float(v)) for i, v in enumerate(values)], "id LONG, row LONG, x DOUBLE")
    asked = [0.0, 0.5, 0.50001, 1.0, 2.0]
    queries = spark.createDataFrame(list(enumerate(asked)), "q LONG, x DOUBLE")
    found = knn_join(train, queries, ["x"], 3, ["id"], ["q"], ["row"]).collect()
    for q, x in enumerate(asked):
        want = sorted(range(len(values)), key=lambda i: ((x - values[i]) ** 2, i))[:3]
        assert [r.nn_row for r in sorted(found, key=lambda r: r.rank) if r.q == q] == want


def test_nearest_rows_where_the_grid_is_nearly_empty(spark):
    """Features that go together leave most cells empty; repeated rows and keys count as often as they come."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=3000).round(2)
    points = np.column_stack([x, x + rng.normal(scale=0.01, size=3000).round(3)])
    points = np.concatenate([points, points[:40]])
    asked = [("a", 0.0, 0.0), ("b", 3.0, -3.0), ("c", -9.0, 0.5), ("d", 0.1, 0.2), ("d", 0.1, 0.2), ("e", 1.0, 1.0), ("e", -1.0, 4.0)]
    train = spark.createDataFrame([(i, i, float(a), float(b)) for i, (a, b) in enumerate(points)], "id LONG, row LONG, x DOUBLE, y DOUBLE")
    queries = spark.createDataFrame(asked, "q STRING, x DOUBLE, y DOUBLE")
    found = knn_join(train, queries, ["x", "y"], 4, ["id"], ["q"], ["row"])
    # two shuffles to give each row its bound, two to meet the training rows, one to rank
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 5
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.q, r.rank)):
        got.setdefault(r.q, []).append(r.nn_row)
    for q in "abcde":
        near = sorted(((a - x) ** 2 + (b - y) ** 2, i) for name, x, y in asked if name == q for i, (a, b) in enumerate(points))
        assert got[q] == [i for _, i in near[:4]]
    assert knn_join(train, queries.limit(0), ["x", "y"], 4, ["id"], ["q"], ["row"]).collect() == []


def test_rows_without_a_feature_have_no_neighbours_and_are_none(spark):
    train = spark.createDataFrame([(0, 0, None), (1, 1, 1.0), (2, 2, float("nan")), (3, 3, 4.0)], "id LONG, row LONG, x DOUBLE")
    queries = spark.createDataFrame([("a", 3.0), ("b", None), ("c", float("nan")), (None, 0.0), ("d", float("inf"))], "q STRING, x DOUBLE")
    found = knn_join(train, queries, ["x"], 3, ["id"], ["q"], ["row"]).collect()
    assert {(r.q, r["rank"], r.nn_row) for r in found} == {("a", 1, 3), ("a", 2, 1), (None, 1, 1), (None, 2, 3), ("d", 1, 1), ("d", 2, 3)}


def test_small_session_loads_leave_the_rest_of_the_index_alone(spark, odd, tmp_path):
    base, table = str(tmp_path), f"{tmp_path}/web_sessions.parquet"
    sessions = spark.read.parquet(f"{odd}/web_sessions.parquet").orderBy("ingested_at", "session_id")
    parts = [sessions.limit(400), sessions.offset(400).limit(3), sessions.offset(403)]
    stored = workspace.job_dir(spark, "tables", "session_index_segments", source=base)
    used = []
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(table)
        got = shop.load_session_index(spark, base)
        want = session_index(read_table(spark, base, "web_sessions"))
        assert rows(got.collect()) == rows(want.collect())
        used.append([s["path"] for s in segments(spark, stored)])
    assert used[1][1:] == used[0]  # the few new rows are a segment of their own
    assert len(used[2]) == 1  # and are merged when as many more have come
    assert rows(shop.load_session_index(spark, base).collect()) == rows(got.collect())
    assert [s["path"] for s in segments(spark, stored)] == used[2]
    again = sessions.limit(5).withColumn("referrer", F.lit("later load"))  # made up: old rows that arrive again
    again.coalesce(1).write.mode("append").parquet(table)
    changed = shop.load_session_index(spark, base).filter("referrer = 'later load'")
    assert changed.count() == session_index(again).count() > 0


def test_a_stopped_load_is_taken_up_again(spark, small, tmp_path):
    base = str(tmp_path)
    spark.read.parquet(f"{small}/web_sessions.parquet").coalesce(1).write.parquet(f"{base}/web_sessions.parquet")
    stored = workspace.job_dir(spark, "tables", "session_index_segments", source=base)
    half = session_index(read_table(spark, base, "web_sessions").limit(5)).withColumn("_load", F.lit("x"))
    half.write.parquet(workspace.new_version_dir(stored))  # rows without the note that ends a load
    assert shop.load_session_index(spark, base).count() == session_index(read_table(spark, base, "web_sessions")).count()
