"""A hand-checkable shop: a repeated product, an unknown product, an empty basket, a refund,
two sessions of one shopper in the same minute and a shopper who never buys (all made up for the test)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopstat.operators import commerce as C
from shopstat.sources.tables import SCHEMAS


def ts(s):
    return datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    shoppers = spark.createDataFrame([
        ("u1", None, ts("2024-10-05 00:00:00"), None),
        ("u2", None, ts("2024-11-20 00:00:00"), None),
        ("u2", None, ts("2024-11-20 00:00:00"), None),
        ("u3", None, ts("2024-11-21 00:00:00"), None),
    ], SCHEMAS["shoppers"])
    products = spark.createDataFrame([
        ("p1", "one", "c1", None, 10.0, 1, True, [], ts("2024-01-01 00:00:00")),
        ("p2", "two", "c1", None, 30.0, 1, True, [], ts("2024-01-01 00:00:00")),
        ("p3", "three", "c2", None, 5.0, 1, True, [], ts("2024-01-01 00:00:00")),
    ], SCHEMAS["products"])

    def sess(sid, user, start, viewed, cart, landed="2025-03-01 00:00:00"):
        cart_map = {p: (q, pr) for p, q, pr in cart}
        return (sid, user, ts(start), ts(start), 60, None, None, viewed, [], cart_map,
                "converted" if cart else "abandoned", "direct", ts(landed))

    sessions = spark.createDataFrame([
        sess("s1", "u1", "2025-01-06 10:00:05", ["p1", "p2"], [("p1", 2, 10.0), ("p2", 1, 30.0)]),
        sess("s2", "u1", "2025-01-06 10:00:40", ["p3"], []),
        sess("s3", "u1", "2025-02-04 09:00:00", ["p1", "p2", "p3"], [("p1", 1, 10.0), ("p2", 2, 30.0), ("p3", 1, 5.0)]),
        sess("s4", "u2", "2025-02-10 12:00:00", ["p1", "p1", "p9"], [("p1", 2, 10.0), ("p9", 3, 7.0)]),
        sess("s5", "u2", "2025-02-16 08:00:00", ["p2"], []),
        sess("s6", "u3", "2025-02-17 08:00:00", ["p2"], []),
        sess("s6", "u3", "2025-02-17 08:00:00", ["p2"], [], landed="2025-02-20 00:00:00"),
    ], SCHEMAS["web_sessions"])

    def txn(tid, sid, user, day, items, total, status):
        return (tid, sid, user, ts(day + " 12:00:00"), [(p, q, u, q * u) for p, q, u in items],
                float(sum(q * u for _, q, u in items)), 0.0, float(total), "paypal", status)

    purchases = spark.createDataFrame([
        txn("t1", "s1", "u1", "2025-01-06", [("p1", 2, 10.0), ("p2", 1, 30.0)], 45, "completed"),
        txn("t2", "s3", "u1", "2025-02-04", [("p1", 1, 10.0), ("p2", 2, 30.0), ("p3", 1, 5.0)], 75, "refunded"),
        txn("t2", "s3", "u1", "2025-02-04", [("p1", 1, 10.0), ("p2", 2, 30.0), ("p3", 1, 5.0)], 75, "refunded"),
        txn("t3", "s4", "u2", "2025-02-10", [("p1", 1, 10.0), ("p1", 1, 10.0), ("p9", 3, 7.0)], 40, "shipped"),
        txn("t4", "s5", "u2", "2025-02-16", [], 0, "completed"),
    ], SCHEMAS["purchases"])
    carts = spark.createDataFrame([], SCHEMAS["carts"])
    return shoppers, products, sessions, purchases, carts


def test_sellers_revenue_segments(shop):
    shoppers, products, sessions, purchases, _ = shop
    assert [tuple(r) for r in C.top_selling_products(purchases, 5).collect()] == [
        ("p1", 5), ("p2", 3), ("p9", 3), ("p3", 1)]
    assert [(r.category_id, float(r.total_revenue)) for r in C.revenue_by_category(purchases, products).collect()] == [
        ("c1", 140.0), ("c2", 5.0)]
    assert {tuple(r) for r in C.purchase_frequency_segments(purchases).collect()} == {("2", 2)}


def test_pairs(shop):
    purchases = shop[3]
    top = [tuple(r) for r in C.product_affinity(purchases, 15).collect()]
    assert top == [("p1", "p2", 2), ("p1", "p9", 2), ("p1", "p3", 1), ("p2", "p3", 1)]
    mirrored = {tuple(r) for r in C.also_bought(purchases).collect()}
    assert mirrored == set(top) | {(b, a, n) for a, b, n in top}
    assert [tuple(r) for r in C.top_pairs_report(C.unordered_pair_counts(purchases), 2).collect()] == [
        ("p1 & p2", 2), ("p1 & p9", 2)]


def test_cohorts_trends(shop):
    shoppers, _, _, purchases, _ = shop
    assert [tuple(r) for r in C.cohort_matrix(shoppers, purchases).collect()] == [
        ("2024-10", "2025-01", 3), ("2024-10", "2025-02", 4), ("2024-11", "2025-02", 5)]
    assert [tuple(r) for r in C.monthly_trend(purchases).collect()] == [("2025-01", 1), ("2025-02", 3)]
    assert [tuple(r) for r in C.weekday_trend(purchases).collect()] == [("Mon", 2), ("Tue", 1), ("Sun", 1)]


def test_index_history_and_clv(shop):
    _, _, sessions, purchases, _ = shop
    index = C.session_index(sessions)
    history = [(r.row_key, r.session_id) for r in
               index.filter(F.col("row_key").startswith("u1#")).orderBy("row_key").collect()]
    assert history == [("u1#202501061000", "s2"), ("u1#202502040900", "s3")]
    counts = C.sessions_per_user(index)
    assert {tuple(r) for r in counts.collect()} == {("u1", 2), ("u2", 2), ("u3", 1)}
    clv = {r.user_id: (float(r.total_spent), r.session_count, r.clv_per_session)
           for r in C.customer_lifetime_value(purchases, counts).collect()}
    assert clv == {"u1": (120.0, 2, 60.0), "u2": (40.0, 2, 20.0)}


def test_funnel_counts_each_stage_alone(shop):
    _, _, sessions, purchases, carts = shop
    events = C.funnel_events(sessions, carts, purchases)
    assert [tuple(r) for r in C.funnel_conversion(events).collect()] == [("view", 3), ("purchase", 2)]


def test_sessions_to_transactions_rounds_half_up(shop):
    sessions = shop[2]
    out = {r.session_id: r for r in C.sessions_to_transactions(sessions, 0.1).collect()}
    assert set(out) == {"s1", "s3", "s4"}
    s4 = out["s4"]
    assert [i.product_id for i in s4.items] == ["p1", "p9"]
    assert float(s4.subtotal) == 41.0 and float(s4.discount) == 4.1 and float(s4.total) == 36.9
