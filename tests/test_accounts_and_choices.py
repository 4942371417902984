"""Forecasts that must not look ahead, checks of purchases, attribution, pairs of long baskets, model terms and folds."""

import datetime as dt
import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstat.operators import forecast, reconcile
from shopstat.operators.commerce import sessions_to_transactions, unordered_pair_counts
from shopstat.operators.history import attributed_revenue, purchase_pages
from shopstat.operators.profile import box_summary
from shopstat.operators.terms import TermList
from shopstat.plans import accounts, model_choice, players
from shopstat.sources.tables import SCHEMAS, read_table

DAY = dt.datetime(2025, 12, 1)
SESSION = "session_id STRING, user_id STRING, start_time TIMESTAMP_NTZ, referrer STRING, ingested_at TIMESTAMP_NTZ"


def test_forecasts_do_not_look_ahead(spark, medium):
    purchases, sessions, products = (read_table(spark, medium, t) for t in ("purchases", "web_sessions", "products"))
    later = purchases.where(F.col("timestamp") >= F.lit(DAY))
    moved = later.withColumn("user_id", F.lit("user_000000001")).withColumn("total", F.lit(9e6)).withColumn("transaction_id", F.concat(F.lit("x"), "transaction_id"))
    changed = purchases.where(F.col("timestamp") < F.lit(DAY)).unionByName(moved)
    known = sessions.where(F.col("ingested_at") < F.lit(DAY))
    more = known.unionByName(sessions.limit(500).withColumn("ingested_at", F.lit(DAY)).withColumn("user_id", F.lit("user_000000002")))
    before = {r.user_id: (r.purchases_before, r.probability) for r in forecast.repeat_purchases(purchases, sessions, DAY).collect()}
    after = {r.user_id: (r.purchases_before, r.probability) for r in forecast.repeat_purchases(changed, more, DAY).collect()}
    assert before == after and all(0 <= p <= 1 for _, p in before.values())
    stock = {r.product_id: (r.sold_before, r.forecast, r.reorder) for r in forecast.restocking(products, purchases, DAY).collect()}
    assert stock == {r.product_id: (r.sold_before, r.forecast, r.reorder) for r in forecast.restocking(products, changed, DAY).collect()}
    assert len(stock) == products.count() and all(f >= 0 and r >= 0 for _, f, r in stock.values())
    none = forecast.repeat_purchases(purchases.where(F.col("timestamp") >= F.lit(DAY - dt.timedelta(days=20))), sessions, DAY)
    assert {r.probability for r in none.collect()} == {0.5}


def test_repeat_purchases_beat_chance(spark, medium):
    rows = accounts.repeat_purchase_forecast(spark, medium).toPandas()
    yes, no = rows[rows.bought_again].probability.to_numpy(), rows[~rows.bought_again].probability.to_numpy()
    assert (yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2 > 0.5


def test_busy_and_idle_shoppers_pages(spark):
    start = dt.datetime(2025, 3, 1)
    rows = [(f"t{i:04d}", "a", start + dt.timedelta(minutes=7 * (i * 37 % 500)) if i % 50 else None, 1.0, "shipped") for i in range(503)]
    rows += rows[:9] + [("z", None, start, 1.0, "shipped"), ("y", "stranger", start, 1.0, "shipped")]
    bought = spark.createDataFrame(rows, "transaction_id STRING, user_id STRING, timestamp TIMESTAMP_NTZ, total DOUBLE, status STRING")
    pages = purchase_pages(spark.createDataFrame([("a",), ("b",), ("a",)], "user_id STRING"), bought).collect()
    own = sorted((r.page, [p.transaction_id for p in r.purchases]) for r in pages if r.user_id == "a")
    want = [t for t, *_ in sorted(set(rows[:503]), key=lambda r: (r[2] is None, r[2] or start, r[0]))]
    assert [len(p) for _, p in own] == [100] * 5 + [3] and [t for _, p in own for t in p] == want
    assert [(r.page, r.pages, r.purchases) for r in pages if r.user_id == "b"] == [(1, 1, [])] and len(pages) == 7


def test_purchases_are_credited_past_direct_visits(spark):
    def at(hour, minute=0):
        return dt.datetime(2025, 5, 1) + dt.timedelta(hours=hour, minutes=minute)

    sessions = [
        ("s1", "u", at(1), "email", at(30)), ("s2", "u", at(1), "ad_campaign", at(30)), ("s3", "u", at(1, 5), "direct", at(30)),
        ("s4", "u", at(90), None, at(99)), ("s5", "v", at(2), "direct", at(30)), ("s6", None, at(3), "direct", at(30)),
        ("s7", "u", at(1), "direct", at(30)), ("s8", "u", at(95), "search_engine", at(99)), ("s3", "u", at(1, 5), "email", at(29)),
    ]
    bought = [(f"t{i}", f"s{i}", float(i)) for i in range(1, 10)]
    found = attributed_revenue(spark.createDataFrame(bought, "transaction_id STRING, session_id STRING, total DOUBLE"), spark.createDataFrame(sessions, SESSION))
    assert {r.transaction_id: (r.touch_session_id, r.source) for r in found.collect()} == {
        "t1": ("s1", "email"), "t2": ("s2", "ad_campaign"), "t3": ("s2", "ad_campaign"), "t4": ("s2", "ad_campaign"),
        "t5": (None, "direct"), "t6": (None, "direct"), "t7": (None, "direct"), "t8": ("s8", "search_engine"), "t9": (None, "direct"),
    }


def test_each_check_of_a_purchase(spark):
    def purchase(name, items, subtotal, discount, total):
        return name, f"s{name}", None, None, items, subtotal, discount, total, "paypal", "shipped"

    rows = [
        purchase("good", [("a", 3, 3.335, 10.01), ("a", 1, 1.0, 1.0)], 11.01, 1.0, 10.01), purchase("line", [("a", 3, 3.335, 10.02)], 10.02, 0.0, 10.02),
        purchase("subtotal", [("a", 1, 2.0, 2.0)], 3.0, 0.0, 3.0), purchase("discount", [("a", 1, 2.0, 2.0)], 2.0, 0.41, 1.59),
        purchase("total", [("a", 1, 2.0, 2.0)], 2.0, 0.1, 2.0), purchase("cart", [("a", 1, 2.0, 2.0)], 2.0, 0.0, 2.0),
        purchase("empty", [], 0.0, 0.0, 0.0), purchase("unknown", [("a", None, 2.0, 2.0)], 2.0, 0.0, 2.0),
    ]
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    carts = [("sgood", late, [("a", 4)]), ("sgood", early, [("b", 1)]), ("scart", late, [("a", 2)]), ("sunknown", late, [("a", 1)])]
    carts += [(f"s{n}", late, [("a", 3 if n == "line" else 1)]) for n in ("line", "subtotal", "discount", "total")]
    found = reconcile.failed_checks(
        spark.createDataFrame(rows + rows[:2], SCHEMAS["purchases"]),
        spark.createDataFrame(carts, "session_id STRING, updated_at TIMESTAMP_NTZ, items ARRAY<STRUCT<product_id: STRING, quantity: BIGINT>>"),
    )
    want = [(n, n) for n in ("line", "subtotal", "discount", "total", "cart")] + [("unknown", "line"), ("unknown", "cart")]
    assert sorted((r.transaction_id, r.check) for r in found.collect()) == sorted(want)


def test_prices_are_not_rounded_before_they_are_multiplied(spark):
    row = ("s", "u", None, dt.datetime(2025, 1, 1), None, None, None, None, None, {"p": (3, 3.335)}, "converted", None, dt.datetime(2025, 1, 1))
    found = sessions_to_transactions(spark.createDataFrame([row], SCHEMAS["web_sessions"])).first()
    assert found["items"][0].subtotal == 10.01 and float(found.subtotal) == 10.01


def test_pairs_of_long_baskets(spark):
    rng = np.random.default_rng(1)
    baskets = [[f"p{i}" for i in rng.integers(0, 40, n)] for n in (0, 1, 2, 99, 100, 101, 350)]
    rows = [(f"t{i}", [(p, 1, 1.0, 1.0) for p in b]) for i, b in enumerate(baskets)]
    found = unordered_pair_counts(spark.createDataFrame(rows, "transaction_id STRING, items ARRAY<STRUCT<product_id: STRING, quantity: BIGINT, unit_price: DOUBLE, subtotal: DOUBLE>>"))
    want = Counter(tuple(sorted(p)) for b in baskets for p in itertools.combinations(b, 2) if p[0] != p[1])
    assert {(r.product_A, r.product_B): r.pair_count for r in found.collect()} == dict(want)


def test_box_summary_keeps_rows_without_a_group(spark):
    rows = [("a", float(i)) for i in range(9)] + [(None, float(i)) for i in range(5)]
    found = {r.g: (r.n, r.median) for r in box_summary(spark.createDataFrame(rows, "g STRING, v DOUBLE"), "v", "g").collect()}
    assert found == {"a": (9, 4.0), None: (5, 2.0)}


def test_terms_learned_once_serve_new_rows(spark):
    old = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "c")], "x DOUBLE, kind STRING")
    terms = TermList.learn(old, ["x"], ["kind"])
    assert terms.groups == {"x": ["x"], "kind": ["kind=b", "kind=c"]}
    new = spark.createDataFrame([(5.0, "c"), (6.0, "new"), (7.0, None)], "x DOUBLE, kind STRING")
    assert [tuple(r) for r in new.select(*[c.alias(n) for n, c in terms.columns.items()]).collect()] == [(5, 0, 1), (6, 0, 0), (7, 0, 0)]


def test_order_value_steps_equal_direct_fits(spark, medium):
    steps = sorted(model_choice.order_value_drivers(spark, medium).collect())
    rows = model_choice.order_value_rows(read_table(spark, medium, "purchases"), read_table(spark, medium, "web_sessions")).toPandas()
    columns = {c: [rows[c].to_numpy(float)] for c in ("units", "duration_seconds")}
    columns |= {c: [(rows[c] == level).to_numpy(float) for level in sorted(rows[c].unique())[1:]] for c in ("payment_method", "referrer", "device", "os", "weekday")}
    y, n = rows.total.to_numpy(float), len(rows)

    def fit(terms):
        x = np.column_stack([np.ones(n), *(c for t in terms for c in columns[t])])
        return float(((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()), x.shape[1]

    rss, p = fit(columns)
    sigma2, chosen = rss / (n - p), []
    for r in steps:
        if r.step:
            costs = {t: (fit([*chosen, t])[0] + 2 * fit([*chosen, t])[1] * sigma2) / n for t in columns if t not in chosen}
            assert r.term == min(costs, key=lambda t: (costs[t], t))
            chosen.append(r.term)
        rss, p = fit(chosen)
        assert (r.p, r.cp) == (p, pytest.approx((rss + 2 * p * sigma2) / n, rel=1e-8))
    worse = next((i for i in range(1, len(steps)) if steps[i].cp >= steps[i - 1].cp), len(steps))
    assert [r.chosen for r in steps] == [i < worse for i in range(len(steps))] and len(chosen) == 7


def test_salary_neighbours_equal_a_full_scan(spark, medium):
    found = {r.model: r for r in model_choice.salary_class_comparison(spark, medium).collect()}
    data = players.design(read_table(spark, medium, "player_stats")).toPandas()
    z = data[players.PREDICTORS].to_numpy(float)
    z = (z - z.mean(0)) / np.where(z.std(0) > 0, z.std(0), 1)
    high = (data.salary > data.salary.median()).to_numpy()
    import hashlib

    order = sorted(range(len(data)), key=lambda i: hashlib.md5(f"42:{data.player_id[i]}".encode()).hexdigest())
    test, train = order[: len(data) // 5], np.array(sorted(order[len(data) // 5 :], key=lambda i: data.player_id[i]))
    for k in range(1, 6):
        picked = []
        for i in test:
            near = train[np.argsort(((z[train] - z[i]) ** 2).sum(axis=1), kind="stable")[:k]]
            picked.append(high[near].sum() * 2 > k)
        r, picked, truth = found[f"knn{k}"], np.array(picked), high[test]
        assert (r.n_test, r.correct, r.picked, r.hits) == (len(test), (picked == truth).sum(), picked.sum(), (picked & truth).sum())
    assert found["logistic"].correct > len(test) / 2
