"""Feature invariants, TF-IDF against a direct count, exact quantiles, and the physical plans of shop jobs."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstat.operators.quantiles import exact_quantiles
from shopstat.operators.text import english_stop_words, tfidf
from shopstat.plans import models, players, shop, shop_profiles
from shopstat.sources.tables import read_table


def test_polynomial_basis_is_orthonormal(spark, medium):
    pdf = players.polynomial_terms(spark, medium).toPandas()
    B = np.column_stack([np.ones(len(pdf)) / math.sqrt(len(pdf)), pdf[["orth_1", "orth_2", "orth_3"]].to_numpy()])
    assert np.allclose(B.T @ B, np.eye(4), atol=1e-8)
    assert np.allclose(pdf.raw_2, pdf.raw_1 ** 2)


def test_design_matrix_levels(spark, small):
    pdf = players.design_matrix(spark, small).toPandas()
    assert list(pdf.columns) == ["player_id", "intercept", "hits", "walks", "years", "hits_x_walks",
                                 "league_N", "division_W"]
    assert set(pdf.league_N) <= {0.0, 1.0} and (pdf.intercept == 1.0).all()


def test_exact_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    hot = rng.normal(size=3000)
    cold = rng.exponential(size=50)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("hot", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g, vals in (("hot", hot), ("cold", cold)):
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_tfidf_matches_direct_count(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet").to_pandas()
    stops = set(english_stop_words())
    token = re.compile(r"[^\W]{2,}", re.UNICODE)
    counts = {}
    for d, text in zip(docs.doc_id, docs.text):
        toks = [t for t in token.findall((text or "").lower()) if t not in stops]
        counts[d] = Counter(toks)
    total = Counter()
    dfreq = Counter()
    for c in counts.values():
        total.update(c)
        dfreq.update(set(c))
    vocab = sorted(total, key=lambda t: (-total[t], t))[:500]
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + dfreq[t])) + 1 for t in vocab}
    want = {}
    for d, c in counts.items():
        w = {t: c[t] * idf[t] for t in vocab if c[t]}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            want[(d, t)] = v / norm
    got = {(r.doc_id, r.term): r.weight for r in models.tfidf_vectors(spark, small).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_tfidf_shuffles_documents_once(spark):
    # the first document comes in two rows
    docs = spark.createDataFrame([(1, "Tea, and"), (1, "tea cake"), (2, "cake"), (3, None), (4, "the a b")], "doc_id LONG, text STRING")
    found = tfidf(docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    tea, cake = 2 * (math.log(6 / 2) + 1), math.log(6 / 3) + 1  # n counts rows
    want = {(1, "tea"): tea / math.hypot(tea, cake), (1, "cake"): cake / math.hypot(tea, cake), (2, "cake"): 1.0}
    assert {(r.doc_id, r.term): r.weight for r in found.collect()} == pytest.approx(want)
    assert tfidf(docs.filter("doc_id > 2")).collect() == []


def test_approx_quantiles_within_rank_error(spark, medium):
    p = pq.read_table(f"{medium}/purchases.parquet").to_pandas().drop_duplicates("transaction_id")
    vals = np.sort(p.total.dropna().to_numpy())
    n = len(vals)
    for r in shop_profiles.approx_purchase_total_quantiles(spark, medium).collect():
        ranks = np.nonzero(vals == r.total)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - r.probability * n)) <= 0.01 * n + 1


def test_approx_funnel_within_five_percent(spark, medium):
    exact = {r.event: r.users for r in shop.funnel_event_log(spark, medium).groupBy("event").agg(
        F.count_distinct("user_id").alias("users")).collect()}
    approx = {r.event: r.users for r in shop.approx_funnel_stage_users(spark, medium).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[e] - exact[e]) <= 0.05 * exact[e] for e in exact)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, small):
    plan = _plan(shop.top_selling_products(spark, small))
    assert "ReadSchema: struct<transaction_id:string,items:array<struct<product_id:string,quantity:bigint>>>" in plan
    hist = _plan(shop.user_session_history(spark, small))
    assert "StringStartsWith(row_key,user_000000000#)" in hist


@pytest.mark.parametrize("job", [shop.product_affinity_top_pairs, shop.cohort_quantity_matrix,
                                 shop.customer_lifetime_value, shop.funnel_stage_users, shop.browsed_together_pairs,
                                 shop.sessions_to_transactions, shop.revenue_by_category])
def test_shop_jobs_run_without_python_udfs(spark, small, job):
    df = job(spark, small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in _plan(df) and "ArrowEvalPython" not in _plan(df)


def test_reading_uses_declared_schema(spark, small):
    s = read_table(spark, small, "web_sessions")
    assert s.schema["cart_contents"].dataType.simpleString() == "map<string,struct<quantity:bigint,price:double>>"
    assert s.schema["start_time"].dataType.simpleString() == "timestamp_ntz"
