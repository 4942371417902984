"""Jobs whose results are nested or stateful, against direct Python computations over the same rows."""

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopstat.functions import distributions as D
from shopstat.plans import batch, players, shop


def _table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _current_sessions(base):
    best = {}
    for r in _table(base, "web_sessions"):
        k = r["session_id"]
        if k not in best or best[k]["ingested_at"] < r["ingested_at"]:
            best[k] = r
    return best


def _cents(x):
    return Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sessions_to_transactions(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.session_id: r for r in shop.sessions_to_transactions(spark, base, 0.1).collect()}
    want = {}
    for sid, r in _current_sessions(base).items():
        if r["conversion_status"] != "converted":
            continue
        cart = dict(r["cart_contents"] or [])  # a key stored twice keeps its last entry
        lines = [(p, v["quantity"], v["price"], (Decimal(str(v["price"])) * v["quantity"]).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_UP)) for p, v in sorted(cart.items())]
        sub = sum((x[3] for x in lines), Decimal("0.00"))
        disc = (sub * Decimal("0.1")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want[sid] = (r["end_time"], [(p, q, pr, float(s)) for p, q, pr, s in lines], sub, disc, sub - disc)
    assert set(got) == set(want)
    for sid, (ts, lines, sub, disc, total) in want.items():
        g = got[sid]
        assert g.timestamp == ts
        assert [tuple(i) for i in g.items] == lines
        assert (g.subtotal, g.discount, g.total) == (sub, disc, total)


def test_shopper_purchase_lookup(spark, odd):
    got = {r.user_id: r for r in shop.shopper_purchase_lookup(spark, odd).collect()}
    users = {r["user_id"] for r in _table(odd, "shoppers")}
    seen, per_user = set(), defaultdict(list)
    for r in _table(odd, "purchases"):
        if r["transaction_id"] in seen:
            continue
        seen.add(r["transaction_id"])
        if r["user_id"] in users:
            per_user[r["user_id"]].append(r)
    assert set(got) == users
    for u in users:
        lst = sorted(per_user[u], key=lambda r: (r["timestamp"] is None, r["timestamp"] or dt.datetime.min,
                                                 r["transaction_id"]))
        assert got[u].purchase_count == len(lst)
        assert [p.transaction_id for p in got[u].purchases] == [r["transaction_id"] for r in lst]


def test_session_index_cells_format(spark, small):
    cells = shop.session_index_cells(spark, small).collect()
    history = {r.row_key: r for r in shop.user_session_history(spark, small).collect()}
    assert {c.row_key for c in cells} == set(history)
    for c in cells:
        row = history[c.row_key]
        value = getattr(row, c.qualifier)
        if isinstance(value, dt.datetime):
            text = value.strftime("%Y-%m-%dT%H:%M:%S")
            if value.microsecond:
                text += "." + f"{value.microsecond:06d}".rstrip("0")
            assert c.value == text
        else:
            assert c.value == str(value)
    assert all(c.value is not None for c in cells)


def _valid_feed(base):
    best = {}
    for r in _table(base, "purchase_feed"):
        try:
            o = json.loads(r["payload"])
        except (TypeError, ValueError):
            continue
        if not isinstance(o, dict) or not isinstance(o.get("transaction_id"), str) or not o["transaction_id"]:
            continue
        if any(not isinstance(o.get(f), (int, float)) or isinstance(o.get(f), bool)
               for f in ("subtotal", "discount", "total")) or not isinstance(o.get("items"), list):
            continue
        try:
            ts = dt.datetime.fromisoformat(o["timestamp"])
            upd = dt.datetime.fromisoformat(o["updated_at"])
        except (TypeError, ValueError):
            continue
        key = (upd, r["line_id"])
        if o["transaction_id"] not in best or best[o["transaction_id"]][0] < key:
            best[o["transaction_id"]] = (key, ts, o)
    return best


def test_purchase_state_upsert(spark, small):
    feed = _valid_feed(small)
    table = {r["transaction_id"]: r for r in _table(small, "purchases")}
    got = {r.transaction_id: r for r in batch.purchase_state_upsert(spark, small).collect()}
    assert set(got) == set(feed) | set(table)
    for tx, r in got.items():
        if tx in feed:
            assert r.source == "feed" and r.status == feed[tx][2]["status"]
        else:
            assert r.source == "table" and r.total == _cents(table[tx]["total"])
    again = {r.transaction_id: tuple(r) for r in batch.purchase_state_upsert(spark, small).collect()}
    assert again == {k: tuple(v) for k, v in got.items()}


def _design(base):
    import pandas as pd

    df = pd.DataFrame(_table(base, "player_stats"))
    df = df[df.salary.notna()].copy()
    df["league_N"] = (df.league == "N").astype(float)
    df["division_W"] = (df.division == "W").astype(float)
    df["new_league_N"] = (df.new_league == "N").astype(float)
    import hashlib

    df["fold"] = [math.floor(int(hashlib.md5(f"42:{p}".encode()).hexdigest()[:8], 16) / 2**32 * 5) for p in df.player_id]
    return df


def test_cross_validation_scores(spark, medium):
    df = _design(medium)
    X = df[players.PREDICTORS].to_numpy(float)
    y = df.salary.to_numpy(float)
    errs = {"ols": [], "intercept_only": []}
    for f in range(5):
        tr, te = df.fold.to_numpy() != f, df.fold.to_numpy() == f
        X1 = np.column_stack([np.ones(tr.sum()), X[tr]])
        beta = np.linalg.lstsq(X1, y[tr], rcond=None)[0]
        pred = np.column_stack([np.ones(te.sum()), X[te]]) @ beta
        errs["ols"].append(float(((pred - y[te]) ** 2).mean()))
        errs["intercept_only"].append(float(((y[tr].mean() - y[te]) ** 2).mean()))
    got = {(r.model, r.statistic): r.value for r in players.cross_validation_scores(spark, medium).collect()}
    for m, e in errs.items():
        for i, v in enumerate(e):
            assert got[(m, f"fold{i}")] == pytest.approx(v, rel=1e-7)
        assert got[(m, "mean")] == pytest.approx(np.mean(e), rel=1e-7)
        assert got[(m, "se")] == pytest.approx(np.std(e) / math.sqrt(5), rel=1e-7)


def test_prediction_intervals(spark, medium):
    df = _design(medium)
    x, y = df.hits.to_numpy(float), df.salary.to_numpy(float)
    X = np.column_stack([np.ones(len(x)), x])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    n = len(y)
    s = math.sqrt(((y - X @ beta) ** 2).sum() / (n - 2))
    inv = np.linalg.inv(X.T @ X)
    t = D.t_ppf(0.975, n - 2)
    got = {r.player_id: r for r in players.prediction_intervals(spark, medium).collect()}
    for pid, hits in zip(df.player_id, x):
        v = np.array([1.0, hits])
        h = float(v @ inv @ v)
        fit = float(v @ beta)
        r = got[pid]
        assert r.fit == pytest.approx(fit, rel=1e-9)
        assert r.ci_upper - r.fit == pytest.approx(t * s * math.sqrt(h), rel=1e-7)
        assert r.pi_upper - r.fit == pytest.approx(t * s * math.sqrt(1 + h), rel=1e-7)


def _ols_rss(X, y):
    X1 = np.column_stack([np.ones(len(y)), X]) if X.size else np.ones((len(y), 1))
    beta = np.linalg.lstsq(X1, y, rcond=None)[0]
    return float(((y - X1 @ beta) ** 2).sum())


def test_mallows_cp_and_forward_selection(spark, medium):
    df = _design(medium)
    y = df.salary.to_numpy(float)
    n = len(y)
    full = _ols_rss(df[players.PREDICTORS].to_numpy(float), y)
    sigma2 = full / (n - len(players.PREDICTORS) - 1)

    def cp(terms):
        return (_ols_rss(df[terms].to_numpy(float), y) + 2 * (len(terms) + 1) * sigma2) / n

    got = {r.subset: r for r in players.mallows_cp(spark, medium).collect()}
    for t in players.PREDICTORS:
        assert got[t].cp == pytest.approx(cp([t]), rel=1e-8)
    chosen, current, steps = [], cp([]), [(0, None)]
    rest = sorted(players.PREDICTORS)
    while rest:
        best = min(rest, key=lambda t: (cp(chosen + [t]), t))
        value = cp(chosen + [best])
        if not value < current:
            break
        chosen.append(best)
        rest.remove(best)
        current = value
        steps.append((len(chosen), best))
    assert [(r.step, r.term) for r in players.forward_stepwise_selection(spark, medium).orderBy("step").collect()] == steps


def test_nested_anova(spark, medium):
    df = _design(medium)
    y = df.salary.to_numpy(float)
    small = _ols_rss(df[["hits", "walks"]].to_numpy(float), y)
    large = _ols_rss(df[["hits", "walks", "years", "c_runs", "division_W"]].to_numpy(float), y)
    n = len(y)
    f = ((small - large) / 3) / (large / (n - 6))
    got = {r.model: r for r in players.nested_model_anova(spark, medium).collect()}
    assert got["large"].f == pytest.approx(f, rel=1e-8)
    assert got["large"].p_value == pytest.approx(D.f_sf(f, 3, n - 6), rel=1e-8)
    assert got["small"].f is None


def test_ridge_grid_search(spark, medium):
    df = _design(medium)
    X = df[players.PREDICTORS].to_numpy(float)
    y = df.salary.to_numpy(float)
    folds = df.fold.to_numpy()
    got = {r["lambda"]: r for r in players.grid_search_tuning(spark, medium).collect()}
    for lam in players.RIDGE_GRID:
        errs = []
        for f in range(5):
            tr, te = folds != f, folds == f
            mu, sd = X[tr].mean(0), X[tr].std(0)
            Z = (X[tr] - mu) / sd
            b = np.linalg.solve(Z.T @ Z / tr.sum() + lam * np.eye(X.shape[1]), Z.T @ (y[tr] - y[tr].mean()) / tr.sum())
            pred = y[tr].mean() + ((X[te] - mu) / sd) @ b
            errs.append(float(((pred - y[te]) ** 2).mean()))
        assert got[lam].mean_mse == pytest.approx(np.mean(errs), rel=1e-7)
        assert got[lam].std_mse == pytest.approx(np.std(errs), rel=1e-6)


def test_principal_components_regression(spark, medium):
    df = _design(medium)
    X = df[players.PREDICTORS].to_numpy(float)
    y = df.salary.to_numpy(float)
    Z = (X - X.mean(0)) / X.std(0)
    vals, vecs = np.linalg.eigh(Z.T @ Z / len(Z))
    vecs = vecs[:, np.argsort(vals)[::-1]]
    got = {r.k: r for r in players.principal_components_regression(spark, medium).collect()}
    for k in (1, 5, 19):
        T = Z @ vecs[:, :k]
        assert got[k].train_mse == pytest.approx(_ols_rss(T, y) / len(y), rel=1e-7)
