"""Model jobs against direct NumPy computations on the same rows."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shopstat.functions import distributions as D
from shopstat.plans import market, models, players

PRED = players.PREDICTORS


def _design(base):
    df = pq.read_table(f"{base}/player_stats.parquet").to_pandas()
    df = df[df.salary.notna()].copy()
    df["league_N"] = (df.league == "N").astype(float)
    df["division_W"] = (df.division == "W").astype(float)
    df["new_league_N"] = (df.new_league == "N").astype(float)
    return df.sort_values("player_id").reset_index(drop=True)


def _fold(pid, seed=42, k=5):
    import hashlib

    u = int(hashlib.md5(f"{seed}:{pid}".encode()).hexdigest()[:8], 16) / 2**32
    return int(math.floor(u * k))


def _ols(X, y):
    X1 = np.column_stack([np.ones(len(X)), X])
    beta, *_ = np.linalg.lstsq(X1, y, rcond=None)
    return beta, X1


@pytest.fixture(scope="module")
def design(medium):
    return _design(medium)


def test_ols_coefficients_and_inference(spark, medium, design):
    X, y = design[PRED].to_numpy(float), design.salary.to_numpy(float)
    beta, X1 = _ols(X, y)
    n, p = X1.shape
    rss = float(((y - X1 @ beta) ** 2).sum())
    se = np.sqrt(rss / (n - p) * np.diag(np.linalg.inv(X1.T @ X1)))
    got = {r.term: r for r in players.ols_coefficients(spark, medium).collect()}
    for i, t in enumerate(["intercept"] + PRED):
        assert got[t].coef == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
        assert got[t].std_err == pytest.approx(se[i], rel=1e-6)
        assert got[t].p_value == pytest.approx(D.t_two_sided_p(beta[i] / se[i], n - p), rel=1e-6, abs=1e-12)
    s = players.ols_fit_summary(spark, medium).collect()[0]
    assert s.rss == pytest.approx(rss, rel=1e-8)
    assert s.sigma2 == pytest.approx(rss / (n - p), rel=1e-8)


def test_coefficient_intervals_hold_the_values_not_rejected(spark, medium, design):
    X, y = design[PRED].to_numpy(float), design.salary.to_numpy(float)
    beta, X1 = _ols(X, y)
    n, p = X1.shape
    se = np.sqrt(((y - X1 @ beta) ** 2).sum() / (n - p) * np.diag(np.linalg.inv(X1.T @ X1)))
    got = players.coefficient_intervals(spark, medium).toPandas().set_index("term").loc[["intercept"] + PRED]
    assert np.allclose(got.coef, beta, rtol=1e-6, atol=1e-6)
    for edge in (got.ci_lower, got.ci_upper):  # at the edge of its interval, a coefficient has a p-value of 5%
        for b, e, s in zip(beta, edge, se):
            assert D.t_two_sided_p((b - e) / s, n - p) == pytest.approx(0.05, rel=1e-5)


def test_stepwise_holdout_path_is_built_on_training_rows(spark, medium, design):
    import hashlib

    u = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in design.player_id])
    train, test = design[u >= 0.2], design[u < 0.2]
    chosen = []
    got = players.stepwise_holdout_path(spark, medium).toPandas().sort_values("size")
    assert list(got["size"]) == list(range(len(PRED) + 1))
    for row in got.itertuples():
        if row.size:
            def rss(t):
                beta, X1 = _ols(train[chosen + [t]].to_numpy(float), train.salary.to_numpy(float))
                return ((train.salary - X1 @ beta) ** 2).sum()

            chosen.append(min(sorted(set(PRED) - set(chosen)), key=rss))
        beta, X1 = _ols(train[chosen].to_numpy(float), train.salary.to_numpy(float))
        held = np.column_stack([np.ones(len(test)), test[chosen].to_numpy(float)])
        assert list(row.terms) == chosen
        assert row.train_mse == pytest.approx(((train.salary - X1 @ beta) ** 2).mean(), rel=1e-6)
        assert row.test_mse == pytest.approx(((test.salary - held @ beta) ** 2).mean(), rel=1e-6)


def test_diagnostics_leverage_sums_to_p(spark, medium, design):
    diag = players.regression_diagnostics(spark, medium).toPandas()
    assert diag.leverage.sum() == pytest.approx(len(PRED) + 1, rel=1e-6)
    X, y = design[PRED].to_numpy(float), design.salary.to_numpy(float)
    _, X1 = _ols(X, y)
    h = np.diag(X1 @ np.linalg.inv(X1.T @ X1) @ X1.T)
    merged = diag.sort_values("player_id").leverage.to_numpy()
    assert np.allclose(merged, h, atol=1e-8)


def test_ridge_path_matches_closed_form(spark, medium, design):
    X, y = design[PRED].to_numpy(float), design.salary.to_numpy(float)
    Z = (X - X.mean(0)) / X.std(0)
    n = len(y)
    got = players.ridge_path(spark, medium).toPandas()
    for idx in (0, 50, 99):
        part = got[got.lambda_index == idx].set_index("term").loc[PRED]
        lam = part["lambda"].iloc[0]
        b = np.linalg.solve(Z.T @ Z / n + lam * np.eye(len(PRED)), Z.T @ (y - y.mean()) / n)
        assert np.allclose(part.coef.to_numpy(), b, rtol=1e-6, atol=1e-8)


def test_lasso_path_satisfies_optimality(spark, medium, design):
    X, y = design[PRED].to_numpy(float), design.salary.to_numpy(float)
    Z = (X - X.mean(0)) / X.std(0)
    n = len(y)
    got = players.lasso_path(spark, medium).toPandas()
    first = got[got.lambda_index == 0]
    assert (first.coef.abs() < 1e-8).all()
    for idx in (10, 60, 99):
        part = got[got.lambda_index == idx].set_index("term").loc[PRED]
        lam, b = part["lambda"].iloc[0], part.coef.to_numpy()
        grad = Z.T @ (y - y.mean() - Z @ b) / n
        active = np.abs(b) > 1e-8
        assert np.allclose(grad[active], lam * np.sign(b[active]), atol=1e-5 * max(1, lam))
        assert np.all(np.abs(grad[~active]) <= lam * (1 + 1e-6) + 1e-8)


def test_best_subset_matches_enumeration(spark, medium, design):
    import itertools

    X, y = design[PRED].to_numpy(float), design.salary.to_numpy(float)
    got = {r.size: r for r in players.best_subset_selection(spark, medium, max_size=2).collect()}
    for k in (1, 2):
        best = None
        for combo in itertools.combinations(range(len(PRED)), k):
            beta, X1 = _ols(X[:, combo], y)
            rss = float(((y - X1 @ beta) ** 2).sum())
            names = sorted(PRED[c] for c in combo)
            if best is None or (rss, names) < best:
                best = (rss, names)
        assert got[k].terms == best[1]
        assert got[k].rss == pytest.approx(best[0], rel=1e-8)


def test_cross_val_predictions_refit_per_fold(spark, medium, design):
    got = players.cross_val_predictions(spark, medium).toPandas().set_index("player_id")
    design = design.assign(fold=[_fold(p) for p in design.player_id])
    for f in range(5):
        tr, te = design[design.fold != f], design[design.fold == f]
        beta, _ = _ols(tr[PRED].to_numpy(float), tr.salary.to_numpy(float))
        pred = np.column_stack([np.ones(len(te)), te[PRED].to_numpy(float)]) @ beta
        assert np.allclose(got.loc[te.player_id, "prediction"].to_numpy(), pred, rtol=1e-6, atol=1e-6)
        assert (got.loc[te.player_id, "fold"] == f).all()


def test_pca_scores_match_eigenvalues(spark, medium):
    df = pq.read_table(f"{medium}/player_stats.parquet").to_pandas()
    X = df[players.COUNTS].to_numpy(float)
    Z = (X - X.mean(0)) / X.std(0)
    vals = np.sort(np.linalg.eigvalsh(Z.T @ Z / len(Z)))[::-1]
    got = players.pca_scores(spark, medium).toPandas().sort_values("component")
    assert np.allclose(got.eigenvalue.to_numpy(), vals, rtol=1e-8)
    k = int(got[got.reaches_target].component.iloc[0])
    err = players.pca_reconstruction_error(spark, medium).collect()[0]
    assert err.k == k
    assert err.mse == pytest.approx(vals[k:].sum() / 16, rel=1e-6)


def _pls_numpy(X, y, k):
    xm, xs = X.mean(0), X.std(0, ddof=1)
    ym, ys = y.mean(), y.std(ddof=1)
    Xc, yc = (X - xm) / xs, (y - ym) / ys
    W, P, Q = [], [], []
    Xa, ya = Xc.copy(), yc.copy()
    for _ in range(k):
        w = Xa.T @ ya
        w /= np.linalg.norm(w)
        t = Xa @ w
        p = Xa.T @ t / (t @ t)
        q = ya @ t / (t @ t)
        Xa = Xa - np.outer(t, p)
        ya = ya - q * t
        W.append(w), P.append(p), Q.append(q)
    W, P, Q = np.array(W).T, np.array(P).T, np.array(Q)
    b = W @ np.linalg.solve(P.T @ W, Q)
    return ym + ys * ((X - xm) / xs) @ b


def test_partial_least_squares_matches_nipals(spark, medium, design):
    X, y = design[PRED].to_numpy(float), design.salary.to_numpy(float)
    got = players.partial_least_squares(spark, medium).toPandas().set_index("k")
    for k in (1, 3, 7):
        pred = _pls_numpy(X, y, k)
        assert got.loc[k, "train_mse"] == pytest.approx(float(((pred - y) ** 2).mean()), rel=1e-6)


def test_vif_at_least_one(spark, medium):
    assert all(r.vif >= 1 for r in players.variance_inflation(spark, medium).collect())


def test_distributions_known_values():
    assert D.t_ppf(0.975, 10) == pytest.approx(2.2281388519649385, rel=1e-9)
    assert D.normal_ppf(0.975) == pytest.approx(1.959963984540054, rel=1e-12)
    assert D.f_sf(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-10)
    assert D.t_two_sided_p(1.0, 1) == pytest.approx(0.5, rel=1e-10)
    assert D.t_two_sided_p(2.0, 2) == pytest.approx(1 - 2 / math.sqrt(6), rel=1e-10)


# ---- market classifiers ------------------------------------------------------------------------

def _market(base):
    df = pq.read_table(f"{base}/market_days.parquet").to_pandas().drop_duplicates(["series_id", "trade_date"])
    df = df.dropna(subset=market.LOGIT_FEATURES + ["direction"])
    df["trade_date"] = pd.to_datetime(df.trade_date).dt.date
    tr = df[df.trade_date < market.CUTOFF]
    te = df[df.trade_date >= market.CUTOFF]
    return tr, te


def test_discriminants_match_formulas(spark, medium):
    tr, te = _market(medium)
    X, lab = tr[["lag1", "lag2"]].to_numpy(), tr.direction.to_numpy()
    Xt = te[["lag1", "lag2"]].to_numpy()
    classes = ["Down", "Up"]
    pri = {c: (lab == c).mean() for c in classes}
    mu = {c: X[lab == c].mean(0) for c in classes}
    pooled = sum((X[lab == c] - mu[c]).T @ (X[lab == c] - mu[c]) for c in classes) / (len(X) - 2)

    def gauss(x, m, S):
        d = x - m
        return np.exp(-0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(S), d)) / np.sqrt(np.linalg.det(2 * np.pi * S))

    lda_up = pri["Up"] * gauss(Xt, mu["Up"], pooled)
    lda = lda_up / (lda_up + pri["Down"] * gauss(Xt, mu["Down"], pooled))
    cov = {c: np.cov(X[lab == c].T, ddof=1) for c in classes}
    qda_up = pri["Up"] * gauss(Xt, mu["Up"], cov["Up"])
    qda = qda_up / (qda_up + pri["Down"] * gauss(Xt, mu["Down"], cov["Down"]))
    var = {c: X[lab == c].var(0) for c in classes}
    nb_up = pri["Up"] * gauss(Xt, mu["Up"], np.diag(var["Up"]))
    nb = nb_up / (nb_up + pri["Down"] * gauss(Xt, mu["Down"], np.diag(var["Down"])))
    key = list(zip(te.series_id, te.trade_date))
    for job, want in ((market.linear_discriminant, lda), (market.quadratic_discriminant, qda),
                      (market.gaussian_naive_bayes, nb)):
        got = {(r.series_id, r.trade_date): r.posterior_up for r in job(spark, medium).collect()}
        assert np.allclose([got[k] for k in key], want, rtol=1e-8, atol=1e-10)


def test_discriminant_parameters_match_numpy(spark, medium):
    tr, _ = _market(medium)
    part = {c: tr[tr.direction == c][["lag1", "lag2"]].to_numpy() for c in ("Down", "Up")}
    got = {tuple(r)[:4]: r.value for r in market.discriminant_parameters(spark, medium).collect()}
    assert len(got) == 33
    for c, x in part.items():
        for model in ("lda", "qda", "naive_bayes"):
            assert got[model, c, "prior", ""] == pytest.approx(len(x) / len(tr))
            assert got[model, c, "mean", "lag2"] == pytest.approx(x[:, 1].mean(), rel=1e-8)
        assert got["naive_bayes", c, "variance", "lag1"] == pytest.approx(x[:, 0].var(), rel=1e-8)
        assert got["qda", c, "covariance", "lag1:lag2"] == pytest.approx(np.cov(x.T)[0, 1], rel=1e-6)
    pooled = sum(np.cov(x.T) * (len(x) - 1) for x in part.values()) / (len(tr) - 2)
    assert got["lda", "all", "covariance", "lag2:lag2"] == pytest.approx(pooled[1, 1], rel=1e-8)
    w = np.array([got["lda", "all", "scaling", f] for f in ("lag1", "lag2")])
    assert w @ pooled @ w == pytest.approx(1)
    apart = part["Up"].mean(0) - part["Down"].mean(0)
    assert np.allclose(pooled @ w / np.linalg.norm(pooled @ w), apart / np.linalg.norm(apart), atol=1e-6)


def test_knn_matches_full_scan(spark, medium):
    tr, te = _market(medium)
    tr = tr.sort_values(["series_id", "trade_date"]).reset_index(drop=True)
    X, lab = tr[["lag1", "lag2"]].to_numpy(), tr.direction.to_numpy()
    got = {(r.series_id, r.trade_date, r.k): r.predicted for r in market.knn_classify(spark, medium).collect()}
    for sid, day, x in zip(te.series_id, te.trade_date, te[["lag1", "lag2"]].to_numpy()):
        d2 = ((X - x) ** 2).sum(1)
        order = np.lexsort((np.arange(len(X)), d2))
        for k in (1, 3, 5):
            votes = pd.Series(lab[order[:k]]).value_counts()
            top = sorted(votes[votes == votes.max()].index)[0]
            assert got[(sid, day, k)] == top


def test_logistic_inference_matches_irls(spark, medium):
    tr, _ = _market(medium)
    X = np.column_stack([tr[market.LOGIT_FEATURES].to_numpy(float), np.ones(len(tr))])
    y = (tr.direction == "Up").to_numpy(float)
    b = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ b))
        W = p * (1 - p)
        b = b + np.linalg.solve(X.T @ (X * W[:, None]), X.T @ (y - p))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * W[:, None]))))
    got = {r.term: r for r in market.logistic_inference(spark, medium).collect()}
    for i, t in enumerate(market.LOGIT_FEATURES + ["intercept"]):
        assert got[t].coef == pytest.approx(b[i], rel=1e-5, abs=1e-7)
        assert got[t].std_err == pytest.approx(se[i], rel=1e-5)


def test_penalized_logistic_is_stationary(spark, medium):
    tr, _ = _market(medium)
    X = tr[market.LOGIT_FEATURES].to_numpy(float)
    y = (tr.direction == "Up").to_numpy(float)
    got = {r.term: r.coef for r in market.penalized_logistic(spark, medium).collect()}
    w = np.array([got[t] for t in market.LOGIT_FEATURES])
    b = got["intercept"]
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad_w = w + X.T @ (p - y)
    grad_b = (p - y).sum()
    assert np.abs(grad_w).max() < 1e-3 * max(1.0, np.abs(X.T @ y).max() * 1e-3)
    assert abs(grad_b) < 1e-3


def test_roc_auc_rank_formula(spark, medium):
    labelled = market.threshold_labels(spark, medium).toPandas()
    _, te = _market(medium)
    m = labelled.merge(te[["series_id", "trade_date", "direction"]], on=["series_id", "trade_date"])
    pos, neg = m[m.direction == "Up"].prob_up.to_numpy(), m[m.direction == "Down"].prob_up.to_numpy()
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    got = market.roc_auc(spark, medium).collect()[0]
    assert got.auc == pytest.approx(auc, abs=1e-9)


# ---- clustering indices --------------------------------------------------------------------------

def _clusters(base):
    df = pq.read_table(f"{base}/player_stats.parquet").to_pandas()
    z = np.column_stack([(df[c] - df[c].mean()) / df[c].std(ddof=0) for c in ("hits", "walks")])
    return z, (df.league + df.division).to_numpy()


def test_cluster_indices_match_brute_force(spark, medium):
    z, lab = _clusters(medium)
    d = np.sqrt(((z[:, None, :] - z[None, :, :]) ** 2).sum(2))
    names = sorted(set(lab))
    s = np.zeros(len(z))
    for i in range(len(z)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in names if c != lab[i])
        s[i] = (b - a) / max(a, b)
    got = models.silhouette_score(spark, medium).collect()[0]
    assert got.n_clusters == len(names)
    assert abs(got.silhouette - s.mean()) < 0.01
    cents = {c: z[lab == c].mean(0) for c in names}
    scat = {c: np.sqrt(((z[lab == c] - cents[c]) ** 2).sum(1)).mean() for c in names}
    db = np.mean([max((scat[i] + scat[j]) / np.linalg.norm(cents[i] - cents[j]) for j in names if j != i)
                  for i in names])
    assert models.davies_bouldin_index(spark, medium).collect()[0].db == pytest.approx(db, rel=1e-8)
    overall = z.mean(0)
    B = sum((lab == c).sum() * ((cents[c] - overall) ** 2).sum() for c in names)
    W = sum(((z[lab == c] - cents[c]) ** 2).sum() for c in names)
    ch = (B / (len(names) - 1)) / (W / (len(z) - len(names)))
    assert models.calinski_harabasz_index(spark, medium).collect()[0].ch == pytest.approx(ch, rel=1e-8)


def test_prediction_agreement_holds(spark, small):
    r = models.prediction_agreement(spark, small).collect()[0]
    assert r.all_close


def test_level_effects_sum_to_zero(spark, small):
    assert sum(r.effect for r in models.level_effects(spark, small).collect()) == pytest.approx(0.0, abs=1e-9)


def test_forecast_of_few_hours_trains_in_one_task(spark, small, monkeypatch):
    parts, fit = [], models.CrossValidator.fit
    monkeypatch.setattr(models.CrossValidator, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    assert models.demand_forecast(spark, small).count() == 8
    assert parts == [1]
