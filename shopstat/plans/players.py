"""Regression, model selection and feature jobs over the player records.

The standard design is the rows with a known salary, sixteen count predictors
and three league/division indicators. Every model job below starts from one
distributed moment pass (``operators.linear.moments``) grouped by
cross-validation fold where folds matter; all fitting, selection and scoring
then works on those small matrices, and per-row outputs are column
expressions evaluated by Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat.functions import distributions as D
from shopstat.functions.columns import fold_of, hash_unit
from shopstat.operators import features as FE
from shopstat.operators import linear as L
from shopstat.operators import profile as PR
from shopstat.operators.forecast import error_summary
from shopstat.operators.quantiles import exact_quantiles
from shopstat.session import ship_package
from shopstat.sources.tables import read_table, top_level_columns

COUNTS = [
    "at_bat", "hits", "home_runs", "runs", "rbi", "walks", "years", "c_at_bat", "c_hits",
    "c_home_runs", "c_runs", "c_rbi", "c_walks", "put_outs", "assists", "errors",
]
INDICATORS = ["league_N", "division_W", "new_league_N"]
PREDICTORS = COUNTS + INDICATORS
Y = "salary"
SEED = 42
FOLDS = 5


def _players(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player_stats")


def design(players: DataFrame) -> DataFrame:
    """Rows with a known salary; indicator columns for league N, division W and new league N."""
    return players.filter(F.col(Y).isNotNull() & ~F.isnan(Y)).select(
        "player_id", *[F.col(c).cast("double").alias(c) for c in COUNTS],
        (F.col("league") == "N").cast("double").alias("league_N"),
        (F.col("division") == "W").cast("double").alias("division_W"),
        (F.col("new_league") == "N").cast("double").alias("new_league_N"),
        F.col(Y).cast("double").alias(Y),
        fold_of(F.col("player_id"), SEED, FOLDS).alias("fold"),
        hash_unit(F.col("player_id"), SEED).alias("u"),
    )


def _cols(names):
    return {c: F.col(c) for c in names}


def design_moments(spark: SparkSession, base: str, by: str | None = "fold"):
    d = design(_players(spark, base))
    return L.moments(d, _cols(PREDICTORS + [Y]), by=by)


def _plain(v):
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def _df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small driver-built result (model coefficients, fit statistics) as a DataFrame."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)


# ---- splits ---------------------------------------------------------------------------------------

RANDOM_HOLDOUT_SPLIT_SQL = """
SELECT player_id, u, CASE WHEN u < 0.3 THEN 'test' ELSE 'train' END AS split FROM (
  SELECT player_id, CAST(('0x' || substr(md5('42:' || CAST(player_id AS VARCHAR)), 1, 8)) AS UBIGINT)
         / 4294967296.0 AS u FROM player_stats)"""


def random_holdout_split(spark: SparkSession, base: str, seed: int = SEED, test_share: float = 0.3) -> DataFrame:
    u = hash_unit(F.col("player_id"), seed)
    return _players(spark, base).select(
        "player_id", u.alias("u"), F.when(u < test_share, "test").otherwise("train").alias("split")
    )


FOLD_ASSIGNMENT_SQL = """
SELECT player_id, CAST(floor(5 * CAST(('0x' || substr(md5('42:' || CAST(player_id AS VARCHAR)), 1, 8)) AS UBIGINT)
       / 4294967296.0) AS INTEGER) AS fold FROM player_stats"""


def fold_assignment(spark: SparkSession, base: str) -> DataFrame:
    return _players(spark, base).select("player_id", fold_of(F.col("player_id"), SEED, FOLDS).alias("fold"))


# ---- least squares and its inference ---------------------------------------------------------------

def ols_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients with their inference; a predictor that depends on earlier ones has coefficient 0 and no inference."""
    m = L.total(design_moments(spark, base, by=None))
    f = L.ols(m, PREDICTORS, Y)
    df_resid = f.n - f.p
    rows = []
    se0 = math.sqrt(f.sigma2 * f.intercept_var_factor())
    rows.append(("intercept", f.intercept, se0, f.intercept / se0, D.t_two_sided_p(f.intercept / se0, df_resid)))
    for i, t in enumerate(f.terms):
        if not f.free[i]:
            rows.append((t, 0.0, None, None, None))
            continue
        se = math.sqrt(f.sigma2 * f.xtx_inv[i, i])
        tv = f.coef[i] / se
        rows.append((t, float(f.coef[i]), se, tv, D.t_two_sided_p(tv, df_resid)))
    return _df(spark, rows, "term STRING, coef DOUBLE, std_err DOUBLE, t DOUBLE, p_value DOUBLE")


def coefficient_intervals(spark: SparkSession, base: str, level: float = 0.95) -> DataFrame:
    """Confidence intervals of the least-squares coefficients; none for a predictor that depends on earlier ones."""
    f = L.ols(L.total(design_moments(spark, base, by=None)), PREDICTORS, Y)
    half = D.t_ppf((1 + level) / 2, f.n - f.p) * np.sqrt(f.sigma2 * np.array([f.intercept_var_factor(), *np.diag(f.xtx_inv)]))
    rows = [
        (t, c, c - h if free else None, c + h if free else None)
        for t, c, h, free in zip(["intercept", *f.terms], [f.intercept, *f.coef], half, [True, *f.free])
    ]
    return _df(spark, rows, "term STRING, coef DOUBLE, ci_lower DOUBLE, ci_upper DOUBLE")


def ols_fit_summary(spark: SparkSession, base: str) -> DataFrame:
    m = L.total(design_moments(spark, base, by=None))
    f = L.ols(m, PREDICTORS, Y)
    n, p, rss, tss = f.n, f.p, f.rss, f.tss
    r2 = 1 - rss / tss
    fstat = ((tss - rss) / (p - 1)) / (rss / (n - p))
    ll = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
    row = (int(n), int(n - p), rss, r2, 1 - (1 - r2) * (n - 1) / (n - p), fstat, D.f_sf(fstat, p - 1, n - p),
           ll, -2 * ll + 2 * p, -2 * ll + p * math.log(n), rss / (n - p))
    return _df(spark, [row], "n BIGINT, df_resid BIGINT, rss DOUBLE, r_squared DOUBLE, adj_r_squared DOUBLE, "
               "f_statistic DOUBLE, f_pvalue DOUBLE, log_likelihood DOUBLE, aic DOUBLE, bic DOUBLE, sigma2 DOUBLE")


def prediction_intervals(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    players = _players(spark, base)
    m = L.total(L.moments(design(players), _cols(["hits", Y])))
    f = L.ols(m, ["hits"], Y)
    s = math.sqrt(f.sigma2)
    tq = D.t_ppf(1 - alpha / 2, f.n - 2)
    fit = L.linear_prediction(["hits"], f.coef, f.intercept)
    h = F.lit(1.0 / f.n) + L.quadratic_form(["hits"], f.x_mean, f.xtx_inv)
    return players.select(
        "player_id", fit.alias("fit"), F.sqrt(h).alias("_se"),
    ).select(
        "player_id", "fit",
        (F.col("fit") - tq * s * F.col("_se")).alias("ci_lower"), (F.col("fit") + tq * s * F.col("_se")).alias("ci_upper"),
        (F.col("fit") - tq * s * F.sqrt(1 + F.col("_se") ** 2)).alias("pi_lower"),
        (F.col("fit") + tq * s * F.sqrt(1 + F.col("_se") ** 2)).alias("pi_upper"),
    )


def _diagnostics(spark: SparkSession, base: str) -> tuple[DataFrame, L.LinearFit]:
    d = design(_players(spark, base))
    f = L.ols(L.total(L.moments(d, _cols(PREDICTORS + [Y]))), PREDICTORS, Y)
    fitted = L.linear_prediction(PREDICTORS, f.coef, f.intercept)
    lev = F.lit(1.0 / f.n) + L.quadratic_form(PREDICTORS, f.x_mean, f.xtx_inv)
    s = math.sqrt(f.sigma2)
    out = d.select("player_id", fitted.alias("fitted"), (F.col(Y) - fitted).alias("residual"), lev.alias("leverage"))
    out = out.withColumn("studentized", F.col("residual") / (F.lit(s) * F.sqrt(1 - F.col("leverage"))))
    out = out.withColumn(
        "cooks_distance", F.col("studentized") ** 2 * F.col("leverage") / (F.lit(f.p) * (1 - F.col("leverage")))
    )
    return out, f


def regression_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    return _diagnostics(spark, base)[0]


def residual_quantiles(spark: SparkSession, base: str) -> DataFrame:
    diag, f = _diagnostics(spark, base)
    probs = [round(0.01 * i, 2) for i in range(1, 100)]
    q = exact_quantiles(diag, "residual", probs)
    s = math.sqrt(f.sigma2)
    normal = spark.createDataFrame([(p, s * D.normal_ppf(p)) for p in probs], "q DOUBLE, normal_q DOUBLE")
    return q.select(F.col("prob").alias("q"), F.col("quantile").alias("residual_q")).join(normal, "q")


def variance_inflation(spark: SparkSession, base: str) -> DataFrame:
    m = L.total(design_moments(spark, base, by=None))
    rows = []
    for t in PREDICTORS:
        others = [o for o in PREDICTORS if o != t]
        dependent = not L.independent(m, [*others, t])[-1]
        rows.append((t, math.inf if dependent else m.scp[m.names.index(t), m.names.index(t)] / L.rss_of(m, others, t)))
    return _df(spark, rows, "term STRING, vif DOUBLE")


def nested_model_anova(spark: SparkSession, base: str) -> DataFrame:
    small, large = ["hits", "walks"], ["hits", "walks", "years", "c_runs", "division_W"]
    m = L.total(design_moments(spark, base, by=None))
    rs, rl = L.rss_of(m, small, Y), L.rss_of(m, large, Y)
    dfs, dfl = int(m.n - len(small) - 1), int(m.n - len(large) - 1)
    f = ((rs - rl) / (dfs - dfl)) / (rl / dfl)
    rows = [("small", dfs, rs, None, None, None, None),
            ("large", dfl, rl, dfs - dfl, rs - rl, f, D.f_sf(f, dfs - dfl, dfl))]
    return _df(spark, rows, "model STRING, df_resid BIGINT, rss DOUBLE, df_diff BIGINT, ss_diff DOUBLE, "
               "f DOUBLE, p_value DOUBLE")


def _cp(m: L.Moments, terms, sigma2: float) -> float:
    return (L.rss_of(m, terms, Y) + 2 * (len(terms) + 1) * sigma2) / m.n


def mallows_cp(spark: SparkSession, base: str, subsets: list[list[str]] | None = None) -> DataFrame:
    subsets = subsets or [[t] for t in PREDICTORS]
    m = L.total(design_moments(spark, base, by=None))
    sigma2 = L.ols(m, PREDICTORS, Y).sigma2
    rows = []
    for s in subsets:
        ordered = [t for t in PREDICTORS if t in s]
        cp = _cp(m, ordered, sigma2)
        rows.append(("+".join(ordered), len(ordered) + 1, L.rss_of(m, ordered, Y), cp, -cp))
    return _df(spark, rows, "subset STRING, p INT, rss DOUBLE, cp DOUBLE, score DOUBLE")


def forward_stepwise_selection(spark: SparkSession, base: str) -> DataFrame:
    m = L.total(design_moments(spark, base, by=None))
    sigma2 = L.ols(m, PREDICTORS, Y).sigma2
    chosen: list[str] = []
    current = _cp(m, chosen, sigma2)
    rows = [(0, None, current)]
    rest = sorted(PREDICTORS)
    while rest:
        best = min(rest, key=lambda t: (_cp(m, chosen + [t], sigma2), t))
        cp = _cp(m, chosen + [best], sigma2)
        if not cp < current:
            break
        chosen.append(best)
        rest.remove(best)
        current = cp
        rows.append((len(chosen), best, cp))
    return _df(spark, rows, "step INT, term STRING, cp DOUBLE")


def stepwise_cv_path(spark: SparkSession, base: str) -> DataFrame:
    folds = design_moments(spark, base)
    full = L.total(folds)
    path = L.forward_path(full, PREDICTORS, Y)
    fold_paths = {f: L.forward_path(full - mf, PREDICTORS, Y) for f, mf in folds.items()}
    rows = []
    for size in range(len(PREDICTORS) + 1):
        terms = path[:size]
        train_mse = L.rss_of(full, terms, Y) / full.n
        errs = []
        for f, mf in folds.items():
            errs.append(L.fit_sse(full - mf, mf, fold_paths[f][:size], Y) / mf.n)
        rows.append((size, terms, train_mse, float(np.mean(errs))))
    return _df(spark, rows, "size INT, terms ARRAY<STRING>, train_mse DOUBLE, cv_mse DOUBLE")


def stepwise_holdout_path(spark: SparkSession, base: str, test_share: float = 0.2) -> DataFrame:
    """Forward selection on the training rows, with the error of each size on the rows held out (null if none are)."""
    d = design(_players(spark, base)).withColumn("held_out", F.col("u") < test_share)
    parts = L.moments(d, _cols(PREDICTORS + [Y]), by="held_out")
    train, test = parts[False], parts.get(True)
    path = L.forward_path(train, PREDICTORS, Y)
    rows = [
        (size, path[:size], L.rss_of(train, path[:size], Y) / train.n,
         L.fit_sse(train, test, path[:size], Y) / test.n if test else None)
        for size in range(len(path) + 1)
    ]
    return _df(spark, rows, "size INT, terms ARRAY<STRING>, train_mse DOUBLE, test_mse DOUBLE")


def _subset_rss(batches, gram: np.ndarray, names: list[str], dependent: bool):
    """RSS of every subset (bit mask) from the broadcast correlation matrix, whose last row is the response's.

    Where predictors can be ``dependent``, a subset's least-squares solution of smallest length is taken.
    """
    p = len(names) - 1
    syy = gram[p, p]
    for pdf in batches:
        masks = pdf["mask"].to_numpy()
        sizes = pdf["size"].to_numpy()
        rss = np.empty(len(masks))
        for k in np.unique(sizes):
            sel = np.nonzero(sizes == k)[0]
            idx = np.array([[j for j in range(p) if (int(mk) >> j) & 1] for mk in masks[sel]])
            sxx = gram[idx[:, :, None], idx[:, None, :]]
            sxy = gram[idx, p]
            if dependent:
                beta = (np.linalg.pinv(sxx, rcond=L.DEPENDENT, hermitian=True) @ sxy[:, :, None])[:, :, 0]
            else:
                beta = np.linalg.solve(sxx, sxy[:, :, None])[:, :, 0]
            rss[sel] = syy - np.einsum("ij,ij->i", sxy, beta)
        terms = [",".join(sorted(names[j] for j in range(p) if (int(mk) >> j) & 1)) for mk in masks]
        yield pd.DataFrame({"size": sizes.astype("int32"), "rss": rss, "terms": terms})


def best_subset_selection(spark: SparkSession, base: str, max_size: int = 8) -> DataFrame:
    """Lowest-RSS subset per size by exact enumeration, spread over Spark tasks.

    The centred cross-product matrix (predictors x predictors) is broadcast;
    each task scores a range of subset bit masks with batched solves, and one
    ``min_by`` per size picks the winner (ties to the first sorted name list).
    """
    ship_package(spark)
    m = L.total(design_moments(spark, base, by=None))
    names = PREDICTORS + [Y]
    idx = m.index(names)
    sd = np.sqrt(np.diag(m.scp)[idx])
    sd[:-1] = np.where([L.independent(m, [t])[0] for t in PREDICTORS], sd[:-1], np.inf)  # a constant one explains nothing
    sd[-1] = 1.0
    gram = m.scp[np.ix_(idx, idx)] / np.outer(sd, sd)
    dependent = not all(L.independent(m, PREDICTORS))
    p = len(PREDICTORS)
    masks = spark.range(1, 1 << p, numPartitions=max(8, spark.sparkContext.defaultParallelism))
    masks = masks.select(F.col("id").alias("mask"), F.bit_count("id").cast("int").alias("size"))
    masks = masks.filter(F.col("size") <= max_size)
    scored = masks.mapInPandas(lambda it: _subset_rss(it, gram, names, dependent), "size INT, rss DOUBLE, terms STRING")
    best = scored.groupBy("size").agg(F.min_by("terms", F.struct("rss", "terms")).alias("terms"),
                                      F.min("rss").alias("rss"))
    tss = float(m.scp[m.names.index(Y), m.names.index(Y)])
    return best.select("size", F.split("terms", ",").alias("terms"), "rss",
                       (1 - F.col("rss") / F.lit(tss)).alias("r_squared"))


# ---- penalized paths --------------------------------------------------------------------------------

def _ridge_grid(m: L.Moments) -> np.ndarray:
    sd_y = math.sqrt(m.scp[m.names.index(Y), m.names.index(Y)] / m.n)
    return np.array([10 ** (8 - 10 * i / 99) / sd_y for i in range(100)])


def ridge_path(spark: SparkSession, base: str) -> DataFrame:
    m = L.total(design_moments(spark, base, by=None))
    rows = []
    for i, lam in enumerate(_ridge_grid(m)):
        b, _, _ = L.ridge(m, PREDICTORS, Y, lam)
        norm = float(np.linalg.norm(b))
        rows += [(i, float(lam), t, float(c), norm) for t, c in zip(PREDICTORS, b)]
    return _df(spark, rows, "lambda_index INT, lambda DOUBLE, term STRING, coef DOUBLE, l2_norm DOUBLE")


def lasso_path(spark: SparkSession, base: str) -> DataFrame:
    m = L.total(design_moments(spark, base, by=None))
    grid = L.lasso_grid(L.lasso_lambda_max(m, PREDICTORS, Y))
    rows = []
    for i, (lam, (b, _, _)) in enumerate(zip(grid, L.lasso_path(m, PREDICTORS, Y, grid))):
        nz = int(np.sum(np.abs(b) > 1e-8))
        rows += [(i, float(lam), t, float(c), nz) for t, c in zip(PREDICTORS, b)]
    return _df(spark, rows, "lambda_index INT, lambda DOUBLE, term STRING, coef DOUBLE, nonzero INT")


def elastic_net_cv(spark: SparkSession, base: str) -> DataFrame:
    folds = design_moments(spark, base)
    full = L.total(folds)
    grid = L.lasso_grid(L.lasso_lambda_max(full, PREDICTORS, Y))
    mse = np.zeros((len(folds), len(grid)))
    for fi, (f, mf) in enumerate(sorted(folds.items())):
        train = full - mf
        for li, (_, raw, b0) in enumerate(L.lasso_path(train, PREDICTORS, Y, grid)):
            mse[fi, li] = mf.sse(PREDICTORS, raw, b0, Y) / mf.n
    cv = mse.mean(axis=0)
    se = mse.std(axis=0) / math.sqrt(len(folds))
    best = max(range(len(grid)), key=lambda i: (-cv[i], grid[i]))
    rows = [(i, float(grid[i]), float(cv[i]), float(se[i]), i == best) for i in range(len(grid))]
    return _df(spark, rows, "lambda_index INT, lambda DOUBLE, cv_mse DOUBLE, cv_se DOUBLE, is_best BOOLEAN")


RIDGE_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def _ridge_scores(folds: dict, grid) -> np.ndarray:
    full = L.total(folds)
    mse = np.zeros((len(grid), len(folds)))
    for fi, (f, mf) in enumerate(sorted(folds.items())):
        train = full - mf
        for li, lam in enumerate(grid):
            _, raw, b0 = L.ridge(train, PREDICTORS, Y, lam)
            mse[li, fi] = mf.sse(PREDICTORS, raw, b0, Y) / mf.n
    return mse


def _rank_lambdas(grid, mean):
    order = sorted(range(len(grid)), key=lambda i: (mean[i], -grid[i]))
    return {i: r + 1 for r, i in enumerate(order)}


def grid_search_tuning(spark: SparkSession, base: str) -> DataFrame:
    mse = _ridge_scores(design_moments(spark, base), RIDGE_GRID)
    mean, std = mse.mean(axis=1), mse.std(axis=1)
    ranks = _rank_lambdas(RIDGE_GRID, mean)
    rows = [(RIDGE_GRID[i], float(mean[i]), float(std[i]), ranks[i], ranks[i] == 1) for i in range(len(RIDGE_GRID))]
    return _df(spark, rows, "lambda DOUBLE, mean_mse DOUBLE, std_mse DOUBLE, rank INT, best BOOLEAN")


def nested_validation(spark: SparkSession, base: str) -> DataFrame:
    d = design(_players(spark, base))
    group = F.when(F.col("u") < 0.3, F.lit(-1)).otherwise(fold_of(F.col("player_id"), 43, FOLDS))
    groups = L.moments(d.withColumn("_grp", group), _cols(PREDICTORS + [Y]), by="_grp")
    test = groups.pop(-1)
    mse = _ridge_scores(groups, RIDGE_GRID)
    mean = mse.mean(axis=1)
    best = min(_rank_lambdas(RIDGE_GRID, mean).items(), key=lambda kv: kv[1])[0]
    train = L.total(groups)
    _, raw, b0 = L.ridge(train, PREDICTORS, Y, RIDGE_GRID[best])
    row = (RIDGE_GRID[best], float(mean[best]), test.sse(PREDICTORS, raw, b0, Y) / test.n, int(train.n), int(test.n))
    return _df(spark, [row], "best_lambda DOUBLE, inner_mse DOUBLE, test_mse DOUBLE, n_train BIGINT, n_test BIGINT")


# ---- cross-validation of least squares --------------------------------------------------------------

def cross_validation_scores(spark: SparkSession, base: str) -> DataFrame:
    folds = design_moments(spark, base)
    full = L.total(folds)
    rows = []
    for model, terms in (("ols", PREDICTORS), ("intercept_only", [])):
        errs = [L.fit_sse(full - mf, mf, terms, Y) / mf.n for _, mf in sorted(folds.items())]
        for i, e in enumerate(errs):
            rows.append((model, f"fold{i}", e))
        std = float(np.std(errs))
        rows += [(model, "mean", float(np.mean(errs))), (model, "std", std), (model, "se", std / math.sqrt(len(errs)))]
    return _df(spark, rows, "model STRING, statistic STRING, value DOUBLE")


def cross_val_predictions(spark: SparkSession, base: str) -> DataFrame:
    d = design(_players(spark, base))
    folds = L.moments(d, _cols(PREDICTORS + [Y]), by="fold")
    full = L.total(folds)
    pred = None
    for f, mf in sorted(folds.items()):
        fit = L.ols(full - mf, PREDICTORS, Y)
        expr = L.linear_prediction(PREDICTORS, fit.coef, fit.intercept)
        pred = F.when(F.col("fold") == f, expr) if pred is None else pred.when(F.col("fold") == f, expr)
    return d.select("player_id", "fold", pred.alias("prediction"))


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    preds = cross_val_predictions(spark, base)
    y = _players(spark, base).select("player_id", F.col(Y).cast("double").alias("y"))
    j = preds.join(y, "player_id").select((F.col("prediction")).alias("p"), "y")
    return error_summary(j, F.col("p"), F.col("y"))


# ---- components ----------------------------------------------------------------------------------------

def principal_components_regression(spark: SparkSession, base: str) -> DataFrame:
    folds = design_moments(spark, base)
    full = L.total(folds)
    vals, _, _, _ = L.principal_axes(full, PREDICTORS)
    cum = np.cumsum(vals) / np.sum(vals)
    rows = []
    for k in range(1, len(PREDICTORS) + 1):
        raw, b0 = L.pcr(full, PREDICTORS, Y, k)
        train_mse = full.sse(PREDICTORS, raw, b0, Y) / full.n
        errs = []
        for _, mf in sorted(folds.items()):
            r, c = L.pcr(full - mf, PREDICTORS, Y, k)
            errs.append(mf.sse(PREDICTORS, r, c, Y) / mf.n)
        rows.append((k, train_mse, float(np.mean(errs)), float(cum[k - 1])))
    return _df(spark, rows, "k INT, train_mse DOUBLE, cv_mse DOUBLE, explained_ratio DOUBLE")


def partial_least_squares(spark: SparkSession, base: str) -> DataFrame:
    folds = design_moments(spark, base)
    full = L.total(folds)
    rows = []
    for k in range(1, len(PREDICTORS) + 1):
        raw, b0 = L.pls(full, PREDICTORS, Y, k)
        errs = []
        for _, mf in sorted(folds.items()):
            r, c = L.pls(full - mf, PREDICTORS, Y, k)
            errs.append(mf.sse(PREDICTORS, r, c, Y) / mf.n)
        rows.append((k, full.sse(PREDICTORS, raw, b0, Y) / full.n, float(np.mean(errs))))
    return _df(spark, rows, "k INT, train_mse DOUBLE, cv_mse DOUBLE")


def _pca_moments(spark: SparkSession, base: str) -> L.Moments:
    return L.total(L.moments(_players(spark, base), _cols(COUNTS)))


def pca_scores(spark: SparkSession, base: str, target: float = 0.95) -> DataFrame:
    vals, _, _, _ = L.principal_axes(_pca_moments(spark, base), COUNTS)
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    first = int(np.argmax(cum >= target - 1e-12))
    rows = [(i + 1, float(vals[i]), float(ratio[i]), float(cum[i]), i == first) for i in range(len(vals))]
    return _df(spark, rows, "component INT, eigenvalue DOUBLE, variance_ratio DOUBLE, cumulative_ratio DOUBLE, "
               "reaches_target BOOLEAN")


def _reconstruction_error(df: DataFrame, cols, mean, sd, vecs, k) -> Column:
    """Mean over cells of the squared gap between standardized values and their k-component rebuild."""
    z = [(F.col(c).cast("double") - F.lit(float(mu))) / F.lit(float(s)) for c, mu, s in zip(cols, mean, sd)]
    proj = vecs[:, :k] @ vecs[:, :k].T
    resid_sq = F.lit(0.0)
    for i in range(len(cols)):
        rebuilt = F.lit(0.0)
        for j in range(len(cols)):
            rebuilt = rebuilt + z[j] * F.lit(float(proj[i, j]))
        resid_sq = resid_sq + (z[i] - rebuilt) ** 2
    return F.avg(resid_sq / len(cols))


def pca_reconstruction_error(spark: SparkSession, base: str, target: float = 0.95) -> DataFrame:
    players = _players(spark, base)
    m = L.total(L.moments(players, _cols(COUNTS)))
    vals, vecs, mean, sd = L.principal_axes(m, COUNTS)
    k = int(np.argmax(np.cumsum(vals) / vals.sum() >= target - 1e-12)) + 1
    return players.agg(F.lit(k).alias("k"), _reconstruction_error(players, COUNTS, mean, sd, vecs, k).alias("mse"))


def dimension_reduction_workflow(spark: SparkSession, base: str, target: float = 0.95) -> DataFrame:
    """Min-max then standardize, components on training rows only, reconstruction error on both splits."""
    players = _players(spark, base).withColumn("_test", hash_unit(F.col("player_id"), SEED) < 0.3)
    train = players.filter(~F.col("_test"))
    scaled_cols = FE.min_max_columns(train, COUNTS, prefix="")
    scaled = players.select("_test", *scaled_cols)
    m = L.total(L.moments(scaled.filter(~F.col("_test")), _cols(COUNTS)))
    vals, vecs, mean, sd = L.principal_axes(m, COUNTS)
    k = int(np.argmax(np.cumsum(vals) / vals.sum() >= target - 1e-12)) + 1
    err = _reconstruction_error(scaled, COUNTS, mean, sd, vecs, k)
    stats = scaled.groupBy("_test").agg(F.count(F.lit(1)).alias("n"), err.alias("mse")).collect()
    by = {r["_test"]: r for r in stats}
    tr, te = by.get(False), by.get(True)
    row = (tr["n"] if tr else 0, te["n"] if te else 0, k, tr["mse"] if tr else None, te["mse"] if te else None)
    return _df(spark, [row], "n_train BIGINT, n_test BIGINT, k INT, train_mse DOUBLE, test_mse DOUBLE")


# ---- features -----------------------------------------------------------------------------------------

DESIGN_MATRIX_SQL = """
SELECT player_id, 1.0 AS intercept, CAST(hits AS DOUBLE) AS hits, CAST(walks AS DOUBLE) AS walks,
       CAST(years AS DOUBLE) AS years, CAST(hits * walks AS DOUBLE) AS hits_x_walks,
       CASE WHEN league = 'N' THEN 1.0 ELSE 0.0 END AS league_N,
       CASE WHEN division = 'W' THEN 1.0 ELSE 0.0 END AS division_W
FROM player_stats"""


def design_matrix(spark: SparkSession, base: str) -> DataFrame:
    players = _players(spark, base)
    lg, dv = FE.learn_levels(players, "league"), FE.learn_levels(players, "division")
    return players.select(
        "player_id", F.lit(1.0).alias("intercept"),
        *[F.col(c).cast("double").alias(c) for c in ("hits", "walks", "years")],
        (F.col("hits") * F.col("walks")).cast("double").alias("hits_x_walks"),
        *FE.dummy_columns("league", lg), *FE.dummy_columns("division", dv),
    )


def polynomial_terms(spark: SparkSession, base: str, degree: int = 3) -> DataFrame:
    players = _players(spark, base)
    x = F.col("hits").cast("double")
    raw = [F.pow(x, F.lit(d)).alias(f"raw_{d}") for d in range(1, degree + 1)]
    return players.select("player_id", *raw, *FE.orthogonal_polynomial(players, "hits", degree))


STANDARDIZE_COLUMNS = ["at_bat", "hits", "walks", "years"]

STANDARDIZE_COLUMNS_SQL = "SELECT player_id, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}"
    for c in STANDARDIZE_COLUMNS
) + " FROM player_stats"


def standardize_columns(spark: SparkSession, base: str) -> DataFrame:
    players = _players(spark, base)
    return players.select("player_id", *FE.standardize_columns(players, STANDARDIZE_COLUMNS))


MIN_MAX_SCALE_SQL = "SELECT player_id, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS s_{c}"
    for c in STANDARDIZE_COLUMNS
) + " FROM player_stats"


def min_max_scale(spark: SparkSession, base: str) -> DataFrame:
    players = _players(spark, base)
    return players.select("player_id", *FE.min_max_columns(players, STANDARDIZE_COLUMNS))


IMPUTE_MEAN_SQL = """
SELECT player_id, CASE WHEN salary IS NULL OR isnan(salary) THEN (SELECT avg(salary) FROM player_stats
       WHERE salary IS NOT NULL AND NOT isnan(salary)) ELSE salary END AS salary_filled,
       salary IS NULL OR isnan(salary) AS was_missing
FROM player_stats"""


def impute_mean(spark: SparkSession, base: str) -> DataFrame:
    players = _players(spark, base)
    filled, missing = FE.impute_mean_column(players, Y)
    return players.select("player_id", filled.alias("salary_filled"), missing.alias("was_missing"))


LABELLED_CUT_SQL = """
SELECT player_id, years, CASE WHEN years > 0 AND years <= 5 THEN '0-5' WHEN years > 5 AND years <= 10 THEN '5-10'
  WHEN years > 10 AND years <= 15 THEN '10-15' WHEN years > 15 AND years <= 25 THEN '15-25' END AS years_band
FROM player_stats"""


def labelled_cut(spark: SparkSession, base: str) -> DataFrame:
    band = FE.right_closed_cut(F.col("years"), [0, 5, 10, 15, 25], ["0-5", "5-10", "10-15", "15-25"])
    return _players(spark, base).select("player_id", "years", band.alias("years_band"))


MEDIAN_SPLIT_LABEL_SQL = """
SELECT player_id, CASE WHEN salary IS NULL THEN NULL
  WHEN salary > (SELECT quantile_cont(salary, 0.5) FROM player_stats) THEN 1 ELSE 0 END AS high_salary
FROM player_stats"""


def median_split_label(spark: SparkSession, base: str) -> DataFrame:
    players = _players(spark, base)
    med = FE.median_of(players, Y)
    label = F.when(F.col(Y).isNull(), None).when(F.col(Y) > F.lit(med), 1).otherwise(0)
    return players.select("player_id", label.cast("int").alias("high_salary"))


ROW_FEATURES_SQL = """
SELECT player_id, hits + runs + rbi + walks AS row_sum,
       sqrt(CAST(at_bat AS DOUBLE) * at_bat + CAST(hits AS DOUBLE) * hits + CAST(walks AS DOUBLE) * walks) AS row_norm
FROM player_stats"""


def row_features(spark: SparkSession, base: str) -> DataFrame:
    return _players(spark, base).select(
        "player_id",
        (F.col("hits") + F.col("runs") + F.col("rbi") + F.col("walks")).alias("row_sum"),
        F.sqrt(sum(F.col(c).cast("double") ** 2 for c in ("at_bat", "hits", "walks"))).alias("row_norm"),
    )


# ---- profiles -----------------------------------------------------------------------------------------

def _numeric(players: DataFrame) -> list[str]:
    return PR.numeric_columns(players, exclude=["player_id"])


def describe_numeric_columns(spark: SparkSession, base: str) -> DataFrame:
    players = _players(spark, base)
    return PR.describe_numeric(players, _numeric(players))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    players = _players(spark, base)
    return PR.correlation_matrix(players, _numeric(players))


def target_correlations(spark: SparkSession, base: str) -> DataFrame:
    players = _players(spark, base)
    return PR.target_correlations(players, Y, [c for c in _numeric(players) if c != Y])


EQUAL_WIDTH_HISTOGRAM_SQL = """
WITH r AS (SELECT min(salary) AS lo0, max(salary) AS hi0 FROM player_stats),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
w AS (SELECT lo, (hi - lo) / 10 AS width FROM e),
b AS (SELECT least(greatest(CAST(floor((salary - lo) / width) AS INTEGER), 0), 9) AS bin
      FROM player_stats, w WHERE salary IS NOT NULL),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT g.bin, lo + g.bin * width AS lower, lo + (g.bin + 1) * width AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM g, w"""


def equal_width_histogram(spark: SparkSession, base: str) -> DataFrame:
    return PR.histogram(_players(spark, base), Y, 10)


def missing_value_profile(spark: SparkSession, base: str) -> DataFrame:
    return PR.missing_profile(_players(spark, base), "player_stats").unionByName(
        PR.missing_profile(read_table(spark, base, "web_sessions"), "web_sessions")
    )


DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM player_stats"
    for c in COUNTS + [Y]
)


def _missing_sql(table: str) -> str:
    parts = []
    for name, typ in top_level_columns(table):
        miss = f"count(*) - count({name})"
        if typ in ("double", "float"):
            miss += f" + count(*) FILTER (WHERE isnan({name}))"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"CAST({miss} AS BIGINT) AS missing, CAST({miss} AS DOUBLE) / count(*) AS missing_share FROM {table}"
        )
    return " UNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_sql("player_stats") + " UNION ALL " + _missing_sql("web_sessions")

_NUMERIC = COUNTS + [Y]


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    corr = (
        "1.0" if a == b else f"corr({b}, {a}) FILTER (WHERE {both})"
    )
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
        f"AND var_pop({b}) FILTER (WHERE {both}) > 0 THEN {corr} END AS correlation FROM player_stats"
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_pair_sql(a, b) for a in _NUMERIC for b in _NUMERIC)

TARGET_CORRELATIONS_SQL = "SELECT column_name, correlation, CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, corr({c}, {Y}) FILTER (WHERE {c} IS NOT NULL AND {Y} IS NOT NULL) AS correlation "
    f"FROM player_stats" for c in COUNTS
) + ")"
