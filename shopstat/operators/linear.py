"""Least-squares models from one distributed moment pass.

``moments`` runs a single Spark aggregation that returns, per group (for
example per cross-validation fold), the row count, column sums and the matrix
of cross-products of the design columns and the response. Its size depends on
the number of columns and groups only, so it is the one thing the driver
receives. Columns are shifted by their global means before multiplying, which
keeps the cross-products well conditioned.

From those moments everything else is exact algebra: least squares and its
inference, subset searches, ridge and lasso paths (the lasso by coordinate
descent on the covariance), principal-components and partial least squares,
and the squared error of any linear model on any group of rows. Training
moments of a fold are the total minus the fold's own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count, means and centred cross-products of columns ``names`` (response last, if any)."""

    names: list[str]
    n: float
    mean: np.ndarray
    scp: np.ndarray  # sum over rows of (v - mean)(v - mean)^T

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        scp = self.scp + other.scp + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(self.names, n, mean, scp)

    def __sub__(self, other: "Moments") -> "Moments":
        n = self.n - other.n
        mean = (self.mean * self.n - other.mean * other.n) / n
        delta = other.mean - mean
        scp = self.scp - other.scp - np.outer(delta, delta) * (n * other.n / self.n)
        return Moments(self.names, n, mean, scp)

    def index(self, names: Sequence[str]) -> list[int]:
        return [self.names.index(c) for c in names]

    def cov(self, ddof: int = 0) -> np.ndarray:
        return self.scp / (self.n - ddof)

    def sse(self, names: Sequence[str], coef: np.ndarray, intercept: float, y: str) -> float:
        """Sum of squared errors of ``y - intercept - names @ coef`` over these rows."""
        idx = self.index(list(names)) + [self.names.index(y)]
        w = np.concatenate([-np.asarray(coef, dtype=float), [1.0]])
        sub_scp = self.scp[np.ix_(idx, idx)]
        bias = float(self.mean[idx] @ w) - intercept
        return float(w @ sub_scp @ w + self.n * bias * bias)


def moments(df: DataFrame, columns: dict[str, Column], by: str | None = None) -> dict:
    """One Spark aggregation of count, sums and cross-products of ``columns``, per ``by`` group.

    Returns ``{group: Moments}`` (key ``None`` when ``by`` is not given). Rows
    with a null in any column are skipped.
    """
    names = list(columns)
    data = df.select(*([F.col(by).alias("_g")] if by else []), *[c.cast("double").alias(n) for n, c in columns.items()])
    data = data.na.drop(subset=names)
    shift_row = data.agg(*[F.avg(n).alias(n) for n in names]).collect()[0]
    shift = np.array([shift_row[n] if shift_row[n] is not None else 0.0 for n in names])
    z = [(F.col(n) - F.lit(float(s))) for n, s in zip(names, shift)]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(zc).alias(f"_s{i}") for i, zc in enumerate(z)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.sum(z[i] * z[j]).alias(f"_p{i}_{j}"))
    grouped = data.groupBy("_g").agg(*aggs) if by else data.agg(*aggs)
    out = {}
    k = len(names)
    for row in grouped.collect():
        n = float(row["_n"])
        if n == 0:
            continue
        s = np.array([row[f"_s{i}"] for i in range(k)], dtype=float)
        p = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                p[i, j] = p[j, i] = row[f"_p{i}_{j}"]
        mz = s / n
        out[row["_g"] if by else None] = Moments(names, n, shift + mz, p - n * np.outer(mz, mz))
    return out


def total(groups: dict) -> Moments:
    it = iter(groups.values())
    acc = next(it)
    for m in it:
        acc = acc + m
    return acc


# ---- least squares -------------------------------------------------------------------------------

@dataclass
class LinearFit:
    terms: list[str]
    coef: np.ndarray
    intercept: float
    n: float
    rss: float
    tss: float
    xtx_inv: np.ndarray  # inverse of the centred cross-products of the predictors; zero for dependent ones
    x_mean: np.ndarray
    free: list[bool]  # whether each term is no linear combination of those before it

    @property
    def p(self) -> int:
        """Free parameters, the intercept included."""
        return sum(self.free) + 1

    @property
    def sigma2(self) -> float:
        return self.rss / (self.n - self.p)

    def intercept_var_factor(self) -> float:
        return 1.0 / self.n + float(self.x_mean @ self.xtx_inv @ self.x_mean)

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for t, b in zip(self.terms, self.coef):
            expr = expr + F.col(t).cast("double") * F.lit(float(b))
        return expr


# A predictor counts as dependent if the earlier ones leave no more than this share of its variance, and as
# constant if its standard deviation is no more than CONSTANT of its mean.
DEPENDENT, CONSTANT = 1e-9, 1e-9


def independent(m: Moments, terms: Sequence[str]) -> list[bool]:
    """For each term, whether it is no linear combination of the intercept and the terms before it.

    A Cholesky factorisation of the correlations gives the share of each term's variance that the earlier
    ones leave; a term that leaves none is passed over.
    """
    idx = m.index(terms)
    scp = m.scp[np.ix_(idx, idx)]
    sd = np.sqrt(np.maximum(np.diag(scp), 0.0))
    varies = sd > CONSTANT * math.sqrt(m.n) * np.abs(m.mean[idx])
    corr = scp / np.outer(np.where(varies, sd, 1.0), np.where(varies, sd, 1.0))
    if varies.all():
        try:
            if (np.diag(np.linalg.cholesky(corr)) ** 2 > DEPENDENT).all():
                return [True] * len(idx)
        except np.linalg.LinAlgError:
            pass
    free, factor = np.zeros(len(idx), bool), np.zeros((0, len(idx)))
    for i in np.flatnonzero(varies):
        left = corr[i] - factor[:, i] @ factor  # what the earlier terms leave of this one, with all others
        if left[i] > DEPENDENT:
            free[i] = True
            factor = np.vstack([factor, left / math.sqrt(left[i])])
    return free.tolist()


def ols(m: Moments, terms: Sequence[str], y: str) -> LinearFit:
    """Least squares with an intercept from moments; a term that depends on those before it gets coefficient 0."""
    terms = list(terms)
    yi = m.names.index(y)
    ym, tss = float(m.mean[yi]), float(m.scp[yi, yi])
    free = independent(m, terms) if terms else []
    xi = np.array(m.index(terms), dtype=int)
    used = xi[free] if terms else xi
    inv, beta, xm = np.zeros((len(xi), len(xi))), np.zeros(len(xi)), m.mean[xi]
    if len(used):
        inner = np.linalg.inv(m.scp[np.ix_(used, used)])
        inv[np.ix_(free, free)] = inner
        beta[free] = inner @ m.scp[used, yi]
    rss = max(tss - float(m.scp[xi, yi] @ beta), 0.0)
    return LinearFit(terms, beta, ym - float(xm @ beta), m.n, rss, tss, inv, xm, free)


def rss_of(m: Moments, terms: Sequence[str], y: str) -> float:
    return ols(m, terms, y).rss


def fit_sse(train: Moments, test: Moments, terms: Sequence[str], y: str) -> float:
    f = ols(train, terms, y)
    return test.sse(f.terms, f.coef, f.intercept, y)


def forward_path(m: Moments, candidates: Sequence[str], y: str, max_size: int | None = None) -> list[str]:
    """Order in which forward selection by lowest RSS adds terms (ties by name)."""
    chosen: list[str] = []
    rest = sorted(candidates)
    limit = len(rest) if max_size is None else max_size
    while rest and len(chosen) < limit:
        best = min(rest, key=lambda t: (rss_of(m, chosen + [t], y), t))
        chosen.append(best)
        rest.remove(best)
    return chosen


def forward_terms(m: Moments, groups: dict[str, list[str]], y: str) -> list[tuple[str | None, int, float]]:
    """Forward selection of whole terms, each a group of columns, by lowest Mallows' Cp (ties by name), until all are in.

    Returned are the term, the model's columns with the intercept, and its Cp after each step; the first
    step is the intercept alone. There are none if the rows are too few to estimate the variance.
    """
    every = [c for columns in groups.values() for c in columns]
    if m.n <= len(every) + 1:
        return []
    sigma2 = rss_of(m, every, y) / (m.n - len(every) - 1)

    def cp(columns: list[str]) -> float:
        return (rss_of(m, columns, y) + 2 * (len(columns) + 1) * sigma2) / m.n

    chosen: list[str] = []
    steps: list[tuple[str | None, int, float]] = [(None, 1, cp(chosen))]
    rest = sorted(groups)
    while rest:
        value, best = min((cp(chosen + groups[t]), t) for t in rest)
        chosen += groups[best]
        rest.remove(best)
        steps.append((best, len(chosen) + 1, value))
    return steps


# ---- standardized and penalized fits --------------------------------------------------------------

def standardized(m: Moments, terms: Sequence[str], y: str, ddof: int = 0):
    """Correlation-scale moments: (Z'Z/n, Z'y/n, x means, x std) for predictors scaled by their std."""
    xi = m.index(list(terms))
    yi = m.names.index(y)
    sd = np.sqrt(np.diag(m.scp)[xi] / (m.n - ddof))
    sd = np.where(sd > 0, sd, 1.0)
    zz = m.scp[np.ix_(xi, xi)] / np.outer(sd, sd) / m.n
    zy = m.scp[xi, yi] / sd / m.n
    return zz, zy, m.mean[xi], sd


def ridge(m: Moments, terms: Sequence[str], y: str, lam: float):
    """Minimiser of RSS/(2n) + lam/2 |b|^2 on population-standardized predictors.

    Returns standardized coefficients and the equivalent raw-scale (coef, intercept).
    """
    zz, zy, xm, sd = standardized(m, terms, y)
    b = np.linalg.solve(zz + lam * np.eye(len(zy)), zy)
    raw = b / sd
    return b, raw, float(m.mean[m.names.index(y)] - xm @ raw)


def lasso_lambda_max(m: Moments, terms: Sequence[str], y: str) -> float:
    _, zy, _, _ = standardized(m, terms, y)
    return float(np.max(np.abs(zy)))


def _kkt_ok(zz, zy, b, lam, tol=1e-10) -> bool:
    grad = zy - zz @ b
    active = b != 0
    scale = max(1.0, lam)
    if np.any(np.abs(grad[~active]) > lam + tol * scale):
        return False
    return bool(np.all(np.abs(grad[active] - lam * np.sign(b[active])) <= tol * scale))


def lasso(zz: np.ndarray, zy: np.ndarray, lam: float, start: np.ndarray | None = None,
          tol: float = 1e-9, max_sweeps: int = 100000) -> np.ndarray:
    """Minimiser of RSS/(2n) + lam |b|_1 given Z'Z/n and Z'y/n.

    Coordinate descent (covariance updates) finds the active set and signs;
    the solution is then finished exactly by solving the optimality equations
    on that set, kept only if it satisfies every optimality condition.
    """
    p = len(zy)
    b = np.zeros(p) if start is None else start.copy()
    diag = np.diag(zz).copy()
    grad = zy - zz @ b
    for sweep in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            old = b[j]
            rho = grad[j] + diag[j] * old
            new = math.copysign(max(abs(rho) - lam, 0.0), rho) / diag[j] if diag[j] > 0 else 0.0
            if new != old:
                d = new - old
                grad -= zz[:, j] * d
                b[j] = new
                biggest = max(biggest, abs(d))
        if biggest < tol:
            break
        if sweep % 20 == 19:
            exact = _active_solution(zz, zy, b, lam)
            if exact is not None:
                return exact
    exact = _active_solution(zz, zy, b, lam)
    return exact if exact is not None else b


def _active_solution(zz, zy, b, lam):
    active = np.abs(b) > 0
    if not active.any():
        return b if _kkt_ok(zz, zy, b, lam) else None
    signs = np.sign(b[active])
    try:
        sol = np.linalg.solve(zz[np.ix_(active, active)], zy[active] - lam * signs)
    except np.linalg.LinAlgError:
        return None
    if np.any(np.sign(sol) != signs):
        return None
    out = np.zeros_like(b)
    out[active] = sol
    return out if _kkt_ok(zz, zy, out, lam) else None


def lasso_grid(lam_max: float, count: int = 100, ratio: float = 1e-3) -> np.ndarray:
    return lam_max * np.power(ratio, np.arange(count) / (count - 1))


def lasso_path(m: Moments, terms: Sequence[str], y: str, lambdas: Sequence[float]):
    """Standardized coefficients and raw (coef, intercept) at each lambda, warm-started."""
    zz, zy, xm, sd = standardized(m, terms, y)
    ym = float(m.mean[m.names.index(y)])
    out, b = [], None
    for lam in lambdas:
        b = lasso(zz, zy, float(lam), b)
        raw = b / sd
        out.append((b.copy(), raw, ym - float(xm @ raw)))
    return out


# ---- components -----------------------------------------------------------------------------------

def principal_axes(m: Moments, terms: Sequence[str], ddof: int = 0):
    """Eigenvalues (descending) and eigenvectors of the standardized predictors' covariance."""
    xi = m.index(list(terms))
    sd = np.sqrt(np.diag(m.scp)[xi] / (m.n - ddof))
    sd = np.where(sd > 0, sd, 1.0)
    corr = m.scp[np.ix_(xi, xi)] / np.outer(sd, sd) / (m.n - ddof)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    signs = np.sign(vecs[np.argmax(np.abs(vecs), axis=0), range(vecs.shape[1])])
    return vals, vecs * np.where(signs == 0, 1.0, signs), m.mean[xi], sd


def pcr(m: Moments, terms: Sequence[str], y: str, k: int):
    """Least squares on the first k principal component scores; returns raw (coef, intercept)."""
    vals, vecs, xm, sd = principal_axes(m, terms)
    zz, zy, _, _ = standardized(m, terms, y)
    v = vecs[:, :k]
    gamma = np.linalg.pinv(v.T @ zz @ v, rcond=DEPENDENT, hermitian=True) @ (v.T @ zy)  # dependent predictors leave empty components
    b = v @ gamma
    raw = b / sd
    return raw, float(m.mean[m.names.index(y)] - xm @ raw)


def pls(m: Moments, terms: Sequence[str], y: str, k: int):
    """Single-response partial least squares on predictors and response scaled by their sample std.

    Kernel form: only X'X and X'y are needed, with X'y deflated after each
    component. Returns raw-scale (coef, intercept).
    """
    xi = m.index(list(terms))
    yi = m.names.index(y)
    sdx = np.sqrt(np.diag(m.scp)[xi] / (m.n - 1))
    sdx = np.where(sdx > 0, sdx, 1.0)
    sdy = math.sqrt(m.scp[yi, yi] / (m.n - 1)) or 1.0
    xtx = m.scp[np.ix_(xi, xi)] / np.outer(sdx, sdx)
    xty = m.scp[xi, yi] / sdx / sdy
    p_dim = len(xi)
    R = np.zeros((p_dim, k))
    P = np.zeros((p_dim, k))
    q = np.zeros(k)
    for a in range(k):
        w = xty / (np.linalg.norm(xty) or 1.0)
        r = w.copy()
        for j in range(a):
            r -= (P[:, j] @ w) * R[:, j]
        tt = float(r @ xtx @ r)
        if tt <= 0:
            break
        p_vec = xtx @ r / tt
        q[a] = float(r @ xty) / tt
        xty = xty - p_vec * q[a] * tt
        R[:, a], P[:, a] = r, p_vec
    b = R @ q
    raw = b * sdy / sdx
    return raw, float(m.mean[yi] - m.mean[xi] @ raw)


def linear_prediction(terms: Sequence[str], coef: Sequence[float], intercept: float) -> Column:
    expr = F.lit(float(intercept))
    for t, b in zip(terms, coef):
        expr = expr + F.col(t).cast("double") * F.lit(float(b))
    return expr


def quadratic_form(terms: Sequence[str], center: Sequence[float], matrix: np.ndarray) -> Column:
    """Column expression of (x - center)' M (x - center) for a symmetric M given as literals."""
    z = [F.col(t).cast("double") - F.lit(float(c)) for t, c in zip(terms, center)]
    expr = F.lit(0.0)
    for i in range(len(z)):
        expr = expr + z[i] * z[i] * F.lit(float(matrix[i, i]))
        for j in range(i + 1, len(z)):
            expr = expr + z[i] * z[j] * F.lit(float(2.0 * matrix[i, j]))
    return expr
