"""Normal, Student t and F distribution functions for model summaries.

These run on the driver once per model statistic (never per row). The
incomplete beta function uses its continued fraction, the normal quantile Acklam's rational approximation refined by Newton steps.
"""

from __future__ import annotations

import math


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


# Coefficients of Acklam's rational approximation to the inverse normal CDF.
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]


def normal_ppf(p: float) -> float:
    if not 0.0 < p < 1.0:
        raise ValueError("probability must lie in (0, 1)")
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]) / \
            ((((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1)
    elif p <= 1 - lo:
        q = p - 0.5
        r = q * q
        x = (((((_A[0] * r + _A[1]) * r + _A[2]) * r + _A[3]) * r + _A[4]) * r + _A[5]) * q / \
            (((((_B[0] * r + _B[1]) * r + _B[2]) * r + _B[3]) * r + _B[4]) * r + 1)
    else:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]) / \
            ((((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1)
    for _ in range(3):
        err = normal_cdf(x) - p
        x -= err * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x


def _beta_fraction(a: float, b: float, x: float, terms: int) -> float:
    """1 + d1 x / (1 + d2 x / (1 + ...)) up to the given number of terms, from the innermost outwards."""
    value = 1.0
    for n in range(terms, 0, -1):
        m = n // 2
        top = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
        value = 1.0 + top * x / ((a + n - 1) * (a + n) * value)
    return value


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b), by its continued fraction with ever more terms until it settles."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    above = x > (a + 1.0) / (a + b + 2.0)
    if above:  # the fraction settles fast only below the mean
        a, b, x = b, a, 1.0 - x
    scale = math.exp(math.lgamma(a + b) - math.lgamma(a + 1.0) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    terms, before, value = 32, math.inf, _beta_fraction(a, b, x, 16)
    while abs(value - before) > 1e-15 * abs(value) and terms <= 1 << 20:
        before, value = value, _beta_fraction(a, b, x, terms)
        terms *= 2
    return 1.0 - scale / value if above else scale / value


def t_sf(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return tail if t >= 0 else 1.0 - tail


def t_two_sided_p(t: float, df: float) -> float:
    return min(1.0, 2.0 * t_sf(abs(t), df))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t, by bisection on the tail (monotone, exact to ~1e-12)."""
    if not 0.0 < p < 1.0:
        raise ValueError("probability must lie in (0, 1)")
    if p == 0.5:
        return 0.0
    target = 1.0 - p
    lo, hi = -1.0, 1.0
    while t_sf(lo, df) < target:
        lo *= 2
    while t_sf(hi, df) > target:
        hi *= 2
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_sf(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
