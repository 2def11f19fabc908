"""Student-t probabilities for test statistics computed on aggregated rows.

Spark SQL has no t-distribution, so these run as Arrow-batched pandas UDFs.
They only ever see result tables (one row per variable), never raw rows.

The two-sided tail probability of t on ``df`` degrees of freedom is the
regularised incomplete beta function I_x(df/2, 1/2) at x = df / (df + t^2),
evaluated as a continued fraction. Quantiles invert it by bisection.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of the incomplete beta function.

    Terms alternate between d(2m) = m (b-m) x / ((a+2m-1) (a+2m)) and
    d(2m+1) = -(a+m) (a+b+m) x / ((a+2m) (a+2m+1)). The terms needed grow with the root of the larger parameter,
    so their number is set first and the fraction is worked out from its end.
    """
    value = 1.0
    for k in range(100 + int(8 * math.sqrt(max(a, b))), 0, -1):
        m, odd = divmod(k, 2)
        term = -(a + m) * (a + b + m) / (a + k) if odd else m * (b - m) / (a + k - 1)
        value = 1.0 + term * x / ((a + k - 1) if odd else (a + k)) / value
    return 1.0 / value


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    x = df / (df + t * t)
    return min(1.0, max(0.0, regularized_beta(df / 2.0, 0.5, x)))


def t_quantile(q: float, df: float) -> float | None:
    """The ``q`` quantile (0.5 < q < 1) of Student t with ``df`` degrees of freedom."""
    if q is None or df is None or math.isnan(df) or df <= 0 or not (0.5 < q < 1.0):
        return None
    target = 2.0 * (1.0 - q)  # two-sided tail mass beyond the quantile
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
        if hi > 1e300:
            return math.inf
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * hi:
            break
    return 0.5 * (lo + hi)


def _to_float(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


@F.pandas_udf(T.DoubleType())
def t_p_value_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student-t p-value, vectorised over an Arrow batch."""
    return pd.Series([t_two_sided_p(_to_float(a), _to_float(b)) for a, b in zip(t, df)],
                     dtype="float64")
