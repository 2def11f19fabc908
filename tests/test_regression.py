"""The impact regression against a brute-force least-squares fit.

The standardised panel comes from the reference SQL in DuckDB; numpy fits
the same model, and Student-t tail areas are integrated numerically from the
density, so nothing here shares code with the Spark side.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from cropsignal.plans import association, association_sql
from cropsignal.schema import MONTHLY_MEASURES
from tests.compare import duck
from tests.conftest import data_root


def _t_upper_tail(t: float, df: int) -> float:
    """P(T > t) for t >= 0 by Simpson's rule over the density on [0, t]."""
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    x = np.linspace(0.0, t, 200_001)
    f = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
    h = x[1] - x[0] if t > 0 else 0.0
    area = h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())
    return 0.5 - area


def _t_quantile(q: float, df: int) -> float:
    lo, hi = 0.0, 100.0
    for _ in range(80):
        mid = (lo + hi) / 2
        if 1 - _t_upper_tail(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _brute_fit(folder: str):
    con = duck(folder)
    panel = con.execute(association_sql.STANDARDIZED_PREDICTORS).df()
    x = panel[list(MONTHLY_MEASURES)].to_numpy(dtype=float)
    y = panel["pathogen_impact"].to_numpy(dtype=float)
    design = np.column_stack([x, np.ones(len(y))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    n, k = len(y), np.linalg.matrix_rank(design)
    resid = y - design @ coef
    sse = float(resid @ resid)
    sst = float(((y - y.mean()) ** 2).sum())
    cov = sse / (n - k) * np.linalg.pinv(design.T @ design)
    se = np.sqrt(np.diag(cov))[:-1]
    return n, k, sse, sst, coef[:-1], se


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_regression_tables_match_a_brute_force_fit(spark, folder):
    base = f"{data_root()}/{folder}"
    n, k, sse, sst, beta, se = _brute_fit(base)
    assert n > k

    summary = {r.output: r.value for r in association.regression_summary(spark, base).collect()}
    r2 = 1 - sse / sst
    assert summary["N (Region–year rows)"] == n
    assert summary["R²"] == pytest.approx(r2, rel=1e-8, abs=1e-10)
    assert summary["Adjusted R²"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - k),
                                                   rel=1e-8, abs=1e-10)

    want_beta = dict(zip(MONTHLY_MEASURES, beta))
    want_se = dict(zip(MONTHLY_MEASURES, se))
    coefs = association.regression_coefficients(spark, base).collect()
    assert sorted(r.variable for r in coefs) == sorted(MONTHLY_MEASURES)
    for r in coefs:
        assert r.beta == pytest.approx(want_beta[r.variable], rel=1e-6, abs=1e-9)
        if want_se[r.variable] > 0:
            t = abs(want_beta[r.variable]) / want_se[r.variable]
            assert r.p_value == pytest.approx(2 * _t_upper_tail(t, n - k), abs=1e-7)
    ranked = sorted(coefs, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(coefs) + 1))
    ps = [r.p_value for r in ranked if r.p_value is not None]
    assert ps == sorted(ps)

    c = _t_quantile(0.975, n - k)
    intervals = association.regression_intervals(spark, base).collect()
    for r in intervals:
        half = c * want_se[r.variable]
        assert r.ci_low == pytest.approx(want_beta[r.variable] - half, rel=1e-6, abs=1e-9)
        assert r.ci_high == pytest.approx(want_beta[r.variable] + half, rel=1e-6, abs=1e-9)
        assert r.err_low == pytest.approx(r.beta - r.ci_low, rel=1e-9, abs=1e-12)
    betas = [r.beta for r in intervals]
    assert betas == sorted(betas)
