"""Correlation and least-squares statistics from aggregated sufficient statistics.

Every estimator here makes one or two passes over the rows with a single
``agg``; only O(k^2) numbers for k predictors reach the driver, where NumPy
solves the k x k system. Test statistics and their Student-t probabilities are
then computed on the small result tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import REGRESSION_LABELS, lookup_label, variable_label
from ..functions.student_t import t_p_value_udf, t_quantile, t_two_sided_p
from ..session import ship_package


def varying_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Flags columns holding at least two distinct non-null values.

    ``min < max`` answers this in one aggregation, without the extra shuffle a
    distinct count needs. An empty table gives false everywhere.
    """
    stats = df.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols])
    stacked = stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.coalesce(F.col(f"`{c}`"), F.lit(False)).alias("varies"))
        for c in cols])))
    return stacked


def _with_p_value(rows: DataFrame) -> DataFrame:
    """Rows of n and pearson_r with their two-sided p_value and |t| (``_abs_t``)."""
    # Rounding can push |r| a hair past 1; clamp before deriving t.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("pearson_r")))
    dof = F.col("n") - 2
    t = F.when(F.abs(r) >= 1.0, F.lit(float("inf")))\
        .otherwise(r * F.sqrt(F.try_divide(dof.cast("double"), 1.0 - r * r)))
    rows = rows.withColumn("pearson_r", r).withColumn("_abs_t", F.abs(t))
    p = (F.when(F.col("n") <= 2, F.lit(1.0))
         .when(F.abs(F.col("pearson_r")) >= 1.0, F.lit(0.0))
         .otherwise(t_p_value_udf(F.col("_abs_t"), dof.cast("double"))))
    return rows.withColumn("p_value", p)


def correlations_by(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Pearson r of x with y within each group of ``keys``: the keys, n, pearson_r, p_value.

    Both columns must be free of nulls. Groups where x or y is constant give no row. The moments
    combine on the map side, so a group with many rows costs no single task more.
    """
    ship_package(df.sparkSession)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    groups = df.groupBy(*keys).agg(F.count("*").alias("n"), varies.alias("_varies"), r.alias("pearson_r"))
    return _with_p_value(groups.filter("_varies")).select(*keys, "n", "pearson_r", "p_value")


def correlation_screen(df: DataFrame, xs: Sequence[str], y: str) -> DataFrame:
    """Pearson r of each varying x with y, its two-sided p-value and a rank.

    r = cov(x, y) / (sd(x) sd(y)) from population moments. Columns whose
    values are all equal are left out, and a constant y gives no rows.
    p comes from t = r sqrt((n-2)/(1-r^2)) on n-2 degrees of freedom; it is
    1 when n = 2 and 0 when |r| = 1. Ranks order by p, then by |t|
    descending (p underflows to 0 on large tables), then by name.
    """
    ship_package(df.sparkSession)
    aggs = [F.count("*").alias("n"), (F.min(y) < F.max(y)).alias("_y_varies")]
    for i, x in enumerate(xs):
        aggs += [
            (F.min(x) < F.max(x)).alias(f"_v{i}"),
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"_r{i}"),
        ]
    stats = df.agg(*aggs)
    rows = stats.select("n", "_y_varies", F.inline(F.array(*[
        F.struct(F.lit(x).alias("variable"), F.col(f"_v{i}").alias("varies"),
                 F.col(f"_r{i}").alias("pearson_r"))
        for i, x in enumerate(xs)])))
    return rank_correlations(rows.filter(F.col("_y_varies") & F.col("varies")))


def rank_correlations(rows: DataFrame) -> DataFrame:
    """Rows of variable, n and pearson_r with display label, p-value and rank."""
    ship_package(rows.sparkSession)
    rows = _with_p_value(rows)
    # One row per variable: ranking these few rows on one partition is cheap.
    order = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col("_abs_t").desc_nulls_last(),
                           F.col("variable"))
    return rows.select(
        "variable",
        variable_label(F.col("variable")).alias("label"),
        F.col("n").cast("bigint").alias("n"),
        "pearson_r",
        "p_value",
        F.row_number().over(order).alias("rank"),
    )


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population z-scores of ``cols``; a constant column becomes 0.

    Means and deviations are one aggregated row, collected and applied as
    literals, so the rows themselves are never shuffled.
    """
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
                   *[(F.min(c) == F.max(c)).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    out = []
    for c in df.columns:
        if c in cols:
            i = list(cols).index(c)
            m, s = stats[f"m{i}"], stats[f"s{i}"]
            # Merged partial sums leave a constant a tiny deviation, so it is told by its range.
            if m is None or s is None or stats[f"c{i}"] or s == 0 or math.isnan(s):
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


@dataclass
class OlsFit:
    """Least-squares fit with an intercept, from aggregated cross-products."""

    variables: list[str]
    n: int
    rank: int
    beta: np.ndarray          # slopes, in the order of ``variables``
    intercept: float
    std_err: np.ndarray       # standard errors of the slopes
    sse: float
    sst: float
    extra: dict = field(default_factory=dict)

    @property
    def dof(self) -> int:
        return self.n - self.rank

    @property
    def r2(self) -> float | None:
        return None if self.sst == 0 else 1.0 - self.sse / self.sst

    @property
    def r2_adj(self) -> float | None:
        r2 = self.r2
        if r2 is None or self.dof <= 0:
            return None
        return 1.0 - (1.0 - r2) * (self.n - 1) / self.dof


def solve_normal(xtx: np.ndarray, rel_tol: float = 1e-10) -> tuple[np.ndarray, int]:
    """The pseudo-inverse of X'X and the rank of the design: its eigenvalues above ``rel_tol`` times the largest."""
    vals, vecs = np.linalg.eigh(xtx)
    keep = vals > rel_tol * max(vals.max(), 0.0)
    return (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T, int(keep.sum())


def ols_fit(df: DataFrame, xs: Sequence[str], y: str, rel_tol: float = 1e-10) -> OlsFit:
    """Ordinary least squares of y on xs plus an intercept, no penalty.

    One pass aggregates X'X and X'y (with the intercept column of ones).
    The minimum-norm solution uses the pseudo-inverse, so collinear or
    constant predictors still fit; the rank of the design counts the
    eigenvalues of X'X above ``rel_tol`` times the largest. A second pass
    sums squared residuals exactly rather than from the cross-products.
    """
    xs = list(xs)
    design = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    k = len(design)
    aggs = [F.count("*").alias("n"), F.sum(F.col(y)).alias("sy")]
    for i in range(k):
        aggs.append(F.sum(design[i] * F.col(y)).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(design[i] * design[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        nan = np.full(len(xs), np.nan)
        return OlsFit(xs, 0, 0, nan, float("nan"), nan, float("nan"), 0.0)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
    xty = np.array([row[f"xy{i}"] for i in range(k)])
    inv, rank = solve_normal(xtx, rel_tol)
    coef = inv @ xty
    fitted = F.lit(float(coef[0]))
    for x, b in zip(xs, coef[1:]):
        fitted = fitted + F.lit(float(b)) * F.col(x)
    ybar = row["sy"] / n
    res = df.agg(F.sum(F.pow(F.col(y) - fitted, 2)).alias("sse"),
                 F.sum(F.pow(F.col(y) - F.lit(ybar), 2)).alias("sst")).first()
    sse, sst = float(res["sse"]), float(res["sst"])
    dof = n - rank
    sigma2 = sse / dof if dof > 0 else float("nan")
    var = np.clip(np.diag(inv) * sigma2, 0.0, None)
    se = np.sqrt(var)
    return OlsFit(xs, n, rank, coef[1:], float(coef[0]), se[1:], sse, sst)


def _t_p(t: float, dof: int) -> float | None:
    if t is None or math.isnan(t):
        return None
    return t_two_sided_p(t, float(dof))


def ols_summary(spark: SparkSession, fit: OlsFit) -> DataFrame:
    """Three rows: sample size, R squared and adjusted R squared."""
    rows = [("N (Region–year rows)", float(fit.n)),
            ("R²", fit.r2),
            ("Adjusted R²", fit.r2_adj)]
    schema = T.StructType([T.StructField("output", T.StringType()),
                           T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def _coefficient_rows(fit: OlsFit) -> list[tuple]:
    out = []
    for name, b, se in zip(fit.variables, fit.beta, fit.std_err):
        b = float(b)
        se = float(se)
        t = b / se if se > 0 else float("nan")
        p = _t_p(t, fit.dof) if fit.dof > 0 else None
        out.append((name, b, se, p))
    return out


def ols_coefficients(spark: SparkSession, fit: OlsFit) -> DataFrame:
    """Slope and two-sided p-value per predictor, ranked by p (NULLs last), then name."""
    schema = T.StructType([T.StructField("variable", T.StringType()),
                           T.StructField("beta", T.DoubleType()),
                           T.StructField("std_err", T.DoubleType()),
                           T.StructField("p_value", T.DoubleType())])
    df = spark.createDataFrame(_coefficient_rows(fit), schema)
    order = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col("variable"))
    return df.select("variable", "beta", "p_value", F.row_number().over(order).alias("rank"))


def ols_intervals(spark: SparkSession, fit: OlsFit, alpha: float = 0.05) -> DataFrame:
    """Confidence intervals of the slopes, with display labels and error-bar lengths."""
    crit = t_quantile(1.0 - alpha / 2.0, float(fit.dof)) if fit.dof > 0 else None
    rows = []
    for name, b, se, _ in _coefficient_rows(fit):
        if crit is None or math.isnan(se):
            lo = hi = None
        else:
            lo, hi = b - crit * se, b + crit * se
        rows.append((name, b, lo, hi))
    schema = T.StructType([T.StructField("variable", T.StringType()),
                           T.StructField("beta", T.DoubleType()),
                           T.StructField("ci_low", T.DoubleType()),
                           T.StructField("ci_high", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "variable",
        lookup_label(F.col("variable"), REGRESSION_LABELS).alias("label"),
        "beta", "ci_low", "ci_high",
        (F.col("beta") - F.col("ci_low")).alias("err_low"),
        (F.col("ci_high") - F.col("beta")).alias("err_high"),
    ).orderBy("beta")
