"""Statistics that can be added to: counts, means and cross-products that merge.

The moments of new rows and those stored of earlier ones give the moments of all of them,
so a study takes in new reports without reading the old ones again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stats import OlsFit, rank_correlations, solve_normal

STORED = ("columns array<string>, n bigint, means array<double>, products array<double>, "
          "lows array<double>, highs array<double>")


@dataclass
class Moments:
    """Of ``columns`` over ``n`` rows: means, sums of products of deviations (row by row), and extremes."""

    columns: list[str]
    n: int
    means: list[float]
    products: list[float]
    lows: list[float]
    highs: list[float]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """One aggregate over rows without NULLs; k by k numbers reach the driver."""
        k = len(columns)
        product = [F.covar_pop(a, b) for a in columns for b in columns]
        row = df.agg(F.count("*").alias("n"), F.array(*map(F.avg, columns)).alias("means"), F.array(*product).alias("products"),
                     F.array(*map(F.min, columns)).alias("lows"), F.array(*map(F.max, columns)).alias("highs")).first()
        if not row["n"]:
            return cls(list(columns), 0, [0.0] * k, [0.0] * k * k, [float("inf")] * k, [float("-inf")] * k)
        return cls(list(columns), row["n"], row["means"], [p * row["n"] for p in row["products"]], row["lows"], row["highs"])

    def merge(self, other: Moments) -> Moments:
        """The moments of both sets of rows. Deviations are moved to the common mean, which keeps them exact for large values."""
        if self.columns != other.columns:
            raise ValueError(f"moments of {self.columns} and {other.columns} don't merge")
        if not self.n or not other.n:
            return self if self.n else other
        n, apart = self.n + other.n, np.subtract(other.means, self.means)
        products = np.add(self.products, other.products) + (np.outer(apart, apart) * (self.n * other.n / n)).ravel()
        return Moments(self.columns, n, (self.means + apart * (other.n / n)).tolist(), products.tolist(),
                       np.minimum(self.lows, other.lows).tolist(), np.maximum(self.highs, other.highs).tolist())

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([astuple(self)], STORED)

    def correlations(self, spark: SparkSession, y: str) -> DataFrame:
        """What ``stats.correlation_screen`` gives for these rows, with every other column as x."""
        at, products = self.columns.index(y), np.reshape(self.products, (len(self.columns),) * 2)
        varies = [low < high for low, high in zip(self.lows, self.highs)]
        rows = [(x, self.n, float(products[i, at] / np.sqrt(products[i, i] * products[at, at])))
                for i, x in enumerate(self.columns) if i != at and varies[i] and varies[at]]
        return rank_correlations(spark.createDataFrame(rows, "variable string, n bigint, pearson_r double"))

    def regression(self, y: str) -> OlsFit:
        """Least squares of y on the other columns as population z-scores; a constant one has no effect."""
        at = self.columns.index(y)
        xs = [i for i in range(len(self.columns)) if i != at]
        names, n = [self.columns[i] for i in xs], self.n
        if not n:
            nothing = np.full(len(xs), np.nan)
            return OlsFit(names, 0, 0, nothing, float("nan"), nothing, float("nan"), 0.0)
        products = np.reshape(self.products, (len(self.columns),) * 2)
        scale = np.array([1 / np.sqrt(products[i, i] / n) if self.lows[i] < self.highs[i] else 0.0 for i in xs])
        design = np.zeros((len(xs) + 1,) * 2)
        design[0, 0], design[1:, 1:] = n, products[np.ix_(xs, xs)] * np.outer(scale, scale)
        towards = np.append(n * self.means[at], products[xs, at] * scale)
        inverse, rank = solve_normal(design)
        coefficients = inverse @ towards
        sst = float(products[at, at]) if self.lows[at] < self.highs[at] else 0.0
        sse = max(0.0, sst - float(coefficients[1:] @ towards[1:]))
        spread = sse / (n - rank) if n > rank else float("nan")
        errors = np.sqrt(np.clip(np.diag(inverse) * spread, 0.0, None))
        return OlsFit(names, n, rank, coefficients[1:], float(coefficients[0]), errors[1:], sse, sst)
