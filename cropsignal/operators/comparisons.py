"""Regions and seasons compared: shifts over the years, similar past seasons, and effects within regions."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.student_t import t_two_sided_p
from ..schema import CORE_MEASURES
from ..session import ship_package
from ..sources.files import land

# Past seasons of similar weather that are stored together.
BLOCK = 1024

EFFECT_TYPES = {"variable": "string", "beta": "double", "std_error": "double", "p_value": "double",
                "n_rows": "bigint", "n_regions": "bigint"}


@F.pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))


def trends(values: DataFrame) -> DataFrame:
    """The shift of each series over the years and whether it is beyond chance (Theil-Sen slope, Mann-Kendall test).

    ``values`` has region, variable, year and value, one row per year. Rows without a value are skipped, and so are series of
    one year. A series is an array of one entry per calendar year, so all its pairs of years are compared in place.
    """
    ship_package(values.sparkSession)
    series = (values.dropna(subset=["value"]).groupBy("region", "variable")
              .agg(F.collect_list(F.struct("year", "value")).alias("own")).filter(F.size("own") > 1))
    changes = lambda a: F.transform(F.filter("own", lambda b: b["year"] > a["year"]), lambda b: F.struct(
        ((b["value"] - a["value"]) / (b["year"] - a["year"])).alias("slope"), F.signum(b["value"] - a["value"]).alias("sign")))
    n = F.col("n_years")
    same = lambda a: F.size(F.filter("own", lambda b: b["value"] == a["value"])).cast("double")
    ties = F.aggregate("own", F.lit(0.0), lambda total, a: total + (same(a) - 1) * (2 * same(a) + 5))
    compared = series.select(
        "region", "variable", F.size("own").cast("bigint").alias("n_years"), ties.alias("ties"),
        F.flatten(F.transform("own", changes)).alias("pairs"))
    ordered = F.array_sort(F.col("pairs.slope"))
    middle = lambda shift: F.get(ordered, F.floor((F.size("pairs") - shift) / 2).cast("int"))
    found = compared.select(
        "region", "variable", "n_years", ((middle(1) + middle(0)) / 2).alias("slope"),
        F.aggregate("pairs.sign", F.lit(0.0), lambda total, x: total + x).cast("bigint").alias("s"),
        ((n * (n - 1) * (2 * n + 5) - F.col("ties")) / 18).alias("v"))
    z = F.coalesce(F.try_divide(F.col("s") - F.signum("s"), F.sqrt("v")), F.lit(0.0))
    return found.select("region", "variable", "n_years", "slope", "s", normal_two_sided_p(z).alias("p_value"))


def spreads(df: DataFrame, measures: Sequence[str]) -> dict[str, float]:
    """Population standard deviations of the measures that vary."""
    row = df.agg(*[F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias(m) for m in measures]).first()
    return {m: row[m] for m in measures if row[m]}


def cut_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut space so that each of 2**depth blocks gets about as many of the ``points``: the axis and place of each cut.

    The halves of cut i are cut by 2i+1 and 2i+2. Each block is halved across its longest side.
    """
    axis, at = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1)
    own = {0: points}
    for i in range(len(axis)):
        held = own.pop(i)
        if len(held):
            axis[i] = np.ptp(held, axis=0).argmax()
            at[i] = np.median(held[:, axis[i]])
        above = held[:, axis[i]] > at[i]
        own[2 * i + 1], own[2 * i + 2] = held[~above], held[above]
    return axis, at


def in_blocks(seasons: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``seasons`` with a ``block`` of similar weather, of about BLOCK seasons each.

    A sample of at most some 50,000 tells where to cut; every season gets its block.
    """
    n = seasons.count()
    depth = max(0, math.ceil(math.log2(max(n, 1) / BLOCK))) if measures else 0
    if not depth:
        return seasons.withColumn("block", F.lit(0).cast("bigint"))
    sample = seasons.select(*measures).sample(min(1.0, 50_000 / n), seed=1).toPandas()
    axis, at = cut_tree(sample.to_numpy(float), depth)

    @F.pandas_udf("bigint")
    def block(*columns: pd.Series) -> pd.Series:
        points, node = np.column_stack(columns), np.zeros(len(columns[0]), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (points[np.arange(len(node)), axis[node]] > at[node])
        return pd.Series(node - len(axis))

    return seasons.withColumn("block", block(*measures))


def analogues(recent: DataFrame, past: DataFrame, nearest: int = 5, measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """The ``nearest`` past seasons of each recent one by weather, and the disease that they brought.

    ``recent`` has region, year and the measures, ``past`` also pathogen_impact; seasons without all measures drop out.
    Distances are Euclidean, in standard deviations of the past seasons. Past seasons are stored in blocks of similar weather. A
    recent one is compared with the block next to it, then with those others that may hold a nearer season than the last one found there.
    """
    ship_package(past.sparkSession)
    past = land(past.dropna(subset=list(measures)), "past-seasons")
    scale = spreads(past, measures)
    axes = list(scale)
    place = [(F.col(m) / scale[m]).alias(m) for m in axes]
    # Of past seasons with the very same weather, only the first few can be among the nearest.
    alike = Window.partitionBy(*axes).orderBy("past_region", "past_year")
    held = past.select(F.col("region").alias("past_region"), F.col("year").alias("past_year"), F.col("pathogen_impact").cast("double").alias("past_impact"),
                       *place).withColumn("nth", F.row_number().over(alike)).filter(F.col("nth") <= nearest).drop("nth")
    held = land(in_blocks(land(held, "past-weather"), axes), "past-blocks")
    # One row per block.
    boxes = held.groupBy("block").agg(F.count("*").alias("n"), *[F.min(m).alias(f"low_{m}") for m in axes], *[F.max(m).alias(f"high_{m}") for m in axes]).toPandas()
    block, full = boxes["block"].to_numpy(), boxes["n"].to_numpy() >= nearest
    low, high = ([boxes[f"{side}_{m}"].to_numpy(float) for m in axes] for side in ("low", "high"))
    asked = land(recent.dropna(subset=list(measures)).select("region", "year", *place), "recent-seasons")
    # A block's visitors are split up if there may be very many.
    parts = -(-asked.count() // 65_536) or 1
    kinds = dict(asked.dtypes)
    own = f"region {kinds['region']}, year {kinds['year']}"

    def to_boxes(seasons: pd.DataFrame) -> np.ndarray:
        squares = np.zeros((len(seasons), len(block)))
        for m, a, b in zip(axes, low, high):
            x = seasons[m].to_numpy(float)[:, None]
            squares += np.maximum(np.maximum(a - x, x - b), 0) ** 2
        return np.sqrt(squares)

    def visits(batches):
        """The first block of each season, or with ``reach`` all others within it."""
        for batch in batches:
            for i in range(0, len(batch) if len(block) else 0, 1024):
                seasons = batch.iloc[i:i + 1024]
                far = to_boxes(seasons)
                first = np.where(full | ~full.any(), far, np.inf).argmin(1)
                if "reach" in seasons:
                    open_to = far <= seasons["reach"].to_numpy(float)[:, None]
                    open_to[np.arange(len(seasons)), first] = False
                    row, column = np.nonzero(open_to)
                else:
                    row, column = np.arange(len(seasons)), first
                yield seasons.iloc[row][["region", "year", *axes]].assign(block=block[column])

    def compared(seasons: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values(["past_region", "past_year"], ignore_index=True)
        found = []
        for i in range(0, len(seasons) if len(others) else 0, 256):
            some = seasons.iloc[i:i + 256]
            squares = np.zeros((len(some), len(others)))
            for m in axes:
                squares += (others[m].to_numpy(float) - some[m].to_numpy(float)[:, None]) ** 2
            far = np.sqrt(squares)
            near = np.argsort(far, axis=1, kind="stable")[:, :nearest]
            found.append(pd.concat([some[["region", "year"]].iloc[np.repeat(np.arange(len(some)), near.shape[1])].reset_index(drop=True),
                                    others[["past_region", "past_year", "past_impact"]].iloc[near.ravel()].reset_index(drop=True)], axis=1)
                         .assign(distance=np.take_along_axis(far, near, 1).ravel()))
        columns = ["region", "year", "past_region", "past_year", "distance", "past_impact"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    def nearest_in_blocks(seasons: DataFrame) -> DataFrame:
        visitors = seasons.mapInPandas(visits, ", ".join([own, *[f"{m} double" for m in axes], "block bigint"]))
        visitors = visitors.withColumn("part", F.pmod(F.xxhash64("region", "year"), F.lit(parts)))
        dealt = held.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
        return visitors.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInPandas(
            compared, f"{own}, past_region {kinds['region']}, past_year {kinds['year']}, distance double, past_impact double")

    first = land(nearest_in_blocks(asked), "first-analogues")
    reach = first.groupBy("region", "year").agg(F.when(F.count("*") >= nearest, F.max("distance")).otherwise(float("inf")).alias("reach"))
    near = first.unionByName(nearest_in_blocks(asked.join(reach, ["region", "year"])))
    order = Window.partitionBy("region", "year").orderBy("distance", "past_region", "past_year")
    return (near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
            .select("region", "year", "rank", "past_region", "past_year", "distance", "past_impact"))


def year_effects(rows: DataFrame, columns: Sequence[str]) -> dict[str, dict[int, float]]:
    """What each calendar year adds to each column, once every region has a level of its own.

    Regions are swept out by their means, so only sums per year and per pair of years reach the driver.
    """
    own = Window.partitionBy("region")
    sums = rows.select("year", *[(F.col(c) - F.avg(c).over(own)).alias(c) for c in columns]).groupBy("year").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in columns]).orderBy("year").toPandas()
    at = {year: i for i, year in enumerate(sums["year"])}
    held = rows.groupBy("region").agg(F.collect_list("year").alias("years"))
    pairs = (held.select(F.col("years").alias("others"), F.explode("years").alias("a"))
             .select("a", (1 / F.size("others")).alias("part"), F.explode("others").alias("b"))
             .groupBy("a", "b").agg(F.sum("part").alias("part")))
    products = np.diag(sums["n"].to_numpy(float))
    for a, b, part in pairs.toPandas().itertuples(index=False):
        products[at[a], at[b]] -= part
    found = np.linalg.pinv(products, rcond=1e-10, hermitian=True) @ sums[list(columns)].to_numpy(float)
    return {c: dict(zip(map(int, sums["year"]), found[:, i].tolist())) for i, c in enumerate(columns)}


def within_effects(panel: DataFrame, y: str = "pathogen_impact", measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """How ``y`` moves with each measure once lasting differences between regions and shocks common to a year are removed.

    Least squares with an intercept per region and per year. Measures count in their standard deviations; constant ones
    are left out. Standard errors allow for ties between the years of a region. They and the p-values are NULL with a single region.
    """
    spark = panel.sparkSession
    panel = land(panel.dropna(subset=[*measures, y]), "effects-panel")
    scale = spreads(panel, measures)
    names = list(scale)
    schema = ", ".join(f"{name} {kind}" for name, kind in EFFECT_TYPES.items())
    if not names:
        return spark.createDataFrame([], schema)
    rows = panel.select("region", "year", F.col(y).cast("double").alias(y), *[(F.col(m) / scale[m]).alias(m) for m in names])
    shocks, own = year_effects(rows, [*names, y]), Window.partitionBy("region")

    def remaining(column: str) -> Column:
        effects = F.create_map(*[F.lit(v) for pair in shocks[column].items() for v in pair])
        rest = F.col(column) - F.element_at(effects, F.col("year"))
        return (rest - F.avg(rest).over(own)).alias(column)

    left = land(rows.select("region", *map(remaining, [*names, y])), "effects-remainders")
    k = len(names)
    sums = left.agg(F.count("*"), F.count_distinct("region"), *[F.sum(F.col(a) * F.col(b)) for a in names for b in [*names, y]]).first()
    n, regions, products = sums[0], sums[1], np.reshape(sums[2:], (k, k + 1)).astype(float)
    values, vectors = np.linalg.eigh(products[:, :k])
    # Measures have variance one, so what is left of n by rounding alone is far below this.
    kept = values > 1e-10 * n
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    beta = inverse @ products[:, k]
    error = F.col(y) - sum((F.col(m) * float(b) for m, b in zip(names, beta)), F.lit(0.0))
    by_region = left.groupBy("region").agg(*[F.sum(F.col(m) * error).alias(m) for m in names])
    spread = np.reshape(by_region.agg(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names]).first(), (k, k)).astype(float)
    found = []
    for i, name in enumerate(names):
        std_error = p = None
        if regions > 1:
            std_error = math.sqrt(max(0.0, float((inverse @ spread @ inverse)[i, i]) * regions / (regions - 1)))
            p = t_two_sided_p(float(beta[i]) / std_error, regions - 1.0) if std_error > 0 else None
        found.append((name, float(beta[i]), std_error, p, n, regions))
    return spark.createDataFrame(found, schema)
