"""Seasons compared: against earlier years, and month by month against disease outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import normalize_key
from ..schema import AUTUMN_MONTHS, CORE_MEASURES, MONTHLY_MEASURES, SPRING_STATES, SUMMER_MONTHS
from .rollup import spring_regions
from .stats import correlations_by


def season_anomalies(monthly: DataFrame, months: Sequence[int] = SUMMER_MONTHS,
                     measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """How far each running season stands from the region's earlier years, month by month.

    ``value`` is the mean of the monthly values since the season began. It is compared with
    the same region's values at the same month of earlier years alone, so later readings
    never change a row: n_earlier of them, their mean (``normal``) and ``z`` in their standard
    deviations, NULL with fewer than two or if all are equal.
    """
    so_far = Window.partitionBy("region", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("region", "month", "variable").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # One shuffle by region serves both windows.
    running = (monthly.filter(F.col("month").isin(list(months))).repartition("region")
               .select("region", "year", "month", *[F.avg(m).over(so_far).alias(m) for m in measures]))
    values = running.unpivot(["region", "year", "month"], list(measures), "variable", "value").filter("value IS NOT NULL")
    compared = values.select(
        "*", F.count("value").over(earlier).alias("n_earlier"), F.avg("value").over(earlier).alias("normal"),
        F.stddev_pop("value").over(earlier).alias("spread"),
        (F.min("value").over(earlier) < F.max("value").over(earlier)).alias("varies"))
    z = F.when(F.col("varies"), F.try_divide(F.col("value") - F.col("normal"), F.col("spread")))
    return compared.select("region", "year", "month", "variable", "value", "n_earlier", "normal", z.alias("z"))


def disease_outcomes(impact: DataFrame, incidence: DataFrame) -> DataFrame:
    """Current impact (CA) and incidence (US) reports as country, region, year and outcome."""
    ca = impact.select(F.lit("CA").alias("country"), "region", "year", F.col("pathogen_impact").cast("double").alias("outcome"))
    us = incidence.select(F.lit("US").alias("country"), "region", "year", F.col("incidence").cast("double").alias("outcome"))
    return ca.unionByName(us)


def with_cohort(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """``rows`` with the cohort of their country and region: canada, spring or winter wheat.

    US regions that a location places in a spring-wheat state are spring, all others winter.
    """
    spring = spring_regions(locations.withColumn("region", normalize_key("region")), SPRING_STATES)
    cohort = (F.when(F.col("country") == "CA", "canada")
              .when(F.col("_spring_region").isNotNull(), "spring").otherwise("winter"))
    return (rows.join(spring, F.col("region") == F.col("_spring_region"), "left")
            .withColumn("cohort", cohort).drop("_spring_region"))


def window_search(monthly: DataFrame, locations: DataFrame, outcomes: DataFrame,
                  measures: Sequence[str] = MONTHLY_MEASURES) -> DataFrame:
    """Every run of months within a year, ranked per cohort and measure by its association with disease.

    A region-year's value is the mean of its monthly values in the run; region-years without a value drop
    out of that run only. Months are first summed up to at most twelve entries per region-year and
    measure, from which all 78 runs are read, so the monthly rows are shuffled once and not per run.
    """
    keys = ["country", "region", "year", "variable"]
    months = (monthly.withColumn("region", normalize_key("region"))
              .unpivot(["country", "region", "year", "month"], list(measures), "variable", "value")
              .filter("value IS NOT NULL")
              .groupBy(*keys, "month").agg(F.sum("value").alias("total"), F.count("value").alias("n")))
    profiles = months.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("month", "total", "n"))).alias("months"))
    runs = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month"))
                     for a in range(1, 13) for b in range(a, 13)])
    tried = (with_cohort(profiles.join(outcomes, ["country", "region", "year"]), locations)
             .select("cohort", "variable", "outcome", "months", F.inline(runs))
             .withColumn("run", F.filter("months", lambda m: m["month"].between(F.col("first_month"), F.col("last_month"))))
             .filter(F.size("run") > 0))
    total = F.aggregate("run", F.lit(0.0), lambda s, m: s + m["total"])
    count = F.aggregate("run", F.lit(0).cast("long"), lambda s, m: s + m["n"])
    found = correlations_by(tried.select("cohort", "variable", "first_month", "last_month", "outcome", (total / count).alias("value")),
                            ["cohort", "variable", "first_month", "last_month"], "value", "outcome")
    order = Window.partitionBy("cohort", "variable").orderBy(
        "p_value", F.abs("pearson_r").desc(), "first_month", "last_month")
    return found.withColumn("rank", F.row_number().over(order))


def climate_drivers(monthly: DataFrame, locations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Whatever measures a monthly table holds, ranked per country by their association with disease.

    Measures are its numeric columns other than year and month. A season is May to August, for winter
    wheat September and October. Measures that a country never has are left out there;
    of the others, only complete region-years count.
    """
    names = [f.name for f in monthly.schema if isinstance(f.dataType, T.NumericType) and f.name not in ("year", "month")]
    measures = [f"m{i}" for i in range(len(names))]
    rows = with_cohort(monthly.select("country", normalize_key("region").alias("region"), "year", "month",
                                      *[F.col(f"`{n}`").cast("double").alias(m) for n, m in zip(names, measures)]), locations)
    in_season = F.when(F.col("cohort") == "winter", F.col("month").isin(list(AUTUMN_MONTHS))).otherwise(
        F.col("month").isin(list(SUMMER_MONTHS)))
    panel = (rows.filter(in_season).groupBy("country", "region", "year").agg(*[F.avg(m).alias(m) for m in measures])
             .join(outcomes, ["country", "region", "year"]))
    held = panel.groupBy("country").agg(*[(F.count(m) > 0).alias(f"has_{m}") for m in measures])  # a row per country
    complete = reduce(lambda a, b: a & b, [~F.col(f"has_{m}") | F.col(m).isNotNull() for m in measures], F.lit(True))
    values = (panel.join(F.broadcast(held), "country").filter(complete)
              .select("country", "outcome", *[F.col(m).alias(m) for m in measures])
              .unpivot(["country", "outcome"], measures, "measure", "value").filter("value IS NOT NULL"))
    label = F.element_at(F.array(*map(F.lit, names)), F.substring("measure", 2, 9).cast("int") + 1)
    found = correlations_by(values, ["country", "measure"], "value", "outcome").withColumn("variable", label)
    order = Window.partitionBy("country").orderBy("p_value", F.abs("pearson_r").desc(), "variable")
    return found.select("country", "variable", "n", "pearson_r", "p_value", F.row_number().over(order).alias("rank"))


def drivers_by_period(panel: DataFrame, cut: int, measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """Measures ranked by how they track ``pathogen_impact`` in each province, up to the year ``cut`` and after it.

    ``panel`` has region, year, pathogen_impact and the measures. A province is the region's text before its
    first digit, or ``all``; a period is ``early``, ``late`` or ``all``. Groups in which either side is constant are left out.
    """
    province = F.regexp_extract("region", r"^([^0-9]*)", 1)
    period = F.when(F.col("year") <= cut, F.lit("early")).otherwise(F.lit("late"))
    readings = F.array(*[F.struct(F.lit(m).alias("variable"), F.col(m).alias("reading")) for m in measures])
    rows = panel.dropna(subset=["pathogen_impact"]).select(
        "pathogen_impact", F.explode(F.array(province, F.lit("all"))).alias("province"), period.alias("own"), readings.alias("readings"))
    rows = rows.select("pathogen_impact", "province", F.explode(F.array("own", F.lit("all"))).alias("period"), F.inline("readings"))
    found = correlations_by(rows.dropna(subset=["reading"]), ["province", "period", "variable"], "reading", "pathogen_impact")
    order = Window.partitionBy("province", "period").orderBy("p_value", F.abs("pearson_r").desc(), "variable")
    return found.select("province", "period", "variable", F.col("n").cast("bigint").alias("n"), "pearson_r", "p_value",
                        F.row_number().over(order).alias("rank"))
