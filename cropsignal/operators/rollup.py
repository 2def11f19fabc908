"""Rolling daily readings up to months and months up to growing seasons.

Every rollup is one ``groupBy`` whose aggregates Spark splits into a partial
(map-side) and a final step, so a region that holds a large share of the
readings never lands whole in one task: each map task sends at most one
partial row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CORE_MEASURES, MONTHLY_MEASURES, SEASON_FEATURES, SUMMER_MONTHS, season_suffix

DAILY_ROLLUP_COLUMNS = ("region", "obs_date") + MONTHLY_MEASURES


def daily_union(station_days: DataFrame, archive_days: DataFrame) -> DataFrame:
    """Station and archive days stacked by column name, only the rolled-up columns."""
    cols = list(DAILY_ROLLUP_COLUMNS)
    return station_days.select(*cols).unionByName(archive_days.select(*cols))


def monthly_rollup(days: DataFrame, measures: Sequence[str] = MONTHLY_MEASURES,
                   keys: Sequence[str] = ("region",)) -> DataFrame:
    """Mean of each measure's non-null daily values per (region, year, month), or other ``keys``.

    Precipitation therefore becomes a mean daily amount and the daily maxima
    are averaged as well; months without any reading are absent.
    """
    return (days
            .groupBy(*keys,
                     F.year("obs_date").alias("year"),
                     F.month("obs_date").alias("month"))
            .agg(*[F.avg(m).alias(m) for m in measures]))


def season_means(monthly: DataFrame, months: Sequence[int] = SUMMER_MONTHS,
                 measures: Sequence[str] = MONTHLY_MEASURES) -> DataFrame:
    """Unweighted mean of the monthly values of each measure over the season months."""
    return (monthly.filter(F.col("month").isin(list(months)))
            .groupBy("region", "year")
            .agg(*[F.avg(m).alias(m) for m in measures]))


def cascade_impute(monthly: DataFrame, measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """Fill gaps in three stages: (region, month) mean, month mean, overall mean.

    Each stage averages the previous stage's output, so cells filled earlier
    count. For one group g of (region, month) with ``r`` rows, ``c`` observed
    cells and observed sum ``s``, stage 1 fills with s/c and leaves the group
    summing to r*s/c over r cells; a month's stage-2 mean is therefore the
    row-weighted mean of its groups' stage-1 means, and the overall mean is
    the row-weighted mean of the month means. That needs one small table per
    level instead of a window over all rows: (region, month) groups, at most
    twelve months, and one overall row. Observed cells never change, no rows
    are added, and a column with no value anywhere stays NULL.
    """
    groups = monthly.groupBy("region", "month").agg(
        F.count("*").alias("_rows"),
        *[F.avg(m).alias(f"_m1_{m}") for m in measures],
    )
    month_level = groups.groupBy("month").agg(
        F.sum("_rows").alias("_month_rows"),
        *[F.try_divide(F.sum(F.col("_rows") * F.col(f"_m1_{m}")),
                       F.sum(F.when(F.col(f"_m1_{m}").isNotNull(), F.col("_rows"))))
          .alias(f"_m2_{m}") for m in measures],
    )
    # One row per month value: a window without partitioning stays small here.
    month_level = month_level.select(
        "month",
        *[F.col(f"_m2_{m}") for m in measures],
        *[F.try_divide(
            F.sum(F.col("_month_rows") * F.col(f"_m2_{m}")).over(_all_rows()),
            F.sum(F.when(F.col(f"_m2_{m}").isNotNull(), F.col("_month_rows"))).over(_all_rows()))
          .alias(f"_m3_{m}") for m in measures],
    )
    fills = (groups.join(month_level, "month")
             .select(F.col("region").alias("_fill_region"), F.col("month").alias("_fill_month"),
                     *[F.coalesce(F.col(f"_m1_{m}"), F.col(f"_m2_{m}"), F.col(f"_m3_{m}"))
                       .alias(f"_fill_{m}") for m in measures]))
    # Null-safe keys: a row without a region still belongs to its month group.
    on = (monthly.region.eqNullSafe(fills._fill_region)
          & monthly.month.eqNullSafe(fills._fill_month))
    joined = monthly.join(fills, on, "left")
    out = [F.coalesce(F.col(m), F.col(f"_fill_{m}")).alias(m) if m in measures else F.col(m)
           for m in monthly.columns]
    return joined.select(*out)


def _all_rows():
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _feature_aggs(suffix: str) -> list:
    out = []
    for stem, measure, how in SEASON_FEATURES:
        name = f"{stem}{suffix}"
        if how == "max":
            out.append(F.max(measure).alias(name))
        elif how == "mean":
            out.append(F.avg(measure).alias(name))
        else:  # a sum of nothing is 0, as the classifiers expect
            out.append(F.coalesce(F.sum(measure), F.lit(0.0)).alias(name))
    return out


def feature_columns(suffix: str) -> list[str]:
    return [f"{stem}{suffix}" for stem, _, _ in SEASON_FEATURES]


def season_features(monthly: DataFrame, months: Sequence[int] = SUMMER_MONTHS) -> DataFrame:
    """Classifier features per (region, year): imputed months, then the season.

    Imputation sees every month of every year before the season filter, so
    the month and overall means are pooled over the whole table.
    """
    filled = cascade_impute(monthly.select("region", "year", "month", *CORE_MEASURES))
    suffix = season_suffix(months)
    return (filled.filter(F.col("month").isin(list(months)))
            .groupBy("region", "year").agg(*_feature_aggs(suffix)))


def spring_regions(locations: DataFrame, states: Sequence[str]) -> DataFrame:
    """Regions that some location places in one of the spring-cohort states."""
    return (locations.filter(F.col("province").isin(list(states)))
            .select(F.col("region").alias("_spring_region")).distinct())


def cohort_season_features(monthly: DataFrame, locations: DataFrame,
                           states: Sequence[str], spring_months: Sequence[int],
                           other_months: Sequence[int], suffix: str = "_grow") -> DataFrame:
    """Classifier features over each region's own season.

    Spring-cohort regions use ``spring_months``, every other region, and any
    region no location names, uses ``other_months``. Regions match exactly.
    Imputation pools both cohorts. The cohorts are disjoint, so one grouping
    covers both.
    """
    filled = cascade_impute(monthly.select("region", "year", "month", *CORE_MEASURES))
    cohort = spring_regions(locations, states)
    tagged = filled.join(cohort, filled.region == cohort._spring_region, "left")
    in_season = (F.when(F.col("_spring_region").isNotNull(), F.col("month").isin(list(spring_months)))
                 .otherwise(F.col("month").isin(list(other_months))))
    return (tagged.filter(in_season)
            .groupBy("region", "year").agg(*_feature_aggs(suffix)))


def fills_as_of(monthly: DataFrame, seasons: Sequence[int], measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """The fill values of ``cascade_impute`` as each of the ``seasons`` would have known them.

    One row per season (``as_of``), region and month with rows up to that year, with ``_fill_`` and
    the name of each measure. Running sums over the years of a (region, month) give the first stage of all
    seasons in one pass, and the other stages are aggregates of these, so the work doesn't grow
    with the number of seasons times the number of readings.
    """
    cells = monthly.filter(F.col("year") <= max(seasons)).groupBy("region", "month", "year").agg(
        F.count("*").alias("_rows"), *[F.sum(m).alias(f"_s_{m}") for m in measures], *[F.count(m).alias(f"_c_{m}") for m in measures])
    asked = cells.select("region", "month").distinct().select(
        "*", F.explode(F.array(*map(F.lit, seasons))).alias("year"), F.lit(True).alias("_asked"))
    # The default frame takes in every row of the same year, so a season's own months count.
    so_far = Window.partitionBy("region", "month").orderBy("year")
    known = cells.unionByName(asked, allowMissingColumns=True).select(
        "region", "month", F.col("year").alias("as_of"), "_asked", F.sum("_rows").over(so_far).alias("_rows"),
        *[F.try_divide(F.sum(f"_s_{m}").over(so_far), F.sum(f"_c_{m}").over(so_far)).alias(f"_m1_{m}") for m in measures])
    known = known.filter("_asked AND _rows > 0").drop("_asked")

    def weighted(rows: str, mean: str):
        return F.try_divide(F.sum(F.col(rows) * F.col(mean)), F.sum(F.when(F.col(mean).isNotNull(), F.col(rows))))

    by_month = known.groupBy("as_of", "month").agg(
        F.sum("_rows").alias("_month_rows"), *[weighted("_rows", f"_m1_{m}").alias(f"_m2_{m}") for m in measures])
    overall = by_month.groupBy("as_of").agg(*[weighted("_month_rows", f"_m2_{m}").alias(f"_m3_{m}") for m in measures])
    return known.join(by_month, ["as_of", "month"]).join(overall, "as_of").select(
        "as_of", "region", "month", *[F.coalesce(f"_m1_{m}", f"_m2_{m}", f"_m3_{m}").alias(f"_fill_{m}") for m in measures])


def season_features_as_of(monthly: DataFrame, seasons: Sequence[int], months: Sequence[int] = SUMMER_MONTHS) -> DataFrame:
    """``season_features`` of every region and year up to each of the ``seasons``, from what was known by then.

    One row per season (``as_of``), region and year: equal to the features of the monthly rows up to
    that season alone, for all seasons in one job.
    """
    fills = fills_as_of(monthly, seasons)
    later = F.filter(F.array(*map(F.lit, seasons)), lambda season: season >= F.col("year"))
    rows = monthly.filter(F.col("month").isin(list(months))).select("region", "year", "month", *CORE_MEASURES, F.explode(later).alias("as_of"))
    on = rows.region.eqNullSafe(fills.region) & (rows.month == fills.month) & (rows.as_of == fills.as_of)
    filled = rows.join(fills, on, "left").select(
        rows.as_of, rows.region, rows.year, *[F.coalesce(rows[m], fills[f"_fill_{m}"]).alias(m) for m in CORE_MEASURES])
    return filled.groupBy("as_of", "region", "year").agg(*_feature_aggs(season_suffix(months)))
