"""Landing raw inputs as typed, current, de-duplicated tables.

Each function returns the curated rows and, where the input can be unusable,
the quarantined rows with a reason. Picking the current version of a key is a
``row_number`` over a hash partitioning of that key; Spark pushes the
``rn = 1`` limit below the shuffle, so repeated versions are cut map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, normalize_key, to_measure, to_year
from ..schema import CORE_MEASURES, DAILY_MEASURES


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def daily_columns(df: DataFrame) -> list:
    """The curated daily columns, in table order, with NaN measures as NULL."""
    cols = [F.col("obs_id"), F.col("location_id"), F.col("region"), F.col("obs_date")]
    cols += [nan_to_null(m).alias(m) for m in DAILY_MEASURES]
    cols.append(F.col("ingested_at"))
    return cols


def split_daily(daily: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw daily readings into usable rows and quarantined rows.

    A row is unusable when its location or day is missing, or when the
    location is not in the locations table. Membership is a semi join (and
    its anti join for the quarantine), so repeated location ids never
    multiply rows and no de-duplication shuffle is needed; Spark broadcasts
    the locations side when its measured size allows and shuffles otherwise.
    """
    known = locations.select("location_id")
    keyed = daily.filter(F.col("location_id").isNotNull() & F.col("obs_date").isNotNull())
    good = keyed.join(known, "location_id", "left_semi").select(*daily_columns(daily))
    unknown = (keyed.join(known, "location_id", "left_anti")
               .select(*daily_columns(daily), F.lit("unknown_location").alias("reason")))
    missing = (daily.filter(F.col("location_id").isNull() | F.col("obs_date").isNull())
               .select(*daily_columns(daily),
                       F.when(F.col("location_id").isNull(), F.lit("null_location_id"))
                       .otherwise(F.lit("null_obs_date")).alias("reason")))
    return good, missing.unionByName(unknown)


def current_daily(rows: DataFrame) -> DataFrame:
    """One row per (location, day): the latest ingested version, then the larger id.

    A newer version replaces the whole row, nulls included. Exact re-deliveries
    tie on every ordering column and are identical, so either copy is kept.
    """
    return latest_per_key(rows, ["location_id", "obs_date"],
                          [F.col("ingested_at").desc(), F.col("obs_id").desc()])


def land_daily(daily: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated daily table and its quarantine."""
    good, bad = split_daily(daily, locations)
    return current_daily(good), bad


MONTHLY_LANDED_COLUMNS = ("region", "year", "month") + CORE_MEASURES


def monthly_typed_columns() -> list:
    """Delivered monthly cells typed: clean key, whole year, numeric measures."""
    return [
        normalize_key("region").alias("region"),
        to_year("year").alias("year"),
        F.col("month").try_cast("int").alias("month"),
        *[to_measure(m).alias(m) for m in CORE_MEASURES],
    ]


def monthly_reject_reason(region, year, month) -> F.Column:
    """Why a parsed monthly row cannot be landed; NULL when it can."""
    return (F.when(region.isNull() | (region == ""), F.lit("missing_region"))
            .when(year.isNull(), F.lit("bad_year"))
            .when(month.isNull(), F.lit("missing_month"))
            .when(~month.between(1, 12), F.lit("month_out_of_range")))


def land_monthly(monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered monthly climate as typed rows, plus rows without a usable key.

    Rows equal after parsing appear once; differing rows of one key all stay.
    Quarantined rows keep their cells as delivered (as text), so a supplier
    can find them, with the reason: ``missing_region`` (NULL or blank),
    ``bad_year`` (not a whole number), ``missing_month`` or
    ``month_out_of_range`` (outside 1..12).
    """
    raw = [F.col(c).cast("string").alias(f"_raw_{c}") for c in MONTHLY_LANDED_COLUMNS]
    parsed = monthly.select(*raw, *monthly_typed_columns())
    tagged = parsed.withColumn(
        "reason", monthly_reject_reason(F.col("region"), F.col("year"), F.col("month")))
    good = (tagged.filter(F.col("reason").isNull())
            .select(*MONTHLY_LANDED_COLUMNS).dropDuplicates())
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        *[F.col(f"_raw_{c}").alias(c) for c in MONTHLY_LANDED_COLUMNS], "reason")
    return good, bad


def clean_reports(reports: DataFrame, value_col: str, date_col: str,
                  out_value: str | None = None) -> DataFrame:
    """Current figure per (region, year) from a log of reports and revisions.

    Keys are normalised, years and values parsed; rows missing any of them
    are dropped. The report with the latest date wins, ties to the larger id.
    """
    out_value = out_value or value_col
    parsed = reports.select(
        normalize_key("region").alias("region"),
        to_year("year").alias("year"),
        to_measure(value_col).alias(out_value),
        F.col("report_id"),
        F.col(date_col),
    ).dropna(subset=["region", "year", out_value])
    return latest_per_key(parsed, ["region", "year"],
                          [F.col(date_col).desc_nulls_last(), F.col("report_id").desc()])


def clean_impact_reports(impact_reports: DataFrame) -> DataFrame:
    return clean_reports(impact_reports, "pathogen_impact", "reported_on")


def clean_incidence_reports(incidence_reports: DataFrame) -> DataFrame:
    return clean_reports(incidence_reports, "incidence", "bulletin_date")
