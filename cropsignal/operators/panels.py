"""Region-year and province-year panels that join outcomes to season climate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import moisture_stress, normalize_key, to_measure, to_year
from ..schema import CORE_MEASURES, MONTHLY_MEASURES, PROVINCE_ROLLUP_CODES


def require_columns(df: DataFrame, names: Sequence[str], what: str = "table") -> DataFrame:
    """Fail before any job runs when required columns are missing; extra columns pass."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def parsed_impact(impact_reports: DataFrame) -> DataFrame:
    """Every impact report with a clean key, a parsed year and a parsed impact."""
    return impact_reports.select(
        "report_id",
        normalize_key("region").alias("region"),
        to_year("year").alias("year"),
        to_measure("pathogen_impact").alias("pathogen_impact"),
        "reported_on",
    )


def impact_panel(impact_reports: DataFrame, season: DataFrame,
                 measures: Sequence[str] = MONTHLY_MEASURES) -> DataFrame:
    """Each report joined to its region's season means; nothing dropped yet.

    Repeated reports and revisions each join on their own. NULL keys never
    join, since they fail the equality.
    """
    reports = parsed_impact(impact_reports)
    means = season.select(normalize_key("region").alias("region"), "year", *measures)
    return reports.join(means, ["region", "year"], "inner").select(
        "report_id", "region", "year", "pathogen_impact", "reported_on", *measures)


def correlation_panel(impact_reports: DataFrame, season: DataFrame,
                      measures: Sequence[str] = MONTHLY_MEASURES) -> DataFrame:
    """The impact panel with only complete rows: a NULL anywhere drops the row."""
    return impact_panel(impact_reports, season, measures).dropna()


def regression_panel(impact_reports: DataFrame, season: DataFrame,
                     measures: Sequence[str] = MONTHLY_MEASURES) -> DataFrame:
    """The impact panel with the outcome and every predictor present."""
    return (impact_panel(impact_reports, season, measures)
            .dropna(subset=["pathogen_impact", *measures])
            .select("report_id", "region", "year", "pathogen_impact", *measures))


PROVINCE_CLIMATE_REQUIRED = (
    "province", "year",
    "temperature_2m_max_core_mayaug",
    "vapour_pressure_deficit_max_core_mayaug",
    "soil_moisture_0_to_7cm_mean_core_mayaug",
)
PROVINCE_CLIMATE_OPTIONAL = (
    "relative_humidity_2m_mean_core_mayaug",
    "precipitation_sum_core_mayaug",
)
PROVINCE_IMPACT_REQUIRED = ("prov_code", "province", "year", "pathogen_impact")


def stress_panel(province_impact: DataFrame, province_climate: DataFrame,
                 provinces: Sequence[str] = PROVINCE_ROLLUP_CODES) -> DataFrame:
    """Validated province-year panel of impact and season climate with moisture stress.

    Zero soil moisture keeps its row with a NULL stress index.
    """
    require_columns(province_impact, PROVINCE_IMPACT_REQUIRED, "province impact table")
    require_columns(province_climate, PROVINCE_CLIMATE_REQUIRED, "province climate table")
    climate = province_climate.select(
        normalize_key("province").alias("_clim_province"),
        to_year("year").alias("_clim_year"),
        *[F.col(c).try_cast("double").alias(c) if c in province_climate.columns
          else F.lit(None).cast("double").alias(c)
          for c in PROVINCE_CLIMATE_REQUIRED[2:] + PROVINCE_CLIMATE_OPTIONAL],
    )
    impact = province_impact.select(
        normalize_key("prov_code").alias("prov_code"),
        F.col("province").alias("province_name"),
        to_year("year").alias("year"),
        F.col("pathogen_impact").try_cast("double").alias("pathogen_impact"),
    ).filter(F.col("prov_code").isin(list(provinces)))
    joined = impact.join(
        climate,
        (impact.prov_code == climate._clim_province) & (impact.year == climate._clim_year),
        "inner")
    required = ["year", "prov_code", "pathogen_impact", *PROVINCE_CLIMATE_REQUIRED[2:]]
    return (joined.dropna(subset=required)
            .select("prov_code", "province_name", "year", "pathogen_impact",
                    *PROVINCE_CLIMATE_REQUIRED[2:], *PROVINCE_CLIMATE_OPTIONAL,
                    moisture_stress("vapour_pressure_deficit_max_core_mayaug",
                                    "soil_moisture_0_to_7cm_mean_core_mayaug")
                    .alias("moisture_stress")))


def impact_series(panel: DataFrame) -> DataFrame:
    """Yearly impact per province in plotting order; gaps and repeats stay."""
    return (panel.select("prov_code", "year", "pathogen_impact")
            .orderBy("prov_code", "year"))


def stress_regime(panel: DataFrame, base: float = 20.0, span: float = 200.0,
                  eps: float = 1e-9) -> DataFrame:
    """Temperature against moisture stress per province, marker size scaled by impact.

    Incomplete rows go first, so sizes scale over the kept rows only. The
    label is the province name on its earliest kept row. All three window
    expressions share one partitioning by province.
    """
    kept = panel.dropna(subset=["temperature_2m_max_core_mayaug", "moisture_stress",
                                "pathogen_impact"])
    by_prov = Window.partitionBy("prov_code")
    first_name = F.min_by("province_name", "year").over(by_prov)
    lo = F.min("pathogen_impact").over(by_prov)
    hi = F.max("pathogen_impact").over(by_prov)
    return kept.select(
        "prov_code",
        first_name.alias("label"),
        "year",
        F.col("temperature_2m_max_core_mayaug").alias("temperature"),
        "moisture_stress",
        "pathogen_impact",
        (F.lit(base) + F.lit(span) * (F.col("pathogen_impact") - lo) / (hi - lo + F.lit(eps)))
        .alias("size"),
    )


def region_stress_panel(current_impact: DataFrame, season: DataFrame) -> DataFrame:
    """Current impact per region-year with its season means and moisture stress."""
    means = season.select(normalize_key("region").alias("region"), "year", *CORE_MEASURES)
    return (current_impact.select("region", "year", "pathogen_impact")
            .join(means, ["region", "year"], "inner")
            .select("region", "year", "pathogen_impact", *CORE_MEASURES,
                    moisture_stress("vapour_pressure_deficit_max",
                                    "soil_moisture_0_to_7cm_mean").alias("moisture_stress")))
