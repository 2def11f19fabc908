"""Season studies: running anomalies, the months that matter, what drives disease, trends and similar past seasons."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import comparisons, labels, panels, seasons
from ..schema import MONTHLY_MEASURES
from ..session import work_dir
from ..sources.files import land, read_csv, write_csv, write_table
from ..sources.tables import Tables
from . import association, forecast
from .ingest import all_regions_monthly, clean_impact_reports, clean_incidence_reports, monthly_climate_rollup

DRIVER_TYPES = {"country": "string", "variable": "string", "n": "bigint", "pearson_r": "double",
                "p_value": "double", "rank": "int"}


def disease_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current disease outcome of every region and year, both countries."""
    return seasons.disease_outcomes(clean_impact_reports(spark, base_dir), clean_incidence_reports(spark, base_dir))


def season_anomaly_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each region's season so far stands from its own earlier years."""
    return seasons.season_anomalies(monthly_climate_rollup(spark, base_dir))


def season_window_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The runs of months whose climate tracks disease most closely, per cohort and measure."""
    return seasons.window_search(all_regions_monthly(spark, base_dir), Tables(spark, base_dir).locations,
                                 disease_outcomes(spark, base_dir))


def run_driver_study(spark: SparkSession, base_dir: str, out_dir: str,
                     monthly: DataFrame | None = None) -> dict[str, str]:
    """Stores the monthly table of both countries, then ranks the measures found in it as headed CSV."""
    out = out_dir.rstrip("/")
    paths = {"monthly": f"{out}/all_regions_monthly", "drivers": f"{out}/climate_drivers"}
    write_table(all_regions_monthly(spark, base_dir, monthly), paths["monthly"])
    ranked = seasons.climate_drivers(spark.read.parquet(paths["monthly"]), Tables(spark, base_dir).locations,
                                     disease_outcomes(spark, base_dir))
    write_csv(ranked.orderBy("country", "rank"), paths["drivers"], single_file=True)
    return paths


def climate_driver_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Climate measures ranked by their association with disease in each country, from one stored table."""
    paths = run_driver_study(spark, base_dir, f"{work_dir(spark)}/driver-study-{uuid.uuid4().hex}")
    return read_csv(spark, paths["drivers"], DRIVER_TYPES)


def region_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """In which regions season weather and disease have shifted over the years, beyond chance."""
    weather = association.season_means(spark, base_dir).unpivot(["region", "year"], list(MONTHLY_MEASURES), "variable", "value")
    disease = clean_impact_reports(spark, base_dir).select(
        "region", "year", F.lit("pathogen_impact").alias("variable"), F.col("pathogen_impact").cast("double").alias("value"))
    return comparisons.trends(weather.unionByName(disease))


def season_analogues(spark: SparkSession, base_dir: str, nearest: int = 5) -> DataFrame:
    """For each season after the hold-out cut, the earlier seasons with the most similar weather and the disease they brought."""
    cut, _ = labels.split_year(forecast.impact_labels(spark, base_dir))
    means = land(association.season_means(spark, base_dir), "season-means")
    past = panels.region_stress_panel(clean_impact_reports(spark, base_dir), means)
    return comparisons.analogues(means.filter(F.col("year") > cut), past.filter(F.col("year") <= cut), nearest)


def run_effects_study(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Writes the effect of each measure within regions and years as headed CSV; returns its path."""
    path = f"{out_dir.rstrip('/')}/within_region_effects"
    write_csv(comparisons.within_effects(association.region_stress_panel(spark, base_dir)), path, single_file=True)
    return path


def within_region_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether weather still tracks disease once differences between regions and shocks common to a year are removed."""
    path = run_effects_study(spark, base_dir, f"{work_dir(spark)}/effects-study-{uuid.uuid4().hex}")
    return read_csv(spark, path, comparisons.EFFECT_TYPES)
