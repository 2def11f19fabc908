"""Association studies: which growing-season conditions track disease impact.

Season means per region-year are joined to the impact reports, then ranked
by Pearson correlation and fitted jointly by least squares on standardised
predictors. Only aggregated statistics leave the executors.

``monthly`` is the stored monthly rollup; without it the studies make it from
the daily readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panels, rollup, stats
from ..operators.audit import measure_display_names as display_names
from ..operators.landing import clean_impact_reports as current_impact
from ..operators.moments import Moments
from ..schema import MONTHLY_MEASURES, SUMMER_MONTHS
from ..session import ensure_checkpoint_dir
from ..sources.files import write_csv
from ..sources.tables import Tables, is_complete
from ..streaming.store import VersionedTable
from .ingest import monthly_climate_rollup


def season_means(spark: SparkSession, base_dir: str,
                 months: Sequence[int] = SUMMER_MONTHS, monthly: DataFrame | None = None) -> DataFrame:
    """Mean season climate per region and year, no imputation."""
    return rollup.season_means(monthly_climate_rollup(spark, base_dir) if monthly is None else monthly, months)


def correlation_panel(spark: SparkSession, base_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """Every impact report with its region's season means, complete rows only."""
    return panels.correlation_panel(Tables(spark, base_dir).impact_reports,
                                    season_means(spark, base_dir, monthly=monthly))


def correlation_study(spark: SparkSession, base_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """Season measures ranked by their Pearson association with impact."""
    panel = correlation_panel(spark, base_dir, monthly)
    return stats.correlation_screen(panel, MONTHLY_MEASURES, "pathogen_impact")


def varying_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which panel columns hold at least two distinct values."""
    panel = correlation_panel(spark, base_dir)
    return stats.varying_columns(panel, [*MONTHLY_MEASURES, "pathogen_impact"])


def regression_panel(spark: SparkSession, base_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    return panels.regression_panel(Tables(spark, base_dir).impact_reports,
                                   season_means(spark, base_dir, monthly=monthly))


def standardized_predictors(spark: SparkSession, base_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """The regression panel with each season measure as a population z-score."""
    return stats.standardize(regression_panel(spark, base_dir, monthly), MONTHLY_MEASURES)


def impact_regression(spark: SparkSession, base_dir: str, monthly: DataFrame | None = None) -> stats.OlsFit:
    """Least squares of impact on the standardised season means."""
    # The fit makes two passes; a reliable checkpoint in the shared folder
    # keeps them (and any recovery) from re-reading the daily readings.
    ensure_checkpoint_dir(spark)
    z = standardized_predictors(spark, base_dir, monthly).checkpoint()
    return stats.ols_fit(z, MONTHLY_MEASURES, "pathogen_impact")


def regression_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, R squared and adjusted R squared of the impact regression."""
    return stats.ols_summary(spark, impact_regression(spark, base_dir))


def regression_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised slopes with two-sided p-values, ranked by p."""
    return stats.ols_coefficients(spark, impact_regression(spark, base_dir))


def regression_intervals(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """Confidence intervals of the standardised slopes, labelled for display."""
    return stats.ols_intervals(spark, impact_regression(spark, base_dir), alpha)


def measure_display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable names of every daily measure column."""
    return display_names(spark, Tables(spark, base_dir).daily_obs)


def region_stress_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current impact per region-year with season means and moisture stress."""
    impact = current_impact(Tables(spark, base_dir).impact_reports)
    return panels.region_stress_panel(impact, season_means(spark, base_dir))


def association_store(out_dir: str) -> VersionedTable:
    return VersionedTable(f"{out_dir.rstrip('/')}/association_moments", [], [])


def stored_association(spark: SparkSession, out_dir: str, before: int | None = None) -> dict[str, Moments]:
    """The moments that ``add_reports`` stored last (before the version ``before``), by study; empty at first."""
    store = association_store(out_dir)
    for version in reversed(store.versions(spark)):
        if (before is None or version < before) and is_complete(spark, store.version_path(version)):
            return {row["study"]: Moments(*[row[c] for c in Moments.__dataclass_fields__])
                    for row in store.read_version(spark, version).collect()}
    return {}


def add_reports(reports: DataFrame, season: DataFrame, out_dir: str, version: int) -> dict[str, Moments]:
    """Takes new impact reports into the stored moments of both studies, without reading earlier reports.

    ``version`` numbers the deliveries from 0, as a stream numbers its batches; one that is repeated after a stop replaces
    itself. The moments returned give the ``correlations`` and the ``regression`` over all reports so far.
    ``season`` must be the same for all of them.
    """
    spark, columns = reports.sparkSession, [*MONTHLY_MEASURES, "pathogen_impact"]
    earlier = stored_association(spark, out_dir, version)
    found = {}
    for study, panel in (("correlation", panels.correlation_panel), ("regression", panels.regression_panel)):
        new = Moments.of(panel(reports, season), columns)
        found[study] = earlier[study].merge(new) if study in earlier else new
    rows = [moments.to_table(spark).withColumn("study", F.lit(study)) for study, moments in found.items()]
    association_store(out_dir).write_version(rows[0].unionByName(rows[1]), version)
    return found


def run_association_study(spark: SparkSession, base_dir: str, out_dir: str,
                          monthly: DataFrame | None = None) -> dict[str, str]:
    """Writes the ranked correlations and the regression tables as headed CSV."""
    out = out_dir.rstrip("/")
    fit = impact_regression(spark, base_dir, monthly)
    tables = {
        "correlations": correlation_study(spark, base_dir, monthly).orderBy("rank"),
        "regression_summary": stats.ols_summary(spark, fit),
        "regression_coefficients": stats.ols_coefficients(spark, fit).orderBy("rank"),
        "regression_intervals": stats.ols_intervals(spark, fit),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out}/{name}"
        write_csv(df, paths[name], single_file=True)
    return paths
