"""Province-level panel of impact and season climate with moisture stress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import panels
from ..sources.files import write_csv
from ..sources.tables import Tables


def stress_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated province-year panel; fails early when required columns are missing."""
    t = Tables(spark, base_dir)
    return panels.stress_panel(t.province_impact, t.province_climate)


def impact_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly impact per province, in plotting order."""
    return panels.impact_series(stress_panel(spark, base_dir))


def stress_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature against moisture stress per province, with impact-scaled sizes."""
    return panels.stress_regime(stress_panel(spark, base_dir))


def run_province_panel(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the panel, the impact series and the regime points as headed CSV."""
    out = out_dir.rstrip("/")
    panel = stress_panel(spark, base_dir)
    tables = {"panel": panel, "impact_series": panels.impact_series(panel),
              "stress_regime": panels.stress_regime(panel)}
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out}/{name}"
        write_csv(df, paths[name], single_file=True)
    return paths
