"""Every query with reference SQL returns the same rows as DuckDB does.

Runs on the dirty small tables (nulls, repeated rows and keys) and on sf0.01.
"""

from __future__ import annotations

import pytest

from cropsignal.plans import (association, association_sql, forecast, forecast_sql, ingest,
                              ingest_sql, province, province_sql)
from tests.compare import assert_same_rows, duck, duck_columns, duck_rows, spark_rows
from tests.conftest import data_root

CASES = [
    ("land_daily_observations", ingest.land_daily_observations, ingest_sql.LAND_DAILY_OBSERVATIONS),
    ("daily_quarantine", ingest.daily_quarantine, ingest_sql.DAILY_QUARANTINE),
    ("archive_quarantine", ingest.archive_quarantine, ingest_sql.ARCHIVE_QUARANTINE),
    ("monthly_quarantine", ingest.monthly_quarantine, ingest_sql.MONTHLY_QUARANTINE),
    ("monthly_climate_csv", ingest.monthly_climate_csv, ingest_sql.MONTHLY_CLIMATE_CSV),
    ("triage_weather_payloads", ingest.triage_weather_payloads, ingest_sql.TRIAGE_WEATHER_PAYLOADS),
    ("decode_archive_days", ingest.decode_archive_days, ingest_sql.DECODE_ARCHIVE_DAYS),
    ("archive_ingest_run", ingest.archive_ingest_run, ingest_sql.ARCHIVE_INGEST_RUN),
    ("archive_gap_fill", ingest.archive_gap_fill, ingest_sql.ARCHIVE_GAP_FILL),
    ("monthly_climate_rollup", ingest.monthly_climate_rollup, ingest_sql.MONTHLY_CLIMATE_ROLLUP),
    ("land_monthly_climate", ingest.land_monthly_climate, ingest_sql.LAND_MONTHLY_CLIMATE),
    ("clean_impact_reports", ingest.clean_impact_reports, ingest_sql.CLEAN_IMPACT_REPORTS),
    ("clean_incidence_reports", ingest.clean_incidence_reports, ingest_sql.CLEAN_INCIDENCE_REPORTS),
    ("all_regions_monthly", ingest.all_regions_monthly, ingest_sql.ALL_REGIONS_MONTHLY),
    ("resume_archive_fetch", ingest.resume_archive_fetch, ingest_sql.RESUME_ARCHIVE_FETCH),
    ("remaining_archive_days", ingest.remaining_archive_days, ingest_sql.REMAINING_ARCHIVE_DAYS),
    ("daily_coverage_report", ingest.daily_coverage_report, ingest_sql.DAILY_COVERAGE_REPORT),
    ("monthly_parse_errors", ingest.monthly_parse_errors, ingest_sql.MONTHLY_PARSE_ERRORS),
    ("region_key_map", ingest.region_key_map, ingest_sql.REGION_KEY_MAP),
    ("season_means", association.season_means, association_sql.SEASON_MEANS),
    ("correlation_panel", association.correlation_panel, association_sql.CORRELATION_PANEL),
    ("standardized_predictors", association.standardized_predictors,
     association_sql.STANDARDIZED_PREDICTORS),
    ("varying_columns", association.varying_columns, association_sql.VARYING_COLUMNS),
    ("correlation_study", association.correlation_study, association_sql.CORRELATION_STUDY),
    ("region_stress_panel", association.region_stress_panel, association_sql.REGION_STRESS_PANEL),
    ("stress_panel", province.stress_panel, province_sql.STRESS_PANEL),
    ("impact_series", province.impact_series, province_sql.IMPACT_SERIES),
    ("stress_regime", province.stress_regime, province_sql.STRESS_REGIME),
    ("cascade_impute_monthly", forecast.cascade_impute_monthly, forecast_sql.CASCADE_IMPUTE_MONTHLY),
    ("season_features", forecast.season_features, forecast_sql.SEASON_FEATURES),
    ("cohort_season_features", forecast.cohort_season_features, forecast_sql.COHORT_SEASON_FEATURES),
    ("impact_labels", forecast.impact_labels, forecast_sql.IMPACT_LABELS),
    ("incidence_labels", forecast.incidence_labels, forecast_sql.INCIDENCE_LABELS),
    ("temporal_split_year", forecast.temporal_split_year, forecast_sql.TEMPORAL_SPLIT_YEAR),
    ("impact_training_rows", forecast.impact_training_rows, forecast_sql.IMPACT_TRAINING_ROWS),
    ("incidence_training_rows", forecast.incidence_training_rows,
     forecast_sql.INCIDENCE_TRAINING_ROWS),
    ("balanced_class_weights", forecast.balanced_class_weights, forecast_sql.BALANCED_CLASS_WEIGHTS),
    ("unmatched_cohorts", forecast.unmatched_cohorts, forecast_sql.UNMATCHED_COHORTS),
    ("row_audit", forecast.row_audit, forecast_sql.ROW_AUDIT),
]


# Core chain re-checked at a second scale.
AT_SCALE = {"land_daily_observations", "archive_ingest_run", "remaining_archive_days", "decode_archive_days",
            "monthly_climate_rollup",
            "correlation_study", "cohort_season_features", "impact_training_rows"}


def _run(spark, folder, name, query, sql):
    base = f"{data_root()}/{folder}"
    con = duck(base)
    df = query(spark, base)
    assert df.columns == duck_columns(con, sql), name
    assert_same_rows(spark_rows(df), duck_rows(con, sql), f"{name} on {folder}")


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql_on_dirty_rows(spark, name, query, sql):
    _run(spark, "odd", name, query, sql)


@pytest.mark.parametrize("name,query,sql", [c for c in CASES if c[0] in AT_SCALE],
                         ids=[c[0] for c in CASES if c[0] in AT_SCALE])
def test_query_matches_reference_sql_at_scale(spark, name, query, sql):
    _run(spark, "sf0.01", name, query, sql)
