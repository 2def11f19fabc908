"""Statistics that take in new reports equal those of all reports at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cropsignal.operators import seasons, stats
from cropsignal.operators.moments import Moments
from cropsignal.plans import association, streams
from cropsignal.schema import MONTHLY_MEASURES
from cropsignal.sources.files import land
from cropsignal.sources.tables import Tables
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def test_new_reports_update_both_studies(spark, scratch_dir):
    base = f"{data_root()}/odd"
    reports, season = Tables(spark, base).impact_reports, land(association.season_means(spark, base), "season")
    part = F.pmod(F.xxhash64("report_id"), F.lit(3))
    for version in (0, 1, 1, 2, 3):  # the second delivery is repeated, as after a stop; the last one is empty
        found = association.add_reports(reports.filter(part == version), season, scratch_dir, version)
    panel = land(association.panels.correlation_panel(reports, season), "panel")
    assert_same_rows(spark_rows(found["correlation"].correlations(spark, "pathogen_impact")),
                     spark_rows(stats.correlation_screen(panel, MONTHLY_MEASURES, "pathogen_impact")), rel=1e-6)
    fit = stats.ols_fit(land(stats.standardize(association.panels.regression_panel(reports, season), MONTHLY_MEASURES), "z"),
                        MONTHLY_MEASURES, "pathogen_impact")
    own = association.stored_association(spark, scratch_dir)["regression"].regression("pathogen_impact")
    assert (own.n, own.rank) == (fit.n, fit.rank)
    assert [*own.beta, own.intercept, *own.std_err, own.r2] == pytest.approx([*fit.beta, fit.intercept, *fit.std_err, fit.r2], rel=1e-6)


def test_moments_of_large_values_constant_columns_and_no_rows(spark):
    rows = spark.range(200).selectExpr("1e9 + id % 7 AS a", "CAST(3 AS double) AS b", "CAST(id % 7 * 2 + id % 5 AS double) AS y", "id")
    parts = [Moments.of(rows.filter(f"id % 3 = {i}"), ["a", "b", "y"]) for i in range(4)]
    merged = parts[3].merge(parts[0]).merge(parts[1]).merge(parts[2])
    whole = rows.drop("id")
    assert_same_rows(spark_rows(merged.correlations(spark, "y")), spark_rows(stats.correlation_screen(whole, ["a", "b"], "y")), rel=1e-6)
    assert merged.regression("y").beta[1] == 0 and merged.regression("y").rank == 2
    assert parts[3].regression("y").n == 0 and parts[3].correlations(spark, "y").count() == 0
    with pytest.raises(ValueError):
        merged.merge(Moments.of(whole, ["a", "y"]))


def test_live_drivers_follow_the_panel(spark):
    base = f"{data_root()}/odd"
    found = streams.live_disease_drivers(spark, base)
    panel = land(association.region_stress_panel(spark, base), "panel")
    rows = {tuple(r)[:3]: r for r in found.collect()}
    own = panel.filter("region RLIKE '^SK[0-9]'")
    for m in seasons.CORE_MEASURES:
        for province, df in (("all", panel), ("SK", own)):
            n, r = df.dropna(subset=[m, "pathogen_impact"]).agg(F.count("*"), F.corr(m, "pathogen_impact")).first()
            assert rows[province, "all", m]["n"] == n and rows[province, "all", m]["pearson_r"] == pytest.approx(r)
    assert {k[1] for k in rows} == {"early", "late", "all"}
    assert sorted(r["rank"] for k, r in rows.items() if k[:2] == ("all", "late")) == list(range(1, 6))
