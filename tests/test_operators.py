"""Operators on small hand-built rows with hand-computed answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropsignal.functions import columns as C
from cropsignal.functions.student_t import t_quantile, t_two_sided_p
from cropsignal.operators import evaluation, labels, panels, rollup, stats
from cropsignal.operators.payloads import triage


def test_staged_imputation_counts_filled_cells(spark):
    rows = [("A", 2000, 5, 10.0), ("A", 2001, 5, None), ("A", 2002, 5, None),
            ("B", 2000, 5, 40.0), ("C", 2000, 5, None), ("A", 2000, 6, 100.0),
            ("A", 2000, 7, None)]
    df = spark.createDataFrame(rows, "region string, year int, month int, x double")
    got = {(r.region, r.year, r.month): r.x
           for r in rollup.cascade_impute(df, ["x"]).collect()}
    assert got[("A", 2001, 5)] == 10.0
    assert got[("C", 2000, 5)] == pytest.approx(17.5)  # month mean of 10, 10, 10, 40
    assert got[("A", 2000, 7)] == pytest.approx(31.25)  # overall mean after stage 2
    assert got[("B", 2000, 5)] == 40.0 and got[("A", 2000, 6)] == 100.0


def test_imputation_leaves_an_all_null_column_null(spark):
    df = spark.createDataFrame([("A", 2000, 5, None), ("B", 2001, 6, None)],
                               "region string, year int, month int, x double")
    assert [r.x for r in rollup.cascade_impute(df, ["x"]).collect()] == [None, None]


@pytest.mark.parametrize("years,fraction,cut", [
    (range(1995, 2025), 0.2, 2018), (range(2000, 2025), 0.2, 2019),
    (range(1995, 2002), 0.2, 2000), (range(2000, 2006), 0.25, 2003)])
def test_split_year(spark, years, fraction, cut):
    df = spark.createDataFrame([(y,) for y in years], "year int")
    assert labels.split_year(df, fraction)[0] == cut


def test_split_needs_five_years(spark):
    df = spark.createDataFrame([(y,) for y in range(2000, 2004)], "year int")
    with pytest.raises(ValueError):
        labels.split_year(df)


def _xy(spark):
    return spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)],
                                 "x double, y double")


def test_correlation_and_p_value(spark):
    df = _xy(spark).withColumn("flat", F.lit(3.0))
    rows = stats.correlation_screen(df, ["x", "flat"], "y").collect()
    assert [r.variable for r in rows] == ["x"]  # a constant column is left out
    assert rows[0].pearson_r == pytest.approx(0.774597, abs=1e-6)
    assert rows[0].p_value == pytest.approx(0.124027, abs=1e-6)


def test_correlation_is_unchanged_by_positive_rescaling(spark):
    df = _xy(spark)
    a = stats.correlation_screen(df, ["x"], "y").first()
    b = stats.correlation_screen(df.withColumn("x", F.col("x") * 7 + 3), ["x"], "y").first()
    assert a.pearson_r == pytest.approx(b.pearson_r)


def test_ols_on_standardised_predictor(spark):
    z = stats.standardize(_xy(spark), ["x"])
    fit = stats.ols_fit(z, ["x"], "y")
    assert fit.beta[0] == pytest.approx(0.848528, abs=1e-6)
    assert fit.intercept == pytest.approx(4.0)
    assert fit.std_err[0] == pytest.approx(0.4, abs=1e-9)
    assert fit.dof == 3
    assert fit.r2 == pytest.approx(0.6) and fit.r2_adj == pytest.approx(0.466667, abs=1e-6)
    ci = stats.ols_intervals(spark, fit).first()
    assert ci.ci_low == pytest.approx(-0.424450, abs=1e-6)
    assert ci.ci_high == pytest.approx(2.121507, abs=1e-6)


def test_ols_with_a_duplicated_predictor_splits_the_slope(spark):
    z = stats.standardize(_xy(spark).withColumn("x2", F.col("x")), ["x", "x2"])
    fit = stats.ols_fit(z, ["x", "x2"], "y")
    assert list(fit.beta) == pytest.approx([0.424264, 0.424264], abs=1e-6)
    assert fit.rank == 2


def test_ols_matches_least_squares_on_random_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3))
    y = x @ [1.5, -2.0, 0.3] + rng.normal(size=60)
    df = spark.createDataFrame([tuple(map(float, (*r, v))) for r, v in zip(x, y)],
                               "a double, b double, c double, y double")
    fit = stats.ols_fit(df, ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(60), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert list(fit.beta) == pytest.approx(list(coef[1:]), rel=1e-9)


def test_student_t_known_values():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.073388, abs=1e-6)
    assert t_quantile(0.975, 3) == pytest.approx(3.182446, abs=1e-6)
    assert t_two_sided_p(0.0, 4) == pytest.approx(1.0)


def _scored(spark):
    label = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
    pred = [1, 1, 1, 1, 1, 0, 0, 0, 0, 0]
    score = [0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.2, 0.1, 0.1, 0.05]
    return spark.createDataFrame(list(zip(label, pred, score)), evaluation.SCORED_SCHEMA)


def test_counting_metrics(spark):
    s = _scored(spark)
    assert evaluation.accuracy(s).first().accuracy == pytest.approx(0.7)
    assert evaluation.balanced_accuracy(s).first().balanced_accuracy == pytest.approx(0.708333, abs=1e-6)
    cells = {(r.label, r.prediction): r.n for r in evaluation.confusion_counts(s).collect()}
    assert cells == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    report = {r.row: r for r in evaluation.class_report(s).collect()}
    assert report["0"].precision == pytest.approx(0.8) and report["1"].recall == pytest.approx(0.75)
    assert report["0"].f1 == pytest.approx(0.727273, abs=1e-6)
    assert report["macro avg"].f1 == pytest.approx(0.696970, abs=1e-6)
    assert report["weighted avg"].f1 == pytest.approx(0.703030, abs=1e-6)
    assert report["accuracy"].f1 == pytest.approx(0.7) and report["accuracy"].precision is None


def test_confusion_percent_of_an_empty_row(spark):
    s = spark.createDataFrame([(0, 0, 0.1), (0, 1, 0.7)], evaluation.SCORED_SCHEMA)
    pct = {(r.label, r.prediction): r.pct
           for r in evaluation.confusion_percent(evaluation.confusion_counts(s)).collect()}
    assert pct[(1, 0)] == 0.0 and pct[(0, 1)] == 50.0
    nulls = evaluation.confusion_percent(evaluation.confusion_counts(s), empty_row_as_null=True)
    assert {r.pct for r in nulls.collect() if r.label == 1} == {None}


def test_roc_curve_and_area(spark):
    s = _scored(spark)
    pts = evaluation.roc_points(s).orderBy("seq").collect()
    assert len(pts) == 9 and pts[0].threshold is None
    assert evaluation.roc_auc(s).first().auc == pytest.approx(0.854167, abs=1e-6)
    thin = spark.createDataFrame([(1, 1, 0.9), (1, 1, 0.8), (1, 1, 0.7), (0, 0, 0.1)],
                                 evaluation.SCORED_SCHEMA)
    kept = [r.threshold for r in evaluation.roc_points(thin).orderBy("seq").collect()]
    assert kept == [None, 0.9, 0.7, 0.1]


def test_roc_area_equals_pair_count_on_random_scores(spark):
    rng = np.random.default_rng(11)
    lab = rng.integers(0, 2, 400)
    score = np.round(rng.random(400), 2)  # many ties
    df = spark.createDataFrame([(int(a), 0, float(b)) for a, b in zip(lab, score)],
                               evaluation.SCORED_SCHEMA)
    pos, neg = score[lab == 1], score[lab == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert evaluation.roc_auc(df, rows_per_bucket=7).first().auc == pytest.approx(brute)
    binned = evaluation.roc_auc_binned(df, 10).first()
    assert abs(binned.auc_approx - brute) <= binned.bound + 1e-12


def test_scalar_cleaning_rules(spark):
    df = spark.createDataFrame([(" ab\t", " 1.5 ", "1995.0"), (None, "x", "x"), ("a b", "", "1995.5"),
                                (" k1", "NaN", " 2003 "), ("Q", "1d", None)],
                               "k string, m string, y string")
    rows = df.select(C.normalize_key("k").alias("k"), C.to_measure("m").alias("m"),
                     C.to_year("y").alias("y")).collect()
    assert [r.k for r in rows] == ["AB", None, "AB", "K1", "Q"]
    assert [r.m for r in rows] == [1.5, None, None, None, None]
    assert [r.y for r in rows] == [1995, None, None, 2003, None]


def test_labels_and_stress(spark):
    df = spark.createDataFrame([(0.01, 1.5, 0.25), (0.0101, 1.5, 0.0), (-1.0, None, 1.0),
                                (None, 1.0, 2.0)], "i double, v double, s double")
    rows = df.select(C.threshold_label("i", 0.01).alias("t"), C.presence_label("i").alias("p"),
                     C.moisture_stress("v", "s").alias("m")).collect()
    assert [r.t for r in rows] == [0, 1, 0, None]
    assert [r.p for r in rows] == [1, 1, 1, None]
    assert [r.m for r in rows] == [6.0, None, None, 0.5]


def test_display_names(spark):
    df = spark.createDataFrame([("temperature_2m_mean",), ("vpd-dailyPeak",),
                                ("soil_moisture_0_to_7cm_mean",)], "v string")
    assert [r.l for r in df.select(C.variable_label("v").alias("l")).collect()] == [
        "Temperature 2M Mean", "VPD Daily Peak", "Soil Moisture"]
    f = spark.createDataFrame([("soil_moist_mean_m5-8",), ("wind_max_m5-8",)], "f string")
    assert [r.l for r in f.select(C.feature_label("f").alias("l")).collect()] == [
        "Soil Moisture", "wind"]


def test_rollup_rows_are_dropped_exactly(spark):
    df = spark.createDataFrame([("AB",), ("AB1",), ("ab",), (None,)], "region string")
    kept = [r.region for r in labels.drop_rollup_rows(df, "region", ["AB", "MB", "SK"]).collect()]
    assert kept == ["AB1", "ab", None]


def test_response_triage(spark):
    # Made-up archive responses for the test.
    rows = [(1, 429, '{"error": true, "reason": "Too many"}'),
            (2, 200, '{"error": true, "reason": "Daily LIMIT hit"}'),
            (3, 200, '{"error": true, "reason": "bad date"}'),
            (4, 500, "oops"), (5, 200, "{}"), (6, 200, "<html></html>"),
            (7, 200, '{"daily": {"time": ["2000-01-01"]}}')]
    df = spark.createDataFrame(
        [(i, 1, "R", None, None, 1, s, None, b) for i, s, b in rows],
        "response_id long, location_id long, region string, start_date date, end_date date, "
        "attempt int, status int, requested_at timestamp, body string")
    got = {r.response_id: r.outcome for r in triage(df).collect()}
    assert got == {1: "throttled", 2: "throttled", 3: "failed", 4: "failed", 5: "retry",
                   6: "failed", 7: "ok"}


def test_group_scaling_and_first_label(spark):
    rows = [("AB", "Alberta", 2001, 0.0, 20.0, 1.0), ("AB", "Alta", 2000, 1.0, 21.0, 1.0),
            ("AB", "Alberta", 2002, 2.0, 22.0, 1.0), ("MB", "Manitoba", 2000, 3.0, 20.0, 1.0),
            ("MB", "Manitoba", 2001, 3.0, 20.0, 1.0)]
    df = spark.createDataFrame(rows, "prov_code string, province_name string, year int, "
                                     "pathogen_impact double, temperature_2m_max_core_mayaug double, "
                                     "moisture_stress double")
    got = {(r.prov_code, r.year): (r.label, r.size) for r in panels.stress_regime(df).collect()}
    assert got[("AB", 2001)][1] == pytest.approx(20.0)
    assert got[("AB", 2000)] == ("Alta", pytest.approx(120.0, abs=1e-6))
    assert got[("AB", 2002)][1] == pytest.approx(220.0, abs=1e-6)
    assert got[("MB", 2000)][1] == pytest.approx(20.0) and not math.isnan(got[("MB", 2001)][1])


def test_stress_panel_fails_early_on_missing_columns(spark):
    impact = spark.createDataFrame([("AB", 2000, 0.1)], "prov_code string, year int, pathogen_impact double")
    climate = spark.createDataFrame([("AB", 2000)], "province string, year int")
    with pytest.raises(ValueError, match="province"):
        panels.stress_panel(impact, climate)


def test_stress_panel_reads_text_typed_tables(spark):
    text = "string"
    impact = spark.createDataFrame(
        [("AB", "Alberta", "2000.0", "0.5"), ("AB", "Alberta", "2001", "n/a"),
         ("MB", "Manitoba", "20x1", "0.2"), ("sk ", "Sask", "2000", "0.3")],
        f"prov_code {text}, province {text}, year {text}, pathogen_impact {text}")
    climate = spark.createDataFrame(
        [("AB", "2000", "25.0", "2.0", "0.5"), ("AB", "2001", "24.0", "1.0", "0.4"),
         ("MB", "2001", "23.0", "1.0", "0.0"), ("SK", "2000", "bad", "1.0", "0.5")],
        f"province {text}, year {text}, temperature_2m_max_core_mayaug {text}, "
        f"vapour_pressure_deficit_max_core_mayaug {text}, "
        f"soil_moisture_0_to_7cm_mean_core_mayaug {text}")
    rows = panels.stress_panel(impact, climate).collect()
    assert [(r.prov_code, r.year, r.pathogen_impact, r.moisture_stress) for r in rows] == [
        ("AB", 2000, 0.5, 4.0)]


def test_coverage_gaps_are_maximal_runs_of_missing_days(spark):
    import datetime as dt

    from cropsignal.operators.payloads import coverage_gaps

    d = lambda day: dt.date(2001, 1, day)
    plan = spark.createDataFrame(
        [(1, "R1", d(1), d(10)), (2, "R2", d(1), d(3)), (3, "R3", d(5), d(6))],
        "location_id long, region string, start_date date, end_date date")
    days = spark.createDataFrame(
        [(1, d(3)), (1, d(4)), (1, d(4)), (1, d(8)), (2, d(1)), (2, d(2)), (2, d(3)),
         (4, d(1))],
        "location_id long, obs_date date")
    got = sorted(tuple(r) for r in coverage_gaps(plan, days).collect())
    assert got == [(1, "R1", d(1), d(2), 2), (1, "R1", d(5), d(7), 3), (1, "R1", d(9), d(10), 2),
                   (3, "R3", d(5), d(6), 2)]
