"""The command line runs the writing jobs and reports what they wrote."""

from __future__ import annotations

import os

import pytest

from cropsignal import cli
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def test_province_job_writes_its_csv_tables(spark, scratch_dir):
    written = cli.main(["province", f"{data_root()}/odd", scratch_dir])
    paths = written["province"]
    assert set(paths) == {"panel", "impact_series", "stress_regime"}
    for path in paths.values():
        assert path.startswith(f"{scratch_dir}/province/")
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        assert len(files) == 1
    panel = spark.read.option("header", True).csv(paths["panel"])
    assert panel.count() == cli.province.stress_panel(spark, f"{data_root()}/odd").count()


def test_ingest_job_lands_tables_that_read_back(spark, scratch_dir):
    paths = cli.run(spark, "ingest", f"{data_root()}/odd", scratch_dir)["ingest"]
    daily = spark.read.parquet(paths["daily"]).drop("obs_year")
    want = cli.ingest.land_daily_observations(spark, f"{data_root()}/odd")
    assert daily.count() == want.count()
    assert sorted(daily.columns) == sorted(want.columns)


def test_studies_from_the_stored_monthly_table_agree(spark, scratch_dir, monkeypatch):
    base = f"{data_root()}/odd"
    want = spark_rows(cli.association.correlation_study(spark, base))
    drivers = spark_rows(cli.seasons.climate_driver_study(spark, base))
    stored = cli.run(spark, "ingest", base, scratch_dir)["ingest"]["monthly"]

    def refuse(*_):
        raise AssertionError("the daily readings are read again")

    for plan in (cli.association, cli.ingest):
        monkeypatch.setattr(plan, "monthly_climate_rollup", refuse)
    paths = cli.run(spark, "association", base, scratch_dir, stored)["association"]
    assert set(paths) == {"correlations", "regression_summary", "regression_coefficients", "regression_intervals"}
    types = {"n": "bigint", "pearson_r": "double", "p_value": "double", "rank": "int"}
    got = cli.ingest.read_csv(spark, paths["correlations"], types)
    assert_same_rows(spark_rows(got), want, "correlations from the stored table")
    paths = cli.run(spark, "drivers", base, scratch_dir, stored)["drivers"]
    got = cli.ingest.read_csv(spark, paths["drivers"], cli.seasons.DRIVER_TYPES)
    assert_same_rows(spark_rows(got), drivers, "drivers from the stored table")


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["forecast-everything", "in", "out"])
