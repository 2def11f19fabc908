"""Tables in part files, rows that arrive late with an old time, and cells at the edge of a rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropsignal.operators import landing, payloads, rollup, stats
from cropsignal.plans import forecast, ingest, streams
from cropsignal.sources.files import read_csv
from cropsignal.sources.tables import Tables
from cropsignal.streaming import incremental, jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

BATCH_QUERIES = {
    "stream_daily_landing": ingest.land_daily_observations,
    "stream_payload_decoding": ingest.decode_archive_days,
    "stream_impact_reports": ingest.clean_impact_reports,
}


def _copy_as_folders(spark, folder: str, names) -> None:
    for name in names:
        source = spark.read.parquet(f"{data_root()}/odd/{name}.parquet")
        source.repartition(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_streams_read_tables_stored_as_folders(spark, scratch_dir, name):
    _copy_as_folders(spark, scratch_dir, ["locations", "daily_obs", "weather_payloads", "impact_reports"])
    stream, batch = getattr(streams, name), BATCH_QUERIES[name]
    assert_same_rows(spark_rows(stream(spark, scratch_dir)), spark_rows(batch(spark, scratch_dir)), name)
    if name == "stream_impact_reports":
        part = spark.read.parquet(f"{scratch_dir}/impact_reports.parquet").limit(5).withColumns(
            {"report_id": F.col("report_id") + 10**9, "region": F.lit("SK77"), "pathogen_impact": F.lit("0.5")})
        part.write.mode("append").parquet(f"{scratch_dir}/impact_reports.parquet")
        assert_same_rows(spark_rows(stream(spark, scratch_dir)), spark_rows(batch(spark, scratch_dir)), "later part")


def test_decoding_without_an_ok_response_gives_no_days(spark, scratch_dir):
    bad = Tables(spark, f"{data_root()}/odd").weather_payloads.where("status != 200")
    jobs.decode_batch(bad, scratch_dir, 0)
    jobs.decode_batch(bad, scratch_dir, 1)
    assert jobs.current_archive_days(spark, scratch_dir).count() == 0


def test_upsert_takes_rows_delivered_with_the_mark_s_time(spark, scratch_dir):
    tables = Tables(spark, f"{data_root()}/odd")
    daily = tables.daily_obs.where("obs_date < '1998-01-01'")
    responses = tables.weather_payloads.limit(0)
    incremental.upsert_monthly(spark, daily, responses, tables.locations, scratch_dir)
    mark = daily.agg(F.max("ingested_at")).first()[0]
    late = daily.where("region is not null").limit(1).withColumns(
        {"obs_id": F.lit(10**12), "obs_date": F.lit(dt.date(2011, 7, 9)), "ingested_at": F.lit(mark)})
    everything = daily.unionByName(late)
    incremental.upsert_monthly(spark, everything, responses, tables.locations, scratch_dir)
    want = rollup.monthly_rollup(landing.land_daily(everything, tables.locations)[0])
    got = incremental.stored_monthly(spark, scratch_dir)
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)), "late row")


def test_model_folder_follows_inputs_on_any_path(spark, scratch_dir):
    _copy_as_folders(spark, scratch_dir, ["impact_reports"])
    base = f"file://{scratch_dir}"
    before = forecast._job_dir(spark, "job", base)
    assert forecast._job_dir(spark, "job", base) == before
    reports = spark.read.parquet(f"{base}/impact_reports.parquet").limit(1)
    reports.write.mode("append").parquet(f"{base}/impact_reports.parquet")
    assert forecast._job_dir(spark, "job", base) != before


def test_constant_measures_become_zero(spark):
    names = [f"c{i}" for i in range(60)]
    rows = spark.range(0, 700, 1, 7).select(*[F.lit(0.1 + i / 7).alias(c) for i, c in enumerate(names)])
    scores = stats.standardize(rows, names).agg(*[F.max(F.abs(c)) for c in names]).first()
    assert set(scores) == {0.0}


def test_object_followed_by_text_is_a_failed_response(spark):
    rows = [(1, "{} trailing", "failed"), (2, "{}", "retry"), (3, "[1]", "failed"), (4, None, "failed"), (5, " {} \n", "retry")]
    made = spark.createDataFrame(rows, "response_id long, body string, want string").select(
        "*", F.lit(200).alias("status"),
        *[F.lit(None).cast("string").alias(c) for c in payloads.RESPONSE_COLUMNS if c not in ("response_id", "status")])
    got = dict(payloads.triage(made).select("response_id", "outcome").collect())
    assert got == {i: want for i, _, want in rows}


def test_csv_cells_are_read_by_the_rules_for_numbers(spark, scratch_dir):
    cells = ["2003.0", "2003", "1.2d", "NaN", " 7 ", "1.5", ""]
    spark.createDataFrame([(c, c) for c in cells], "n string, x string").coalesce(1).write.option("header", True).csv(f"{scratch_dir}/c")
    got = read_csv(spark, f"{scratch_dir}/c", {"n": "int", "x": "double"}).collect()
    assert [r["n"] for r in got] == [2003, 2003, None, None, 7, None, None]
    assert [r["x"] for r in got] == [2003.0, 2003.0, None, None, 7.0, 1.5, None]
