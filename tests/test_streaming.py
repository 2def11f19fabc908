"""Incremental jobs end with the same tables as the batch jobs.

Input tables are cut into several files that land in a shuffled order (late
and corrected readings arrive in any order), streamed one file per
micro-batch, and compared row for row with the batch result.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cropsignal.operators import landing, payloads, rollup
from cropsignal.sources.tables import Tables
from cropsignal.plans import streams
from cropsignal.streaming import incremental, jobs
from cropsignal.streaming.store import VersionedTable
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _land_files(df, folder: str, name: str, parts: int, order_col, seed: int = 7):
    """Writes ``df`` as ``parts`` files in ``folder``, in an order that mixes arrivals."""
    os.makedirs(folder, exist_ok=True)
    tagged = df.withColumn("_part", (F.abs(F.xxhash64(order_col, F.lit(seed))) % parts).cast("int"))
    for i in range(parts):
        chunk = tagged.filter(F.col("_part") == i).drop("_part")
        tmp = f"{folder}/_tmp_{i}"
        chunk.coalesce(1).write.mode("overwrite").parquet(tmp)
        produced = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(f"{tmp}/{produced[0]}", f"{folder}/{name}-{i:03d}.parquet")
    return [f"{folder}/{name}-{i:03d}.parquet" for i in range(parts)]


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, f"{data_root()}/odd")


def test_daily_landing_stream_matches_batch_after_restart(spark, tables, scratch_dir):
    src = f"{scratch_dir}/incoming"
    daily = tables.daily_obs
    schema = daily.schema
    staged = f"{scratch_dir}/staged"
    files = _land_files(daily, staged, "daily_obs", 4, "obs_id")
    os.makedirs(src)
    out = f"{scratch_dir}/out"
    # First two files, then a stop, then the rest.
    for f in files[:2]:
        os.rename(f, f"{src}/{os.path.basename(f)}")
    stream = jobs.file_stream(spark, src, schema, "daily_obs-*.parquet", 1)
    jobs.start_daily_landing(spark, stream, tables.locations, out)
    for f in files[2:]:
        os.rename(f, f"{src}/{os.path.basename(f)}")
    stream = jobs.file_stream(spark, src, schema, "daily_obs-*.parquet", 1)
    jobs.start_daily_landing(spark, stream, tables.locations, out)
    want, bad = landing.land_daily(daily, tables.locations)
    assert_same_rows(spark_rows(jobs.current_daily(spark, out)), spark_rows(want), "daily")
    assert_same_rows(spark_rows(jobs.daily_quarantine(spark, out).select(*bad.columns)),
                     spark_rows(bad), "quarantine")


def test_monthly_rollup_stream_matches_station_rollup(spark, tables, scratch_dir):
    src = f"{scratch_dir}/incoming"
    daily = tables.daily_obs
    _land_files(daily, src, "daily_obs", 3, "ingested_at")
    out = f"{scratch_dir}/out"
    stream = jobs.file_stream(spark, src, daily.schema, "daily_obs-*.parquet", 1)
    jobs.start_monthly_rollup(spark, stream, tables.locations, out)
    station, _ = landing.land_daily(daily, tables.locations)
    want = rollup.monthly_rollup(station.select("region", "obs_date", *rollup.DAILY_ROLLUP_COLUMNS[2:]))
    assert_same_rows(spark_rows(jobs.current_monthly(spark, out)), spark_rows(want), "monthly")


def test_payload_stream_keeps_latest_response_when_it_arrives_first(spark, tables, scratch_dir):
    src = f"{scratch_dir}/incoming"
    responses = tables.weather_payloads
    os.makedirs(src)
    # Newest requests land first, so every overlapping winner arrives before its loser.
    ordered = responses.withColumn(
        "_rank", F.dense_rank().over(Window.orderBy(F.col("requested_at").desc())))
    n = ordered.agg(F.max("_rank")).first()[0]
    for i, lo in enumerate(range(1, n + 1, max(1, n // 4))):
        chunk = ordered.filter((F.col("_rank") >= lo) & (F.col("_rank") < lo + max(1, n // 4)))
        tmp = f"{scratch_dir}/tmp{i}"
        chunk.drop("_rank").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{src}/weather_payloads-{i:03d}.parquet")
    out = f"{scratch_dir}/out"
    stream = jobs.file_stream(spark, src, responses.schema, "weather_payloads-*.parquet", 1)
    jobs.start_payload_decoding(spark, stream, out)
    want, _ = payloads.decode_days(responses)
    assert_same_rows(spark_rows(jobs.current_archive_days(spark, out)), spark_rows(want), "days")
    assert_same_rows(spark_rows(jobs.current_triage(spark, out)),
                     spark_rows(payloads.triage(responses)), "triage")


def test_impact_stream_keeps_latest_report_when_older_arrives_last(spark, tables, scratch_dir):
    src = f"{scratch_dir}/incoming"
    reports = tables.impact_reports
    _land_files(reports, src, "impact_reports", 3, "reported_on")
    out = f"{scratch_dir}/out"
    stream = jobs.file_stream(spark, src, reports.schema, "impact_reports-*.parquet", 1)
    jobs.start_impact_reports(spark, stream, out)
    want = landing.clean_impact_reports(reports)
    assert_same_rows(spark_rows(jobs.current_impact(spark, out)), spark_rows(want), "impact")


@pytest.mark.parametrize("cut", ["2000-06-01 00:00:00", "2012-01-01 00:00:00",
                                 "2025-04-05 15:14:00"])
def test_upsert_monthly_equals_full_rollup_for_any_cut(spark, tables, scratch_dir, cut):
    import datetime as dt
    t = dt.datetime.fromisoformat(cut)
    out = f"{scratch_dir}/out"
    daily, responses = tables.daily_obs, tables.weather_payloads
    incremental.upsert_monthly(spark, daily, responses, tables.locations, out, until=t)
    incremental.upsert_monthly(spark, daily, responses, tables.locations, out)
    station, _ = landing.land_daily(daily, tables.locations)
    archive, _ = payloads.decode_days(responses)
    want = rollup.monthly_rollup(rollup.daily_union(station, archive))
    assert_same_rows(spark_rows(incremental.stored_monthly(spark, out)), spark_rows(want), cut)


def test_upsert_repeated_after_a_stop_counts_nothing_twice(spark, tables, scratch_dir):
    import datetime as dt
    out = f"{scratch_dir}/out"
    daily, responses = tables.daily_obs, tables.weather_payloads
    incremental.upsert_monthly(spark, daily, responses, tables.locations, out,
                               until=dt.datetime(2010, 1, 1))
    # A run that stopped after landing its rows but before recording its marks:
    state = incremental.read_state(spark, out)
    late = daily.filter(F.col("ingested_at") > F.lit(state["daily_mark"]))
    jobs.land_daily_batch(late, tables.locations, out, int(state["version"]) + 1)
    # The repeated run rewrites that version and commits.
    incremental.upsert_monthly(spark, daily, responses, tables.locations, out)
    incremental.upsert_monthly(spark, daily, responses, tables.locations, out)
    station, _ = landing.land_daily(daily, tables.locations)
    archive, _ = payloads.decode_days(responses)
    want = rollup.monthly_rollup(rollup.daily_union(station, archive))
    assert_same_rows(spark_rows(incremental.stored_monthly(spark, out)), spark_rows(want), "restart")


def test_reads_open_few_versions_after_many_batches(spark, scratch_dir):
    """Also if the job stopped while it folded."""
    table = VersionedTable(f"{scratch_dir}/t", ["k"], [F.col("at").desc()], ["part"], fold_every=5)
    rows = lambda v: spark.createDataFrame([(v % 7, v, v % 2), (100 + v, v, 0), (3, -v, 1)], "k int, at int, part int").coalesce(1)
    for v in range(23):
        table.write_version(rows(v), v)
    fold, versions = table.to_read(spark)
    assert (fold, versions) == (19, [20, 21, 22])
    want = sorted([(k, max(v for v in range(23) if v % 7 == k)) for k in range(7)] + [(100 + v, v) for v in range(23)])
    current = lambda: sorted((r["k"], r["at"]) for r in table.current(spark).collect())
    assert current() == want
    os.remove(f"{table.fold_path(19)}/_SUCCESS")
    assert table.to_read(spark) == (14, list(range(15, 23))) and current() == want
    table.write_version(rows(22), 22)  # a batch repeated after the stop
    table.fold(spark, 22)
    assert table.to_read(spark) == (22, []) and current() == want


def test_readings_that_move_to_another_region_leave_their_old_month(spark, tables, scratch_dir):
    import datetime as dt
    daily = tables.daily_obs.filter("year(obs_date) < 1998")
    own = daily.groupBy("location_id").agg(F.min("obs_date").alias("d")).orderBy("location_id").first()
    # Made-up corrections for the test: a location's first months belong to another region, one that had none before.
    moved = (daily.filter((F.col("location_id") == own["location_id"]) & (F.col("obs_date") < own["d"] + dt.timedelta(100)))
             .withColumns({"region": F.lit("ZZ1"), "ingested_at": F.lit(dt.datetime(2026, 1, 1)), "obs_id": F.col("obs_id") + 10**9}))
    whole, nothing = daily.unionByName(moved), tables.weather_payloads.limit(0)
    out = f"{scratch_dir}/out"
    incremental.upsert_monthly(spark, daily, nothing, tables.locations, out)
    incremental.upsert_monthly(spark, whole, nothing, tables.locations, out)
    station, _ = landing.land_daily(whole, tables.locations)
    want = spark_rows(rollup.monthly_rollup(station))
    assert any(r[0] == "ZZ1" for r in want)
    assert_same_rows(spark_rows(incremental.stored_monthly(spark, out)), want)


def test_a_table_rewritten_in_place_is_read_anew(spark, tables, scratch_dir):
    reports = tables.impact_reports.coalesce(1)

    def rewrite(df):
        df.write.mode("overwrite").parquet(f"{scratch_dir}/tmp")
        part = next(f for f in os.listdir(f"{scratch_dir}/tmp") if f.endswith(".parquet"))
        os.replace(f"{scratch_dir}/tmp/{part}", f"{scratch_dir}/impact_reports.parquet")
        spark.catalog.refreshByPath(f"{scratch_dir}/impact_reports.parquet")

    for df in (reports.filter("report_id % 2 = 0"), reports):
        rewrite(df)
        assert_same_rows(spark_rows(streams.stream_impact_reports(spark, scratch_dir)), spark_rows(landing.clean_impact_reports(df)))
