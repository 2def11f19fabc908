"""Fetching only what is missing, pausing together, and decoding whatever variables are named."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from cropsignal.operators import payloads
from cropsignal.plans import ingest
from cropsignal.schema import DAILY_MEASURES
from cropsignal.sources.files import write_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

LOCATIONS = "location_id long, region string, country string, feed string, lat double, lon double"


def answer(url: str, variables=DAILY_MEASURES) -> str:
    """A made-up archive answer for the test: every day of the requested range."""
    asked = dict(part.split("=") for part in url.split("?")[1].split("&"))
    first, last = (dt.date.fromisoformat(asked[name]) for name in ("start_date", "end_date"))
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    return json.dumps({"daily": {"time": [str(day) for day in days], **{v: [float(day.day) for day in days] for v in variables}}})


def test_a_twelfth_variable_decodes_by_its_name(spark):
    named = (*DAILY_MEASURES, "snowfall_sum")
    url = "x?start_date=2001-01-30&end_date=2001-02-02"
    rows = [(1, 1, "SK1", 1, 200, answer(url, named)), (2, 2, "SK2", 1, 200, answer(url))]
    landed = payloads.with_content(spark.createDataFrame(
        rows, "response_id long, location_id long, region string, attempt int, status int, body string").withColumns(
        {"start_date": F.lit("2001-01-31").cast("date"), "end_date": F.lit("2001-02-02").cast("date"), "requested_at": F.current_timestamp()}))
    days, rejected = payloads.decode_days(landed.drop("body"), named)
    assert sorted((r.location_id, r.snowfall_sum) for r in days.collect()) == [(1, 1.0), (1, 2.0), (1, 30.0), (1, 31.0)]
    assert [(r.location_id, r.reason) for r in rejected.collect()] == [(2, "missing_array")]
    assert payloads.decode_days(landed, ["snowfall_sum"], within_request=True)[0].count() == 3
    assert payloads.decode_days(landed)[0].count() == 8


def test_parsed_content_gives_what_the_text_gives(spark, scratch_dir):
    # Made-up bodies for the test, none of them a plain answer.
    odd = ["", "null", "[]", "{}", "{} {}", '{"daily": null}', '{"daily": []}', '{"daily": {}}', '{"error": true}', "<html>", None,
           '{"error": true, "reason": "Daily LIMIT"}', '{"error": false, "reason": "limit"}', ' {"daily": {"time": ["2001-01-01"]}}', '{"daily": {"time": 1}}']
    table = spark.read.parquet(f"{data_root()}/odd/weather_payloads.parquet")
    bodies = spark.createDataFrame([(-i - 1, body) for i, body in enumerate(odd)], "response_id long, body string")
    text = table.unionByName(bodies.withColumn("status", F.lit(200)), allowMissingColumns=True)
    write_table(payloads.with_content(text).drop("body"), f"{scratch_dir}/landed")
    parsed = spark.read.parquet(f"{scratch_dir}/landed")
    assert_same_rows(spark_rows(payloads.triage(parsed)), spark_rows(payloads.triage(text)))
    for got, want in zip(payloads.decode_days(parsed), payloads.decode_days(text)):
        assert_same_rows(spark_rows(got), spark_rows(want))


def test_a_run_without_any_data_gives_an_empty_table(spark, scratch_dir):
    base = f"{data_root()}/odd"
    write_table(spark.read.parquet(f"{base}/locations.parquet"), f"{scratch_dir}/locations.parquet")
    write_table(spark.read.parquet(f"{base}/archive_recordings.parquet").filter("status = 429"), f"{scratch_dir}/archive_recordings.parquet")
    found = ingest.archive_ingest_run(spark, scratch_dir)
    assert found.count() == 0 and found.columns == ["country", *ingest.MONTHLY_CSV_TYPES]


def test_gaps_filled_after_a_stop_end_with_the_same_days(spark, scratch_dir):
    base = f"{data_root()}/odd"
    locations, stored, recordings = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("locations", "weather_payloads", "archive_recordings"))
    # Half of the stored responses, so that several locations lack days.
    stored = stored.filter("response_id % 2 = 0")
    whole = ingest.run_gap_fill(spark, locations, stored, f"{scratch_dir}/whole", recordings=recordings)
    parts = f"{scratch_dir}/parts"
    ingest.run_gap_fill(spark, locations.filter("location_id % 2 = 0"), stored, parts, recordings=recordings.filter("call_no <= 2"))
    resumed = ingest.run_gap_fill(spark, locations, stored, parts, recordings=recordings)
    days = lambda paths: spark_rows(spark.read.parquet(paths["days"]))
    assert_same_rows(days(resumed), days(whole))
    assert spark.read.parquet(whole["days"]).filter("fetched").count() > 0
