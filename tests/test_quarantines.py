"""Quarantines and the monthly CSV export on hand-built unusable rows.

The odd tables are copied to a scratch folder and unusable rows are appended,
so each quarantine has rows to report; the Spark result is checked against
hand-stated reasons and against the reference SQL on the same folder.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pandas as pd

from cropsignal.plans import ingest, ingest_sql
from cropsignal.schema import CORE_MEASURES, DAILY_MEASURES
from cropsignal.sources.tables import INPUT_TABLES
from tests.compare import assert_same_rows, duck, duck_columns, duck_rows, spark_rows
from tests.conftest import data_root


def _body(n_days: int, lengths: dict | None = None, drop=()) -> str:
    lengths = lengths or {}
    daily = {"time": [f"2001-01-{d + 1:02d}" for d in range(n_days)]}
    for m in DAILY_MEASURES:
        daily[m] = [1.5] * lengths.get(m, n_days)
    for m in drop:
        daily.pop(m, None)
    return json.dumps({"daily": daily})


# Made-up archive responses for the test: ids 9001.. are not in the tables.
BAD_RESPONSES = {
    9001: (_body(3, {"precipitation_sum": 2}), "unequal_length"),
    9002: (_body(3, drop=("wind_gusts_10m_mean",)), "missing_array"),
    9003: (_body(2, drop=("time",)), "missing_array"),
    9004: (json.dumps({"daily": {"time": ["2001-01-01"],
                                 **{m: None for m in DAILY_MEASURES}}}), "missing_array"),
}
GOOD_RESPONSE = (9005, _body(2))

# Made-up delivered monthly rows for the test, with the expected reason.
BAD_MONTHLY = [
    (" \t ", "2001", 5, "missing_region"),
    (None, "2001", 5, "missing_region"),
    ("ND1", "abc", 5, "bad_year"),
    ("ND1", "2001.5", 6, "bad_year"),
    ("ND1", "2001", 13, "month_out_of_range"),
    ("ND1", "2001", 0, "month_out_of_range"),
    ("ND1", "2001", None, "missing_month"),
]


def _build_folder(target: str) -> None:
    src = f"{data_root()}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{src}/{name}.parquet')")
    con.execute("SELECT location_id, region FROM weather_payloads LIMIT 1")
    loc, region = con.fetchone()
    rows = [(rid, body) for rid, (body, _) in BAD_RESPONSES.items()] + [GOOD_RESPONSE]
    rows.append((9001, BAD_RESPONSES[9001][0]))  # a repeated copy of a response
    for rid, body in rows:
        con.execute("INSERT INTO weather_payloads VALUES (?, ?, ?, DATE '2001-01-01', "
                    "DATE '2001-01-03', 1, 200, TIMESTAMPTZ '2024-01-01 00:00:00+00', ?)",
                    [rid, loc, region, body])
    measures = ", ".join(["'1.0'"] * len(CORE_MEASURES))
    for region_v, year_v, month_v, _ in BAD_MONTHLY:
        con.execute(f"INSERT INTO monthly_climate (region, year, month, "
                    f"{', '.join(CORE_MEASURES)}) VALUES (?, ?, ?, {measures})",
                    [region_v, year_v, month_v])
    con.execute("INSERT INTO daily_obs (obs_id, location_id, region, obs_date, ingested_at) "
                "SELECT 99999001, -5, 'NOWHERE', DATE '2001-01-01', ingested_at "
                "FROM daily_obs LIMIT 1")
    for name in INPUT_TABLES:
        con.execute(f"COPY {name} TO '{target}/{name}.parquet' (FORMAT PARQUET)")


def _check_sql(spark, base, query, sql):
    df = query(spark, base)
    con = duck(base)
    assert df.columns == duck_columns(con, sql)
    assert_same_rows(spark_rows(df), duck_rows(con, sql))
    return df


def test_quarantines_give_each_unusable_row_its_reason(spark, scratch_dir):
    _build_folder(scratch_dir)

    archive = _check_sql(spark, scratch_dir, ingest.archive_quarantine,
                         ingest_sql.ARCHIVE_QUARANTINE)
    got = {r.response_id: r.reason for r in archive.collect()}
    assert got == {rid: reason for rid, (_, reason) in BAD_RESPONSES.items()}
    assert archive.count() == len(BAD_RESPONSES)

    days = ingest.decode_archive_days(spark, scratch_dir)
    assert days.filter(days.response_id == GOOD_RESPONSE[0]).count() == 2
    assert days.filter(days.response_id.isin(list(BAD_RESPONSES))).count() == 0

    monthly = _check_sql(spark, scratch_dir, ingest.monthly_quarantine,
                         ingest_sql.MONTHLY_QUARANTINE)
    got_monthly = Counter((r.region, r.year, r.month, r.reason) for r in monthly.collect())
    want = Counter((r, y, None if m is None else str(m), why) for r, y, m, why in BAD_MONTHLY)
    assert got_monthly == want
    landed = ingest.land_monthly_climate(spark, scratch_dir)
    assert landed.filter("region = '' OR month > 12 OR month < 1").count() == 0
    _check_sql(spark, scratch_dir, ingest.land_monthly_climate, ingest_sql.LAND_MONTHLY_CLIMATE)

    daily = _check_sql(spark, scratch_dir, ingest.daily_quarantine, ingest_sql.DAILY_QUARANTINE)
    assert daily.filter("obs_id = 99999001 AND reason = 'unknown_location'").count() == 1


def test_monthly_csv_is_written_in_key_order(spark):
    base = f"{data_root()}/odd"
    df = ingest.monthly_climate_csv(spark, base)
    files = sorted(f for f in df.inputFiles() if f.endswith(".csv"))
    assert files
    parts = [pd.read_csv(f.removeprefix("file:"), keep_default_na=False, dtype=str)
             for f in files]
    written = pd.concat(parts, ignore_index=True)
    keys = list(zip(written["region"], written["year"].astype(int), written["month"].astype(int)))
    assert keys == sorted(keys)
    assert len(keys) == ingest.monthly_climate_rollup(spark, base).count()
    assert all(os.path.basename(f.removeprefix("file:")).startswith("part-") for f in files)


def test_every_daily_row_is_either_kept_or_quarantined(spark, scratch_dir):
    from cropsignal.operators import landing
    from cropsignal.sources.tables import Tables

    _build_folder(scratch_dir)
    t = Tables(spark, scratch_dir)
    good, bad = landing.split_daily(t.daily_obs, t.locations)
    assert good.count() + bad.count() == t.daily_obs.count()
    assert good.join(bad.select("obs_id"), "obs_id", "left_semi").count() == 0
