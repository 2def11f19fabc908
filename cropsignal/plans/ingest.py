"""Ingest jobs: land raw readings, responses, monthly files and reports.

Each public function takes a session and a folder of input tables and
returns a DataFrame; ``run_ingest`` writes the curated tables, quarantines
and the monthly CSV to an output folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import landing, payloads, rollup
from ..operators.audit import daily_coverage, monthly_parse_errors as parse_errors
from ..operators.audit import region_key_map as key_map
from ..operators.neighbours import fill_from_nearest
from ..schema import DAILY_MEASURES, MONTHLY_MEASURES
from ..session import input_tag, work_dir
from ..sources.archive import Transport, fetch_responses, range_requests, request_plan
from ..sources.bundle import table_exists
from ..sources.files import land, read_csv, write_csv, write_table
from ..sources.tables import Tables


def land_daily_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current daily station readings, one row per location and day."""
    t = Tables(spark, base_dir)
    good, _ = landing.land_daily(t.daily_obs, t.locations)
    return good


def nearest_station_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station's daily record, completed with the same day's readings of the nearest station."""
    return fill_from_nearest(land_daily_observations(spark, base_dir), Tables(spark, base_dir).locations)


def daily_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily readings that cannot be landed, with the reason."""
    t = Tables(spark, base_dir)
    _, bad = landing.split_daily(t.daily_obs, t.locations)
    return bad


def archive_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ok archive responses that cannot be decoded into days, with the reason."""
    _, bad = payloads.split_ok_responses(Tables(spark, base_dir).weather_payloads)
    return bad


def monthly_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered monthly rows without a usable region, year or month, as delivered."""
    _, bad = landing.land_monthly(Tables(spark, base_dir).monthly_climate)
    return bad


def land_monthly_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered US monthly climate as typed, clean rows."""
    good, _ = landing.land_monthly(Tables(spark, base_dir).monthly_climate)
    return good


def clean_impact_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current pathogen impact per region and year."""
    return landing.clean_impact_reports(Tables(spark, base_dir).impact_reports)


def clean_incidence_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rust incidence per region and year."""
    return landing.clean_incidence_reports(Tables(spark, base_dir).incidence_reports)


def triage_weather_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed archive response classified ok, throttled, failed or retry."""
    return payloads.triage(Tables(spark, base_dir).weather_payloads)


def decode_archive_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive responses decoded into one row per location and day."""
    days, _ = payloads.decode_days(Tables(spark, base_dir).weather_payloads)
    return days


def monthly_climate_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly means per region from station and archive days together."""
    days = rollup.daily_union(land_daily_observations(spark, base_dir),
                              decode_archive_days(spark, base_dir))
    return rollup.monthly_rollup(days)


def all_regions_monthly(spark: SparkSession, base_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """One monthly table for both countries, stacked by column name.

    ``monthly`` is the rollup if it is stored already; else it is made from the daily readings.
    """
    monthly = monthly_climate_rollup(spark, base_dir) if monthly is None else monthly
    ca = monthly.withColumn("country", F.lit("CA"))
    us = land_monthly_climate(spark, base_dir).withColumn("country", F.lit("US"))
    cols = ["country", "region", "year", "month", *MONTHLY_MEASURES]
    return ca.unionByName(us, allowMissingColumns=True).select(*cols)


MONTHLY_CSV_TYPES = {"region": "string", "year": "int", "month": "int",
                     **{m: "double" for m in MONTHLY_MEASURES}}


def monthly_climate_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly rollup written as headed CSV, sorted by region, year and
    month, and read back typed.

    The file is what analysts and other tools consume; reading it back proves
    the export round-trips. It goes under the session's shared work folder,
    one folder per input set, replaced on a rerun. The sort is a range
    partitioning, so the part files are in order and no single task holds
    the whole table.
    """
    path = f"{work_dir(spark)}/monthly_climate_csv-{input_tag(base_dir)}"
    export_monthly_csv(monthly_climate_rollup(spark, base_dir), path)
    return read_csv(spark, path, MONTHLY_CSV_TYPES)


def export_monthly_csv(monthly: DataFrame, path: str) -> None:
    """A monthly table as headed CSV in (region, year, month) order."""
    write_csv(monthly.orderBy("region", "year", "month"), path)


def archive_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One daily-archive request per location over the study period."""
    return request_plan(Tables(spark, base_dir).locations)


def resume_archive_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which archive requests are done, pending or given up after a stop."""
    t = Tables(spark, base_dir)
    return payloads.fetch_state(t.weather_payloads, t.locations)


def land_responses(requests: DataFrame, landed_dir: str, transport: Transport | None = None,
                   recordings: DataFrame | None = None, chunk_requests: int = 500, **fetch_options) -> DataFrame:
    """Makes the ``requests`` and appends the raw responses, with their content parsed, to ``landed_dir``.

    Responses are landed after every ``chunk_requests`` requests or so, which is the most that a stop loses.
    With ``recordings`` the archive isn't called: recorded calls answer, all in one go. Returns the landed table.
    """
    spark = requests.sparkSession
    if recordings is not None:
        payloads.with_content(payloads.recorded_responses(requests, recordings)).write.mode("append").parquet(landed_dir)
        return spark.read.parquet(landed_dir)
    # Landed first, so that which requests remain isn't worked out again for every chunk.
    requests = land(requests, "archive-requests")
    chunks = -(-requests.count() // chunk_requests) or 1
    for chunk in range(chunks):
        part = requests.filter(F.pmod(F.xxhash64(*payloads.REQUEST_KEY), F.lit(chunks)) == chunk)
        payloads.with_content(fetch_responses(part, transport, **fetch_options)).write.mode("append").parquet(landed_dir)
    return spark.read.parquet(landed_dir)


def run_archive_fetch(spark: SparkSession, locations: DataFrame, landed_dir: str, transport: Transport | None = None,
                      variables: Sequence[str] = DAILY_MEASURES, **options) -> DataFrame:
    """Fetches the archive for every planned day not yet landed and lands the raw responses in ``landed_dir``.

    The landed responses are the fetch state: after a stop, a rerun derives from them
    which requests are done or given up, and which days of the others are covered by
    responses to whatever ranges. It requests only the ranges of days that are left. Returns the landed
    table. ``options`` go to ``land_responses``.
    """
    plan = request_plan(locations, variables=variables)
    if table_exists(spark, landed_dir):
        responses = spark.read.parquet(landed_dir)
        state = payloads.fetch_state(responses, locations)
        covered = payloads.explode_days(payloads.split_ok_responses(responses, variables)[0], variables)
        gaps = payloads.coverage_gaps(payloads.remaining_requests(plan, state), covered)
        # A range that was asked for before keeps its calls, or is given up.
        plan = payloads.remaining_requests(range_requests(plan, gaps, variables), state)
    return land_responses(plan, landed_dir, transport, **options)


def run_gap_fill(spark: SparkSession, locations: DataFrame, responses: DataFrame, out_dir: str,
                 variables: Sequence[str] = DAILY_MEASURES, **options) -> dict[str, str]:
    """Completes the archive days that ``responses`` hold by requesting only the ranges of planned days they lack.

    Writes ``days`` (stored and fetched ones, told apart by ``fetched``) and ``requests_without_data``. The fetched responses stay
    in ``responses`` under ``out_dir``, so a restart requests what is still missing. Stored days stay as they are. ``options`` go to ``land_responses``.
    """
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("responses", "stored_days", "days", "requests_without_data")}
    write_table(payloads.decode_days(responses, variables)[0], paths["stored_days"])
    stored = spark.read.parquet(paths["stored_days"])
    plan = request_plan(locations.filter(F.col("feed") == "archive"), variables=variables)
    known = stored.select("location_id", "obs_date")
    if table_exists(spark, paths["responses"]):
        earlier, _ = payloads.decode_days(spark.read.parquet(paths["responses"]), variables, within_request=True)
        known = known.unionByName(earlier.select("location_id", "obs_date"))
    requests = land(range_requests(plan, payloads.coverage_gaps(plan, known), variables), "gap-requests")
    landed = land_responses(requests, paths["responses"], **options)
    fetched, rejected = payloads.decode_days(landed, variables, within_request=True)
    fetched = fetched.join(stored.select("location_id", "obs_date"), ["location_id", "obs_date"], "left_anti")
    columns = ["location_id", "region", "obs_date", *variables]
    write_table(stored.select(*columns, F.lit(False).alias("fetched"))
                .unionByName(fetched.select(*columns, F.lit(True).alias("fetched"))), paths["days"])
    write_table(payloads.requests_without_data(requests, landed, rejected), paths["requests_without_data"])
    return paths


def archive_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored archive days, completed by those that the recorded archive has for the missing ones."""
    t = Tables(spark, base_dir)
    paths = run_gap_fill(spark, t.locations, t.weather_payloads, f"{work_dir(spark)}/archive-gaps-{uuid.uuid4().hex}",
                         recordings=t.archive_recordings)
    return spark.read.parquet(paths["days"]).drop("region")


def run_archive_ingest(spark: SparkSession, locations: DataFrame, out_dir: str, **fetch_options) -> dict[str, str]:
    """Weather of all locations from the archive to monthly tables, one folder of CSV per country.

    Fetches what ``out_dir`` doesn't hold yet (see ``run_archive_fetch``, which takes the
    ``fetch_options``), decodes the days once and averages them per region and month. Requests
    that gave no days are listed with the reason and never stop the run.
    """
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("responses", "archive_days", "requests_without_data", "monthly_csv")}
    responses = run_archive_fetch(spark, locations, paths["responses"], **fetch_options)
    days, rejected = payloads.decode_days(responses)
    write_table(days, paths["archive_days"])
    write_table(payloads.requests_without_data(request_plan(locations), responses, rejected),
                paths["requests_without_data"])
    landed = spark.read.parquet(paths["archive_days"]).join(locations.select("location_id", "country"), "location_id")
    monthly = rollup.monthly_rollup(landed, keys=("country", "region"))
    write_csv(monthly.orderBy("country", "region", "year", "month"), paths["monthly_csv"], partition_by=["country"])
    return paths


def fetch_archive_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed responses to every planned request, answered by the recorded calls of the folder."""
    t = Tables(spark, base_dir)
    return run_archive_fetch(spark, t.locations, f"{work_dir(spark)}/archive-responses-{uuid.uuid4().hex}",
                             recordings=t.archive_recordings).drop("content")


def archive_ingest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly weather per country and region, fetched from the recorded archive and read back from its CSV."""
    t = Tables(spark, base_dir)
    paths = run_archive_ingest(spark, t.locations, f"{work_dir(spark)}/archive-ingest-{uuid.uuid4().hex}",
                               recordings=t.archive_recordings)
    return read_csv(spark, paths["monthly_csv"], {"country": "string", **MONTHLY_CSV_TYPES}).select("country", *MONTHLY_CSV_TYPES)


def remaining_archive_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive location, the ranges of its study period without decoded days.

    A restarted fetch requests exactly these ranges. Only locations fed from
    the archive are planned; a range ends where decoded days resume.
    """
    t = Tables(spark, base_dir)
    archive_locations = t.locations.filter(F.col("feed") == "archive")
    plan = request_plan(archive_locations).select("location_id", "region", "start_date",
                                                   "end_date")
    # Which response won a day does not matter here, only that one decoded it.
    good, _ = payloads.split_ok_responses(t.weather_payloads)
    return payloads.coverage_gaps(plan, payloads.explode_days(good))


def daily_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days, locations and missing core measures per region and year."""
    return daily_coverage(land_daily_observations(spark, base_dir))


def monthly_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered monthly cells that are not numbers."""
    return parse_errors(Tables(spark, base_dir).monthly_climate)


def region_key_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw region spelling in outcome and climate tables with its clean key."""
    t = Tables(spark, base_dir)
    sources = [
        ("impact_reports.region", t.impact_reports, "region"),
        ("incidence_reports.region", t.incidence_reports, "region"),
        ("monthly_climate.region", t.monthly_climate, "region"),
        ("province_impact.prov_code", t.province_impact, "prov_code"),
        ("province_climate.province", t.province_climate, "province"),
    ]
    return key_map(spark, sources, t.locations)


def run_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Lands every raw input once and writes the monthly table.

    Decoded archive days are landed as a table, so later jobs read them
    instead of decoding (or fetching) the responses again. The studies and
    forecasts take the table at ``monthly`` in place of the daily readings.
    """
    t = Tables(spark, base_dir)
    out = out_dir.rstrip("/")
    paths = {}
    good, bad = landing.land_daily(t.daily_obs, t.locations)
    paths["daily"] = f"{out}/daily"
    write_table(good.withColumn("obs_year", F.year("obs_date")), paths["daily"], ["obs_year"])
    paths["daily_quarantine"] = f"{out}/daily_quarantine"
    write_table(bad, paths["daily_quarantine"])
    days, rejected = payloads.decode_days(t.weather_payloads)
    paths["archive_days"] = f"{out}/archive_days"
    write_table(days, paths["archive_days"])
    paths["archive_quarantine"] = f"{out}/archive_quarantine"
    write_table(rejected, paths["archive_quarantine"])
    paths["triage"] = f"{out}/triage"
    write_table(payloads.triage(t.weather_payloads), paths["triage"])
    monthly_good, monthly_bad = landing.land_monthly(t.monthly_climate)
    paths["us_monthly"] = f"{out}/us_monthly"
    write_table(monthly_good, paths["us_monthly"])
    paths["us_monthly_quarantine"] = f"{out}/us_monthly_quarantine"
    write_table(monthly_bad, paths["us_monthly_quarantine"])
    landed_daily = spark.read.parquet(paths["daily"]).drop("obs_year")
    landed_days = spark.read.parquet(paths["archive_days"])
    paths["monthly"] = f"{out}/monthly"
    write_table(rollup.monthly_rollup(rollup.daily_union(landed_daily, landed_days)), paths["monthly"])
    monthly = spark.read.parquet(paths["monthly"])
    paths["monthly_csv"] = f"{out}/monthly_csv"
    export_monthly_csv(monthly, paths["monthly_csv"])
    return paths
