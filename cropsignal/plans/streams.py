"""Streaming and incremental versions of the landing jobs over a folder of tables.

Each function streams one input table of the folder: a table stored as a folder of part
files, whose later parts are picked up as they land, or a single file. It runs until everything available is processed, and returns
the table the job keeps current. Outputs and checkpoints live under the
session's work folder, named by the inputs, so a rerun resumes from the
saved progress instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.labels import split_year
from ..operators.panels import region_stress_panel
from ..operators.seasons import drivers_by_period
from ..session import input_tag, work_dir
from ..sources.files import land
from ..sources.tables import Tables, read_table, stored_files, table_path
from ..streaming import incremental, jobs
from .association import season_means
from .forecast import impact_labels


def _stream_of(spark: SparkSession, base_dir: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    schema = read_table(spark, base_dir, table).schema
    path = table_path(base_dir, table)
    if _is_folder(spark, path):
        return jobs.file_stream(spark, path, schema, None, max_files_per_trigger)
    return jobs.file_stream(spark, base_dir, schema, f"{table}.parquet", max_files_per_trigger)


def _is_folder(spark: SparkSession, path: str) -> bool:
    return any(name.rpartition("/")[0].endswith(".parquet") for name, *_ in stored_files(spark, path))


def _stream_out(spark: SparkSession, name: str, base_dir: str, table: str) -> str:
    """Where a job keeps its tables and progress.

    A folder's new parts go on from there. A single file is read once, so if it is rewritten, the job starts anew.
    """
    path = table_path(base_dir, table)
    return _out(spark, name, base_dir, *([] if _is_folder(spark, path) else [stored_files(spark, path)]))


def _out(spark: SparkSession, name: str, base_dir: str, *params) -> str:
    return f"{work_dir(spark)}/{name}-{input_tag(base_dir, *params)}"


def stream_daily_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily readings landed continuously into one current row per location and day."""
    out = _stream_out(spark, "stream_daily_landing", base_dir, "daily_obs")
    locations = Tables(spark, base_dir).locations
    jobs.start_daily_landing(spark, _stream_of(spark, base_dir, "daily_obs"), locations, out)
    return jobs.current_daily(spark, out)


def stream_monthly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly station means kept current while daily readings stream in."""
    out = _stream_out(spark, "stream_monthly_rollup", base_dir, "daily_obs")
    locations = Tables(spark, base_dir).locations
    jobs.start_monthly_rollup(spark, _stream_of(spark, base_dir, "daily_obs"), locations, out)
    return jobs.current_monthly(spark, out)


def stream_payload_decoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive responses triaged and decoded as they land."""
    out = _stream_out(spark, "stream_payload_decoding", base_dir, "weather_payloads")
    jobs.start_payload_decoding(spark, _stream_of(spark, base_dir, "weather_payloads"), out)
    return jobs.current_archive_days(spark, out)


def stream_impact_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current impact figure per region and year as reports and revisions arrive."""
    out = _stream_out(spark, "stream_impact_reports", base_dir, "impact_reports")
    jobs.start_impact_reports(spark, _stream_of(spark, base_dir, "impact_reports"), out)
    return jobs.current_impact(spark, out)


def live_disease_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which weather measures track disease in each province, kept current as reports and revisions arrive.

    Reports are streamed into the current figure per region and year, so new ones are taken in without
    reading earlier ones again; season weather is read as it stands.
    """
    impact = land(stream_impact_reports(spark, base_dir), "current-impact")
    cut, _ = split_year(impact_labels(spark, base_dir))
    panel = region_stress_panel(impact, season_means(spark, base_dir))
    return drivers_by_period(land(panel, "driver-panel"), cut)


def upsert_monthly_climate(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The monthly table built as of a time T, then brought current by merging later rows.

    T defaults to the approximate median ingestion time of the daily readings,
    so both the first build and the merge carry real work.
    """
    t = Tables(spark, base_dir)
    daily, responses = t.daily_obs, t.weather_payloads
    if as_of is None:
        as_of = daily.agg(F.percentile_approx("ingested_at", 0.5).alias("t")).first()["t"]
    out = _out(spark, "upsert_monthly_climate", base_dir, str(as_of))
    if incremental.read_state(spark, out) is None:
        incremental.upsert_monthly(spark, daily, responses, t.locations, out, until=as_of)
    incremental.upsert_monthly(spark, daily, responses, t.locations, out)
    return incremental.stored_monthly(spark, out)
