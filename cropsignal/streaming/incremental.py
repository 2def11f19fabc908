"""Incremental upkeep of the monthly table from an ingest high-water mark.

Each run takes the daily readings ingested, and the archive responses
requested, from the stored high-water marks on (up to an optional bound), lands
them as one new version, recomputes only the months they touch and then
records the new marks. The marks are written last: a run that stops before
that point is simply repeated under the same version number, rewriting its
own partial output, so nothing is counted twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import is_complete
from .jobs import (archive_days_store, current_monthly, daily_store, decode_batch, land_daily_batch, refresh_months,
                   touched_months)
from .store import VersionedTable

STATE_SCHEMA = "daily_mark timestamp, payload_mark timestamp"


def _state_table(out_dir: str) -> VersionedTable:
    return VersionedTable(f"{out_dir.rstrip('/')}/_state", [], [])


def read_state(spark: SparkSession, out_dir: str):
    """The last committed (version, daily mark, payload mark), or None before the first run."""
    table = _state_table(out_dir)
    for version in reversed(table.versions(spark)):
        if is_complete(spark, table.version_path(version)):  # else a run stopped while it wrote its marks
            return table.read_version(spark, version).select(F.lit(version).alias("version"), "daily_mark", "payload_mark").first()
    return None


def upsert_monthly(spark: SparkSession, daily: DataFrame, responses: DataFrame,
                   locations: DataFrame, out_dir: str, until: datetime | None = None) -> int:
    """Merges readings from the stored marks on (and not after ``until``).

    Rows of exactly a mark's time are read again, since more of them may have been delivered
    later; landing keeps one of each.

    Returns the version written. The first run starts from empty marks, so
    ``upsert_monthly(..., until=T)`` builds the table as of T and a later
    run without a bound merges everything that arrived since.
    """
    out = out_dir.rstrip("/")
    state = read_state(spark, out)
    version = 0 if state is None else int(state["version"]) + 1
    new_daily = daily
    new_responses = responses
    if state is not None and state["daily_mark"] is not None:
        new_daily = new_daily.filter(F.col("ingested_at") >= F.lit(state["daily_mark"]))
    if state is not None and state["payload_mark"] is not None:
        new_responses = new_responses.filter(F.col("requested_at") >= F.lit(state["payload_mark"]))
    if until is not None:
        new_daily = new_daily.filter(F.col("ingested_at") <= F.lit(until))
        new_responses = new_responses.filter(F.col("requested_at") <= F.lit(until))
    marks = (new_daily.agg(F.max("ingested_at").alias("d")).first()["d"],
             new_responses.agg(F.max("requested_at").alias("p")).first()["p"])
    good = land_daily_batch(new_daily, locations, out, version)
    days = decode_batch(new_responses, f"{out}/archive", version)
    touched = touched_months(spark, daily_store(out), good).unionByName(
        touched_months(spark, archive_days_store(f"{out}/archive"), days))
    refresh_months(spark, touched, out, version, archive_dir=f"{out}/archive")
    daily_mark = marks[0] or (state["daily_mark"] if state is not None else None)
    payload_mark = marks[1] or (state["payload_mark"] if state is not None else None)
    row = spark.createDataFrame([(daily_mark, payload_mark)], STATE_SCHEMA)
    _state_table(out).write_version(row, version)
    return version


def stored_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The monthly table as the incremental runs have kept it."""
    return current_monthly(spark, out_dir)
