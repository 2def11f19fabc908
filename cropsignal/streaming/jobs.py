"""Incremental landing and rollup with Structured Streaming.

Each job reads a folder of arriving Parquet files as a stream and handles
every micro-batch with ``foreachBatch``: the batch is cleaned with the same
operators as the batch jobs and written as one version of a versioned table
(see ``store``). Progress lives in the query's checkpoint folder, so a
restart resumes after the last committed batch, and a batch replayed after a
failure rewrites its own version instead of adding rows twice.

Nothing is closed by a watermark: a reading may arrive more than a year after
its day, and a correction may follow its first version by months, so the
monthly rollup recomputes exactly the months a batch touches from the
current landed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import landing, payloads, rollup
from ..schema import DAILY_MEASURES, MONTHLY_MEASURES
from ..sources.files import land
from .store import VersionedTable


def daily_store(root: str) -> VersionedTable:
    return VersionedTable(f"{root}/daily", ["location_id", "obs_date"],
                          [F.col("ingested_at").desc(), F.col("obs_id").desc()], ["obs_year"])


def daily_quarantine_store(root: str) -> VersionedTable:
    return VersionedTable(f"{root}/daily_quarantine", [], [])


def monthly_store(root: str) -> VersionedTable:
    return VersionedTable(f"{root}/monthly", ["region", "year", "month"], [])


def archive_days_store(root: str) -> VersionedTable:
    return VersionedTable(f"{root}/archive_days", ["location_id", "obs_date"],
                          [F.col("requested_at").desc(), F.col("response_id").desc()],
                          ["obs_year"])


def archive_quarantine_store(root: str) -> VersionedTable:
    return VersionedTable(f"{root}/archive_quarantine", ["response_id"], [])


def impact_store(root: str) -> VersionedTable:
    return VersionedTable(f"{root}/impact", ["region", "year"],
                          [F.col("reported_on").desc_nulls_last(), F.col("report_id").desc()])


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally one name pattern)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and its tables."""

    out_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir.rstrip('/')}/_checkpoint"


def _run(stream: DataFrame, handler, run: StreamRun, available_now: bool = True,
         processing_time: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- daily landing

def land_daily_batch(batch: DataFrame, locations: DataFrame, out_dir: str, version: int) -> DataFrame:
    """Lands one batch of daily readings; returns the good rows it stored.

    The returned frame reads the stored version back, so callers that derive
    more from the batch (the touched months) do not repeat the de-duplication.
    """
    good, bad = landing.split_daily(batch, locations)
    good = landing.current_daily(good).withColumn("obs_year", F.year("obs_date"))
    store = daily_store(out_dir)
    store.write_version(good, version)
    daily_quarantine_store(out_dir).write_version(bad, version)
    return store.read_version(batch.sparkSession, version, good.schema)


def current_daily(spark: SparkSession, out_dir: str, where=None) -> DataFrame:
    """The curated daily table: the current version of every (location, day)."""
    return daily_store(out_dir).current(spark, where).drop("obs_year")


def daily_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return daily_quarantine_store(out_dir).all_rows(spark).drop("version")


def start_daily_landing(spark: SparkSession, source: DataFrame, locations: DataFrame,
                        out_dir: str, available_now: bool = True):
    """Streams daily readings into the curated daily table and its quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        land_daily_batch(batch, locations, out_dir, batch_id)

    return _run(source, handle, StreamRun(out_dir), available_now)


# ---------------------------------------------------------------- monthly rollup

def touched_months(spark: SparkSession, store: VersionedTable, batch: DataFrame) -> DataFrame:
    """The months that a stored batch changes: region, year, month.

    These are its own and those of the rows that it replaces, which may belong to another region.
    """
    years = [r["obs_year"] for r in batch.select("obs_year").distinct().collect()]  # calendar years: few
    stored = store.deciding_rows(spark, F.col("obs_year").isin(years), batch.schema)
    same = stored.join(batch.select("location_id", "obs_date"), ["location_id", "obs_date"], "left_semi")
    return same.select("region", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).distinct()


def refresh_months(spark: SparkSession, touched: DataFrame, out_dir: str, version: int,
                   archive_dir: str | None = None) -> None:
    """Recomputes the touched (region, year, month) rows from the current landed days.

    Reads only the observation years the batch touched (partition pruning), and of them
    the touched calendar months, before repeated readings are dropped; the regions' own
    months are then kept. A month that is left without any day is marked as ``gone``.
    """
    months = land(touched.select("region", "year", "month").distinct(), "touched-months")
    dates = [(r["year"], r["month"]) for r in months.select("year", "month").distinct().collect()]
    if not dates:
        return
    where = (F.col("obs_year").isin(sorted({y for y, _ in dates}))
             & (F.year("obs_date") * 12 + F.month("obs_date")).isin([12 * y + m for y, m in dates]))
    days = current_daily(spark, out_dir, where).select("region", "obs_date", *MONTHLY_MEASURES)
    if archive_dir is not None and archive_days_store(archive_dir).exists(spark):
        archive = current_archive_days(spark, archive_dir, where)
        days = rollup.daily_union(days, archive)
    fresh = rollup.monthly_rollup(days).withColumn("gone", F.lit(False))
    kept = months.join(fresh, ["region", "year", "month"], "left").withColumn("gone", F.coalesce("gone", F.lit(True)))
    monthly_store(out_dir).write_version(kept, version)


def current_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored monthly table: the latest recomputation of every month."""
    return monthly_store(out_dir).current(spark).filter("NOT gone").select(
        "region", "year", "month", *MONTHLY_MEASURES)


def start_monthly_rollup(spark: SparkSession, source: DataFrame, locations: DataFrame,
                         out_dir: str, available_now: bool = True):
    """Streams daily readings, lands them and keeps the touched months current."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        good = land_daily_batch(batch, locations, out_dir, batch_id)
        refresh_months(spark, touched_months(spark, daily_store(out_dir), good), out_dir, batch_id)

    return _run(source, handle, StreamRun(out_dir), available_now)


# ---------------------------------------------------------------- archive responses

def decode_batch(batch: DataFrame, out_dir: str, version: int) -> DataFrame:
    """Triage and decode one batch of responses; returns the decoded days it stored."""
    VersionedTable(f"{out_dir}/triage", ["response_id"], []).write_version(
        payloads.triage(batch), version)
    good, bad = payloads.split_ok_responses(batch)
    archive_quarantine_store(out_dir).write_version(bad, version)
    days = payloads.explode_days(good)
    days = landing.latest_per_key(days, ["location_id", "obs_date"],
                                  [F.col("requested_at").desc(), F.col("response_id").desc()])
    days = days.withColumn("obs_year", F.year("obs_date"))
    store = archive_days_store(out_dir)
    store.write_version(days, version)
    return store.read_version(batch.sparkSession, version, days.schema)


def current_archive_days(spark: SparkSession, out_dir: str, where=None) -> DataFrame:
    """Decoded archive days: the winning response of every (location, day)."""
    kinds = {"location_id": "bigint", "region": "string", "obs_date": "date",
             **dict.fromkeys(DAILY_MEASURES, "double"), "response_id": "bigint",
             "requested_at": "timestamp", "obs_year": "int"}
    schema = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in kinds.items())).schema
    return archive_days_store(out_dir).current(spark, where, schema).drop("requested_at", "obs_year")


def current_triage(spark: SparkSession, out_dir: str) -> DataFrame:
    return VersionedTable(f"{out_dir}/triage", ["response_id"], []).current(spark)


def start_payload_decoding(spark: SparkSession, source: DataFrame, out_dir: str,
                           available_now: bool = True):
    """Streams landed responses into triage outcomes, quarantine and decoded days."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        decode_batch(batch, out_dir, batch_id)

    return _run(source, handle, StreamRun(out_dir), available_now)


# ---------------------------------------------------------------- impact reports

def start_impact_reports(spark: SparkSession, source: DataFrame, out_dir: str,
                         available_now: bool = True):
    """Streams impact reports into the current figure per region and year."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        impact_store(out_dir).write_version(landing.clean_impact_reports(batch), batch_id)

    return _run(source, handle, StreamRun(out_dir), available_now)


def current_impact(spark: SparkSession, out_dir: str) -> DataFrame:
    return impact_store(out_dir).current(spark).select(
        "region", "year", "pathogen_impact", "report_id", "reported_on")
