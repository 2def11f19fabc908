"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropsignal.sources.files import land
from cropsignal.sources.tables import read_table

# A word is a run of characters other than ASCII white space. ``bytes.split()``
# cuts at the same six characters.
WORD = r"[^\x20\x09-\x0D]+"

# Texts differ in length by orders of magnitude, so Arrow batches are kept
# small enough for a batch of long ones to fit a Python worker.
BATCH_ROWS = 512


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def small_batches(spark: SparkSession) -> None:
    """Bounds the rows of an Arrow batch unless the session already asks for fewer."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > BATCH_ROWS or int(spark.conf.get(key)) <= 0:
        spark.conf.set(key, str(BATCH_ROWS))


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def draw(df: DataFrame, most: int, *ties: str) -> DataFrame:
    """At most ``most`` rows of ``df``, those with the lowest hashes of their ``text``.

    The hashes are ranked first, without the texts, so that few texts travel.
    """
    drawn = F.xxhash64("text")
    last = df.select(drawn.alias("drawn")).orderBy("drawn").limit(most).agg(F.max("drawn")).first()[0]
    return df.where(drawn <= F.lit(last).cast("long")).orderBy(drawn, *ties).limit(most)


def draw_texts(df: DataFrame, most: int, group: Column | None = None) -> DataFrame:
    """Of each ``group`` the different texts with the lowest hashes, at most ``most``: group, text.

    Hashes are ranked first, without the texts, and copies of a text count once. The driver holds one
    hash per group. Groups are strings and not NULL.
    """
    group = F.lit("") if group is None else group
    rows = df.select(group.alias("group"), "text", F.xxhash64("text").alias("drawn"))
    rank = F.row_number().over(Window.partitionBy("group").orderBy("drawn"))
    last = (rows.select("group", "drawn").distinct().withColumn("rank", rank).where(F.col("rank") <= most)
            .groupBy("group").agg(F.max("drawn")).collect())
    if not last:
        return rows.select("group", "text").limit(0)
    bounds = F.create_map(*[F.lit(value) for row in last for value in row])
    return rows.where(F.col("drawn") <= F.try_element_at(bounds, F.col("group"))).select("group", "text").distinct()
