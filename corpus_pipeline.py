"""From raw documents to packed training sequences: judge, deduplicate, mix and pack.

``run(spark, folder)`` applies STAGES to the ``documents`` table of a folder. Each stage
gets what its predecessor kept, landed as Parquet in the session's shared work
folder, so an executor lost later costs no earlier stage. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.llm import line_dedup, mixing, packing, quality, queries, simhash
from cropsignal.llm.common import documents, land


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts: well written and not toxic."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text", "source", "lang")
    scored = land(quality.score(rows, queries.text_quality(spark, folder)), "scored-documents")
    judged = quality.judge(scored, "source", "lang")
    return judged.where("quality.keep").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the three-line passages that an earlier place holds; n_chars follows the text."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: 3-word shingles, 2 bits at most."""
    return simhash.one_of_each(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_by_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048, a row per piece."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences made of the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
