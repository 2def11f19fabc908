"""Removing passages of lines that occurred before, by overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import land

LINES = 3


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: doc_id, at (line number from 0) and the hashes a, b, c of its lines."""
    hashes = F.transform(F.split("text", "\n", -1), lambda line: F.xxhash64(line))
    lines = docs.select("doc_id", hashes.alias("h")).where(F.size("h") >= LINES)
    starts = F.sequence(F.lit(1), F.size("h") - (LINES - 1))
    windows = F.transform(starts, lambda i: F.struct(
        (i - 1).alias("at"), F.element_at("h", i).alias("a"),
        F.element_at("h", i + 1).alias("b"), F.element_at("h", i + 2).alias("c")))
    return lines.select("doc_id", F.inline(windows))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with any, the line numbers that repeat an earlier passage: doc_id, starts.

    ``starts`` lists where windows begin that occurred before, in order of doc_id and
    line. A window is known by the hashes of its three lines. Its first place is an
    aggregate with map-side combining, so a passage found in a third of all documents
    reaches the shuffle as one row per task. First places are landed before the windows join them, so
    that Spark can split the windows of such a passage between tasks.
    """
    windows = land(_windows(docs), "line-windows")
    place = F.struct("doc_id", "at")
    first = land(windows.groupBy("a", "b", "c").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                 .where("times > 1").drop("times"), "first-windows")
    later = windows.join(first, ["a", "b", "c"]).where(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set("at").alias("starts"))


def _without(text: Column, starts: Column) -> Column:
    """The text without the lines that windows at ``starts`` cover, and how many these are: kept, removed.

    Lines and covered numbers go through a list of one, whose lambda reads them, so that they are made once
    a text and not once a line.
    """
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (LINES - 1)))))
    once = F.array(F.struct(F.split(text, "\n", -1).alias("lines"), covered.alias("covered")))

    def cut(own: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(own["lines"]) - 1), own["covered"])
        return F.struct(F.array_join(F.transform(numbers, lambda i: F.get(own["lines"], i)), "\n").alias("kept"),
                        F.size(own["covered"]).cast("long").alias("removed"))

    return F.get(F.transform(once, cut), F.lit(0))


def drop_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` with each three-line passage left only where it occurs first.

    Occurrences are ordered by doc_id, then line. Every line that a later occurrence
    covers goes; each has an equal line at an earlier place that stays. Columns and
    other rows are unchanged; a text of which nothing is left is empty. NULL texts, and
    texts under three lines, have no window and stay. Empty lines count as lines.
    Rows that repeat a doc_id are read as one document's versions: their windows
    share places, so equal rows stay as they are. ``removed`` names a further column for the
    number of lines that went.
    """
    starts = repeated_lines(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    joined = own.join(starts, "doc_id", "left")
    cut = F.when(F.col("starts").isNull(), F.struct(F.col("text").alias("kept"), F.lit(0).cast("long").alias("removed"))).otherwise(
        _without(F.col("text"), F.col("starts")))
    found = joined.select("row", F.inline(F.array(cut)))
    added = [F.col("removed").alias(removed)] if removed else []
    return found.select(F.col("row").withField("text", F.col("kept")).alias("row"), *added).select("row.*", *[a for a in [removed] if a])
