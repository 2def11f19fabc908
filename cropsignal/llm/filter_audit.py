"""How filters act on each other: what each removes in every order that they can be applied in."""

from __future__ import annotations

import hashlib
import re
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import land, small_batches, text_or_empty
from cropsignal.session import ship_package

# Filters by letter: A too short, B too repetitive, C too many capitals, D signs of markup or code, E a copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = re.compile(rb"[#$%&*|]")
CAPITALS = ascii_uppercase.encode()
EFFECTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: str) -> int:
    """Which of the filters A to D a text fails, as bits from A on."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    failed = [len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
              100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text),
              MARKUP.search(data) is not None]
    return sum(fails << i for i, fails in enumerate(failed))


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language, empty if NULL) and failed: the filters that each document fails, as bits from A on.

    A text is a copy if a document with a smaller doc_id has the same one, in whatever part. The first places
    are found by an aggregate with map-side combining and joined back by text and doc_id together, so a text
    that a third of all documents share loads no single task. NULL texts are empty, and copies of empty ones.
    Rows that share the smallest doc_id, and those without one, are no copies.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)

    @F.pandas_udf("failed int, digest binary")
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(failures(t), hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest()) for t in texts],
                            columns=["failed", "digest"])

    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    rows = land(docs.select("doc_id", part, read(text_or_empty()).alias("r")).select("doc_id", "part", "r.*"), "filter-failures")
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


def effects(counts: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """What each step of every order of the filters does, from counts of documents by the filters that they fail.

    ``counts`` has an axis for what is counted (all, good and toxic documents) and one of length two per filter: passed, failed.
    Each figure is a contraction of it that takes the passed, the failed or both along every axis.
    """
    passed, failed, both = np.array([[1, 0], [0, 1], [1, 1]])
    axes = [chr(ord("a") + i) for i in range(len(filters))]
    contraction = f"m{''.join(axes)},{','.join('n' + a for a in axes)}->mn"
    orders = ["".join(order) for order in permutations(filters)]
    steps = [(order, i) for order in orders for i in range(len(filters))]

    def total(earlier: np.ndarray, own: np.ndarray, later: np.ndarray) -> np.ndarray:
        chosen = np.array([[earlier if order.index(f) < i else own if order.index(f) == i else later for f in filters]
                           for order, i in steps])
        return np.einsum(contraction, counts, *chosen.transpose(1, 0, 2))

    removed = total(passed, failed, both)
    found = pd.DataFrame({
        "filter_order": [order for order, _ in steps], "step": [i + 1 for _, i in steps],
        "kept": total(passed, passed, both)[0], "removed": removed[0],
        "redundant": total(both, failed, both)[0] - removed[0], "unique_fails": total(passed, failed, passed)[0],
        "good_lost": removed[1], "toxic_lost": removed[2]})
    return found.assign(shapley=found["removed"].groupby([order[i] for order, i in steps]).transform("sum"))


def audit(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The effects of every order of ``filters`` in each part: part, filter_order, step (from 1) and the EFFECTS.

    ``judged`` has part, failed (bits from the first filter on) and the flags good and toxic. It is
    reduced to one row per part and set of failed filters before any part is gathered, so a part is
    at most 2 to the number of filters rows, however many documents it has.
    """
    ship_package(judged.sparkSession)
    patterns = judged.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def contract(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 1 << len(filters)), np.int64)
        counts[:, rows["failed"]] = rows[["documents", "good", "toxic"]].to_numpy().T
        # The first filter is the lowest bit, which is the last axis of the reshaped counts.
        shaped = counts.reshape(3, *[2] * len(filters)).transpose(0, *range(len(filters), 0, -1))
        found = effects(shaped, filters)
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in EFFECTS)
    return patterns.groupBy("part").applyInPandas(contract, schema)


def with_labels(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """``judged`` with the flags good and toxic of its documents; those without a label are neither.

    Of several labels of a document, one that says so is enough.
    """
    flags = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    return judged.join(flags, "doc_id", "left").withColumns(
        {name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")})
