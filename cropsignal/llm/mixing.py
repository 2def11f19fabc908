"""Mixing sources to target weights by thresholds on a hash of each document.

Every document gets a fixed pseudo-random position in 0 .. 2**63. A source's mix
is "all documents below a threshold", so a larger budget only adds documents to
a smaller one, and no sort is needed: words are summed per source and hash
bucket, the bucket in which the budget runs out is found, and only that bucket
is split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.llm.common import WORD, land, text_or_empty

POSITION_BITS = 63
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float],
                   share: float, most_repeats: int) -> list[float]:
    """Words to take from each source.

    ``share`` times all words are dealt out by weight. A source that would be
    read more than ``most_repeats`` times is held there, and what it cannot give
    is dealt again among the others, until none is above its bound.
    """
    budget = share * sum(size for _, size in sizes)
    targets = [0.0] * len(sizes)
    open_ = [i for i, (_, size) in enumerate(sizes) if size > 0]
    while open_:
        per_weight = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * per_weight >= most_repeats * sizes[i][1]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * per_weight
            break
        for i in full:
            targets[i] = float(most_repeats * sizes[i][1])
            budget -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def _position() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - POSITION_BITS)


def _thresholds(rows: DataFrame, wants: DataFrame, levels: int) -> DataFrame:
    """Per source number ``s``, the position ``below`` which documents fill ``want`` words.

    ``rows`` has s, size and position. Each level sums the words of 2**BUCKET_BITS
    buckets of the range still open and narrows it to the one in which the budget
    runs out. The last bucket is taken whole if that comes nearer to the budget
    than leaving it out.
    """
    state = wants.select("s", F.col("want").alias("rest"), F.lit(0).cast("long").alias("low"))
    shift = POSITION_BITS
    for _ in range(levels):
        open_range, shift = shift, shift - BUCKET_BITS
        inside = rows.join(F.broadcast(state.select("s", "low", "rest")), "s").where(
            F.shiftright("position", open_range) == F.shiftright("low", open_range))
        buckets = inside.groupBy("s", "rest", F.shiftright("position", shift).alias("bucket")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        crossing = (buckets.withColumn("upto", upto).where(F.col("upto") >= F.col("rest"))
                    .groupBy("s").agg(F.min(F.struct("bucket", "words", "upto", "rest")).alias("b")))
        state = land(crossing.select(
            "s", (F.col("b.rest") - (F.col("b.upto") - F.col("b.words"))).alias("rest"),
            F.shiftleft(F.col("b.bucket"), shift).alias("low"), F.col("b.words").alias("words")), "mix-level")
    takes_last = F.col("rest") * 2 >= F.col("words")
    return state.select("s", (F.col("low") + F.when(takes_last, 1 << shift).otherwise(0)).alias("below"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             most_repeats: int = 2, levels: int = 3) -> DataFrame:
    """One row per source: of (its name), source_size, target, whole and below.

    Weights go round the sources in code-point order, NULL last. Of a source whose
    target is between k and k+1 times its words, every document is taken ``whole`` = k
    times and those at a position under ``below`` once more. The source totals are
    the mix's configuration, so the driver reads them: one number per source.
    """
    rows = land(docs.select(F.col("source").cast("string").alias("source"),
                            word_count(text_or_empty()).alias("size"),
                            _position().alias("position")).where("size > 0"), "mix-sizes")
    totals = [(r["source"], r["size"] or 0) for r in
              docs.select(F.col("source").cast("string").alias("source")).distinct()
              .join(rows.groupBy("source").agg(F.sum("size").alias("size"))
                    .withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").collect()]
    totals.sort(key=lambda t: (t[0] is None, t[0] or ""))
    of_source = [weights[i % len(weights)] for i in range(len(totals))]
    targets = source_targets(totals, of_source, share, most_repeats)
    plan = []
    for i, ((source, size), target) in enumerate(zip(totals, targets)):
        whole = int(target // size) if size else 0
        plan.append((i, source, size, target, whole, round(target - whole * size)))
    table = docs.sparkSession.createDataFrame(
        plan, "s int, of string, source_size long, target double, whole int, want long")
    keyed = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of"))).where("want > 0")
    below = _thresholds(keyed.select("s", "size", "position"), table.where("want > 0"), levels)
    return table.join(F.broadcast(below), "s", "left").select(
        "of", "source_size", "target", "whole", F.coalesce("below", F.lit(0)).alias("below"))


def _copies(size: Column) -> Column:
    return F.when(size > 0, F.col("whole") + (_position() < F.col("below")).cast("int")).otherwise(0)


def mix(docs: DataFrame, **options) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size (words),
    source_size, target (words its source should give) and copies (0 to the most repeats).

    A target is met to within half of the one document, or few documents, at the
    threshold. NULL and empty texts have size 0 and are never taken. Repeated rows
    share a position and are taken or left together. The choice depends on doc_id
    and text alone, so reruns agree.
    """
    plan = mix_plan(docs, **options)
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    return (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("size", word_count(text_or_empty()))
            .select("doc_id", "source", "size", "source_size", "target", _copies(F.col("size")).alias("copies")))


def repeat_by_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    plan = mix_plan(docs, **options)
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      "doc_id", F.col("source").cast("string").alias("source"), "text")
    taken = own.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", _copies(word_count(text_or_empty()))).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
