"""Document fingerprints by MinHash, and near-duplicates by bands of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.llm.common import land, small_batches, text_or_empty
from cropsignal.session import ship_package

SHINGLE = 5
PERMUTATIONS = 128
# Texts with a Jaccard similarity of 0.8 share a band of 5 minima with a chance of 0.33,
# and none of 25 bands with one of 1 in 20,000.
BAND, BANDS = 5, 25
SIMILAR = 0.8


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and addends of the universal hash functions x -> a * x + b modulo 2**32."""
    drawn = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 32, (2, PERMUTATIONS), dtype=np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


def shingles(text: str) -> np.ndarray:
    """The distinct hashes of the text's runs of SHINGLE words, in lower case, in order.

    A shorter text is one shingle, a text without words none.
    """
    import xxhash

    words = text.lower().encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n, size = max(1, len(words) - SHINGLE + 1), min(SHINGLE, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(text: str) -> np.ndarray:
    """The minimum of each permutation over the text's shingles; all ones for a text without words."""
    a, b = _PERMUTATIONS
    found, values = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32), shingles(text)
    low = (values >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(found, (a[:, None] * low[None, i:i + 1024] + b[:, None]).min(1), out=found)
    return found


_PERMUTATIONS = _permutations()


def sketch(minima: np.ndarray) -> bytes:
    """One byte of each minimum, mixed: a fingerprint of PERMUTATIONS bytes."""
    return ((minima * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """The Jaccard similarity that two sketches tell, less the one byte in 256 that agrees by chance."""
    same = np.count_nonzero(np.frombuffer(one, np.uint8) == np.frombuffer(other, np.uint8)) / PERMUTATIONS
    return max(0.0, (same - 1 / 256) / (1 - 1 / 256))


def sketch_of(text: Column) -> Column:
    """The sketch of a text column."""

    @F.pandas_udf("binary")
    def make(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch(signature(t)) for t in texts], dtype=object)

    return make(text)


def with_next(docs: DataFrame, key: str, *values: str) -> DataFrame:
    """``docs`` with the ``values`` of the row with the next smaller ``key`` added as next_<value>.

    The row with the smallest key gets those of the largest. Keys are cut into ranges at
    approximate quantiles, and each range is ordered by itself. The largest key of a range
    is also what follows the range above, so its row goes to both; the driver holds two
    numbers per range. A NULL key has no place in the order and no next row.
    """
    from pyspark.ml.feature import Bucketizer

    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(F.col(key).cast("double"), [i / parts for i in range(1, parts)], 10 * parts)).first()[0]
    splits = [-float("inf"), *sorted(set(cuts or [])), float("inf")]
    splits = splits if len(splits) > 2 else [-float("inf"), 0.0, float("inf")]
    into = Bucketizer(splits=splits, inputCol="key_of_range", outputCol="key_range", handleInvalid="keep")
    ranged = into.transform(docs.withColumn("key_of_range", F.col(key).cast("double"))).drop("key_of_range")
    tops = (ranged.where(F.col(key).isNotNull()).groupBy("key_range").agg(F.max(key).alias("top"))
            .orderBy("key_range").collect())
    above = [(t["top"], tops[(i + 1) % len(tops)]["key_range"]) for i, t in enumerate(tops)]
    guests = F.broadcast(spark.createDataFrame(above, "top long, guest_range double"))
    placed = ranged.join(guests, F.col(key) == F.col("top"), "left").withColumn("place", F.explode(F.filter(
        F.array(F.struct(F.lit(False).alias("guest"), F.col("key_range").alias("range")),
                F.struct(F.lit(True).alias("guest"), F.col("guest_range").alias("range"))),
        lambda p: ~p["guest"] | p["range"].isNotNull())))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.col(key).desc())
    return (placed.select(*docs.columns, "place", *[F.lead(v).over(order).alias(f"next_{v}") for v in values])
            .where("not place.guest").drop("place"))


def half_replaced(text: Column, other: Column) -> Column:
    """``text`` with its second half replaced by as much of the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprints(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint stands an edit, and tells it from another document.

    Returns doc_id, n_chars, edited (the text with its second half replaced by the start of the
    next document in descending doc_id), fingerprint and edited_fingerprint (binary),
    near_edited and near_next (0 to 1). Equal texts have equal fingerprints. NULL counts as an
    empty text; texts without words are all alike and unlike others.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    own = docs.select("doc_id", text_or_empty().alias("text"))
    paired = with_next(own.withColumn("print", sketch_of(F.col("text"))), "doc_id", "text", "print")

    @F.pandas_udf("edited binary, near_edited double, near_next double")
    def compare(prints: pd.Series, nexts: pd.Series, edited: pd.Series) -> pd.DataFrame:
        made = [sketch(signature(t)) for t in edited]
        return pd.DataFrame({"edited": made, "near_edited": list(map(likeness, prints, made)),
                             "near_next": list(map(likeness, prints, nexts))})

    edited = half_replaced(F.col("text"), F.coalesce("next_text", F.lit("")))
    return (paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print",
                          F.coalesce("next_print", "print").alias("next_print"))
            .withColumn("more", compare("print", "next_print", "edited"))
            .select("doc_id", "n_chars", "edited", F.col("print").alias("fingerprint"),
                    F.col("more.edited").alias("edited_fingerprint"), "more.near_edited", "more.near_next"))


def similar_texts(docs: DataFrame, is_query: Column) -> DataFrame:
    """Texts whose Jaccard similarity of shingles to a query's text is SIMILAR or more.

    Returns query_id, doc_id and similarity. Equal texts stand under their smallest doc_id, on
    either side, and a text isn't its own partner. Signatures are cut into bands, texts that share one are joined,
    and each pair's similarity is then counted on the whole texts. NULL texts and
    texts without words have no partners.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def bands(texts: pd.Series) -> pd.Series:
        import xxhash

        cut = lambda minima: [minima[i * BAND:(i + 1) * BAND].tobytes() for i in range(BANDS)]
        return pd.Series([[xxhash.xxh3_64_intdigest(b, seed=i) - (1 << 63) for i, b in enumerate(cut(signature(t)))]
                          for t in texts])

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = [(shingles(a), shingles(b)) for a, b in zip(left, right)]
        shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        return pd.Series([n / (len(a) + len(b) - n) for n, (a, b) in zip(shared, pairs)], dtype="float64")

    texts = land(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", "text", is_query.alias("asked"))
                 .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("asked").alias("asked")), "distinct-texts")
    cut = land(texts.select("doc_id", "asked", F.explode(bands("text")).alias("band")), "bands")
    pairs = (cut.where("asked").select(F.col("doc_id").alias("query_id"), "band").join(cut.select("doc_id", "band"), "band")
             .where("query_id != doc_id").select("query_id", "doc_id").distinct())
    asked = texts.select(F.col("doc_id").alias("query_id"), F.col("text").alias("query_text"))
    return (pairs.join(asked, "query_id").join(texts.select("doc_id", "text"), "doc_id")
            .select("query_id", "doc_id", jaccard("query_text", "text").alias("similarity"))
            .where(F.col("similarity") >= SIMILAR))


def representatives(docs: DataFrame) -> DataFrame:
    """The document that each one's text stands under in ``similar_texts``: doc_id, representative.

    That is the smallest doc_id with an equal text. One row per row of ``docs``; NULL texts and texts
    without words have no representative. Only texts that occur again are joined, by their SHA-256.
    """
    digest = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.sha2("text", 256))
    own = land(docs.select("doc_id", digest.alias("digest")), "text-digests")
    copied = land(own.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
                  .where("copies > 1").drop("copies"), "copied-texts")
    return own.join(copied, "digest", "left").select(
        "doc_id", F.when(F.col("digest").isNotNull(), F.coalesce("first", "doc_id")).alias("representative"))
