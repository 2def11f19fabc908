"""The corpus operators applied to whole tables, each result in one flat table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.llm import (collocations, filter_audit, language_id, line_dedup, minhash, mixing, nearest, packing, passages,
                            personal_data, quality, simhash, url_filter)
from cropsignal.llm.common import documents, land
from cropsignal.sources.tables import read_table

# Which pages to take: hosts and path beginnings, with the verdict on what they fit.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 150% mix of all sources takes from each document.

    doc_id, size (words), source_size, target (words due from its source), taken, copies.
    """
    mixed = mixing.mix(documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's 64-bit fingerprint in hex and the smallest doc_id it links to."""
    groups = simhash.near_duplicates(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without three-line passages that occurred before: doc_id, text, n_lines, n_removed."""
    before = documents(spark, folder)
    lines = F.size(F.split("text", "\n", -1))
    docs = before.select("doc_id", "text", F.when(F.col("text").isNotNull(), lines).otherwise(0).alias("n_lines"))
    return line_dedup.drop_repeated_lines(docs, removed="n_removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack(documents(spark, folder), keep_ids=False).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    doc_id, held_out (whether the document was kept from learning), lang_pred, score, accepted.
    """
    docs = documents(spark, folder).withColumn("held_out", language_id.held_out(F.col("doc_id")))
    dictionaries = language_id.learn(docs.where("not held_out"))
    found = language_id.identify(docs.select("doc_id", "held_out", "text"), dictionaries)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score",
                        "language.accepted")


def text_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    """A classifier fitted on the labelled documents of ``folder``: those of good quality that are not toxic are good.

    Which ones are used is drawn from the labels by a hash of the id, so only their texts are gathered.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = read_table(spark, folder, "labels").select("doc_id", good.alias("good")).where("good is not null")
    drawn = land(labels.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(quality.SAMPLE_DOCUMENTS), "drawn-labels")
    return quality.learn(land(documents(spark, folder).select("doc_id", "text").join(drawn, "doc_id"), "labelled-texts"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is good enough to train on, with the evidence for it.

    A document's source is its host, and the source's section in a language its path.
    """
    scored = quality.score(documents(spark, folder), text_quality(spark, folder))
    narrow = land(scored.select("doc_id", "source", "lang", "log_odds"), "quality-evidence")
    return quality.judge(narrow, "source", "lang").select("doc_id", "quality.*")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the exact matches, and all spans.

    doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the exact spans), spans (exact and
    those that the model adds), n_added. Spans are written kind:start:end, in order.
    """
    docs = documents(spark, folder)
    found = personal_data.find_personal_data(docs.select("doc_id", "text"), personal_data.learn(docs))
    exact, added = F.col("personal.exact"), F.col("personal.added")
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(exact), 256).alias("base_sha256"),
                        span_list(F.concat(exact, added)).alias("spans"), F.size(added).cast("long").alias("n_added"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, ordered by start, then kind, joined by commas."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited form of it, with their likeness."""
    prints = minhash.fingerprints(documents(spark, folder))
    return prints.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         F.lower(F.hex("fingerprint")).alias("fingerprint"),
                         F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 50 words that an earlier one holds.

    doc_id, n_words, n_removed and the SHA-256 of the words kept, joined by spaces.
    """
    left = passages.remove_repeated(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed",
                       F.when(F.col("kept").isNull(), F.lower(F.hex("digest"))).otherwise(F.sha2("kept", 256)).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The texts that share most of their five-word runs with a document whose id is divisible by 50.

    query_id, doc_id, similarity, representative. Equal texts are compared once, under their smallest
    doc_id. Rows with a query_id are pairs of such representatives. Those without one, a row per
    document, name its representative, through which the pairs hold for every copy.
    """
    docs = documents(spark, folder)
    pairs = minhash.similar_texts(docs, F.col("doc_id") % 50 == 0).withColumn("representative", F.col("doc_id"))
    return pairs.unionByName(minhash.representatives(docs), allowMissingColumns=True)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by the longest of the PAGE_RULES that its URL fits; others are allowed.

    page_id, host, path, rule (NULL if none fits), verdict.
    """
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, rules).select("page_id", "judged.*")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases of two to five words that stand together most beyond chance."""
    return collocations.collocations(documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every language and order, and what it alone would catch.

    part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley.
    """
    judged = filter_audit.failed_filters(documents(spark, folder))
    return filter_audit.audit(filter_audit.with_labels(judged, read_table(spark, folder, "labels")))
