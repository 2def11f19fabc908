"""Removing passages that an earlier document holds too, located by automata of recurring phrases."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import land, small_batches, text_or_empty
from cropsignal.session import ship_package

# A passage is a window of so many words.
WINDOW = 50
# Words of a phrase, the unit that recurrence is looked for by. Of the phrases in a
# window, that with the least hash stands for it, so equal windows have equal phrases.
PHRASE = 8
# Odd factors of the two polynomial hashes that a window is known by.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


def _hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _phrases(hashes: np.ndarray) -> np.ndarray:
    """The hash of the phrase that starts at each word."""
    n = max(0, len(hashes) - PHRASE + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(PHRASE):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(FACTORS[0])
        mixed ^= mixed >> np.uint64(29)
    return mixed


def standing_phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases that stand for the windows of a document, about one word in 22, and a word where each begins."""
    if len(hashes) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    there = _phrases(hashes)
    least = np.lib.stride_tricks.sliding_window_view(there, WINDOW - PHRASE + 1).argmin(1)
    at = np.unique(least + np.arange(len(least)))
    found, first = np.unique(there[at], return_index=True)
    return found, at[first]


def windows(hashes: np.ndarray) -> list[np.ndarray]:
    """Two hashes of the window that starts at each word, from running sums of a polynomial."""
    found, n = [], len(hashes)
    for factor in FACTORS:
        inverse = np.cumprod(np.full(n, pow(factor, -1, 1 << 64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * inverse)])
        power = np.cumprod(np.full(n, factor, np.uint64))
        found.append((sums[WINDOW:] - sums[:-WINDOW]) * power[:n - WINDOW + 1])
    return found


def _digest(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, digest (SHA-256 of the words joined by spaces), phrases and a place of each."""

    @F.pandas_udf("n_words long, digest binary, phrases array<long>, places array<int>")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            own, at = standing_phrases(_hashes(words) if len(words) >= WINDOW else np.empty(0, np.uint64))
            rows.append((len(words), hashlib.sha256(b" ".join(words)).digest(), own.view(np.int64), at.astype(np.int32)))
        return pd.DataFrame(rows, columns=["n_words", "digest", "phrases", "places"])

    return docs.withColumn("d", digest("text")).select("doc_id", "d.*")


def compiled(texts: list[list[bytes]], places: list[np.ndarray]):
    """An automaton of the phrases that begin at the ``places`` of each text; None if there are none."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for words, own in zip(texts, places):
        for i in own.tolist():
            phrase = (b" " + b" ".join(words[i:i + PHRASE]) + b" ").decode("utf-8", "surrogatepass")
            automaton.add_word(phrase, len(phrase))
    if not len(automaton):
        return None
    automaton.make_automaton()
    return automaton


def locate(words: list[bytes], automaton) -> np.ndarray:
    """The words of a text at which any phrase of the automaton begins."""
    text = " " + b" ".join(words).decode("utf-8", "surrogatepass") + " "
    begins = np.fromiter((end - size + 1 for end, size in automaton.iter(text)), np.int64)
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
    return np.searchsorted(spaces, np.unique(begins))


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows around located phrases: w1, w2 (their hashes), doc_id and start."""
    for batch in batches:
        texts = [words_of(text) for text in batch["text"]]
        automaton = compiled(texts, [np.asarray(p, np.int64) for p in batch["places"]])
        for doc, words in zip(batch["doc_id"], texts):
            at = locate(words, automaton)
            around = np.zeros(len(words) + 1, np.int64)
            np.add.at(around, np.maximum(0, at - (WINDOW - PHRASE)), 1)
            np.add.at(around, at + 1, -1)
            starts = np.flatnonzero(np.cumsum(around)[:max(0, len(words) - WINDOW + 1)])
            if len(starts):
                w1, w2 = windows(_hashes(words))
                yield pd.DataFrame({"w1": w1[starts].view(np.int64), "w2": w2[starts].view(np.int64),
                                    "doc_id": doc, "start": starts.astype(np.int32)})


def kept_words(text: str, starts: np.ndarray) -> tuple[int, str]:
    """How many words the windows at ``starts`` cover, and the others joined by spaces."""
    words = words_of(text)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, np.minimum(starts + WINDOW, len(words)), -1)
    stays = np.cumsum(covered)[:-1] == 0
    left = b" ".join([words[i] for i in np.flatnonzero(stays).tolist()])
    return int(len(words) - stays.sum()), left.decode("utf-8", "surrogatepass")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Removes every word in a window of WINDOW words that a document with a smaller doc_id holds too.

    Returns doc_id, n_words, n_removed, digest (SHA-256 of all the words joined by spaces) and kept, the words
    left, joined by spaces; kept is NULL where nothing is removed. Windows are judged on the
    input. NULL and empty texts have no words; texts under WINDOW words lose none; rows that
    repeat a doc_id and its text agree.

    Documents with the same words are found by their digest, and only the first goes
    on. A window recurs only if the phrase that stands for it does, so windows are hashed
    and compared just around phrases that occur in several documents. Each batch of documents has its own
    automaton of the phrases known to recur, which finds every place they have in the batch. So an automaton's
    size is bounded by the batch, and the work grows with the text.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    read = land(_digest(texts), "passage-digests")
    firsts = land(read.groupBy("digest").agg(F.min("doc_id").alias("first")), "passage-firsts")
    standing = (read.where(F.size("phrases") > 0).join(firsts.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
                .select("doc_id", F.inline(F.arrays_zip("phrases", "places")).alias("phrase", "place")))
    recurring = standing.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    confirmed = standing.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    concerned = land(texts.join(confirmed, "doc_id"), "passage-texts")
    found = land(concerned.mapInPandas(_candidates, "w1 long, w2 long, doc_id long, start int"), "passage-windows")
    earliest = (found.groupBy("w1", "w2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").drop("last"))
    repeats = (found.join(earliest, ["w1", "w2"]).where("doc_id > first")
               .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))

    @F.pandas_udf("n_removed long, kept string")
    def cut(own: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([kept_words(t, np.asarray(s, np.int64)) for t, s in zip(own, starts)],
                            columns=["n_removed", "kept"])

    shortened = (concerned.join(repeats, "doc_id").dropDuplicates(["doc_id"])
                 .select(F.col("doc_id").alias("cut_doc"), cut("text", "starts").alias("c")))
    whole = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= WINDOW)
    return (read.drop("phrases", "places").join(firsts, "digest").join(shortened, F.col("doc_id") == F.col("cut_doc"), "left")
            .select("doc_id", "n_words", F.when(whole, F.col("n_words")).otherwise(F.coalesce("c.n_removed", F.lit(0))).alias("n_removed"),
                    "digest", F.when(whole, F.lit("")).otherwise(F.col("c.kept")).alias("kept")))
