"""Phrases whose words stand together more often than chance, from count streams in prefix and suffix order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.llm import bloom
from cropsignal.llm.common import land, small_batches, text_or_empty
from cropsignal.session import ship_package

# No phrase reaches over one of these signs. Texts are read with a comma in place of each, so no word holds one.
ENDS = b".,;:!?\n\x0b\x0c\r"
CUT = bytes.maketrans(ENDS, b"," * len(ENDS))
# Text that a task counts phrases in at a time. A piece without any of the signs is read whole, however long.
CHUNK_BYTES = 12 << 20
# Ends each word of a phrase as it is counted, so that the phrases that begin with given words stand together in order.
END = "\n"


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language strung together, A to Z in lower case, in parts that end with a comma."""
    held: dict[str, list[bytes]] = defaultdict(list)

    def parts() -> Iterator[tuple[str, bytes]]:
        for lang, texts in held.items():
            data, at = b",".join(texts) + b",", 0
            while at < len(data):
                end = data.rfind(b",", at, at + CHUNK_BYTES) + 1 or data.index(b",", at + CHUNK_BYTES) + 1
                yield lang, data[at:end]
                at = end
        held.clear()

    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held[lang].append(text.encode("utf-8", "surrogatepass").lower().translate(CUT))
            size += len(text)
            if size > CHUNK_BYTES:
                yield from parts()
                size = 0
    yield from parts()


class Numbered(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered(chunk: bytes) -> tuple[np.ndarray, list[bytes]]:
    """A chunk's words as numbers, 0 for each comma, and the words by their number."""
    numbers = Numbered({b",": 0})
    return np.fromiter(map(numbers.__getitem__, chunk.replace(b",", b" , ").split()), np.int64), list(numbers)


def windows(words: np.ndarray, joined: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """From each place on, as many words as are ``joined``, each to the next: rows of ``longest`` numbers, 0 after the last word.

    Those of fewer words than ``shortest`` are left out.
    """
    words, joined = np.append(words, np.zeros(longest, np.int64)), np.append(joined, np.zeros(longest, bool))
    n, goes_on = len(words) - longest, True
    columns = [words[:n]]
    for i in range(1, longest):
        goes_on = goes_on & joined[i - 1:n + i - 1]
        columns.append(np.where(goes_on, words[i:n + i], 0))
    return np.stack(columns, 1)[columns[shortest - 1] > 0]


def count_rows(lang: str, phrases: np.ndarray, vocabulary: list[bytes]) -> Iterator[pd.DataFrame]:
    """How often each row of word numbers occurs, as rows (lang, phrase, n)."""
    if not len(phrases):
        return
    counts = pd.DataFrame(phrases).groupby(list(range(phrases.shape[1])), sort=False).size().reset_index(name="n")
    ended = np.array([""] + [word.decode("utf-8", "surrogatepass") + END for word in vocabulary[1:]], object)
    written = ended[counts[0]]
    for i in range(1, phrases.shape[1]):
        written = written + ended[counts[i]]
    yield pd.DataFrame({"lang": lang, "phrase": written, "n": counts["n"]})


def phrase_digests(words: list[np.ndarray]) -> np.ndarray:
    """Digests of phrases from those of their language and words."""
    mixed = words[0]
    for word in words[1:]:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    return mixed


def listed_digests(rows: pd.DataFrame) -> np.ndarray:
    """Digests of phrases as they are written in tables, all of the same number of words."""
    phrases = zip(*[phrase.encode("utf-8", "surrogatepass").split(b"\n")[:-1] for phrase in rows["phrase"]])
    return phrase_digests([bloom.digests(lang.encode("utf-8", "surrogatepass") for lang in rows["lang"]), *map(bloom.digests, phrases)])


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lang, chunk in chunks(batches):
        words, vocabulary = numbered(chunk)
        yield from count_rows(lang, words[words > 0, None], vocabulary)


def count_pairs(batches: Iterator[pd.DataFrame], frequent: bloom.BlockedBloom) -> Iterator[pd.DataFrame]:
    """Counts of two words in a row that are both frequent."""
    for lang, chunk in chunks(batches):
        words, vocabulary = numbered(chunk)
        often = frequent.may_hold(phrase_digests([bloom.digests([lang.encode("utf-8", "surrogatepass")]), bloom.digests(vocabulary)]))
        often[0] = False
        yield from count_rows(lang, windows(words, often[words[:-1]] & often[words[1:]], 2, 2), vocabulary)


def count_windows(batches: Iterator[pd.DataFrame], frequent: bloom.BlockedBloom, longest: int) -> Iterator[pd.DataFrame]:
    """Counts of the ``longest`` words from each place on, or as many as follow in frequent pairs, if three or more."""
    for lang, chunk in chunks(batches):
        words, vocabulary = numbered(chunk)
        own, known = bloom.digests([lang.encode("utf-8", "surrogatepass")]), bloom.digests(vocabulary)
        often = frequent.may_hold(phrase_digests([own, known[words[:-1]], known[words[1:]]]))
        yield from count_rows(lang, windows(words, often & (words[:-1] > 0) & (words[1:] > 0), 3, longest), vocabulary)


def sum_prefixes(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Counts of the phrases of three words or more that windows begin with, from windows in order.

    Windows with the same first words stand together, so a phrase's count is complete once its run
    ends, and rare phrases are dropped at once. Runs at either end of the stream may go on in the
    neighbouring partition and are passed on whatever their count.
    """
    lang, started = None, False
    open_runs: list[list] = []  # of each length from three words on: phrase, count, whether to keep it anyway
    for batch in batches:
        done = []
        for own, window, n in zip(batch["lang"], batch["phrase"], batch["n"]):
            goes_on = 0
            if own == lang:
                while goes_on < len(open_runs) and window.startswith(open_runs[goes_on][0]):
                    open_runs[goes_on][1] += n
                    goes_on += 1
            done += [(lang, phrase, count) for phrase, count, edge in open_runs[goes_on:] if edge or count >= least]
            del open_runs[goes_on:]
            at = len(open_runs[-1][0]) if open_runs else window.index(END, window.index(END) + 1) + 1
            while at < len(window):
                at = window.index(END, at) + 1
                open_runs.append([window[:at], n, not started])
            lang, started = own, True
        yield pd.DataFrame(done, columns=["lang", "phrase", "n"])
    yield pd.DataFrame([(lang, phrase, count) for phrase, count, _ in open_runs], columns=["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to ``longest`` words that occur ``least`` times in their language, and the words of each language.

    The first has lang, phrase and n, the second lang and total. A phrase is only frequent if its words and pairs are. So
    words are counted first, then pairs of frequent words, then windows of frequent pairs. Bloom filters of bounded size tell
    what is frequent; where they err, more is counted and dropped later.
    """
    spark, schema = docs.sparkSession, "lang string, phrase string, n long"
    ship_package(spark)
    small_batches(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    often, total = F.col("n") >= least, F.sum("n").alias("n")

    def filter_of(frequent: DataFrame):
        return spark.sparkContext.broadcast(bloom.build(frequent.select("lang", "phrase"), digest=listed_digests))

    words = land(texts.mapInPandas(count_words, schema).groupBy("lang", "phrase").agg(total), "word-counts")
    known = filter_of(words.where(often))
    pairs = land(texts.mapInPandas(lambda rows: count_pairs(rows, known.value), schema)
                 .groupBy("lang", "phrase").agg(total).where(often), "pair-counts")
    found = words.where(often).unionByName(pairs)
    if longest > 2:
        joined = filter_of(pairs)
        windows = land(texts.mapInPandas(lambda rows: count_windows(rows, joined.value, longest), schema), "phrase-windows")
        ordered = windows.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
        found = found.unionByName(ordered.mapInPandas(lambda rows: sum_prefixes(rows, least), schema)
                                  .groupBy("lang", "phrase").agg(total).where(often))
    return land(found, "phrase-counts"), words.groupBy("lang").agg(F.sum("n").alias("total"))


def _stream(counts: DataFrame, order: str, first: Column, longest: int, name: str) -> DataFrame:
    """``counts`` with what one order tells: the counts of the phrases that each begins with, by length, and
    whether it never occurs without the same next word.

    A phrase stands right before those that begin with it. So the last phrase of k words read is the beginning of
    all that follow up to the next one, and one that always goes on the same way is followed by that longer phrase.
    """
    own = Window.partitionBy("lang", first).orderBy(order)
    begun = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.last(F.when(F.col("size") == k, F.col("n")), True).over(begun) for k in range(1, longest)]
    goes_on = (F.lead("n").over(own) == F.col("n")) & F.startswith(F.lead(order).over(own), F.col(order))
    return counts.select("lang", "phrase", "size", "n", F.array(*parts).alias(name), F.coalesce(goes_on, F.lit(False)).alias(f"{name}_part"))


def lowest_cut(longest: int) -> Column:
    """The cut with the lowest score, the first of equal ones: score, k, l and r. Products go beyond 64 bits, so they are decimals."""
    cuts = []
    for k in range(1, longest):
        left, right = F.get("begins", F.lit(k - 1)), F.get("ends", F.col("size") - (k + 1))
        whole = lambda c: c.cast("decimal(19,0)")
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (whole(F.col("n")) * whole(F.col("total"))), whole(left) * whole(right))
        cuts.append(F.when(F.col("size") > k, F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: lang, rank, phrase, a, l, r, n and score.

    a is how often a phrase occurs, n the number of words in the language. Of all cuts into two parts,
    which occur l and r times, the one with the lowest score 1000 a n / (l r), rounded down, counts. Phrases under ``least`` occurrences are left
    out, and so are those that only occur within the same longer phrase. Ties go to the more frequent phrase, then to the first by its bytes.

    Counts are kept in order of the phrases' first words and in order of their last ones. One pass
    over each gives the counts of all left and right parts and of the longer phrases, and a merge join brings the two together.
    NULL texts are empty and documents without a language are ``und``; repeated rows all count.
    """
    counts, totals = phrase_counts(docs, longest, least)
    words = F.split(F.rtrim("phrase", F.lit(END)), END)
    counts = counts.select("lang", "phrase", "n", words.alias("words")).withColumn("size", F.size("words"))
    backwards = counts.withColumn("backwards", F.concat(F.array_join(F.reverse("words"), END), F.lit(END)))
    begins = _stream(counts, "phrase", F.get("words", F.lit(0)), longest, "begins")
    ends = _stream(backwards, "backwards", F.element_at("words", -1), longest, "ends").drop("size", "n")
    whole = (begins.join(ends.hint("merge"), ["lang", "phrase"]).where("size > 1 and not begins_part and not ends_part")
             .join(totals, "lang").withColumn("cut", lowest_cut(longest)))
    found = whole.select("lang", F.translate(F.rtrim("phrase", F.lit(END)), END, " ").alias("phrase"), F.col("n").alias("a"),
                         "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
