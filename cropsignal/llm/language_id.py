"""Language identification by compression: the language whose sample text helps most wins."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import draw_texts, small_batches
from cropsignal.session import ship_package

UNDETERMINED = "und"
# Bounds of what is learned: documents read per language, and bytes of sample text
# kept of them as the language's dictionary.
SAMPLE_DOCUMENTS = 160
DICTIONARY_BYTES = 1 << 18
# Texts are compressed in blocks of this size, so that a long text can't become its own dictionary.
BLOCK_BYTES = 1 << 13
NOT_LETTERS = re.compile(r"[\W\d_]+")
REPEATS = re.compile(rb"(?<!\S)(\S+)(?: \1)+(?!\S)")


def letters(text: str) -> bytes:
    """The text's words in lower case with one space between them, a word repeated in a row once.

    Empty if the text has no letter; digits of any kind, such as ² and Ⅷ, are none.
    """
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    return REPEATS.sub(rb"\1", words.encode("utf-8", "ignore")) if any(map(str.isalpha, words)) else b""


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary of sample text per language, from columns text and lang.

    Of each language SAMPLE_DOCUMENTS different texts are drawn by a hash of the text, and pieces of
    them dealt out in turn up to DICTIONARY_BYTES. The driver holds one such sample per language, of
    each text no more than a dictionary takes. Rows with NULL or empty text, or without a language, teach nothing.
    """
    known = labelled.where("lang is not null and text != ''")
    rows = (draw_texts(known, SAMPLE_DOCUMENTS, F.col("lang").cast("string"))
            .select(F.col("group").alias("lang"), F.left("text", F.lit(DICTIONARY_BYTES)).alias("text"), F.xxhash64("text").alias("drawn")).collect())
    found = {}
    for lang in sorted({r["lang"] for r in rows}):
        texts = [t for _, t in sorted((r["drawn"], letters(r["text"])) for r in rows if r["lang"] == lang) if t]
        sample, piece, at = b"", 2048, 0
        while len(sample) < DICTIONARY_BYTES and any(len(t) > at for t in texts):
            sample += b" ".join(t[at:at + piece] for t in texts if len(t) > at) + b" "
            at += piece
        if sample:
            found[lang] = sample[:DICTIONARY_BYTES]
    return found


class CompressionClassifier:
    """Compresses a text with each language's dictionary and compares the sizes."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        import zstandard as zstd

        self.coders = []
        for lang, sample in dictionaries.items():
            words = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self.coders.append((lang, zstd.ZstdCompressor(dict_data=words, write_content_size=False)))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and, from 0 to 1, how much smaller it makes the text than the next best."""
        data = letters(text or "")
        if not data or not self.coders:
            return UNDETERMINED, 0.0
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in self.coders)
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.02) -> DataFrame:
    """``docs`` with a struct column ``language`` added: lang, score and accepted.

    ``score`` is the margin between the two smallest encodings as a share of the
    second. A narrower one than ``least_margin`` is rejected: ``accepted`` is false and lang
    the best guess. NULL texts and texts without a letter are ``und``, with score 0, and rejected.
    Nothing but the text is read, so repeated rows agree.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(dictionaries)
        for texts in batches:
            found = pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang", "score"])
            yield found.assign(accepted=(found["score"] >= least_margin) & (found["lang"] != UNDETERMINED))

    return docs.withColumn("language", classify(F.col("text").cast("string")))


def held_out(key: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a row is kept from learning, by a checksum of its key."""
    return F.crc32(key.cast("string")) % folds == fold
