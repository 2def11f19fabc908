"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the river and a mill of with from that was it on they have been there would which under stone".split()
GERMAN = "der fluss und eine mühle von mit aus dass war es auf sie haben gewesen dort würde welche unter stein".split()


def prose(seed: int, words: int, vocabulary=ENGLISH) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "s", "er", "ing"]) for _ in range(words))


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def odd_rows() -> list[tuple]:
    """NULLs in every column but the key, empty, tiny and very long texts, copies and a repeated row."""
    long_text = "\n".join(prose(i, 40) for i in range(500))
    return [row(1, None, None, None), row(2, ""), row(3, " \n\t "), row(4, "é"), row(5, prose(5, 120)),
            row(6, prose(5, 120)), row(7, long_text), row(8, "x" * 200_000), row(9, "\n" * 50), row(10, prose(5, 120), None),
            row(11, prose(11, 60, GERMAN), "de", None), row(11, prose(11, 60, GERMAN), "de", None), row(12, "1" * 5000 + " @ + 1.1.1")]


def table(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


def clashing(docs):
    """The same rows with further columns, named like ones that the operators use themselves."""
    from pyspark.sql import functions as F

    names = ["row", "copies", "size", "starts", "log_odds", "quality", "fp", "node", "s", "of", "kept_doc", "h", "words"]
    return docs.select("*", *[F.lit(name).alias(name) for name in names])
