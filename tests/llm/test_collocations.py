"""Phrase scores from ordered count streams, against counting every phrase in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

from cropsignal.llm import collocations
from tests.llm.rows import clashing, odd_rows, row, table


def plain_collocations(rows, longest=5, least=100, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_rows():
    """Texts with phrases that always, often or never go together, in three languages."""
    rng, rows = random.Random(2), []
    fixed = ["new york city hall", "a a a a a a a", "on the other hand", "Ab\tcd", "x\x01y \x02", "é ê", "in the end of"]
    for i in range(500):
        words = [rng.choice(fixed + list("abcdefg") + [f"rare{i}"]) for _ in range(rng.randint(1, 40))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"]) for w in words)
        rows.append(row(i, text, rng.choice(["en", "en", "en", "de", None])))
    return rows + odd_rows() + [row(9000, "same old words here and there")] * 120


def test_scores_equal_those_of_all_phrases_counted(spark):
    rows = made_rows()
    docs = clashing(table(spark, rows)).repartition(5)
    for longest, least, top in ((5, 100, 2000), (5, 7, 2000), (3, 20, 15), (2, 100, 2000)):
        want = plain_collocations(rows, longest, least, top)
        assert sorted(map(tuple, collocations.collocations(docs, longest, least, top).collect())) == want
        assert want


def test_runs_go_on_over_batches_and_partitions():
    rows = [("en", f"a\nb\nc\n{x}\n", n) for x, n in (("c", 4), ("d", 5), ("e", 3))] + [
        ("en", "a\nc\nc\n", 2), ("fr", "a\nb\nc\nd\n", 9), ("fr", "b\nc\nd\n", 1)]
    summed = lambda part: pd.concat(collocations.sum_prefixes(
        (pd.DataFrame([r], columns=["lang", "phrase", "n"]) for r in part), 9))
    for cut in range(len(rows) + 1):
        found = pd.concat([summed(rows[:cut]), summed(rows[cut:])]).groupby(["lang", "phrase"])["n"].sum()
        assert found["en", "a\nb\nc\n"] == 12 and found["fr", "a\nb\nc\n"] == found["fr", "a\nb\nc\nd\n"] == 9


def test_scores_go_beyond_64_bits(spark):
    a, total = 3 * 10**12, 7 * 10**12
    parts = spark.createDataFrame([(2, a, total, [a + 1], [a + 2])], "size int, n long, total long, begins array<long>, ends array<long>")
    got = parts.select(collocations.lowest_cut(2).alias("c")).first()["c"]
    assert (got["score"], got["l"], got["r"]) == (1000 * a * total // ((a + 1) * (a + 2)), a + 1, a + 2)


def test_no_documents(spark):
    assert collocations.collocations(table(spark, [])).count() == 0
    assert collocations.collocations(table(spark, odd_rows()).withColumn("text", F.lit(None).cast("string"))).count() == 0


