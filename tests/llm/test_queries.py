"""The corpus queries over a small stored table, column by column against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from cropsignal.llm import queries
from cropsignal.sources.files import write_table
from tests.llm.rows import GERMAN, clashing, odd_rows, prose, row, table

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents for the test, some with contact data or shared passages, and the folder that holds them."""
    rng, shared = random.Random(9), [prose(900 + i, 70) for i in range(3)]
    data = ["ann@a.example.com", "10.1.2.3", "4111 1111 1111 1111", "+1 (555) 555-0123", "1.2.3.256", "x@y", "4111 1111 1111 1112"]
    rows = []
    for i in range(100, 220):
        parts = [prose(i, rng.randint(1, 90), GERMAN if i % 3 == 0 else prose(0, 40).split())]
        parts += rng.sample(data, rng.randint(0, 3)) + ([rng.choice(shared)] if i % 4 == 0 else [])
        rng.shuffle(parts)
        rows.append(row(i, " ".join(parts), rng.choice(["de" if i % 3 == 0 else "en", None]) if i % 5 == 0 else "de" if i % 3 == 0 else "en",
                        rng.choice(["a", "b", "b", "b", "b", "c", "d", None])))
    rows += list(dict.fromkeys(odd_rows()))
    folder = str(tmp_path_factory.mktemp("corpus"))
    write_table(clashing(table(spark, rows)), f"{folder}/documents.parquet")
    return folder, {r[0]: r for r in rows}


def by_id(df):
    found = {r["doc_id"]: r.asDict() for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_personal_data(spark, corpus):
    folder, rows = corpus
    digits = lambda text: re.sub("[^0-9]", "", text)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    found = by_id(queries.personal_data_spans(spark, folder))
    assert set(found) == set(rows)
    for doc_id, r in found.items():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, passes)) in enumerate(rules.items())
                 for m in re.finditer(pattern, rows[doc_id][1] or "") if passes(m[0])]
        base = [text for *_, text in sorted(spans)]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in rules] == [sum(b.startswith(kind) for b in base) for kind in rules]
        assert set(base) <= set(r["spans"].split(",")) | {""} and len(r["spans"].split(",")) - (not r["spans"]) == len(base) + r["n_added"]


def test_languages(spark, corpus):
    folder, rows = corpus
    found = by_id(queries.document_languages(spark, folder))
    assert set(found) == set(rows)
    for doc_id, r in found.items():
        text = rows[doc_id][1] or ""
        assert r["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1 and (r["lang_pred"] == "und") == (not any(map(str.isalpha, text)))
    # Every fourth text holds a passage in English, whatever its language, and some have few words.
    told = [i for i, r in found.items() if i >= 100 and i % 4 and r["held_out"] and len(rows[i][1].split()) > 20]
    right = [found[i]["lang_pred"] == ("de" if i % 3 == 0 else "en") for i in told]
    assert sum(right) >= 0.9 * len(right)


def test_source_mix(spark, corpus):
    folder, rows = corpus
    size = {i: len(re.findall(WORD, r[1] or "")) for i, r in rows.items()}
    total = defaultdict(int)
    for i, r in rows.items():
        total[r[3]] += size[i]
    sources = sorted(total, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, left, open_sources = {}, 1.5 * sum(size.values()), set(sources)
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * share > 2 * total[s]}
        for s in full or open_sources:
            target[s] = 2 * total[s] if full else weight[s] * share
            left -= target[s]
        open_sources -= full or open_sources
    found, taken = by_id(queries.source_mix(spark, folder)), defaultdict(int)
    for i, r in found.items():
        source = rows[i][3]
        assert (r["size"], r["source_size"]) == (size[i], total[source]) and r["target"] == pytest.approx(target[source])
        assert 0 <= r["taken"] <= 2 * size[i]
        taken[source] += r["taken"]
    assert set(found) == set(rows)
    for source in sources:
        assert abs(taken[source] - target[source]) <= max(size[i] for i, r in rows.items() if r[3] == source)


def test_repeated_passages(spark, corpus):
    folder, rows = corpus
    first, words = {}, {i: re.findall(WORD, r[1] or "") for i, r in rows.items()}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    found, removed = by_id(queries.without_repeated_passages(spark, folder)), 0
    for i, own in words.items():
        covered = {at + k for at in range(len(own) - 49) if first[tuple(own[at:at + 50])] < i for k in range(50)}
        kept = " ".join(word for at, word in enumerate(own) if at not in covered)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(own), len(covered))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        removed += len(covered)
    assert removed and set(found) == set(rows)


def test_removed_lines_are_counted(spark, corpus):
    folder, rows = corpus
    found = by_id(queries.deduplicated_lines(spark, folder))
    for i, r in found.items():
        lines = len(rows[i][1].split("\n")) if rows[i][1] is not None else 0
        assert r["n_lines"] == lines
        left = len(r["text"].split("\n")) if r["text"] is not None else 0
        # A text without lines is as empty as one with a single empty line.
        assert r["n_removed"] == lines - left or (r["text"] == "" and r["n_removed"] == lines)
    assert set(found) == set(rows) and any(r["n_removed"] for r in found.values())
