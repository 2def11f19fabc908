"""The effects of filters in every order, against applying them one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from cropsignal.llm import filter_audit, queries
from cropsignal.sources.files import write_table
from tests.llm.rows import clashing, odd_rows, prose, row, table


def plain_failures(rows):
    """For every row the letters of the filters that it fails."""
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [r for r in rows if (r[1] or "") == text and r[0] is not None and doc_id is not None and r[0] < doc_id]
        found.append({f for f, fails in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), smaller]) if fails})
    return found


def plain_audit(rows, labels):
    failed, parts = plain_failures(rows), [r[2] or "" for r in rows]
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, bad in labels if bad == 1}
    found = []
    for part in set(parts):
        own = [(r[0], f) for r, f, p in zip(rows, failed, parts) if p == part]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shapley[f] += len(out)
                steps.append((f, ("".join(order), step, len(left), len(out), sum(f in d[1] for d in own) - len(out),
                                  sum(d[1] == {f} for d in own), sum(d[0] in good for d in out), sum(d[0] in toxic for d in out))))
        found += [(part, *figures, shapley[f]) for f, figures in steps]
    return found


def rows_of_all_kinds():
    rng = random.Random(5)
    texts = [prose(i, rng.choice([150, 199, 200, 260])) for i in range(12)] + ["word " * 250, "AB " * 210, "é" * 97 + "ABC", "é" * 96 + "ABCD"]
    made = []
    for i in range(150):
        text = rng.choice(texts) + rng.choice(["", "", "$", " " + "".join(prose(i, 210).title())])
        made.append(row(i, text, rng.choice(["en", "de", None, ""])))
    return made + [(200 + i, *r[1:]) if r[0] != 11 else r for i, r in enumerate(odd_rows())] + [row(None, texts[0]), row(None, texts[0])]


def test_every_order_equals_applying_the_filters(spark, scratch_dir):
    rows = rows_of_all_kinds()
    labels = [(i, i % 3 % 2, (i % 5 == 0) if i % 7 else None) for i in range(0, 220, 2)] + [(4, 1, 1), (4, 0, 0), (999, 1, 1)]
    labels = [(d, q, None if t is None else int(t)) for d, q, t in labels]
    write_table(clashing(table(spark, rows)), f"{scratch_dir}/documents.parquet")
    write_table(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), f"{scratch_dir}/labels.parquet")
    found = queries.filter_interactions(spark, scratch_dir)
    assert found.columns == ["part", "filter_order", "step", *filter_audit.EFFECTS]
    assert sorted(map(tuple, found.collect())) == sorted(plain_audit(rows, labels))


def test_no_documents(spark):
    empty = filter_audit.failed_filters(table(spark, [])).withColumns({"good": F.lit(True), "toxic": F.lit(True)})
    assert filter_audit.audit(empty).count() == 0
