"""Judging pages by listed hosts and paths, against a plain search of the whole list."""

from __future__ import annotations

import random

from cropsignal.llm import bloom, queries, url_filter
from cropsignal.sources.files import write_table

ENTRIES = "host string, path string, verdict string"


def plain_verdict(url, entries, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in entries
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, otherwise)))


def test_verdicts_follow_the_longest_entry(spark):
    rng = random.Random(1)
    hosts = ["com", "example.com", "www.example.com", "a.net", "net", "mple.com", "é.org"]
    entries = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h in hosts
                    for p in ["", "/", "/e", "/en/", "/en/1"] if rng.random() < 0.6}.values())
    made = lambda: (rng.choice(["http://", "https://", "", "x://y://"]) + rng.choice(["", "WWW.", "m.", "."])
                    + rng.choice(hosts + ["example.COM", "example.org", "com."]) + rng.choice(["", "/", "/en", "/en/12", "/EN/", "?q=/en/", "#/"])
                    + rng.choice(["", "?a=1#b", "#x?y"]))
    urls = [made() for _ in range(400)] + [None, "", "://", "no url", "http://" + "a." * 5000 + "com/" + "x" * 50_000] + ["http://a.net/en/1"] * 20
    pages = spark.createDataFrame([(i % 300, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge(pages, spark.createDataFrame(entries, ENTRIES)).select("page_id", "url", "judged.*").collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, got), key=key) == sorted([(i % 300, u, *plain_verdict(u, entries)) for i, u in enumerate(urls)], key=key)


def test_odd_lists(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (1, "http://a.com/x"), (None, None)], "page_id long, url string")
    judged = lambda pages, entries: sorted(r["judged"]["verdict"] for r in url_filter.judge(pages, spark.createDataFrame(entries, ENTRIES)).collect())
    assert judged(pages, []) == ["allow"] * 3
    assert judged(pages.limit(0), [("com", "/", "block")]) == []
    # Void entries fit nothing; of two that are the same, the one that blocks wins.
    assert judged(pages, [(None, "/", "block"), ("", "", "block"), ("a.com", "/x", None)]) == ["allow"] * 3
    assert judged(pages, [("A.com", None, "allow"), ("a.com", "", "block")]) == ["allow", "block", "block"]


def test_the_filter_misses_nothing_and_stays_small(spark):
    keys = spark.range(20_000).selectExpr("concat('k', id) AS key")
    for most_bytes, most_false in ((1 << 20, 0.02), (1 << 12, 1.0)):
        held = bloom.build(keys, most_bytes)
        assert held.words.nbytes <= most_bytes
        assert held.may_hold(bloom.digests(b"k%d" % i for i in range(20_000))).all()
        assert held.may_hold(bloom.digests(b"other%d" % i for i in range(20_000))).mean() <= most_false
    assert not bloom.build(keys.limit(0)).may_hold(bloom.digests([b"k1"])).any()


def test_registered_rules(spark, scratch_dir):
    urls = ["https://www.example.com/en/1", "http://blog.example.com/en/1", "http://example.com/fr/1", "https://a.net/es/2?x",
            "https://a.net/de/2", "https://a.org/en/", "http://example.com", None]
    write_table(spark.createDataFrame([(i, u, "<p>") for i, u in enumerate(urls)], "page_id long, url string, html string"),
                f"{scratch_dir}/pages.parquet")
    found = queries.page_verdicts(spark, scratch_dir)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert [(r["rule"], r["verdict"]) for r in found.orderBy("page_id").collect()] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
