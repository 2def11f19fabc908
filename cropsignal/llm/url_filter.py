"""Judging URLs by a list of hosts and path beginnings that may be far longer than the pages are many."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm import bloom
from cropsignal.session import ship_package

# From the first :// on, the host and the path. Queries and fragments are no part of a canonical URL.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host in lower case; empty for NULL and for text without ://."""
    host = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _bytes(host: str, path: str | None = None) -> bytes:
    return (host if path is None else f"{host}\n{path}").encode("utf-8", "surrogatepass")


def possible_entries(hosts: pd.Series, paths: pd.Series, listed: bloom.BlockedBloom, host_sizes: list[int],
                     path_sizes: list[int]) -> list[list[dict[str, int]]]:
    """For each URL the entries that it may fit, as the lengths of their host and path.

    Beginnings of the path are only looked up under hosts that the filter knows.
    """
    parents = {host: [n for n in host_sizes if n == len(host) or (n < len(host) and host[-n - 1] == ".")]
               for host in hosts.unique()}
    tried = [(host, n) for host, sizes in parents.items() for n in sizes]
    known: dict[str, list[int]] = {}
    for (host, n), hit in zip(tried, listed.may_hold(bloom.digests(_bytes(host[-n:]) for host, n in tried))):
        if hit:
            known.setdefault(host, []).append(n)
    found: list[list[dict[str, int]]] = [[] for _ in range(len(hosts))]
    keys = [(i, n, m) for i, (host, path) in enumerate(zip(hosts, paths)) for n in known.get(host, ())
            for m in path_sizes if m <= len(path)]
    host, path = hosts.tolist(), paths.tolist()
    hits = listed.may_hold(bloom.digests(_bytes(host[i][-n:], path[i][:m]) for i, n, m in keys))
    for k in np.flatnonzero(hits).tolist():
        i, n, m = keys[k]
        found[i].append({"host": n, "path": m})
    return found


def judge(pages: DataFrame, entries: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``judged`` added: host, path, rule and verdict.

    ``entries`` has host, path and verdict (allow or block). An entry fits its host and all
    subdomains where the page's path begins with its own. The longest one decides, of equally long ones that with
    the longer host; ``rule`` is its host and path. Pages that no entry fits get ``otherwise`` and no rule.

    A blocked Bloom filter of the entries, of bounded size, passes on what a page may fit, and an exact
    join with the entries drops false hits. Every row of ``pages`` is returned, repeated ones too. NULL
    URLs and those without :// have an empty host, which nothing fits. Entries without a host or a verdict are void; a
    NULL path is empty; of entries with the same host and path, one that blocks wins. Give ``pages`` only the columns
    that the result needs, as they are shuffled.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rules = (entries.select(F.translate(F.col("host"), ascii_uppercase, ascii_lowercase).alias("rule_host"),
                            F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
             .where("rule_host != '' and verdict is not null").groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict")))
    listed = bloom.build(rules.select(F.explode(F.array(
        "rule_host", F.concat_ws("\n", "rule_host", "rule_path"))).alias("key")).distinct())
    sizes = rules.agg(F.sort_array(F.collect_set(F.length("rule_host"))), F.sort_array(F.collect_set(F.length("rule_path")))).first()
    shared = spark.sparkContext.broadcast((listed, list(sizes[0]), list(sizes[1])))

    @F.pandas_udf("array<struct<host: int, path: int>>")
    def possible(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(possible_entries(hosts, paths, *shared.value), dtype=object)

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), F.monotonically_increasing_id().alias("id"),
                        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    tried = rows.select("*", F.explode_outer(possible("host", "path")).alias("hit")).select(
        "*", F.right("host", F.col("hit.host")).alias("rule_host"), F.left("path", F.col("hit.path")).alias("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    fits = F.when(F.col("verdict").isNotNull(), F.struct(
        F.length(rule).alias("size"), F.length("rule_host").alias("host_size"), rule.alias("rule"), "verdict"))
    best = (tried.join(rules, ["rule_host", "rule_path"], "left").groupBy("id")
            .agg(*[F.first(c).alias(c) for c in ("page", "host", "path")], F.max(fits).alias("best")))
    return best.select("page.*", F.struct("host", "path", F.col("best.rule").alias("rule"),
                                          F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")).alias("judged"))
