"""Near-duplicates by SimHash: 64-bit fingerprints compared exactly within tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import land, small_batches, text_or_empty
from cropsignal.llm.components import components
from cropsignal.session import ship_package

# The fingerprint is read as six parts; a tile holds the fingerprints with the
# same population count in every part.
PARTS = (11, 11, 11, 11, 10, 10)
# Fingerprints that visitors of a tile are compared with at a time, and visitors gathered
# for that. A tile with more is cut into blocks.
TILE = 32768
VISITORS = 4096


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of their hashes."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes.lower() changes A-Z alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), last.tolist())),
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 8192):
        part = hashes[i:i + 8192]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, *more: str) -> DataFrame:
    """doc_id, columns ``more`` and fp, the fingerprint's 64 bits as a signed long. A NULL text counts as empty."""
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", *more, fp(text_or_empty()).alias("fp"))


def _tile(fp: Column) -> Column:
    """The population counts of the parts, one hexadecimal digit each, raised by 2 so that
    adding an offset never carries."""
    tile, low = F.lit(0), 0
    for i, bits in enumerate(PARTS):
        ones = F.bit_count(F.shiftrightunsigned(fp, low).bitwiseAND((1 << bits) - 1))
        tile, low = tile + F.shiftleft(ones + 2, 4 * i), low + bits
    return tile.cast("long")


def _offsets(radius: int) -> list[int]:
    """Steps between tiles that can hold a pair within ``radius`` bits (2 at most).

    Changing one bit changes one count by one, so counts that differ by more than the
    radius in total rule a tile pair out. Of a step and its negative only one is
    listed, so a tile pair meets once.
    """
    if not 0 <= radius <= 2:
        raise ValueError("the radius must be 0, 1 or 2 bits")
    found = [[]]
    for _ in PARTS:
        found = [f + [d] for f in found for d in range(-radius, radius + 1) if sum(map(abs, f)) + abs(d) <= radius]
    return [sum(d << (4 * i) for i, d in enumerate(f)) for f in found if f >= [0] * len(PARTS)]


def _merge(links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links: the same components with fewer links than nodes."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = parent[x]
        return x

    a, b = [], []
    for left, right in links:
        for x, y in zip(left.tolist(), right.tolist()):
            p, q = root(x), root(y)
            if p != q:
                parent[max(p, q)] = min(p, q)
                a.append(x)
                b.append(y)
    return np.array(a, np.int64), np.array(b, np.int64)


def within(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints, one of each side, that differ in 1 to ``radius`` bits."""
    a, b = [], []
    step = max(1, (1 << 21) // max(1, len(right)))
    for i in range(0, len(left), step):
        apart = np.bitwise_count(left[i:i + step, None] ^ right[None, :])
        x, y = np.nonzero((apart <= radius) & (apart > 0))
        a.append(left[i:i + step][x])
        b.append(right[y])
    empty = np.empty(0, np.uint64)
    return np.concatenate(a or [empty]), np.concatenate(b or [empty])


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that join all within ``radius`` bits.

    Each fingerprint visits the tiles it can have partners in. The visitors and the
    residents of a tile are compared block by block. Of the pairs found in a tile a spanning forest is
    passed on, so a tile full of near copies gives fewer links than fingerprints.

    A tile with many fingerprints is cut into blocks by hash, each of them a group
    of its own which all visitors of the tile go to.
    """
    tiles = prints.select("fp", _tile(F.col("fp")).alias("tile"))
    cut = land(tiles.groupBy("tile").agg(F.ceil(F.count("*") / TILE).cast("long").alias("blocks"))
               .where("blocks > 1"), "cut-tiles")
    blocks = F.coalesce("blocks", F.lit(1))
    home = tiles.join(cut, "tile", "left").select(
        "fp", "tile", F.lit(False).alias("visits"), F.pmod(F.xxhash64("fp"), blocks).alias("block"))
    steps = F.array(*[F.lit(step).cast("long") for step in _offsets(radius)])
    visits = (tiles.select("fp", F.explode(steps).alias("step"), "tile")
              .select("fp", (F.col("tile") + F.col("step")).alias("tile")).join(cut, "tile", "left")
              .select("fp", "tile", F.lit(True).alias("visits"),
                      F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")))
    rows = home.unionByName(visits).select(
        (F.shiftleft("tile", 32) + F.col("block")).alias("group"), "visits", "fp")
    ship_package(prints.sparkSession)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, home, waiting, found = None, [], [], []

        def flush(last: bool):
            nonlocal waiting
            if waiting and home and (last or sum(map(len, waiting)) > VISITORS):
                a, b = within(np.concatenate(waiting), np.concatenate(home), radius)
                found.append((a.view(np.int64), b.view(np.int64)))
                found[:] = [_merge(found)]
                waiting = []

        for batch in batches:
            groups = batch["group"].to_numpy()
            cuts = np.flatnonzero(np.diff(groups)) + 1
            for part in np.split(np.arange(len(groups)), cuts):
                if not len(part):
                    continue
                rows = batch.iloc[part[0]:part[-1] + 1]
                if groups[part[0]] != group:
                    flush(True)
                    if found and len(found[0][0]):
                        yield pd.DataFrame({"a": found[0][0], "b": found[0][1]})
                    group, home, waiting, found = groups[part[0]], [], [], []
                prints, visits = rows["fp"].to_numpy().view(np.uint64), rows["visits"].to_numpy(bool)
                home.append(prints[~visits])
                waiting.append(prints[visits])
                flush(False)
        flush(True)
        if found and len(found[0][0]):
            yield pd.DataFrame({"a": found[0][0], "b": found[0][1]})

    return rows.repartition("group").sortWithinPartitions("group", "visits").mapInPandas(compare, "a long, b long")


def _rooted(distinct: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints with the root of their group: fp, root, first."""
    linked = components(links(distinct.select("fp"), radius))
    return distinct.join(linked, distinct.fp == linked.node, "left").select("fp", F.coalesce("root", "fp").alias("root"), "first")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints link at ``radius`` bits or fewer.

    Returns doc_id, fp and component_id, the smallest doc_id reachable over links. Equal
    fingerprints always link, so they are compared once, however many documents share one.
    Texts under ``shingle`` words are one shingle; those without words have
    fingerprint zero and link like any other. Repeated rows each get their result.
    """
    prints = land(fingerprints(docs, shingle), "fingerprints")
    distinct = land(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    rooted = _rooted(distinct, radius)
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = land(rooted.join(lowest, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates: that with the smallest doc_id.

    A NULL doc_id comes last. Rows that share a doc_id are told apart by a hash of all columns, and of
    equal rows one is left. Only rows known to be repeated are gathered for that.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    content = F.xxhash64(*columns, *[c.isNull() for c in columns])
    own = docs.select(F.struct(*columns).alias("row"), "doc_id", "text", content.alias("content"))
    prints = land(fingerprints(own, shingle, "content"), "fingerprints")
    rows = prints.groupBy("fp", "doc_id", "content").agg(F.count("*").alias("times"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content", "times")
    distinct = land(rows.groupBy("fp").agg(F.min(order).alias("first")), "distinct-fingerprints")
    first = land(_rooted(distinct, radius).groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("kept_doc"), F.col("first.content").alias("kept_content"), "first.times"), "kept-rows")
    repeated = land(first.where("times > 1"), "repeated-rows")
    kept = F.col("doc_id").eqNullSafe(F.col("kept_doc")) & (F.col("content") == F.col("kept_content"))
    single = own.join(first.where("times = 1"), kept, "left_semi")
    one = own.join(repeated, kept, "left_semi").dropDuplicates(["doc_id", "content"])
    return single.select("row.*").unionByName(one.select("row.*"))
