"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.llm.common import land
from cropsignal.session import ship_package

# Vectors that the rotations and the search radius are fitted on, at most.
SAMPLE_VECTORS = 4096
# Vectors of a block; each task compares one block of queries with one of candidates.
BLOCK = 16384
PART_BITS = 16


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL, not zero, all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class BinaryCodes:
    """Codes of several rotations, each learned to bring vectors near the corners of a cube.

    Vectors get one more component that makes all of them ``norm`` long. The largest
    inner product is then the smallest angle, which differing bits tell.
    """

    def __init__(self, sample: np.ndarray, norm: float, rotations: int = 4, rounds: int = 20):
        self.norm = norm
        data = self.lifted(sample)
        data /= max(norm, 1e-300)
        size, rng, self.rotations = data.shape[1], np.random.default_rng(0), []
        for _ in range(rotations):
            turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
            for _ in range(rounds):
                left, _, right = np.linalg.svd(data.T @ np.where(data @ turn > 0, 1.0, -1.0))
                turn = left @ right
            self.rotations.append(turn)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, self.norm ** 2 - (vectors ** 2).sum(1)))
        return np.hstack([vectors, rest[:, None]])

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of 16-bit parts."""
        data = np.hstack([vectors, np.zeros((len(vectors), 1))]) if query else self.lifted(vectors)
        bits = np.hstack([data @ turn > 0 for turn in self.rotations])
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % PART_BITS)))
        return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint16)


def distances(queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    total = np.zeros((len(queries), len(codes)), np.uint16)
    for part in range(codes.shape[1]):
        total += np.bitwise_count(queries[:, part, None] ^ codes[None, :, part])
    return total


class MultiIndex:
    """An index of codes by each of their parts.

    If two codes differ in at most r bits, some of their m parts differ in at most r // m. So
    the stored values that close to a query's part lead to every code within the radius.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = [np.unique(codes[:, i], return_inverse=True) for i in range(codes.shape[1])]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, code) that differ in at most ``radius`` bits, by their numbers."""
        reached = np.zeros((len(queries), len(self.codes)), bool)
        for part, (values, at) in enumerate(self.parts):
            probed = np.bitwise_count(queries[:, part, None] ^ values[None, :]) <= radius // len(self.parts)
            reached |= probed[:, at]
        query, code = np.nonzero(reached)
        apart = np.zeros(len(query), np.uint16)
        for part in range(self.codes.shape[1]):
            apart += np.bitwise_count(queries[query, part] ^ self.codes[code, part])
        near = apart <= radius
        return query[near], code[near]


def fit_radius(codes: BinaryCodes, sample: np.ndarray, nearest: int, share: float = 0.97) -> int:
    """The radius that holds ``share`` of the true nearest neighbours within the sample.

    More vectors only bring nearer neighbours, so on a larger table it holds more of them.
    """
    queries = sample[:256]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    top = np.argsort(-scores, axis=1)[:, :nearest]
    apart = np.take_along_axis(distances(codes.encode(queries, True), codes.encode(sample)), top, 1)
    return int(np.quantile(apart, share)) if apart.size else 0


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _search(queries: DataFrame, rows: DataFrame, codes, radius: int | None, nearest: int) -> DataFrame:
    """The ``nearest`` candidates of each query in every block: query_id, vec_id and score."""
    count = lambda df: max(1, -(-df.count() // BLOCK))
    query_blocks, row_blocks = count(queries), count(rows)
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "v", block("id", query_blocks).alias("q")).withColumn("c", spread(row_blocks))
    right = rows.select("id", "v", block("id", row_blocks).alias("c")).withColumn("q", spread(query_blocks))
    shared = rows.sparkSession.sparkContext.broadcast(codes)

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            coder, vectors, ids = shared.value, _matrix(held["v"]), held["id"].to_numpy()
            index = MultiIndex(coder.encode(vectors))
            far = radius if radius is not None else index.codes.shape[1] * PART_BITS
            for i in range(0, len(asked), 64):
                part = asked.iloc[i:i + 64]
                wanted, own = _matrix(part["v"]), part["id"].to_numpy()
                query, code = index.within(coder.encode(wanted, True), far)
                other = own[query] != ids[code]
                query, code = query[other], code[other]
                score = np.concatenate([np.einsum("ij,ij->i", wanted[query[j:j + 65536]], vectors[code[j:j + 65536]])
                                        for j in range(0, len(query), 65536)] or [np.empty(0)])
                order = np.lexsort((ids[code], -score, query))
                query, code, score = query[order], code[order], score[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                top = rank < nearest
                found.append(pd.DataFrame({"query_id": own[query[top]], "vec_id": ids[code[top]], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        compare, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 20) -> DataFrame:
    """The ``nearest`` rows by inner product of each row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and score,
    the inner product in double precision; ties go to the smaller vec_id. A query is never its
    own neighbour. Vectors that are NULL, zero or hold a NULL or non-finite component take
    no part, nor do those of another length than most. Rows that repeat a vec_id count once.

    Every row is indexed. A radius is fitted on a sample; queries for which it holds too few
    rows are searched again without one, so each gets all the neighbours there are, up to ``nearest``.
    """
    ship_package(vectors.sparkSession)
    own = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("v"), is_query.alias("asked"))
    sizes = own.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(
        F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))).alias("norm2"))
    most = sizes.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = land(own.where(F.size("v") == most["n"]).dropDuplicates(["id"]), "vectors")
    sample = _matrix(rows.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).toPandas()["v"])
    codes = BinaryCodes(sample, float(np.sqrt(most["norm2"])))
    queries = rows.where("asked")
    found = land(_search(queries, rows, codes, fit_radius(codes, sample, nearest), nearest), "neighbours")
    enough = min(nearest, rows.count() - 1)
    full = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= enough).select("query_id")
    short = land(queries.join(full, F.col("id") == F.col("query_id"), "left_anti"), "short-queries")
    if not short.isEmpty():
        again = _search(short, rows, codes, None, nearest)
        found = found.join(full, "query_id", "left_semi").unionByName(again)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
