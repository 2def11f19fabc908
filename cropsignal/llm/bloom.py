"""A blocked Bloom filter: tells which keys a set does not hold, in a size that does not grow with the set."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.session import ship_package

# A block is eight words of 64 bits, one line of a processor's cache. A key sets one bit in each of its words.
WORDS = 8
KEY_BITS = 16
# A filter is never larger than this. A set too large for it gives more false hits, but never a miss.
MOST_BYTES = 32 << 20


def digests(keys: Iterable[bytes]) -> np.ndarray:
    """Two numbers of 64 bits for each key."""
    import xxhash

    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").astype(np.uint64).reshape(-1, 2)


def key_digests(rows: pd.DataFrame) -> np.ndarray:
    return digests(key.encode("utf-8", "surrogatepass") for key in rows["key"])


def places(digests: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key, and its bits in the words of that block."""
    shifts = (digests[:, 1:] >> (np.arange(WORDS, dtype=np.uint64) * np.uint64(6))) & np.uint64(63)
    return (digests[:, 0] % np.uint64(blocks)).astype(np.int64), np.uint64(1) << shifts


class BlockedBloom:
    def __init__(self, blocks: int):
        self.words = np.zeros((blocks, WORDS), np.uint64)

    def may_hold(self, digests: np.ndarray) -> np.ndarray:
        """Whether the key of each digest may be in the set; false is certain."""
        block, bits = places(digests, len(self.words))
        return ((self.words[block] & bits) == bits).all(1)


def build(keys: DataFrame, most_bytes: int = MOST_BYTES,
          digest: Callable[[pd.DataFrame], np.ndarray] = key_digests) -> BlockedBloom:
    """The filter of the rows of ``keys``, which ``digest`` reads; without it, of their column ``key``.

    Tasks set the bits of their own rows and Spark unites them block by block, so the
    driver receives no more than ``most_bytes``.
    """
    ship_package(keys.sparkSession)
    blocks = max(1, min(keys.count() * KEY_BITS, most_bytes * 8) // (WORDS * 64))
    names = [f"w{i}" for i in range(WORDS)]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, bits = places(digest(batch), blocks)
            yield pd.DataFrame(bits.view(np.int64), columns=names).assign(block=block)

    marked = keys.mapInPandas(mark, ", ".join(f"{name} long" for name in names) + ", block long")
    united = marked.groupBy("block").agg(*[F.bit_or(name).alias(name) for name in names]).toArrow()
    found = BlockedBloom(blocks)
    if united.num_rows:
        columns = [united[name].to_numpy() for name in names]
        found.words[united["block"].to_numpy()] = np.stack(columns, 1).view(np.uint64)
    return found
