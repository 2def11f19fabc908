"""Packing tokenised documents into training sequences, with bounded space per partition."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import land, small_batches, text_or_empty
from cropsignal.llm.tokens import TextEncoder, merge_ranks
from cropsignal.session import ship_package

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")
# Partitions whose last, partly filled windows are put together by one task.
MERGED_PARTITIONS = 1024


class Window:
    """A sequence being filled: its pieces as (document, start, document's tokens, ids)."""

    def __init__(self):
        self.used = 0
        self.pieces: list[tuple[int, int, int, np.ndarray]] = []

    def add(self, piece: tuple[int, int, int, np.ndarray]) -> None:
        self.pieces.append(piece)
        self.used += len(piece[3])


class Packer:
    """Places pieces into at most ``open_windows`` windows of ``length`` tokens.

    A piece goes where it leaves the least room. If it fits nowhere and no further
    window may be opened, its head fills up the fullest, which is emitted.
    """

    def __init__(self, length: int, open_windows: int):
        self.length, self.most = length, open_windows
        self.open: list[Window] = []
        self.full: list[Window] = []

    def _emit(self, window: Window) -> None:
        self.open.remove(window)
        self.full.append(window)

    def place(self, doc, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids):
            fits = [w for w in self.open if self.length - w.used >= len(ids)]
            if fits:
                window = max(fits, key=lambda w: w.used)
            elif len(self.open) < self.most:
                self.open.append(window := Window())
            else:
                window = max(self.open, key=lambda w: w.used)
            room = self.length - window.used
            window.add((doc, start, total, ids[:room]))
            if window.used == self.length:
                self._emit(window)
            start, ids = start + room, ids[room:]

    def close(self) -> None:
        """Refills the open windows one after the other, so that one at most stays partly filled."""
        rest = [p for w in sorted(self.open, key=lambda w: -w.used) for p in w.pieces]
        self.open, self.most = [], 1
        for doc, start, total, ids in rest:
            self.place(doc, start, total, ids)


def _table(windows: list[Window], first_id: int, keep_ids: bool) -> pd.DataFrame:
    rows = []
    for number, window in enumerate(windows, first_id):
        offset = 0
        for doc, start, total, ids in window.pieces:
            data = ids.astype("<u4").tobytes()
            rows.append((doc, start, len(ids), zlib.crc32(data), total, number, offset, data if keep_ids else None))
            offset += len(ids)
    columns = [c.split()[0] for c in PIECES.split(", ")]
    frame = pd.DataFrame(rows, columns=columns)
    return frame.astype({"doc_id": "Int64"})


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1,
         open_windows: int = 16, keep_ids: bool = True) -> DataFrame:
    """Packs every document's token ids, each in exactly one piece, into sequences of ``length``.

    Returns a row per piece: doc_id, start and length within the document, ids_crc32 and
    ids (both of the little-endian 32-bit ids; ids only with ``keep_ids``), doc_tokens,
    sequence_id and offset. Pieces of a sequence follow each other without gaps from offset 0.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR; the driver reads it. ``end_id`` closes
    each document, so a NULL or empty text gives one piece of one id. Repeated rows are packed
    as often as they occur. Each partition streams its documents through the open windows;
    what it leaves, less than one window, is put together with that of other
    partitions, so one sequence in about a thousand partitions is not full.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(merge_ranks(file.read()))
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, packer = TextEncoder(*vocabulary.value), Packer(length, open_windows)
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"].tolist())):
                ids = np.append(ids, np.uint32(end_id))
                packer.place(None if doc != doc else doc, 0, len(ids), ids)
            yield _table(packer.full, next_id, keep_ids)
            next_id, packer.full = next_id + len(packer.full), []
        packer.close()
        yield _table(packer.full, next_id, keep_ids)
        yield _table(packer.open, -1 - TaskContext.get().partitionId(), True)

    def merge(key: tuple, left: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(length, 1)
        for row in left.sort_values(["sequence_id", "offset"]).itertuples():
            packer.place(row.doc_id, row.start, row.doc_tokens, np.frombuffer(row.ids, "<u4"))
        return _table(packer.full + packer.open, (1 << 62) + (key[0] << 33), keep_ids)

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    pieces = land(own.mapInPandas(stream, PIECES), "pieces")
    group = F.floor((-1 - F.col("sequence_id")) / MERGED_PARTITIONS)
    left = pieces.where("sequence_id < 0").groupBy(group.alias("partitions")).applyInPandas(merge, PIECES)
    return pieces.where("sequence_id >= 0").unionByName(left)
