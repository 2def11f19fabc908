"""Token ids of whole texts by a byte-level BPE tokenizer file, fast enough for large corpora."""

from __future__ import annotations

import json
import re
from functools import partial
from itertools import chain

import numpy as np

# How this kind of tokenizer cuts a text before merging: contractions, then letters,
# digits or other signs with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the other bytes for characters from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


def merge_ranks(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """A tokenizer file's merges as bytes -> id, and its added tokens.

    Only a plain byte-level BPE can be read so, whose ids follow the order of its
    merges; any other file raises ValueError.
    """
    spec = json.loads(tokenizer_json)
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
             and not cut.get("add_prefix_space") and not spec.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                "ignore_merges")))
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
    ids = [model["vocab"].get(m, -1) for m in merged]
    if not plain or ids != sorted(ids) or -1 in ids:
        raise ValueError("not a plain byte-level BPE with ids in merge order")
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    of = _byte_of()
    return {bytes(of[c] for c in word): i for word, i in model["vocab"].items() if word not in added}, added


# Marks the first piece of a text, which has no space before it. No other piece can
# hold a space after another sign, because texts are cut there.
FIRST = "^ "


class _Pieces(dict):
    """Numbers pieces of text as they are first seen."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class TextEncoder:
    """Encodes batches of texts, merging each distinct piece of text once.

    A space after a character that isn't white space always starts a new unit of the
    tokenizer, so a text can be cut there and the ids of the pieces joined. Pieces repeat much
    more than texts do. The memory of pieces is emptied when it exceeds ``most_pieces``.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int], most_pieces: int = 400_000):
        import tiktoken

        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.added, self.most = added, most_pieces
        self.has_added = re.compile("|".join(map(re.escape, added))).search
        self.irregular, self.cut = re.compile(r"\s ").search, re.compile(r"(?<=\S) ").split
        self._empty()

    def _empty(self) -> None:
        self.pieces = _Pieces()
        self.pool, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts = np.zeros(1, np.int64)

    def _learn(self) -> None:
        if not self.pieces.new:
            return
        new = [p[:-len(FIRST)] if p.endswith(FIRST) else " " + p for p in self.pieces.new]
        encode = self.encoding.encode_ordinary
        if self.added and self.has_added("\n".join(new)):
            encode = partial(self.encoding.encode, allowed_special="all")
        ids = list(map(encode, new))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        self.pool[self.used:self.used + len(flat)] = flat
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(sizes)])
        self.used += len(flat)
        self.pieces.new = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.pieces) > self.most:
            self._empty()
        numbers, number = [], self.pieces.__getitem__
        for text in texts:
            pieces = self.cut(text) if self.irregular(text) else text.split(" ")
            pieces[0] += FIRST
            numbers.append(np.fromiter(map(number, pieces), np.int64, len(pieces)))
        self._learn()
        found = []
        for own in numbers:
            first = self.starts[own]
            sizes = self.starts[own + 1] - first
            ends = np.cumsum(sizes)
            found.append(self.pool[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)])
        return found
