"""A small semi-Markov conditional random field: labels whole segments, not words."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

Segment = tuple[str, int, int]


class SemiMarkovModel:
    """Scores candidate segments of up to ``longest`` words by features of the whole segment.

    Words outside segments score 0. The best segmentation, and in learning the
    normalising sum over all of them, are found by dynamic programming over positions and
    the last segment's kind, so boundaries and kinds are chosen together.
    """

    def __init__(self, kinds: Sequence[str], features: Callable[[str], tuple[str, ...]], longest: int):
        self.kinds, self.features, self.longest = tuple(kinds), features, longest
        self.weights: dict[str, np.ndarray] = {}
        # From no segment or one of a kind (rows) to the next segment's kind.
        self.follows = np.zeros((len(kinds) + 1, len(kinds)))
        self.unseen = np.full(len(kinds), -1.0)
        self.scores: dict[str, np.ndarray] = {}

    def _score(self, text: str) -> np.ndarray:
        if (known := self.scores.get(text)) is None:
            if len(self.scores) > 50_000:
                self.scores.clear()
            known = self.unseen + sum(self.weights.get(f, 0.0) for f in self.features(text))
            self.scores[text] = known
        return known

    def _segments(self, words: Sequence[str]) -> dict[tuple[int, int], str]:
        n = len(words)
        return {(a, b): " ".join(words[a:b]) for a in range(n) for b in range(a + 1, min(n, a + self.longest) + 1)}

    def decode(self, words: Sequence[str]) -> list[Segment]:
        """The segments of the best-scoring segmentation."""
        texts, n, k = self._segments(words), len(words), len(self.kinds)
        best, back = np.full((n + 1, k + 1), -np.inf), {}
        best[0, 0] = 0.0
        for b in range(1, n + 1):
            before = int(best[b - 1].argmax())
            best[b, 0], back[b, 0] = best[b - 1, before], (b - 1, before)
            for a in range(max(0, b - self.longest), b):
                ways = best[a][:, None] + self.follows + self._score(texts[a, b])[None, :]
                top = ways.argmax(0)
                for kind in range(k):
                    if ways[top[kind], kind] > best[b, kind + 1]:
                        best[b, kind + 1], back[b, kind + 1] = ways[top[kind], kind], (a, int(top[kind]))
        found, b, state = [], n, int(best[n].argmax())
        while b:
            a, before = back[b, state]
            if state:
                found.append((self.kinds[state - 1], a, b))
            b, state = a, before
        return found[::-1]

    def _expected(self, texts: dict[tuple[int, int], str], n: int):
        """The probability of each segment and kind, and the expected number of each succession."""
        k = len(self.kinds)
        ahead, behind = np.full((n + 1, k + 1), -np.inf), np.full((n + 1, k + 1), -np.inf)
        ahead[0, 0], behind[n] = 0.0, 0.0
        for b in range(1, n + 1):
            ahead[b, 0] = np.logaddexp.reduce(ahead[b - 1])
            for a in range(max(0, b - self.longest), b):
                own = np.logaddexp.reduce(ahead[a][:, None] + self.follows, 0) + self._score(texts[a, b])
                ahead[b, 1:] = np.logaddexp(ahead[b, 1:], own)
        for a in range(n - 1, -1, -1):
            behind[a] = behind[a + 1, 0]
            for b in range(a + 1, min(n, a + self.longest) + 1):
                own = np.logaddexp.reduce(self.follows + (self._score(texts[a, b]) + behind[b, 1:])[None, :], 1)
                behind[a] = np.logaddexp(behind[a], own)
        total, chances, successions = np.logaddexp.reduce(ahead[n]), {}, np.zeros_like(self.follows)
        for (a, b), text in texts.items():
            joint = np.exp(ahead[a][:, None] + self.follows + (self._score(text) + behind[b, 1:])[None, :] - total)
            chances[a, b] = joint.sum(0)
            successions += joint
        return chances, successions

    def fit(self, examples: Sequence[tuple[Sequence[str], Sequence[Segment]]], rounds: int = 12,
            step: float = 0.5, penalty: float = 1e-3) -> None:
        """Climbs the conditional log-likelihood of labelled examples, one at a time.

        Equal examples are learned once, with the logarithm of their number as weight.
        """
        counts: dict[tuple, int] = {}
        for words, segments in examples:
            key = (tuple(words), tuple(segments))
            counts[key] = counts.get(key, 0) + 1
        rng, ordered = np.random.default_rng(0), sorted(counts.items(), key=repr)
        for turn in range(rounds):
            rate = step / (1 + turn)
            for i in rng.permutation(len(ordered)):
                (words, segments), times = ordered[i]
                self.scores.clear()
                texts = self._segments(words)
                chances, successions = self._expected(texts, len(words))
                wanted, state, end = np.zeros_like(self.follows), 0, 0
                for kind, a, b in segments:
                    state = state if a == end else 0
                    wanted[state, self.kinds.index(kind)] += 1
                    state, end = self.kinds.index(kind) + 1, b
                    chances[a, b] = chances[a, b] - np.eye(len(self.kinds))[state - 1]
                pace = rate * (1 + np.log(times))
                self.follows += pace * (wanted - successions - penalty * self.follows)
                for span, off in chances.items():
                    if np.abs(off).max() > 1e-4:
                        self.unseen -= pace * off
                        for f in self.features(texts[span]):
                            self.weights[f] = self.weights.get(f, 0.0) - pace * off
        self.scores.clear()
