"""Finding personal data: exact patterns, and a semi-Markov model for looser forms of them."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import draw_texts, land, small_batches, text_or_empty
from cropsignal.llm.semi_markov import SemiMarkovModel
from cropsignal.session import ship_package

KINDS = ("email", "ip", "card", "phone")
# Documents that the model learns from, at most.
SAMPLE_DOCUMENTS = 1000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that is not a match at its first digit isn't one at a later digit either.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, found from their @ so that long runs of letters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        if at >= end and (domain := DOMAIN.match(text, at + 1)):
            start = at
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", at + 1)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def exact_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that match a kind's pattern and pass its check."""
    found = [("email", s, e) for s, e in _emails(text)]
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text)
              if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# What can hold personal data: words with a digit, an @ or, between a name and a host, what is written for one.
AT = ("(at)", "[at]")
CARRIER = re.compile(rf"[0-9@]|(?<=[A-Za-z0-9._%+-])(?:{'|'.join(map(re.escape, AT))})(?=[A-Za-z0-9])")
MOST_WORDS = 6
# Words decoded at a time. Longer runs are decoded in blocks that overlap by MOST_WORDS.
BLOCK_WORDS = 1024
# No loose form holds these signs, so words end at them as at white space. Brackets do too, but for those of [at].
PARTING = frozenset("\"'`,;|<>{}=&?!*#$\\[]")
EDGE = re.compile(r"""[\s"'`,;|<>{}=&?!*#$\\]|\[(?!at\])|(?<!\[at)\]""")
# Of a word, what has a loose form's signs: a path, code or unspaced data around it is left out.
LOOSE = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\(at\)|\[at\])[A-Za-z0-9.-]+"
                   r"|(?:\(|(?<![A-Za-z0-9]))[0-9][0-9()./:_-]*+")
# The shortest datum is an address of four single digits.
SHORTEST = 7


def words(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts from ``start`` to ``end`` that may be data, without the signs around them and brackets that don't close."""
    for part in LOOSE.finditer(text, start, end):
        found = part[0].rstrip("(./:_-")
        while found.endswith(")") and found.count("(") < found.count(")"):
            found = found[:-1].rstrip("(./:_-")
        opened = found.startswith("(") and ")" not in found
        glued = len(found) == len(part[0]) and text[part.end():part.end() + 1].isalpha()
        if not glued:
            yield part.start() + opened, part.start() + len(found)


def zones(text: str, taken: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that CARRIER finds a sign in, outside the spans ``taken``, without
    the signs around them. Only white space joins words to a run."""
    taken, zone, at, next_taken = sorted(taken), [], 0, 0
    while match := CARRIER.search(text, at):
        p = match.start()
        while next_taken < len(taken) and taken[next_taken][1] <= p:
            next_taken += 1
        if next_taken < len(taken) and taken[next_taken][0] <= p:
            at = taken[next_taken][1]
            continue
        start = p
        while start > at and not text[start - 1].isspace() and text[start - 1] not in PARTING:
            start -= 1
        stop = taken[next_taken][0] if next_taken < len(taken) else len(text)
        edge = EDGE.search(text, p, stop)
        at = end = edge.start() if edge else stop
        for s, e in words(text, start, end):
            if zone and not (s - zone[-1][1] == 1 and text[s - 1].isspace()):
                yield zone
                zone = []
            zone.append((s, e))
    if zone:
        yield zone


def shape(text: str) -> str:
    """What whole-span features are made of: runs of digits by length, of letters as one sign."""
    cut = re.sub(r"[^\W\d_]+", "a", text)
    return re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", cut)


def span_features(text: str) -> tuple[str, ...]:
    """Features of a candidate segment as a whole, which no single word of it has."""
    digits = _digits(text)
    form, n = shape(text), len(digits)
    parts = re.findall(r"[0-9]+", text)
    facts = [f"form {form}" if len(form) < 40 else "form long", f"digits {min(n, 20)}", f"groups {min(len(parts), 8)}",
             f"signs {''.join(sorted(set(re.sub(r'[a<>0-9]', '', form))))[:8]}", f"letters {'a' in form}",
             f"at {any(at in text for at in ('@', *AT))}", f"host {bool(re.search(r'[a-z]\.[a-z]{2,}$', text))}"]
    if 12 <= n <= 19 and "a" not in form:
        facts.append(f"luhn {luhn(digits)}")
    if len(parts) == 4 and "a" not in form:
        facts.append(f"octets {all(len(p) <= 3 and int(p) <= 255 for p in parts)}")
    return tuple(facts)


def loosened(kind: str, text: str, rng: random.Random) -> str:
    """The same datum written in a way that the exact patterns miss."""
    digits = _digits(text)
    if kind == "email":
        return text.replace("@", rng.choice(AT))
    if kind == "ip":
        return text.replace(".", rng.choice(["-", ":", "_"]))
    if kind == "card":
        cut = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        return rng.choice([".", "/", "_"]).join(cut)
    area, rest = digits[-10:-7], f"{digits[-7:-4]}-{digits[-4:]}"
    return rng.choice([f"({area}) {rest}", f"{area}-{rest}", f"{area}.{rest.replace('-', '.')}", f"({area}){rest}"])


def plain_number(rng: random.Random) -> str:
    """A date, time, version, range or amount, as they stand in ordinary text."""
    a, b, c, y = rng.randint(1, 12), rng.randint(10, 59), rng.randint(10, 28), rng.randint(1900, 2099)
    return rng.choice([f"{y}-{a:02}-{c}", f"{c}.{a:02}.{y}", f"{a}/{c}/{y}", f"{a:02}:{b}:{c}", f"{a}:{b}", f"{a}.{b}",
                       f"{a}.{b}.{c}", f"{a}.{b}.{c}-{a}", f"{y}-{y + a}", f"{b}-{b + c}", f"{a},{b}0,{c}0", f"{b}0.{c}0", f"{y}",
                       f"{y}{a:02}{c}"])


def examples(texts: list[str], seed: int = 7) -> list[tuple[list[str], list[Span]]]:
    """Zones to learn from, as their words and labelled segments (kind, first word, end).

    Data that the exact patterns find are loosened and labelled; zones that they leave, and
    plain numbers, are labelled as holding none.
    """
    rng, found = random.Random(seed), []
    for text in texts:
        spans = exact_spans(text)
        for kind, s, e in spans:
            for _ in range(2):
                loose = loosened(kind, text[s:e], rng)
                found += [(words := [loose[a:b] for a, b in zone], [(kind, 0, len(words))])
                          for zone in zones(loose, []) if zone[0][0] <= 1 and zone[-1][1] >= len(loose) - 1]
        found += [([text[a:b] for a, b in zone[i:i + 4 * MOST_WORDS]], [])
                  for zone in zones(text, [s[1:] for s in spans]) for i in range(0, len(zone), 4 * MOST_WORDS)]
        found.append(([plain_number(rng) for _ in range(rng.randint(1, 2))], []))
    return found


def learn(docs: DataFrame) -> SemiMarkovModel:
    """Fits the model on at most SAMPLE_DOCUMENTS different texts with a digit or an @, drawn by a hash of the text."""
    texts = draw_texts(docs.select(text_or_empty().alias("text")).where(F.col("text").rlike("[0-9@]")), SAMPLE_DOCUMENTS)
    model = SemiMarkovModel(KINDS, span_features, MOST_WORDS)
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, [k for k, *_ in s], [a for _, a, _ in s], [b for *_, b in s])
                    for w, s in examples(batch["text"].tolist())]
            yield pd.DataFrame(rows, columns=["words", "kinds", "starts", "ends"])

    rows = land(texts, "personal-data-sample").mapInPandas(
        cut, "words array<string>, kinds array<string>, starts array<int>, ends array<int>").collect()
    model.fit([(r["words"], list(zip(r["kinds"], r["starts"], r["ends"]))) for r in rows])
    return model


def decode(own: list[str], model: SemiMarkovModel) -> Iterator[Span]:
    """The model's segments of a run of words, however long. Of a block, those that its end may have cut are left to the next."""
    at = 0
    while at < len(own):
        block = own[at:at + BLOCK_WORDS]
        whole = len(block) if at + len(block) == len(own) else len(block) - MOST_WORDS
        kept = [s for s in model.decode(block) if s[1] < whole]
        yield from ((kind, at + a, at + b) for kind, a, b in kept)
        at += max([whole, *[b for *_, b in kept[-1:]]])


def find(text: str, model: SemiMarkovModel) -> tuple[list[Span], list[Span]]:
    """The exact spans of a text, and those that the model adds outside them."""
    exact = exact_spans(text)
    added = []
    for zone in zones(text, [s[1:] for s in exact]):
        if zone[-1][1] - zone[0][0] >= SHORTEST:
            added += [(kind, zone[a][0], zone[b - 1][1]) for kind, a, b in decode([text[s:e] for s, e in zone], model)]
    return exact, added


def find_personal_data(docs: DataFrame, model: SemiMarkovModel) -> DataFrame:
    """``docs`` with a struct column ``personal`` added: exact and added, lists of (kind, start, end).

    Offsets count code points, ends exclusive. Exact spans are the leftmost ones of
    each pattern that pass its check and may overlap those of other kinds; added ones
    overlap none. NULL and empty texts have no spans; repeated rows agree.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"exact {span}, added {span}")
    def spans(texts: pd.Series) -> pd.DataFrame:
        keyed = lambda own: [dict(zip(("kind", "start", "end"), s)) for s in own]
        return pd.DataFrame([tuple(map(keyed, find(t, model))) for t in texts], columns=["exact", "added"])

    return docs.withColumn("personal", spans(text_or_empty()))
