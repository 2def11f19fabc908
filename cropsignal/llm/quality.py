"""Quality by hierarchical empirical Bayes: a document's own evidence and its site's record."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.common import draw, land, small_batches, text_or_empty
from cropsignal.session import ship_package

# Labelled documents that the text classifier is fitted on, at most.
SAMPLE_DOCUMENTS = 6000
FEATURES = 1 << 18
# Letters of a word's stem, so that inflected forms count as one feature too.
STEM = 5
# A feature is used if its share of good documents is this many standard errors away from that
# of all; the many rare words of a long text would else add up to noise.
LEAST_DEVIATION = 4.0
UNITS = re.compile(r"[^\W\d_]+|[^\w\s]+")


def _share(name: str, part: int, whole: int) -> str:
    """A share as one of a few steps, finer near zero."""
    share = part / max(1, whole)
    return f"{name}:{sum(share > step for step in (0, .01, .03, .1, .2, .35, .5, .7, .9))}"


def features(text: str) -> np.ndarray:
    """Numbers of the features that a text has: its words, and how it is written."""
    units = UNITS.findall(text)
    words = [u for u in units if u[0].isalpha()]
    signs = Counter(u for u in units if not u[0].isalpha())
    lines = text.split("\n")
    found = {w.lower() for w in words}
    style = [
        _share("upper", sum(w.isupper() and len(w) > 1 for w in words), len(words)),
        _share("again", sum(a == b for a, b in zip(words, words[1:])), len(words)),
        _share("distinct", len(found), len(words)),
        _share("lines", len(set(lines)), len(lines)),
        _share("signs", sum(n for s, n in signs.items() if s not in {",", "."}), len(words)),
        f"length:{len(words).bit_length()}",
    ]
    style += [_share(f"sign {s[:4]}", n, len(words)) for s, n in signs.most_common(8)]
    stems = {w[:STEM] + "-" for w in found if len(w) > STEM}
    names = [*found, *stems, *("\0" + s for s in style)]
    return np.unique(np.fromiter((zlib.crc32(n.encode("utf-8", "ignore")) % FEATURES for n in names), np.int64,
                                 len(names)))


def fit(rows: list[np.ndarray], good: np.ndarray, rounds: int = 150, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on the presence of features."""
    weights = np.zeros(FEATURES)
    if len(good) == 0 or good.min() == good.max():
        return weights, 0.0 if len(good) == 0 else float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    sizes = np.array([len(r) for r in rows])
    of_row, column = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows)
    seen, among_good = np.bincount(column, minlength=FEATURES), np.bincount(column, good[of_row], FEATURES)
    told = np.abs(among_good - seen * good.mean()) > LEAST_DEVIATION * np.sqrt(seen * good.mean() * (1 - good.mean()))
    told &= seen > LEAST_DEVIATION
    of_row, column = of_row[told[column]], column[told[column]]
    intercept, past, past_0 = 0.0, np.full(FEATURES, 1e-8), 1e-8
    for _ in range(rounds):
        score = np.bincount(of_row, weights[column], len(rows)) + intercept
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good
        slope = np.bincount(column, error[of_row], FEATURES) + penalty * weights
        past, past_0 = past + slope ** 2, past_0 + error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(past)
        intercept -= 0.3 * error.sum() / np.sqrt(past_0)
    return weights, float(intercept)


class QualityModel:
    """A text classifier: the log-odds that a text is good."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.used = np.flatnonzero(weights)
        self.values, self.intercept = weights[self.used].astype(np.float32), intercept

    def udf(self):
        weights = np.zeros(FEATURES, np.float32)
        used, values, intercept = self.used, self.values, self.intercept

        @F.pandas_udf("double")
        def evidence(texts: pd.Series) -> pd.Series:
            if not weights.any():
                weights[used] = values
            return pd.Series([float(weights[features(t)].sum()) + intercept for t in texts], dtype="float64")

        return evidence


def learn(labelled: DataFrame) -> QualityModel:
    """Fits the classifier on columns text and good (boolean).

    The SAMPLE_DOCUMENTS rows with the lowest hash of their text are used, all rows if
    there are fewer. Executors extract the features; the driver gets their numbers.
    """
    ship_package(labelled.sparkSession)
    small_batches(labelled.sparkSession)

    @F.pandas_udf("array<int>")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.int32) for t in texts])

    sample = draw(labelled.where("good is not null").select(text_or_empty().alias("text"), "good"),
                  SAMPLE_DOCUMENTS, "good")
    rows = land(sample, "quality-sample").select(extract("text").alias("f"), "good").toPandas()
    return QualityModel(*fit([np.asarray(f) for f in rows["f"]], rows["good"].to_numpy(dtype=float)))


def _log_odds(p):
    return F.log(p / (1 - p))


def variances(groups: DataFrame) -> tuple[float, float]:
    """How far documents' probabilities vary within groups, and the groups' true rates around those of what holds them.

    ``groups`` has n, good and squares (number of documents, sum of their probabilities and of the squares), and of the
    larger group all_n and all_good. The second variance is what the first doesn't explain of the spread between
    the groups' means, by analysis of variance.
    """
    n, mean = F.col("n"), F.col("good") / F.col("n")
    sums = groups.agg(F.sum("squares") - F.sum(n * mean ** 2), F.sum(n - 1),
                      F.sum(n * (mean - F.col("all_good") / F.col("all_n")) ** 2),
                      F.sum(1 - n / F.col("all_n")), F.sum(n * (1 - n / F.col("all_n")))).first()
    inside, documents, apart, free, weight = (float(x or 0) for x in sums)
    within = max(0.0, inside) / documents if documents else 0.0
    return within, max(0.0, apart - free * within) / weight if weight > 1e-9 else 0.0


def shrunk(towards: Column, within: float, between: float) -> Column:
    """The best guess of a group's rate: its documents' mean (good / n), drawn ``towards`` a prior rate the more, the fewer they are.

    It is never more extreme than if one document more were good and one more bad.
    """
    n = F.col("n")
    own = n * between / (n * between + within) if between > 0 else F.lit(0.0)
    return F.greatest(1 / (n + 2), F.least((n + 1) / (n + 2), towards + own * (F.col("good") / n - towards)))


def site_records(evidence: DataFrame) -> DataFrame:
    """How good each host's and path's documents are: host, path, prior, host_rate, path_rate.

    ``evidence`` has host, path and log_odds. A path's rate is its documents' mean probability,
    shrunk to its host's rate; a host's is shrunk likewise to the rate of all. How strongly is estimated
    from the sites themselves: the less their rates differ beyond chance, the less a small site's own record counts.
    NULL is a host or path like any other.
    """
    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    sums = lambda n, good, squares: [n.alias("n"), F.sum(good).alias("good"), F.sum(squares).alias("squares")]
    paths = land(evidence.groupBy("host", "path").agg(*sums(F.count("*"), probability, probability ** 2)), "path-records")
    total, good = paths.agg(F.sum("n"), F.sum("good")).first()
    prior = F.lit(((good or 0.0) + 1) / ((total or 0) + 2))
    hosts = paths.groupBy("host").agg(*sums(F.sum("n"), "good", "squares"))
    found = variances(hosts.withColumns({"all_n": F.lit(total), "all_good": F.lit(good)}))
    hosts = hosts.select(F.col("host").alias("of"), F.col("n").alias("all_n"), F.col("good").alias("all_good"),
                         prior.alias("prior"), shrunk(prior, *found).alias("host_rate"))
    sites = land(paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))), "site-sums")
    return sites.select("host", "path", "prior", "host_rate", shrunk(F.col("host_rate"), *variances(sites)).alias("path_rate"))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``log_odds`` added: the classifier's evidence that a text is good. NULL counts as empty."""
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    return docs.withColumn("log_odds", model.udf()(text_or_empty()))


def judge(scored: DataFrame, host: str, path: str, least: float = 0.5) -> DataFrame:
    """``scored`` rows with ``log_odds`` replaced by a struct column ``quality``: document,
    host, path, good and keep.

    ``document`` is the probability by the text alone, ``host`` and ``path`` the rates of the
    sites named by those columns. ``good`` moves the document's log-odds by how far its path's
    differ from the whole corpus's; ``keep`` is good >= ``least``. Repeated rows agree. The rows
    are read twice, for the records and for the result, so land them first, or they are
    scored twice.
    """
    sites = [F.col(f"`{host}`").cast("string").alias("host"), F.col(f"`{path}`").cast("string").alias("path")]
    records = site_records(scored.select(*sites, "log_odds")).select(
        F.col("host").alias("h"), F.col("path").alias("p"), "prior", "host_rate", "path_rate")
    own = scored.select(F.struct(*[F.col(f"`{c}`") for c in scored.columns if c != "log_odds"]).alias("row"),
                        *sites, "log_odds")
    joined = own.join(records, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    moved = F.col("log_odds") + _log_odds(F.col("path_rate")) - _log_odds(F.col("prior"))
    return joined.withColumn("good", 1 / (1 + F.exp(-moved))).select("row.*", F.struct(
        (1 / (1 + F.exp(-F.col("log_odds")))).alias("document"), F.col("host_rate").alias("host"),
        F.col("path_rate").alias("path"), "good", (F.col("good") >= least).alias("keep")).alias("quality"))
