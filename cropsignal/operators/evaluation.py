"""Hold-out metrics over any scored table of ``label``, ``prediction`` and ``score``.

Counting metrics are one grouped aggregation over (label, prediction), so
they reduce map-side to at most a handful of rows. The exact ROC curve and
its area need running totals in score order; those come from
``running_totals_desc``, which avoids a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.files import land
from .ordered import running_totals_desc


def accuracy(scored: DataFrame) -> DataFrame:
    """Row count and share of rows whose prediction equals the label."""
    return scored.agg(
        F.count("*").alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def balanced_accuracy(scored: DataFrame) -> DataFrame:
    """Mean recall over the labels present in the truth."""
    per_label = scored.groupBy("label").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("recall"))
    return per_label.agg(F.avg("recall").alias("balanced_accuracy"))


def holdout_summary(scored: DataFrame) -> DataFrame:
    """Row count, accuracy and balanced accuracy in one pass over per-label counts."""
    per_label = scored.groupBy("label").agg(
        F.count("*").alias("rows"),
        F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("hits"))
    return per_label.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.sum("hits").cast("double"), F.sum("rows")).alias("accuracy"),
        F.avg(F.col("hits") / F.col("rows")).alias("balanced_accuracy"))


def pair_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("label", "prediction").agg(F.count("*").alias("n"))


def confusion_counts(scored: DataFrame, labels: Sequence[int] | None = (0, 1)) -> DataFrame:
    """Dense confusion counts over a label grid, zero cells included.

    With ``labels=None`` the grid is the labels seen in the truth (a class
    set, so only a handful of values reach the driver).
    """
    spark = scored.sparkSession
    counts = pair_counts(scored)
    if labels is None:
        labels = sorted(r["label"] for r in scored.select("label").distinct().collect()
                        if r["label"] is not None)
    grid = spark.createDataFrame([(int(a), int(b)) for a in labels for b in labels],
                                 "label int, prediction int")
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def confusion_percent(counts: DataFrame, empty_row_as_null: bool = False) -> DataFrame:
    """Each cell as a percentage of its true-class row; an empty row gives 0 or NULL."""
    row_total = F.sum("n").over(Window.partitionBy("label"))
    pct = F.try_divide(F.lit(100.0) * F.col("n"), row_total)
    if not empty_row_as_null:
        pct = F.coalesce(pct, F.lit(0.0))
    return counts.select("label", "prediction", "n", pct.alias("pct"))


def class_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows.

    Classes are the union of labels and predictions, as text. A metric with
    a zero denominator is 0. Each (label, prediction) count adds to its
    label's true positives or false negatives and support, and to its
    prediction's false positives, so one grouping by class gives every count.
    """
    counts = pair_counts(scored)
    hit = F.col("label") == F.col("prediction")
    zero = F.lit(0).cast("bigint")
    contributions = counts.select(F.inline(F.array(
        F.struct(F.col("label").alias("c"),
                 F.when(hit, F.col("n")).otherwise(zero).alias("tp"),
                 zero.alias("fp"),
                 F.when(hit, zero).otherwise(F.col("n")).alias("fn"),
                 F.col("n").alias("support")),
        F.struct(F.col("prediction").alias("c"),
                 zero.alias("tp"),
                 F.when(hit, zero).otherwise(F.col("n")).alias("fp"),
                 zero.alias("fn"),
                 zero.alias("support")),
    )))
    per = contributions.groupBy("c").agg(*[F.sum(x).alias(x) for x in ("tp", "fp", "fn", "support")])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    per = per.select(F.col("c").cast("string").alias("row"), p.alias("precision"),
                     r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"),
                     F.col("precision") + F.col("recall")), F.lit(0.0)))
    summary = per.agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("total"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
    )
    extra = summary.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.try_divide(F.col("tp").cast("double"), F.col("total")).alias("f1"),
                 F.col("total").alias("support")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("total").alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"),
                 F.col("total").alias("support")),
    )))
    return (per.select("row", "precision", "recall", "f1", F.col("support").cast("bigint"))
            .unionByName(extra.select("row", "precision", "recall", "f1",
                                      F.col("support").cast("bigint"))))


def _score_counts(scored: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.groupBy("score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def _class_totals(counts: DataFrame) -> tuple[int, int]:
    row = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    positives, negatives = int(row["p"] or 0), int(row["n"] or 0)
    if positives == 0 or negatives == 0:
        raise ValueError("ROC needs both classes in the truth")
    return positives, negatives


def roc_points(scored: DataFrame, drop_intermediate: bool = True,
               rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Exact ROC curve: one point per distinct score, highest first, after (0, 0).

    tp and fp count rows scoring at least the threshold. With thinning, an
    interior point whose step in (tp, fp) from the previous point equals the
    step to the next is dropped; a point's incoming step is its own score's
    (pos, neg), so comparing with the next score's counts decides it.
    """
    spark = scored.sparkSession
    counts = land(_score_counts(scored), "score-counts")
    positives, negatives = _class_totals(counts)
    runs = running_totals_desc(counts, "score", ["pos", "neg"], rows_per_bucket)
    n_points = counts.count()
    interior = (F.col("_pos") > 0) & (F.col("_pos") < n_points - 1)
    same_step = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    keep = ~(interior & same_step) if drop_intermediate else F.lit(True)
    kept = runs.filter(keep).select(
        "score", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))
    ordered = running_totals_desc(kept.withColumn("one", F.lit(1)), "score", ["one"],
                                  rows_per_bucket)
    points = ordered.select(
        (F.col("_pos") + 1).cast("int").alias("seq"),
        F.col("score").alias("threshold"),
        (F.col("fp") / F.lit(float(negatives))).alias("fpr"),
        (F.col("tp") / F.lit(float(positives))).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)],
                                   "seq int, threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    Each negative contributes the positives scoring strictly higher plus
    half of those tied with it, summed over distinct scores.
    """
    counts = land(_score_counts(scored), "score-counts")
    positives, negatives = _class_totals(counts)
    runs = running_totals_desc(counts, "score", ["pos"], rows_per_bucket)
    above = F.col("cum_pos") - F.col("pos")
    return runs.agg(
        (F.sum(F.col("neg") * (above + F.col("pos") * 0.5))
         / F.lit(float(positives) * float(negatives))).alias("auc"))


def roc_auc_binned(scored: DataFrame, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve from equal-width score bins, with its error bound.

    Scores between the minimum and the maximum fall into ``bins`` bins; pairs
    in different bins are ordered exactly and pairs in one bin count half.
    ``bound`` is half the share of positive-negative pairs that share a bin,
    which bounds the difference to the exact area.
    """
    lo_hi = scored.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    width = (hi - lo) / bins if hi is not None and hi > lo else None
    if width is None:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("score") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    per_bin = scored.groupBy(b.cast("int").alias("bin")).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("double").alias("neg"),
    )
    # At most ``bins`` rows: an ordered window over them is bounded.
    higher = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("above", F.coalesce(F.sum("pos").over(higher), F.lit(0.0)))
    return per_bin.agg(
        F.try_divide(F.sum(F.col("neg") * (F.col("above") + 0.5 * F.col("pos"))),
                     F.sum("pos") * F.sum("neg")).alias("auc_approx"),
        F.try_divide(0.5 * F.sum(F.col("pos") * F.col("neg")),
                     F.sum("pos") * F.sum("neg")).alias("bound"),
    )


SCORED_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])
