"""Outcome labels, the chronological hold-out and the classifier training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import presence_label, threshold_label, to_measure, to_year
from ..schema import IMPACT_THRESHOLD, PROVINCE_ROLLUP_CODES


def drop_rollup_rows(df: DataFrame, col: str, codes: Sequence[str]) -> DataFrame:
    """Removes rows whose key is exactly one of ``codes``; a NULL key stays."""
    return df.filter(~F.coalesce(F.col(col).isin(list(codes)), F.lit(False)))


def impact_labels(impact_reports: DataFrame, threshold: float = IMPACT_THRESHOLD,
                  rollup_codes: Sequence[str] = PROVINCE_ROLLUP_CODES) -> DataFrame:
    """Outbreak labels per report: impact above the threshold is 1, else 0.

    Province-average rows go first (exact match, no key cleaning). Rows
    without a year or a usable impact are dropped; repeats and revisions stay.
    """
    rows = drop_rollup_rows(impact_reports, "region", rollup_codes).select(
        "report_id", "region",
        to_year("year").alias("year"),
        to_measure("pathogen_impact").alias("pathogen_impact"),
    )
    return (rows.withColumn("label", threshold_label("pathogen_impact", threshold))
            .dropna(subset=["year", "label"]))


def incidence_labels(incidence_reports: DataFrame) -> DataFrame:
    """Presence labels per bulletin: incidence 0 is 0, anything else 1."""
    rows = incidence_reports.select(
        "report_id", "region",
        to_year("year").alias("year"),
        to_measure("incidence").alias("incidence"),
    )
    return (rows.withColumn("label", presence_label("incidence"))
            .dropna(subset=["year", "label"]))


def split_year(labels: DataFrame, test_fraction: float = 0.2, min_years: int = 5) -> tuple[int, int]:
    """The last year of the training part and the number of distinct years.

    With n distinct years the cut is the k-th smallest, k = max(1,
    round(n (1 - f))) with halves to even. Distinct years are a bounded set
    (one per calendar year), so ranking them on one partition is cheap.
    """
    years = labels.select("year").dropna().distinct()
    n_years = F.count("*").over(Window.partitionBy())
    ranked = years.select(
        "year",
        F.row_number().over(Window.orderBy("year")).alias("k"),
        n_years.alias("n"),
    )
    target = F.greatest(F.lit(1), F.bround(F.col("n").cast("double") * F.lit(1.0 - test_fraction), 0)
                        .cast("int"))
    row = ranked.filter(F.col("k") == target).select("year", "n").first()
    n = int(row["n"]) if row is not None else years.count()
    if n < min_years:
        raise ValueError(f"need at least {min_years} distinct years to split, found {n}")
    return int(row["year"]), n


def tag_split(labels: DataFrame, cut: int) -> DataFrame:
    return labels.withColumn(
        "split", F.when(F.col("year") <= cut, F.lit("train")).otherwise(F.lit("test")))


def attach_features(labels: DataFrame, features: DataFrame, features_cols: Sequence[str],
                    keys: Sequence[str] = ("region", "year")) -> DataFrame:
    """Left-joins features on exact keys, then drops rows lacking any feature."""
    return (labels.join(features, list(keys), "left")
            .dropna(subset=list(features_cols)))


def training_rows(labels: DataFrame, features: DataFrame, feature_cols: Sequence[str],
                  cut: int) -> DataFrame:
    """Labelled region-years tagged train or test, with their season features."""
    tagged = tag_split(labels, cut).select("report_id", "region", "year", "label", "split")
    return attach_features(tagged, features, feature_cols).select(
        "report_id", "region", "year", "label", "split", *[F.col(f"`{c}`") for c in feature_cols])


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per-class weight n / (classes * class count) over the whole training set."""
    per = train.groupBy(label).agg(F.count("*").alias("n_rows"))
    everything = Window.partitionBy()  # one row per class: bounded
    return per.select(
        F.col(label).cast("int").alias("label"),
        F.col("n_rows").cast("bigint"),
        (F.sum("n_rows").over(everything).cast("double")
         / (F.count("*").over(everything) * F.col("n_rows"))).alias("weight"),
    )
