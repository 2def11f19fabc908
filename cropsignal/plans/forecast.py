"""Outbreak forecasting: labels, chronological hold-out, season features, forests.

Two presets of one pipeline. The Canadian job labels impact reports by a
threshold, drops province-average rows and uses May-August features from the
monthly rollup of daily readings. The US job labels incidence bulletins by
presence and uses each region's own season from the delivered monthly files.
Both split by year (the last fifth of distinct years is held out), fit a
class-weighted random forest on the early years and score the later ones.

Imputation pools every year, so held-out years inform the fill values of
training features, as in the study design this follows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import feature_label, to_measure, to_year
from ..operators import evaluation, labels as lab, rollup
from ..operators.audit import filter_counts, unmatched_cohorts as cohort_report
from ..operators.forest import ForestSpec, feature_importance, fit_forest, score
from ..operators.panels import require_columns
from ..schema import (AUTUMN_MONTHS, CORE_MEASURES, IMPACT_FOREST, IMPACT_THRESHOLD,
                      INCIDENCE_FOREST, PROVINCE_ROLLUP_CODES, SPRING_STATES, SUMMER_MONTHS,
                      season_suffix)
from ..session import input_tag, work_dir
from ..sources import bundle
from ..sources.files import land, write_csv, write_table
from ..sources.tables import Tables, stored_files, table_path
from .ingest import monthly_climate_rollup

IMPACT_SPEC = ForestSpec(**IMPACT_FOREST)
INCIDENCE_SPEC = ForestSpec(**INCIDENCE_FOREST)
IMPACT_FEATURES = rollup.feature_columns(season_suffix(SUMMER_MONTHS))
INCIDENCE_FEATURES = rollup.feature_columns("_grow")


# ---------------------------------------------------------------- monthly inputs

def us_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered US monthly rows with parsed numbers; the region is left as delivered."""
    monthly = Tables(spark, base_dir).monthly_climate
    return monthly.select("region", to_year("year").alias("year"),
                          F.col("month").try_cast("int").alias("month"),
                          *[to_measure(m).alias(m) for m in CORE_MEASURES])


def core_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly rollup's core measures, landed, since imputation reads them more than once."""
    monthly = monthly_climate_rollup(spark, base_dir)
    return land(monthly.select("region", "year", "month", *CORE_MEASURES), "core-monthly")


def cascade_impute_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly core measures with gaps filled in three stages."""
    return rollup.cascade_impute(core_monthly(spark, base_dir))


def season_features(spark: SparkSession, base_dir: str,
                    months: Sequence[int] = SUMMER_MONTHS, monthly: DataFrame | None = None) -> DataFrame:
    """Canadian classifier features per region and year over May-August.

    ``monthly`` is the stored monthly rollup; without it, it is made from the daily readings.
    """
    return rollup.season_features(core_monthly(spark, base_dir) if monthly is None else monthly, months)


def cohort_season_features(spark: SparkSession, base_dir: str,
                           states: Sequence[str] = SPRING_STATES) -> DataFrame:
    """US classifier features over each region's own susceptible season."""
    return rollup.cohort_season_features(us_monthly(spark, base_dir),
                                         Tables(spark, base_dir).locations,
                                         states, SUMMER_MONTHS, AUTUMN_MONTHS)


def unmatched_cohorts(spark: SparkSession, base_dir: str,
                      states: Sequence[str] = SPRING_STATES) -> DataFrame:
    """Spring-cohort states that match no delivered monthly rows."""
    t = Tables(spark, base_dir)
    return cohort_report(spark, t.monthly_climate, t.locations, states)


# ---------------------------------------------------------------- labels and split

def impact_labels(spark: SparkSession, base_dir: str,
                  threshold: float = IMPACT_THRESHOLD) -> DataFrame:
    """Outbreak labels of Canadian impact reports, province rollups removed."""
    reports = Tables(spark, base_dir).impact_reports
    require_columns(reports, ("region", "year", "pathogen_impact"), "impact reports")
    return lab.impact_labels(reports, threshold)


def incidence_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence labels of US incidence bulletins."""
    return lab.incidence_labels(Tables(spark, base_dir).incidence_reports)


def temporal_split_year(spark: SparkSession, base_dir: str,
                        test_fraction: float = 0.2) -> DataFrame:
    """The chronological cut of each outcome set and the rows on either side."""
    rows = []
    for name, labels in (("impact", impact_labels(spark, base_dir)),
                         ("incidence", incidence_labels(spark, base_dir))):
        cut, n_years = lab.split_year(labels, test_fraction)
        counts = labels.agg(F.count_if(F.col("year") <= cut).alias("train_rows"),
                            F.count_if(F.col("year") > cut).alias("test_rows"))
        rows.append(counts.select(F.lit(name).alias("dataset"),
                                  F.lit(n_years).cast("bigint").alias("n_years"),
                                  F.lit(cut).cast("int").alias("split_year"),
                                  "train_rows", "test_rows"))
    return rows[0].unionByName(rows[1])


def impact_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled Canadian region-years with May-August features, tagged train or test."""
    labels = impact_labels(spark, base_dir)
    cut, _ = lab.split_year(labels)
    return lab.training_rows(labels, season_features(spark, base_dir), IMPACT_FEATURES, cut)


def incidence_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled US region-years with own-season features, tagged train or test."""
    labels = incidence_labels(spark, base_dir)
    cut, _ = lab.split_year(labels)
    return lab.training_rows(labels, cohort_season_features(spark, base_dir),
                             INCIDENCE_FEATURES, cut)


def balanced_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class training weights of both classifiers."""
    parts = []
    for name, rows in (("impact", impact_training_rows(spark, base_dir)),
                       ("incidence", incidence_training_rows(spark, base_dir))):
        w = lab.balanced_weights(rows.filter(F.col("split") == "train"))
        parts.append(w.select(F.lit(name).alias("dataset"), "label", "n_rows", "weight"))
    return parts[0].unionByName(parts[1])


def row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each stage of both classifier jobs."""
    t = Tables(spark, base_dir)
    impact = impact_labels(spark, base_dir)
    cut_i, _ = lab.split_year(impact)
    impact_rows = lab.training_rows(impact, season_features(spark, base_dir),
                                    IMPACT_FEATURES, cut_i)
    reports = t.impact_reports
    incidence = incidence_labels(spark, base_dir)
    cut_u, _ = lab.split_year(incidence)
    incidence_rows = lab.training_rows(incidence, cohort_season_features(spark, base_dir),
                                       INCIDENCE_FEATURES, cut_u)
    everything = F.lit(True)
    train, test = F.col("split") == "train", F.col("split") == "test"
    a = [
        filter_counts("impact", reports, [
            ("read", everything),
            ("rollup_dropped", F.col("region").isin(list(PROVINCE_ROLLUP_CODES)))]),
        filter_counts("impact", impact, [
            ("labelled", everything),
            ("train_labelled", F.col("year") <= cut_i),
            ("test_labelled", F.col("year") > cut_i)]),
        filter_counts("impact", impact_rows, [("train_joined", train), ("test_joined", test)]),
    ]
    b = [
        filter_counts("incidence", t.incidence_reports, [("read", everything)]),
        filter_counts("incidence", incidence, [
            ("labelled", everything),
            ("train_labelled", F.col("year") <= cut_u),
            ("test_labelled", F.col("year") > cut_u)]),
        filter_counts("incidence", incidence_rows, [("train_joined", train), ("test_joined", test)]),
    ]
    out = a[0]
    for part in a[1:] + b:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- forests

IMPACT_METADATA_SCHEMA = ("feature_cols array<string>, feature_names_pretty array<string>, "
                          "months_used array<int>, split_year int, label_rule string, "
                          "model_path string")
INCIDENCE_METADATA_SCHEMA = ("feature_cols array<string>, spring_states array<string>, "
                             "spring_months array<int>, winter_months array<int>, "
                             "split_year int, bins string, model_path string")


class Audit:
    """Row counts taken on the way: the rows are counted as the job's own write reads them, without another pass.

    The stages and counts are those of ``row_audit``.
    """

    def __init__(self, job: str):
        self.job, self.taken = job, []

    def watch(self, df: DataFrame, **stages) -> DataFrame:
        """``df``, whose rows that meet each stage's condition are counted when it is next read."""
        seen = Observation()
        self.taken.append((seen, list(stages)))
        return df.observe(seen, *[F.count_if(condition).alias(stage) for stage, condition in stages.items()])

    def write(self, spark: SparkSession, out: str) -> None:
        rows = [(self.job, stage, seen.get[stage]) for seen, stages in self.taken for stage in stages]
        write_table(spark.createDataFrame(rows, "job string, stage string, n_rows bigint"), f"{out}/row_audit")


def _audited_rows(audit: Audit, labels: DataFrame, features: DataFrame, columns: Sequence[str], cut: int) -> DataFrame:
    """The training and test rows, with the counts of labels and joined rows taken as they are read."""
    labels = audit.watch(labels, labelled=F.lit(True), train_labelled=F.col("year") <= cut, test_labelled=F.col("year") > cut)
    return audit.watch(lab.training_rows(labels, features, columns, cut),
                       train_joined=F.col("split") == "train", test_joined=F.col("split") == "test")


def _write_metrics(scored: DataFrame, out: str, labels, empty_row_as_null: bool,
                   with_roc: bool) -> None:
    write_table(evaluation.accuracy(scored), f"{out}/accuracy")
    write_table(evaluation.balanced_accuracy(scored), f"{out}/balanced_accuracy")
    counts = evaluation.confusion_counts(scored, labels)
    write_table(counts, f"{out}/confusion_counts")
    write_table(evaluation.confusion_percent(counts, empty_row_as_null), f"{out}/confusion_percent")
    write_table(evaluation.class_report(scored), f"{out}/class_report")
    if with_roc:
        classes = scored.agg(F.countDistinct("label").alias("k")).first()["k"]
        if classes == 2:
            write_table(evaluation.roc_points(scored), f"{out}/roc_points")
            write_table(evaluation.roc_auc(scored), f"{out}/roc_auc")


def _landed_rows(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Writes the labelled training and test rows under the job folder and reads
    them back, so the forest's many passes, and any recovery after a lost
    executor, start from this small table instead of the daily readings."""
    write_table(rows, f"{out}/training_rows")
    return spark.read.parquet(f"{out}/training_rows")


def run_impact_forecast(spark: SparkSession, base_dir: str, out_dir: str,
                        spec: ForestSpec = IMPACT_SPEC,
                        threshold: float = IMPACT_THRESHOLD, monthly: DataFrame | None = None) -> str:
    """Fits the Canadian forest, scores the held-out years and writes every output.

    Writes ``training_rows``, ``row_audit``, ``scored`` (hold-out rows), ``metrics/*``, ``importance`` (CSV
    and Parquet) and the model bundle under ``bundle``.
    """
    out = out_dir.rstrip("/")
    cut, _ = lab.split_year(impact_labels(spark, base_dir, threshold))
    audit = Audit("impact")
    reports = audit.watch(Tables(spark, base_dir).impact_reports, read=F.lit(True),
                          rollup_dropped=F.col("region").isin(list(PROVINCE_ROLLUP_CODES)))
    rows = _landed_rows(spark, _audited_rows(audit, lab.impact_labels(reports, threshold),
                                             season_features(spark, base_dir, monthly=monthly), IMPACT_FEATURES, cut), out)
    audit.write(spark, out)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    model = fit_forest(train, IMPACT_FEATURES, spec)
    scored = score(model, test, IMPACT_FEATURES).select(
        "report_id", "region", "year", "label", "prediction", "score")
    write_table(scored, f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    _write_metrics(scored, f"{out}/metrics", None, empty_row_as_null=False, with_roc=True)
    importance = feature_importance(spark, model, IMPACT_FEATURES)
    write_table(importance, f"{out}/importance")
    write_csv(importance.orderBy("rank"), f"{out}/importance_csv", single_file=True)
    bundle_dir = f"{out}/bundle"
    names = spark.range(1).select(F.array(*[feature_label(F.lit(c)) for c in IMPACT_FEATURES])).first()[0]
    meta = spark.createDataFrame([(
        list(IMPACT_FEATURES), names, list(SUMMER_MONTHS), cut,
        f"PathogenImpact <= {threshold} -> 0, > {threshold} -> 1", bundle.model_path(bundle_dir),
    )], IMPACT_METADATA_SCHEMA)
    bundle.save_bundle(model, meta, bundle_dir)
    return out


def run_incidence_forecast(spark: SparkSession, base_dir: str, out_dir: str,
                           spec: ForestSpec = INCIDENCE_SPEC,
                           states: Sequence[str] = SPRING_STATES) -> str:
    """Fits the US forest, scores the held-out years and writes every output."""
    out = out_dir.rstrip("/")
    cut, _ = lab.split_year(incidence_labels(spark, base_dir))
    audit = Audit("incidence")
    labels = lab.incidence_labels(audit.watch(Tables(spark, base_dir).incidence_reports, read=F.lit(True)))
    features = cohort_season_features(spark, base_dir, states)
    rows = _landed_rows(spark, _audited_rows(audit, labels, features, INCIDENCE_FEATURES, cut), out)
    audit.write(spark, out)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    model = fit_forest(train, INCIDENCE_FEATURES, spec)
    scored = score(model, test, INCIDENCE_FEATURES).select(
        "report_id", "region", "year", "label", "prediction", "score")
    write_table(scored, f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    _write_metrics(scored, f"{out}/metrics", (0, 1), empty_row_as_null=True, with_roc=False)
    bundle_dir = f"{out}/bundle"
    meta = spark.createDataFrame([(
        list(INCIDENCE_FEATURES), sorted(states), list(SUMMER_MONTHS), list(AUTUMN_MONTHS), cut,
        "(0)->0, (1,2)->1 ", bundle.model_path(bundle_dir),
    )], INCIDENCE_METADATA_SCHEMA)
    bundle.save_bundle(model, meta, bundle_dir)
    return out


def _job_dir(spark: SparkSession, name: str, base_dir: str, *params) -> str:
    """A folder named by the job's parameters and the state of its input files."""
    stamp = [stored_files(spark, table_path(base_dir, t))
             for t in ("impact_reports", "incidence_reports", "daily_obs", "weather_payloads",
                       "monthly_climate", "locations")]
    return f"{work_dir(spark)}/{name}-{input_tag(base_dir, stamp, *params)}"


def impact_forecast_dir(spark: SparkSession, base_dir: str,
                        spec: ForestSpec = IMPACT_SPEC) -> str:
    """Folder of the Canadian job's outputs, run once per inputs and presets."""
    out = _job_dir(spark, "impact_forecast", base_dir, asdict(spec))
    if not bundle.exists(spark, bundle.metadata_path(f"{out}/bundle")):
        run_impact_forecast(spark, base_dir, out, spec)
    return out


def incidence_forecast_dir(spark: SparkSession, base_dir: str,
                           spec: ForestSpec = INCIDENCE_SPEC) -> str:
    """Folder of the US job's outputs, run once per inputs and presets."""
    out = _job_dir(spark, "incidence_forecast", base_dir, asdict(spec))
    if not bundle.exists(spark, bundle.metadata_path(f"{out}/bundle")):
        run_incidence_forecast(spark, base_dir, out, spec)
    return out


def impact_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored Canadian hold-out rows: label, prediction and outbreak probability."""
    return spark.read.parquet(f"{impact_forecast_dir(spark, base_dir)}/scored")


def incidence_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored US hold-out rows: label and predicted presence."""
    scored = spark.read.parquet(f"{incidence_forecast_dir(spark, base_dir)}/scored")
    return scored.select("report_id", "region", "year", "label", "prediction")


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Canadian forest's features ranked by impurity importance."""
    return spark.read.parquet(f"{impact_forecast_dir(spark, base_dir)}/importance")


def impact_model_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata stored beside the Canadian model."""
    out = impact_forecast_dir(spark, base_dir)
    return bundle.load_metadata(spark, f"{out}/bundle", IMPACT_METADATA_SCHEMA)


def incidence_model_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata stored beside the US model."""
    out = incidence_forecast_dir(spark, base_dir)
    return bundle.load_metadata(spark, f"{out}/bundle", INCIDENCE_METADATA_SCHEMA)


def holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and balanced accuracy of both forests on their held-out years."""
    parts = []
    for job, scored in (("impact", impact_forecast(spark, base_dir)),
                        ("incidence", incidence_forecast(spark, base_dir))):
        parts.append(evaluation.holdout_summary(scored).select(
            F.lit(job).alias("job"), F.col("n").alias("n_test"), "accuracy", "balanced_accuracy"))
    return parts[0].unionByName(parts[1])


def score_season(spark: SparkSession, bundle_dir: str, features: DataFrame) -> DataFrame:
    """Applies a stored Canadian model to every region-year with complete features."""
    meta = bundle.load_metadata(spark, bundle_dir, IMPACT_METADATA_SCHEMA).first()
    cols = list(meta["feature_cols"])
    model = bundle.load_model(bundle_dir)
    rows = features.dropna(subset=cols).select("region", "year", *[F.col(f"`{c}`") for c in cols])
    return score(model, rows, cols).select("region", "year", "prediction", "score")


def score_new_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early-warning scores of the stored Canadian model for every region-year."""
    out = impact_forecast_dir(spark, base_dir)
    return score_season(spark, f"{out}/bundle", season_features(spark, base_dir))
