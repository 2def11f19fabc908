"""Data-quality and bookkeeping reports over the inputs and job stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import PLAIN_NUMBER, normalize_key, trimmed, variable_label
from ..schema import CORE_MEASURES, PROVINCE_CODES


def measure_display_names(spark: SparkSession, table: DataFrame) -> DataFrame:
    """One row per double column of ``table`` with its readable name."""
    names = [f.name for f in table.schema.fields if isinstance(f.dataType, T.DoubleType)]
    df = spark.createDataFrame([(n,) for n in names], "variable string")
    return df.select("variable", variable_label(F.col("variable")).alias("label"))


def daily_coverage(days: DataFrame, measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """Rows, distinct days, distinct locations and missing measures per region and year."""
    return days.groupBy("region", F.year("obs_date").alias("year")).agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("obs_date").alias("n_days"),
        F.countDistinct("location_id").alias("n_locations"),
        *[F.count_if(F.col(m).isNull()).alias(f"null_{m}") for m in measures],
    )


def monthly_parse_errors(monthly: DataFrame, measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """Delivered monthly cells that are not numbers, counted per distinct raw cell.

    Empty and missing cells are gaps, not errors. A year must be a whole
    number (``2003.0`` allowed).
    """
    cells = monthly.select(
        "region", F.col("year").alias("_raw_year"), "month",
        F.inline(F.array(
            F.struct(F.lit("year").alias("column"), F.col("year").cast("string").alias("raw_value")),
            *[F.struct(F.lit(m).alias("column"), F.col(m).cast("string").alias("raw_value"))
              for m in measures])))
    t = trimmed("raw_value")
    is_year = F.col("column") == "year"
    year_ok = t.rlike(PLAIN_NUMBER) & ((t.try_cast("double") % 1) == 0)
    number_ok = t.rlike(PLAIN_NUMBER)
    error = (F.col("raw_value").isNotNull() & (t != "")
             & ~F.coalesce(F.when(is_year, year_ok).otherwise(number_ok), F.lit(False)))
    return (cells.filter(error)
            .groupBy("region", F.col("_raw_year").alias("year"), "month", "column", "raw_value")
            .agg(F.count("*").alias("n")))


def region_key_map(spark: SparkSession, sources: Sequence[tuple[str, DataFrame, str]],
                   locations: DataFrame, extra_known: Sequence[str] = PROVINCE_CODES) -> DataFrame:
    """Every raw region spelling per source, its normalised key and whether it is known.

    ``sources`` are (name, table, column). A key is known when some location
    has it as region, or it is one of the province codes.
    """
    parts = [df.select(F.lit(name).alias("source"), F.col(col).alias("raw_value"))
             for name, df, col in sources]
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    counts = (raw.filter(F.col("raw_value").isNotNull())
              .groupBy("source", "raw_value").agg(F.count("*").alias("n_rows"))
              .withColumn("key", normalize_key("raw_value")))
    known = (locations.select(F.col("region").alias("_k"))
             .unionByName(spark.createDataFrame([(c,) for c in extra_known], "_k string"))
             .distinct())
    return (counts.join(known, counts.key == known._k, "left")
            .select("source", "raw_value", "key", "n_rows", F.col("_k").isNotNull().alias("known")))


def unmatched_cohorts(spark: SparkSession, monthly: DataFrame, locations: DataFrame,
                      states: Sequence[str]) -> DataFrame:
    """Per spring-cohort state: monthly regions it claims, their rows, and whether any match.

    A region belongs to a state when some location with exactly that region
    lies in the state, the same rule the cohort features use.
    """
    claims = (locations.filter(F.col("province").isin(list(states)))
              .select(F.col("province").alias("state"), F.col("region").alias("_region"))
              .distinct())
    per_region = monthly.groupBy("region").agg(F.count("*").alias("_rows"))
    hits = (claims.join(per_region, claims._region == per_region.region)
            .groupBy("state").agg(F.countDistinct("region").alias("n_regions"),
                                  F.sum("_rows").alias("n_rows")))
    wanted = spark.createDataFrame([(s,) for s in states], "state string")
    return (wanted.join(hits, "state", "left")
            .select("state",
                    F.coalesce(F.col("n_regions"), F.lit(0)).cast("bigint").alias("n_regions"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
            .withColumn("matched", F.col("n_rows") > 0))


def filter_counts(job: str, df: DataFrame, stages: Sequence[tuple[str, Column]]) -> DataFrame:
    """Counts of several stages that are filters of one frame, in one pass.

    Each stage is (name, condition); a row counts where the condition is
    true, as ``filter`` would keep it. Returns (job, stage, n_rows) rows.
    """
    counts = df.agg(*[F.count_if(cond).alias(f"_n{i}") for i, (_, cond) in enumerate(stages)])
    rows = F.array(*[F.struct(F.lit(name).alias("stage"), F.col(f"_n{i}").cast("bigint").alias("n_rows"))
                     for i, (name, _) in enumerate(stages)])
    return counts.select(F.lit(job).alias("job"), F.inline(rows))
