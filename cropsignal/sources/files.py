"""File sinks and scans: headed CSV and Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import typed_cell
from ..session import work_dir
from .tables import stored_files


def write_csv(df: DataFrame, path: str, single_file: bool = False, partition_by: Sequence[str] = ()) -> None:
    """Headed CSV without an index column; white space in values is kept.

    ``single_file`` gathers the rows into one file; use it for small result
    tables only (coefficients, correlations), never for row-level tables.
    Each value of the ``partition_by`` columns gets its own folder.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").partitionBy(*partition_by).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Parquet table, replaced as a whole."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def land(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back.

    For a result that several later steps read: they read the files instead of making it
    again, also after an executor is lost.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Headed CSV read as text by header name, then cast by name.

    An explicit CSV schema would bind by position and ignore the header, so
    columns are read as strings and cast afterwards. Without ``types`` the
    types are inferred. A folder that was written without any row is an empty table of the ``types``.
    """
    if types is not None and not any(name.endswith(".csv") for name, *_ in stored_files(spark, path)):
        return spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in types.items()))
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if types is None:
        return reader.option("inferSchema", True).csv(path)
    df = reader.csv(path)
    return df.select(*[typed_cell(f"`{c}`", types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])
