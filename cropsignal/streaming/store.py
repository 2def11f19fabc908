"""A versioned table on plain Parquet: append a version, read the current rows.

Without a transactional table format, an upsert is kept as merge-on-read:
every micro-batch (or incremental run) writes its rows into its own version
folder, ``<root>/version=<n>/``, replacing that folder if it already exists.
A replayed batch after a failure therefore overwrites its own earlier
attempt instead of adding rows twice. Readers resolve the current row of each
key across versions with the same rule the batch jobs use, and partition
columns below the version (for example the observation year) keep reads of a
time range pruned.

So that reads don't slow down with every batch, the current rows of all versions are
now and then folded into one table beside them. Readers open the last complete fold and the versions
after it. A fold is written whole before it counts, and versions stay where they are, so a stop in between loses nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.landing import latest_per_key
from ..sources.bundle import table_exists
from ..sources.tables import is_complete, stored_files, subfolders

VERSION = "version"
# Versions between folds, and so the most that a reader opens.
FOLD_EVERY = 32


class VersionedTable:
    def __init__(self, root: str, keys: Sequence[str], order: Sequence[Column],
                 partition_by: Sequence[str] = (), fold_every: int = FOLD_EVERY):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.partition_by = list(partition_by)
        self.fold_every = fold_every

    def version_path(self, version: int) -> str:
        return f"{self.root}/{VERSION}={int(version):012d}"

    def write_version(self, df: DataFrame, version: int) -> None:
        """Writes (or rewrites) one version's rows.

        A version is only begun once the one before it is final, so that is when earlier ones are folded.
        """
        if self.keys and version and version % self.fold_every == 0:
            self.fold(df.sparkSession, version - 1)
        self._write(df, self.version_path(version))

    def _write(self, df: DataFrame, path: str) -> None:
        w = df.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(path)

    def fold_path(self, through: int) -> str:
        return f"{self.root}-folds/through={int(through):012d}"

    def fold(self, spark: SparkSession, through: int) -> None:
        """Stores the current rows of all versions up to ``through`` as one table, with the version of each."""
        if not is_complete(spark, self.fold_path(through)) and (rows := self._stored(spark, through)) is not None:
            self._write(latest_per_key(rows, self.keys, [*self.order, F.col(VERSION).desc()]), self.fold_path(through))

    def versions(self, spark: SparkSession) -> list[int]:
        return [int(name.partition("=")[2]) for name in subfolders(spark, self.root) if name.startswith(f"{VERSION}=")]

    def to_read(self, spark: SparkSession, until: int | None = None) -> tuple[int | None, list[int]]:
        """The last complete fold and the versions after it, up to ``until``."""
        folds = [int(name.partition("=")[2]) for name in subfolders(spark, f"{self.root}-folds")]
        last = next((n for n in reversed(folds) if (until is None or n <= until) and is_complete(spark, self.fold_path(n))), None)
        return last, [v for v in self.versions(spark) if (last is None or v > last) and (until is None or v <= until)]

    def _stored(self, spark: SparkSession, until: int | None = None, schema: StructType | None = None) -> DataFrame | None:
        """The rows that decide which is current, with their version; None if there are no files of any."""
        fold, versions = self.to_read(spark, until)
        parts = []
        for base, paths in ((self.fold_path(fold) if fold is not None else None, [self.fold_path(fold or 0)]),
                            (self.root, [self.version_path(v) for v in versions])):
            if base is None or not paths:
                continue
            reader = spark.read.option("basePath", base)
            if schema is not None:
                reader = reader.schema(StructType([*schema.fields, StructField(VERSION, LongType())]))
            elif not any(name.endswith(".parquet") for path in paths for name, *_ in stored_files(spark, path)):
                continue
            rows = reader.parquet(*paths)
            parts.append(rows.withColumn(VERSION, F.col(VERSION).cast("long")))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def read_version(self, spark: SparkSession, version: int, schema=None) -> DataFrame:
        """The rows one version stored, read back rather than recomputed.

        ``schema`` (the written frame's) lets an empty version be read too.
        """
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.version_path(version))

    def exists(self, spark: SparkSession) -> bool:
        return table_exists(spark, self.root)

    def all_rows(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Every stored row of every version, with its ``version`` column.

        ``schema`` (the rows') lets a table whose versions are all empty be read.
        """
        reader = spark.read.option("basePath", self.root)
        if schema is not None:
            reader = reader.schema(StructType([*schema.fields, StructField(VERSION, LongType())]))
        return reader.parquet(self.root)

    def deciding_rows(self, spark: SparkSession, where: Column | None = None, schema: StructType | None = None) -> DataFrame:
        """The last fold and every row stored after it, with their version."""
        rows = self._stored(spark, schema=schema)
        if rows is None:
            rows = self.all_rows(spark, schema)
        return rows if where is None else rows.filter(where)

    def current(self, spark: SparkSession, where: Column | None = None,
                schema: StructType | None = None) -> DataFrame:
        """The current row per key: first under the ordering, later versions first on ties."""
        order = self.order + [F.col(VERSION).desc()]
        return latest_per_key(self.deciding_rows(spark, where, schema), self.keys, order).drop(VERSION)
