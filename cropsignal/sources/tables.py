"""Loading the study's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw input tables of the study, one Parquet file each.
INPUT_TABLES = (
    "locations",
    "daily_obs",
    "weather_payloads",
    "archive_recordings",
    "monthly_climate",
    "impact_reports",
    "incidence_reports",
    "province_climate",
    "province_impact",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stored_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """The data files of a table as (path, size, time of change), on whatever store holds it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if store.exists(hadoop):
        files = store.listFiles(hadoop, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``, on whatever store holds it; none if it doesn't exist."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in store.listStatus(hadoop) if entry.isDirectory()) if store.exists(hadoop) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job that wrote to ``path`` came to its end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table. Parquet keeps pushdown and column pruning available."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).daily_obs``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)
