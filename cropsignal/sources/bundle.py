"""Model bundles: a fitted pipeline plus one metadata row stored beside it.

The metadata is written last, so its presence marks a complete bundle and a
job that stopped half-way is simply run again.

A large forest is a pipeline of many parts. Each is stored and read by a few small
jobs of its own, so several parts are handled side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

AT_ONCE = 12


def model_path(bundle_dir: str) -> str:
    return f"{bundle_dir.rstrip('/')}/model"


def metadata_path(bundle_dir: str) -> str:
    return f"{bundle_dir.rstrip('/')}/metadata"


def _side_by_side(spark: SparkSession, step: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(step), items))


def _stage_paths(path: str, uids: list[str]) -> list[str]:
    return [PipelineSharedReadWrite.getStagePath(uid, i, len(uids), f"{path}/stages") for i, uid in enumerate(uids)]


class PipelineWriter(MLWriter):
    """Stores a fitted pipeline as ``PipelineModel.load`` reads it, its stages side by side."""

    def __init__(self, model: PipelineModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        uids = [stage.uid for stage in self.model.stages]
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, paramMap={"stageUids": uids, "language": "Python"})
        _side_by_side(self.sparkSession, lambda stored: stored[0].write().save(stored[1]),
                      zip(self.model.stages, _stage_paths(path, uids)))


def save_bundle(model: PipelineModel, metadata: DataFrame, bundle_dir: str) -> None:
    """Stores the model, then its one-row metadata table as JSON."""
    PipelineWriter(model).session(metadata.sparkSession).overwrite().save(model_path(bundle_dir))
    metadata.coalesce(1).write.mode("overwrite").json(metadata_path(bundle_dir))


def load_metadata(spark: SparkSession, bundle_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(metadata_path(bundle_dir))


def load_model(bundle_dir: str) -> PipelineModel:
    """The stored model, its stages read side by side."""
    path, spark = model_path(bundle_dir), SparkSession.active()
    uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
    return PipelineModel(_side_by_side(spark, lambda stage: DefaultParamsReader.loadParamsInstance(stage, spark), _stage_paths(path, uids)))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table or folder written by Spark is present at ``path``."""
    try:
        spark.read.format("json").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is present at ``path``."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False
