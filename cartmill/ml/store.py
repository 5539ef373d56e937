"""Versioned storage for fitted pipelines.

Each save writes to a new folder and then appends an entry to the version log. The latest entry supersedes the
previous model, which stays usable while a save is in progress or if it fails.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import desc

from cartmill.runtime import create_local_dataframe
from cartmill.sources.paths import is_folder

_VERSIONS_SCHEMA = "version int, folder string"


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    latest = _get_latest_version(spark, path)
    folder = f"pipeline-{uuid.uuid4().hex}"
    model.write().session(spark).save(f"{path}/{folder}")
    version_df = create_local_dataframe(
        spark, [(latest.version + 1 if latest else 1, folder)], _VERSIONS_SCHEMA
    )
    version_df.write.parquet(f"{path}/versions", mode="append")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    latest = _get_latest_version(spark, path)
    if not latest:
        raise FileNotFoundError(f"No model has been saved under {path}.")
    return PipelineModel.load(f"{path}/{latest.folder}")


def _get_latest_version(spark: SparkSession, path: str) -> Row | None:
    if not is_folder(spark, f"{path}/versions"):
        return None
    return (
        spark.read.schema(_VERSIONS_SCHEMA)
        .parquet(f"{path}/versions")
        .orderBy(desc("version"))
        .first()
    )
