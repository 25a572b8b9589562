"""Versioned storage for fitted Spark ML models. Saving a model never overwrites an earlier version."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tallystick.files import Folder


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Publish ``model`` as the next version under ``path``."""
    model_dir = Folder(spark, path)
    model_dir.publish(
        "version", max(model_dir.numbers("version"), default=-1) + 1, model.save
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version under ``path``."""
    versions = Folder(spark, path).numbers("version")
    if not versions:
        raise FileNotFoundError(f"no model has been saved under {path}")
    return PipelineModel.load(f"{path}/version={versions[-1]}")
