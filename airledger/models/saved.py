"""Versioned persistence for trained Spark ML models."""

from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import SparkSession

from airledger.sources.folders import Folder

SavedModel = TypeVar("SavedModel", bound=Model)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model as the next version under ``path``. Earlier versions are retained for comparison and rollback."""
    folder = Folder(spark, path)
    existing_versions = (
        int(name.removeprefix("version=")) for name in folder.glob("version=*")
    )
    version_dir = f"version={max(existing_versions, default=0) + 1:06d}"
    model.save(f"{folder.path}/{version_dir}")
    folder.create(f"{version_dir}/_SUCCESS", "")


def load_model(
    spark: SparkSession, model_class: type[SavedModel], path: str
) -> SavedModel:
    """Load the latest model version that has a ``_SUCCESS`` marker."""
    folder = Folder(spark, path)
    success_markers = folder.glob("version=*/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"no model in {folder.path}")
    return model_class.load(
        f"{folder.path}/{success_markers[-1].removesuffix('/_SUCCESS')}"
    )
