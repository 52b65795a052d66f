"""Save and load fitted models and preprocessors as human-readable JSON, independent of the Spark version."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.frames import create_empty_dataframe
from lendframe.models.model import Model
from lendframe.operators.preprocessing import Preprocessor
from lendframe.sources import storage
from lendframe.sources.csv_files import write_csv_report

_MODEL_FILE = "model.json"
_PREPROCESSING_FILE = "preprocessing.json"


def save_preprocessor(
    spark: SparkSession, artifact_dir: str, preprocessor: Preprocessor
) -> None:
    """Save the fitted imputation, encoding and scaling parameters."""
    storage.write_json(
        spark, f"{artifact_dir}/{_PREPROCESSING_FILE}", preprocessor.to_document()
    )


def load_preprocessor(spark: SparkSession, artifact_dir: str) -> Preprocessor:
    """Load the preprocessor from ``artifact_dir``. Raises ``MissingInputError`` if none has been fitted."""
    description = "fitted preprocessing (run prepare_model_matrix first)"
    return Preprocessor.from_document(
        storage.read_json(spark, f"{artifact_dir}/{_PREPROCESSING_FILE}", description)
    )


def save_model(
    spark: SparkSession, artifact_dir: str, model: Model, preprocessor: Preprocessor
) -> None:
    """Save the model, the preprocessor it was trained with, and its feature importances."""
    save_preprocessor(spark, artifact_dir, preprocessor)
    save_importances(spark, artifact_dir, model)
    storage.write_json(spark, f"{artifact_dir}/{_MODEL_FILE}", model.to_document())


def save_importances(spark: SparkSession, artifact_dir: str, model: Model) -> None:
    """Save raw and normalized feature importances in descending order."""
    header = ("feature", "importance", "importance_normalized")
    write_csv_report(
        spark, f"{artifact_dir}/feature_importance.csv", header, model.importances()
    )


def list_model_folders(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Return a ``folder`` column listing each ``RUN/NAME`` directory under ``runs_dir`` with a saved model."""
    if not storage.exists(spark, runs_dir):
        return create_empty_dataframe(spark, "folder string")
    files_df = spark.read.load(
        runs_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter=_MODEL_FILE
    )
    return files_df.selectExpr(
        "regexp_extract(path, '([^/]+/[^/]+)/[^/]+$') AS folder"
    ).distinct()


def has_model(spark: SparkSession, artifact_dir: str) -> bool:
    """Return whether ``artifact_dir`` contains a model written by ``save_model``."""
    return storage.exists(spark, f"{artifact_dir}/{_MODEL_FILE}")


def load_model(spark: SparkSession, artifact_dir: str) -> Model:
    """Load the model from ``artifact_dir``."""
    return Model.from_document(
        storage.read_json(spark, f"{artifact_dir}/{_MODEL_FILE}", "a saved model")
    )
