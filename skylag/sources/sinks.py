"""Prediction files and saved models."""

from __future__ import annotations

import os
import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

# Text is written and read exactly: spaces at its ends stay, and a double quote
# inside a quoted value is doubled.
_EXACT_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def prediction_path(output: str, model_uid: str) -> str:
    """Folder that receives the predictions of one model: ``<output>/<uid>_pred``."""
    return os.path.join(output, f"{model_uid}_pred")


def write_predictions_csv(df: DataFrame, output: str, model_uid: str) -> str:
    """Write scored rows as headered CSV parts, replacing an earlier run.

    Executors write their own parts in no set order; nothing is collected.
    Returns the folder written.
    """
    path = prediction_path(output, model_uid)
    df.write.mode("overwrite").options(**_EXACT_TEXT).csv(path)
    return path


def read_predictions_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a predictions folder back with its header and an explicit schema."""
    return (spark.read.options(**_EXACT_TEXT).option("enforceSchema", False)
            .schema(schema).csv(path))


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted chain (vocabularies, scales and regressor), overwriting."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a fitted chain saved by :func:`save_model`."""
    return PipelineModel.load(path)


def latest_model_path(spark: SparkSession, export: str, name: str = "GLM") -> str:
    """The chain ``<name>_<epoch seconds>`` saved last in an export folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(export)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    saved = {int(m[1]): str(f.getPath()) for f in found if (m := re.fullmatch(rf"{re.escape(name)}_(\d+)", f.getPath().getName()))}
    if not saved:
        raise FileNotFoundError(f"no {name} model in {export}")
    return saved[max(saved)]
