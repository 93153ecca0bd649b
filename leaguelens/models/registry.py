"""Saved models, each tied to the state of the tables that it was fitted on."""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.session import Workspace
from leaguelens.sources.storage import is_stored, write_table

ENTRIES = "model string, inputs string, path string, saved_at timestamp"


def save_model(spark: SparkSession, ws: Workspace, name: str, inputs: str, model: PipelineModel,
               scores: DataFrame | None = None) -> str:
    """Save a fitted model in a folder of its own, with the scores it gave, then list it for other jobs.
    Returns the folder."""
    path = ws.model(f"{name}/{uuid.uuid4().hex}")
    model.save(path)
    if scores is not None:
        write_table(scores, scores_path(path))
    entry = (name, inputs, path, datetime.datetime.now(datetime.timezone.utc))
    write_table(spark.createDataFrame([entry], ENTRIES), ws.table("models"), mode="append")
    return path


def saved_model_path(spark: SparkSession, ws: Workspace, name: str, inputs: str) -> str | None:
    """The folder of the last model saved under ``name`` for this state of its inputs, if there is one."""
    if not is_stored(spark, ws.table("models")):
        return None
    entries = spark.read.schema(ENTRIES).parquet(ws.table("models"))
    fitting = entries.where((F.col("model") == name) & (F.col("inputs") == inputs))
    return fitting.agg(F.max_by("path", "saved_at")).first()[0]


def scores_path(model_path: str) -> str:
    return f"{model_path}/scores"
