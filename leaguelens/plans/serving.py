"""Scoring posted requests with the saved seven-feature serving model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.functions.columns import confidence_text, top_label_text
from leaguelens.models import forest
from leaguelens.plans.training import serving_model
from leaguelens.session import Workspace, prepare
from leaguelens.sources import messages
from leaguelens.sources.storage import write_and_reload, write_table
from leaguelens.sources.tables import Tables


def request_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate posted requests, score the valid ones, and quarantine the rest with their reason.

    The checked requests are stored first, so that each body is parsed once.
    """
    prepare(spark)
    ws = Workspace.for_session(spark, data_dir)
    checked = write_and_reload(messages.validate_requests(Tables(spark, data_dir).prediction_requests), ws.table("checked_requests"))
    write_table(checked.where(~F.col("valid")).select("request_id", "received_at", "error"),
                ws.table("request_quarantine"))
    model = serving_model(spark, data_dir)
    valid = checked.where("valid")
    scored = forest.score(model, valid, ["request_id", "valid", "error", "team_name"]).select(
        "request_id", "valid", "error", "team_name", "prediction", "probability",
        top_label_text(F.col("prediction")).alias("label"),
        confidence_text(F.col("probability")).alias("confidence"))
    invalid = checked.where(~F.col("valid")).select(
        "request_id", "valid", "error", F.lit(None).cast("string").alias("team_name"),
        F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("confidence"))
    return scored.unionByName(invalid)
