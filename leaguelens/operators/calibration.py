"""Forecast probabilities corrected by how often earlier forecasts came true."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate(forecasts: DataFrame, past: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` and ``past_forecasts`` (their number) to ``forecasts``.

    ``past`` has a probability and its outcome (0 or 1) in each row. The curve never falls and has the
    least squared error over them. It is a straight line between neighbouring probabilities and constant
    beyond the outermost ones. Without past forecasts the corrected probability is NULL.
    """
    points = past.groupBy("probability").agg(F.avg("outcome").alias("rate"), F.count("*").cast("double").alias("weight"))
    total = int(points.agg(F.sum("weight")).first()[0] or 0)
    if total:
        curve = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="weight", predictionCol="calibrated_probability")
        forecasts = curve.fit(points).transform(forecasts)
    else:
        forecasts = forecasts.withColumn("calibrated_probability", F.lit(None).cast("double"))
    return forecasts.withColumn("past_forecasts", F.lit(total).cast("long"))
