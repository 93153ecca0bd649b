"""How far each feature raises or lowers a model's probability, compared with typical values."""

from __future__ import annotations

from math import factorial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.models import forest
from leaguelens.operators.joins import with_single_row


def forecast_drivers(model: PipelineModel, rows: DataFrame, typical: DataFrame, key: list[str]) -> DataFrame:
    """One row per row of ``rows`` and model feature, with its exact Shapley value as ``contribution``.

    ``typical`` has the columns feature and median. Features change one after another from the typical
    value to the row's own; a contribution is the change of the probability at the feature's turn, averaged
    over all orders. It follows from the probabilities of all mixtures of typical and own values, so the
    model scores 2 ** features mixtures for each row; meant for models of about ten features at most.
    """
    features = forest.required_features(model)
    size, every = len(features), 2 ** len(features) - 1
    middle = typical.groupBy().pivot("feature", features).agg(F.first("median")).select(F.struct(*features).alias("typical"))
    own = rows.select(*key, F.struct(*(F.col(c).cast("double").alias(c) for c in features)).alias("own"))
    mixed = with_single_row(own, middle).withColumn("mixture", F.explode(F.sequence(F.lit(0), F.lit(every))))
    changed = {c: F.col("mixture").bitwiseAND(1 << i) > 0 for i, c in enumerate(features)}
    inputs = mixed.withColumns({c: F.when(changed[c], F.col(f"own.{c}")).otherwise(F.col(f"typical.{c}")) for c in features})
    scored = forest.score(model, inputs, [*key, "own", "typical", "mixture"])

    # share of all orders in which a feature's turn comes right after n given others
    share = F.array(*(F.lit(factorial(n) * factorial(size - 1 - n) / factorial(size)) for n in range(size)))
    count = F.bit_count("mixture")
    effect = {c: F.sum(F.col("probability") * F.when(changed[c], F.get(share, count - 1)).otherwise(-F.get(share, count))) for c in features}
    found = scored.groupBy(*key).agg(
        F.first("own").alias("own"), F.first("typical").alias("typical"), F.struct(*(effect[c].alias(c) for c in features)).alias("effect"),
        F.max(F.when(F.col("mixture") == every, F.col("probability"))).alias("probability"),
        F.max(F.when(F.col("mixture") == 0, F.col("probability"))).alias("base_probability"))
    lines = F.inline(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(f"own.{c}").alias("value"), F.col(f"typical.{c}").alias("typical_value"),
                 F.when(F.col(f"own.{c}") == F.col(f"typical.{c}"), 0.0).otherwise(F.col(f"effect.{c}")).alias("contribution"))
        for c in features)))
    return found.select(*key, lines, "probability", "base_probability")
