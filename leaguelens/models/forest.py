"""Random-forest pipelines on MLlib.

The team models assemble their features (skipping rows with NULL or NaN),
standardize them and fit a forest; the player model fits an unscaled,
class-balanced forest. Scoring is ``PipelineModel.transform``, the same in
batch and in a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 200
    max_depth: int = 12
    min_instances_per_node: int = 5
    feature_subset: str = "auto"
    seed: int = 42


TEAM_FOREST = ForestSettings()
PLAYER_FOREST = ForestSettings(num_trees=200, max_depth=20, min_instances_per_node=2, feature_subset="sqrt")


def scaled_pipeline(features: list[str], classifier: Estimator) -> Pipeline:
    """Assemble (skip invalid rows) -> standardize by mean and sample sd -> the classifier."""
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="skip")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, classifier])


def team_pipeline(features: list[str], settings: ForestSettings = TEAM_FOREST, label: str = "label") -> Pipeline:
    """A random forest on standardized features."""
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=settings.num_trees,
        maxDepth=settings.max_depth, minInstancesPerNode=settings.min_instances_per_node,
        featureSubsetStrategy=settings.feature_subset, seed=settings.seed,
    )
    return scaled_pipeline(features, forest)


def player_pipeline(features: list[str], settings: ForestSettings = PLAYER_FOREST, label: str = "label",
                    weight: str = "weight") -> Pipeline:
    """Assemble -> class-weighted random forest on unscaled features, sqrt(features) per split.

    Each row's place in every tree is kept from level to level. Deep trees would otherwise be sent to all
    tasks and walked from the root again for each level, which grows with both rows and trees.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=label, weightCol=weight, numTrees=settings.num_trees,
        maxDepth=settings.max_depth, minInstancesPerNode=settings.min_instances_per_node,
        featureSubsetStrategy=settings.feature_subset, seed=settings.seed, cacheNodeIds=True,
    )
    return Pipeline(stages=[assembler, forest])


def required_features(model: PipelineModel) -> list[str]:
    """The input columns the model's assembler reads, in model order."""
    return list(model.stages[0].getInputCols())


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus prediction (0/1) and the positive-class probability.

    Fails at once, naming the columns, when ``df`` lacks a model feature.
    """
    missing = [c for c in required_features(model) if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features: {', '.join(missing)}")
    scored = model.transform(df)
    return scored.select(
        *keep,
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability")).getItem(1).alias("probability"),
    )


def forest_of(model: PipelineModel):
    return model.stages[-1]


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
