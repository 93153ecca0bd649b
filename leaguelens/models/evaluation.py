"""Classification metrics computed as DataFrame aggregates.

AUC is exact: the share of (positive, negative) pairs ordered correctly, ties
counting one half, computed from per-score class counts and a running sum
instead of enumerating pairs. Accuracy and weighted precision and recall come
from one confusion-count aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.ranking import with_prefix_sum


def auc_by_group(scored: DataFrame, group: list[str], score: str = "probability",
                 label: str = "label") -> DataFrame:
    """Exact ROC AUC per group: (group..., auc, positives, negatives). Without ``group`` there is one
    row for all, also if nothing is scored.

    Scores are grouped into distinct values with their positive and negative
    counts; a running count of negatives below each score gives the correctly
    ordered pairs.
    """
    per_score = scored.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    per_score = with_prefix_sum(per_score, group, [score], "_neg", "_neg_below")
    totals = per_score.groupBy(*group).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_good"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_good") / (F.col("positives") * F.col("negatives")))
    return totals.select(*group, auc.alias("auc"), F.col("positives").cast("bigint"),
                         F.col("negatives").cast("bigint"))


def class_metrics(scored: DataFrame, prediction: str = "prediction", label: str = "label",
                  classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """evaluated, accuracy, weighted precision and weighted recall over all rows, one row.

    Precision of a class never predicted is 0; classes are weighted by their
    share of actual outcomes.
    """
    p, y = F.col(prediction), F.col(label)
    aggs = [F.count(F.lit(1)).alias("evaluated"), F.count_if(p == y).alias("_right")]
    for c in classes:
        aggs += [
            F.count_if(p == c).alias(f"_pred_{c}"),
            F.count_if(y == c).alias(f"_true_{c}"),
            F.count_if((p == c) & (y == c)).alias(f"_hit_{c}"),
        ]
    counts = scored.agg(*aggs)
    n = F.col("evaluated")
    wp = sum(F.when(F.col(f"_pred_{c}") > 0, F.col(f"_hit_{c}") / F.col(f"_pred_{c}")).otherwise(0.0)
             * F.col(f"_true_{c}") for c in classes)
    wr = sum(F.when(F.col(f"_true_{c}") > 0, F.col(f"_hit_{c}") / F.col(f"_true_{c}")).otherwise(0.0)
             * F.col(f"_true_{c}") for c in classes)
    return counts.select(
        n.alias("evaluated"),
        F.when(n > 0, F.col("_right") / n).alias("accuracy"),
        F.when(n > 0, wp / n).alias("weighted_precision"),
        F.when(n > 0, wr / n).alias("weighted_recall"),
    )
