"""Quality rules: fixed limits on repetition and length, then boosted trees over text statistics.

The trees are grown on labelled documents and stored as arrays of nodes, so that a batch of texts
walks through all trees at once. On chosen statistics the trees are monotonic: more repetition,
symbols or shouting never makes a text better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.batches import map_texts
from leaguelens.llm.text_statistics import FEATURES, counts_of, labelled_shapes, shape_of

#: Statistics that can only lower the quality as they grow.
WORSE_WHEN_HIGHER = (
    "commonest_word", "longest_repeat", "repeated_windows", "repeated_lines", "symbols", "capitals", "exclamations",
)
DEPTH, BINS = 3, 48


@dataclass
class TreeArrays:
    """Complete binary trees: inner nodes in heap order, then leaves from left to right."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float = 0.0

    def score(self, shapes: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaf))
        node = np.zeros((len(shapes), len(trees)), int)
        for _ in range(DEPTH if len(trees) else 0):
            value = np.take_along_axis(shapes, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.limit[trees, node])
        total = self.start + self.leaf[trees, node - (2**DEPTH - 1)].sum(1) if len(trees) else np.full(len(shapes), self.start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _grow(tree: TreeArrays, t: int, node: int, rows: np.ndarray, at: np.ndarray, edges: list[np.ndarray],
          slope: np.ndarray, weight: np.ndarray, low: float, high: float, rate: float) -> None:
    """Split ``rows`` at ``node`` of tree ``t``; values below stay between ``low`` and ``high``."""
    value = float(np.clip(slope[rows].sum() / (weight[rows].sum() + 1), low, high))
    if node >= 2**DEPTH - 1:
        tree.leaf[t, node - (2**DEPTH - 1)] = rate * value
        return
    best, cut, bounds = 1e-6, None, None
    for f, edge in enumerate(edges):
        s, w = (np.bincount(at[f, rows], x[rows], len(edge) + 1).cumsum() for x in (slope, weight))
        if len(edge) and w[-1] > 0:
            left, right = (np.clip(a / (b + 1), low, high) for a, b in ((s[:-1], w[:-1]), (s[-1] - s[:-1], w[-1] - w[:-1])))
            gain = s[:-1] * left + (s[-1] - s[:-1]) * right - s[-1] * value
            if FEATURES[f] in WORSE_WHEN_HIGHER:
                gain = np.where(left >= right, gain, 0)
            if gain.max() > best:
                i = int(gain.argmax())
                best, cut, middle = gain[i], (f, i), (left[i] + right[i]) / 2
                bounds = (middle, high, low, middle) if FEATURES[f] in WORSE_WHEN_HIGHER else (low, high, low, high)
    if cut is None:
        parts, bounds = (rows, rows), (low, high, low, high)
    else:
        f, i = cut
        tree.feature[t, node], tree.limit[t, node] = f, edges[f][i]
        parts = rows[at[f, rows] <= i], rows[at[f, rows] > i]
    _grow(tree, t, 2 * node + 1, parts[0], at, edges, slope, weight, bounds[0], bounds[1], rate)
    _grow(tree, t, 2 * node + 2, parts[1], at, edges, slope, weight, bounds[2], bounds[3], rate)


def fit_trees(shapes: np.ndarray, labels: np.ndarray, trees: int = 60, rate: float = 0.2) -> TreeArrays:
    """Boost trees on the logistic loss; without labels every text scores 0.5."""
    size = trees if len(labels) else 0
    nodes = 2**DEPTH - 1
    model = TreeArrays(np.zeros((size, nodes), int), np.full((size, nodes), np.inf), np.zeros((size, nodes + 1)))
    if size:
        share = np.clip(labels.mean(), 0.01, 0.99)
        model.start = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in shapes.T]
        at = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, shapes.T, strict=True)])
        for t in range(size):
            p = TreeArrays(model.feature[:t], model.limit[:t], model.leaf[:t], model.start).score(shapes)
            _grow(model, t, 0, np.arange(len(labels)), at, edges, labels - p, p * (1 - p), -np.inf, np.inf, rate)
    return model


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
    threshold: float = 0.3, most_labels: int = 20_000,
) -> DataFrame:
    """Counts of every document, whether it fails the fixed limits, and whether it is kept.

    A document fails with fewer than ``least_words`` words, or with more than ``most_repeated`` of
    its words in repeated windows of three. The others are kept if the trees, fitted on at most
    ``most_labels`` rows of ``labels`` (doc_id, quality), score them ``threshold`` or higher.
    """
    learn = labels.select("doc_id", F.col("quality").alias("label"))
    model = fit_trees(*labelled_shapes(documents, learn, most_labels))

    def judged(texts: list[bytes | None]) -> list[list]:
        counted = [counts_of(t) for t in texts]
        scores = model.score(np.array([shape_of(*x) for x in zip(texts, counted, strict=True)]))
        return [*zip(*(x[0] for x in counted), strict=True), scores]

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = map_texts(documents, judged, ", ".join(f"{n} long" for n in names) + ", score double")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return rows.withColumn("base_failed", failed).select(
        "doc_id", *names, "base_failed", (~failed & (F.col("score") >= threshold)).alias("kept"), "score"
    )
