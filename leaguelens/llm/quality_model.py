"""Text quality from a generalised additive model with pairwise interactions.

The score of a text is a sum of table entries: one table per statistic and one per chosen pair of
statistics. Fitting goes round the statistics again and again and adds, each time, a small step in
the shape of a shallow tree to one table. Scoring is then a lookup and an addition per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.batches import map_texts
from leaguelens.llm.text_statistics import FEATURES, fold, labelled_shapes, shape_of

BINS, COARSE = 32, 4


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _tree_step(slope: np.ndarray, weight: np.ndarray, depth: int, keep: float = 1.0) -> np.ndarray:
    """Values per bin of a tree that cuts the ordered bins ``depth`` times on each path."""
    left, mass = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (mass + keep) + (slope.sum() - left) ** 2 / (weight.sum() - mass + keep)
    if not depth or len(slope) < 2 or gain.max() <= slope.sum() ** 2 / (weight.sum() + keep) + 1e-9:
        return np.full(len(slope), slope.sum() / (weight.sum() + keep))
    cut = int(gain.argmax()) + 1
    return np.concatenate([_tree_step(slope[s], weight[s], depth - 1, keep) for s in (slice(cut), slice(cut, None))])


def _quadrant_step(slope: np.ndarray, weight: np.ndarray, keep: float = 1.0) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a two-way table into four quadrants."""

    def quadrants(x: np.ndarray) -> np.ndarray:
        total = np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
        a = total[1:-1, 1:-1]
        rows, columns = total[1:-1, -1:], total[-1:, 1:-1]
        return np.stack([a, rows - a, columns - a, total[-1, -1] - rows - columns + a])

    s, w = quadrants(slope), quadrants(weight)
    gain = (s**2 / (w + keep)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = (s / (w + keep))[:, i, j]
    step = np.empty_like(slope)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = value
    return float(gain[i, j]), step


@dataclass
class AdditiveModel:
    """Tables over binned statistics; without labelled rows it scores every text 0.5."""

    edges: list[np.ndarray] = field(default_factory=list)
    start: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS // COARSE, BINS // COARSE)))

    def bins(self, shapes: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, shapes[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, shapes: np.ndarray) -> np.ndarray:
        total = np.full(len(shapes), self.start)
        if self.edges and len(shapes):
            at = self.bins(shapes)
            for i, table in enumerate(self.tables):
                total += table[at[i]]
            for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
                total += table[at[i] // COARSE, at[j] // COARSE]
        return _probability(total)


def fit_additive(shapes: np.ndarray, labels: np.ndarray, rounds: int = 60, pairs: int = 4, rate: float = 0.2) -> AdditiveModel:
    """Boost one table after the other, then the pairs that explain most of what is left."""
    if not len(labels):
        return AdditiveModel()
    share = np.clip(labels.mean(), 0.01, 0.99)
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x, cuts)) for x in shapes.T], float(np.log(share / (1 - share))))
    model.tables = np.zeros((shapes.shape[1], BINS))
    at, total = model.bins(shapes), np.full(len(labels), model.start)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = _probability(total)
        return np.bincount(where, labels - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree_step(*sums(at[i], BINS), depth=2)
            table += step
            total += step[at[i]]
    side = BINS // COARSE
    cells = {(i, j): at[i] // COARSE * side + at[j] // COARSE for i, j in combinations(range(len(at)), 2)}

    def pair_step(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _quadrant_step(*(x.reshape(side, side) for x in sums(cells[pair], side * side)))

    model.pairs = sorted(cells, key=lambda pair: -pair_step(pair)[0])[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), side, side))
    for _ in range(rounds // 2):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * pair_step(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def score_quality(
    documents: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3, most_labels: int = 20_000
) -> DataFrame:
    """Quality of every document from 0 to 1, learned from ``labels`` (doc_id, quality).

    Fold 0 of ``folds`` is held out: its labels are never learned from. The model is fitted on at
    most ``most_labels`` labelled documents. Null and empty texts get the score of an empty text.
    """
    learn = labels.where(fold("doc_id", folds) != 0).select("doc_id", F.col("quality").alias("label"))
    model = fit_additive(*labelled_shapes(documents, learn, most_labels))

    def scores(texts: list[bytes | None]) -> list[np.ndarray]:
        return [model.score(np.array([shape_of(t) for t in texts]).reshape(-1, len(FEATURES)))]

    scored = map_texts(documents, scores, "score double")
    return scored.select(
        "doc_id", (F.coalesce(fold("doc_id", folds), F.lit(1)) == 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
