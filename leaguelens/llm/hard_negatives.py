"""Hard negatives for contrastive training: for an anchor and a text like it, texts with another
label that score nearly as high.

Candidates lie in blocks in Hilbert order. Anchors search them twice, each time reading only blocks
whose bounds meet one of their windows of scores: first for the best rows of their own label, then,
in a window below each of these scores, for rows of other labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.storage import stored
from leaguelens.llm.vector_blocks import ZONE, Shape, keyed, map_columns, packed, score_bounds, shape_of

#: Zone maps that anchors are compared with at once, and blocks that one task searches for them.
PAGE, BLOCKS_PER_TASK = 1024, 8
ANY = (-(2**62), 2**62)


def _chosen(anchors: DataFrame, blocks: DataFrame, shape: Shape, same: bool, k: int) -> DataFrame:
    """Pairs of an anchor block and a candidate block that may hold one of the ``k`` best rows in a window."""
    pages = 1 + blocks.count() // PAGE
    page = F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")
    zones = blocks.select(page, F.struct(*(c.split()[0] for c in ZONE.split(", "))).alias("zone"))
    zones = zones.groupBy("page").agg(F.collect_list("zone").alias("zones"))
    each = anchors.select(F.col("block").alias("chunk"), "labels", "vectors", "windows", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page"))

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for chunk, labels, vectors, windows, zones in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                labels = np.frombuffer(labels, "<i8")[:, None]
                n, label_low, label_high = (np.array([z[c] for z in zones]) for c in ("n", "label_low", "label_high"))
                boxes = (shape.matrix(b"".join(z[c] for z in zones)) for c in ("low", "high"))
                least, most = score_bounds(shape.matrix(vectors), *boxes)
                own, pure = (label_low <= labels) & (labels <= label_high), label_low == label_high
                # blocks that hold rows of the wanted kind, and blocks with k of them at least, besides the anchor
                some = own if same else ~(own & pure)
                enough = (own & pure if same else ~own) & (n > k)
                wanted = np.zeros(len(zones), bool)
                for low, high in np.frombuffer(windows, "<i8").reshape(len(labels), -1, 2).transpose(1, 2, 0)[..., None]:
                    sure = np.where(enough & (least >= low) & (most <= high), least, -np.inf).max(1, keepdims=True)
                    wanted |= (some & (most >= np.maximum(low, sure)) & (least <= high) & (low <= high)).any(0)
                found = [z["block"] for z, w in zip(zones, wanted, strict=True) if w]
                yield [chunk] * len(found), found

    return map_columns(each.join(zones, "page").select("chunk", "labels", "vectors", "windows", "zones"), run, "chunk long, block long")


class _Best:
    """The ``k`` best rows so far for each window of each anchor in a chunk."""

    def __init__(self, anchors: dict, shape: Shape, same: bool, k: int) -> None:
        self.ids, self.labels = (np.frombuffer(anchors[c], "<i8") for c in ("ids", "labels"))
        self.vectors, self.same, self.k, self.shape = shape.matrix(anchors["vectors"]), same, k, shape
        self.windows = np.frombuffer(anchors["windows"], "<i8").reshape(len(self.ids), -1, 2)
        self.least = self.windows[..., 0].copy()
        self.found = np.empty((3, 0), np.int64)  # place of anchor and window, score, id

    def add(self, ids: bytes, labels: bytes, vectors: bytes) -> None:
        ids, labels, vectors = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8"), self.shape.matrix(vectors)
        scores = _products(self.vectors, vectors)
        usable = ((self.labels[:, None] == labels) == self.same) & (self.ids[:, None] != ids)
        found = [self.found]
        for w in range(self.windows.shape[1]):
            row, column = np.nonzero(usable & (scores >= self.least[:, w, None]) & (scores <= self.windows[:, w, 1, None]))
            found.append(np.stack([row * self.windows.shape[1] + w, scores[row, column], ids[column]]))
        place, score, other = np.concatenate(found, 1)
        order = np.lexsort((other, -score, place))
        place = place[order]
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        rank = np.arange(len(place)) - np.repeat(starts, np.diff(starts, append=len(place)))
        self.found = np.stack([place, score[order], other[order]])[:, rank < self.k]
        last = np.flatnonzero(rank[rank < self.k] == self.k - 1)  # a full list sets the score to reach
        self.least.reshape(-1)[self.found[0, last]] = self.found[1, last]

    def columns(self) -> tuple:
        place, score, other = self.found
        return self.ids[place // self.windows.shape[1]], place % self.windows.shape[1], other, score


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floats as long as no partial sum can need rounding, else in integers."""
    size = float(np.square(a, dtype=float).sum(1).max(initial=0)) ** 0.5 * float(np.square(b, dtype=float).sum(1).max(initial=0)) ** 0.5
    for kind, exact in ((np.float32, 2**23), (np.float64, 2**52)):
        if size < exact:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_in_windows(anchors: DataFrame, blocks: DataFrame, shape: Shape, same: bool, k: int) -> DataFrame:
    """For each window of scores of each packed anchor the ``k`` best rows of its own label or of others:
    id, window (its number), rank, other, score. Equal scores rank by the smaller id."""
    pairs = _chosen(anchors, blocks, shape, same, k)
    tasks = 1 + blocks.count() // BLOCKS_PER_TASK
    share = F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("share")
    searched = pairs.join(blocks.select("block", "ids", "labels", "vectors"), "block").select("chunk", share, "ids", "labels", "vectors")
    anchor = anchors.select(F.col("block").alias("chunk"), F.struct("ids", "labels", "vectors", "windows").alias("anchors"))
    shares = pairs.select("chunk", share).distinct().join(anchor, "chunk")
    both = searched.unionByName(shares, allowMissingColumns=True).repartition("chunk", "share")
    both = both.sortWithinPartitions("chunk", "share", F.col("anchors").isNull())  # anchors first, then what they search

    def run(batches: Iterator[pa.RecordBatch]):
        best = None
        for batch in batches:
            for anchors, *block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchors is None:
                    best.add(*block)
                    continue
                if best is not None:
                    yield best.columns()
                best = _Best(anchors, shape, same, k)
        if best is not None:
            yield best.columns()

    found = map_columns(both.select("anchors", "ids", "labels", "vectors"), run, "id long, window int, other long, score long")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame, anchors_every: int = 100, positives: int = 5, negatives: int = 10,
    share: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """Hard negatives among ``embeddings`` (vec_id, embedding, label).

    Components are multiplied by ``scale`` and rounded down; scores are inner products with the anchor.
    Anchors are the rows whose id is divisible by ``anchors_every``. Their positives are the best other
    rows of the same label, and negatives the best rows of other labels whose score lies between the
    two per cents of the positive's. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score; equal scores rank by the smaller id.

    Rows without an id, label or vector, or with a null or non-finite component, take no part. Rows that
    repeat an id count once, as the one with the least label and vector. Shorter vectors end in zeros.
    """
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(~bad)
    rows = whole.groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), values.alias("vector"))).alias("row"))
    rows = rows.select("id", "row.*")
    shape = shape_of(rows)
    places = stored(keyed(rows, shape), "places")
    blocks = packed(places, shape, "blocks")
    anchors = places.where(F.col("id") % anchors_every == 0)

    whole_range = F.lit(np.array(ANY, "<i8").tobytes())
    near = stored(best_in_windows(packed(anchors.withColumn("windows", whole_range), shape, "anchors"), blocks, shape, True, positives), "positives")
    near = near.select("id", F.col("rank").alias("place_of_positive"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    scores = near.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place_of_positive", "positive_score"))).alias("scores"))
    below = _with_windows(anchors.join(scores, "id"), positives, share)
    found = best_in_windows(packed(below, shape, "anchors"), blocks, shape, False, negatives)
    found = found.withColumn("place_of_positive", F.col("window") + 1).join(near, ["id", "place_of_positive"])
    return found.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _with_windows(anchors: DataFrame, positives: int, share: tuple[int, int]) -> DataFrame:
    """Pack the window of scores below each positive; places without a positive get an empty one."""
    least, most = share

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            windows = []
            for found in batch.column(4).to_pylist():
                scores = [p["positive_score"] for p in found]
                ranges = [(-(-least * s // 100), most * s // 100) for s in scores] + [(1, 0)] * (positives - len(scores))
                windows.append(np.array(ranges, "<i8").tobytes())
            yield *batch.columns[:4], windows

    return map_columns(anchors.select("id", "label", "place", "vector", "scores"), run, "id long, label long, place long, vector binary, windows binary")
