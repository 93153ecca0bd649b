"""Hard negatives of invented vectors against a comparison of all rows, and what the zone maps spare."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguelens.llm import hard_negatives, vector_blocks
from leaguelens.llm.hard_negatives import mine_hard_negatives
from leaguelens.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def mined(rows, every: int) -> set:
    """The same result by comparing each anchor with every other row."""
    rows = [(i, np.floor(np.array(v, float) * 256).astype(int), label) for i, v, label in rows]
    found = set()
    for anchor, at, label in rows:
        if anchor % every:
            continue
        scored = sorted((-int(at @ v), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [r for r in scored if r[2] == label][:5]:
            near = [r for r in scored if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:10]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


def clustered(n: int, seed: int = 3):
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 1, (12, 16))
    points = (centres[draw.integers(0, 12, n)] + draw.normal(0, 0.05, (n, 16))).astype("float32")
    return [(i, p.tolist(), int(draw.integers(0, 3))) for i, p in enumerate(points)]


def test_equals_a_comparison_of_all_rows(spark, monkeypatch):
    for module, name, value in ((vector_blocks, "BLOCK_ROWS", 16), (hard_negatives, "PAGE", 4), (hard_negatives, "BLOCKS_PER_TASK", 3)):
        monkeypatch.setattr(module, name, value)
    rows = clustered(900)
    rows += [(900 + i, rows[0][1], i % 2) for i in range(60)]  # one very common vector
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), anchors_every=20).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == mined(rows, 20)


def test_odd_rows(spark):
    good = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4], 1), (2, [0.6, 0.0], 2), (3, [0.5, 0.1], 2)]
    odd = [
        (None, [1.0, 1.0], 2), (4, None, 2), (5, [1.0, None], 2), (6, [NAN, 1.0], 2), (7, [INF, 1.0], 2), (8, [1.0, 1.0], None),
        (1, [1.0, 0.4], 1), (9, [0.6], 2), (10, [], 2),
    ]
    vectors = spark.createDataFrame(good + odd, SCHEMA).withColumns({"rank": F.lit("x"), "score": F.lit("x")})
    found = set(map(tuple, mine_hard_negatives(vectors).collect()))
    assert found == mined([*good, (9, [0.6, 0.0], 2), (10, [0.0, 0.0], 2)], 100)
    assert mine_hard_negatives(vectors.limit(0)).collect() == []


def test_bounds_hold_and_spare_far_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 50)
    rows = spark.createDataFrame([(i, [int(256 * x) for x in v], 0) for i, v, _ in clustered(2000)], "id long, vector array<long>, label long")
    shape = vector_blocks.shape_of(rows)
    blocks = vector_blocks.packed(vector_blocks.keyed(rows, shape), shape, "blocks")
    anchors = vector_blocks.packed(
        vector_blocks.keyed(rows.where("id = 7"), shape).withColumn("windows", F.lit(np.array(hard_negatives.ANY, "<i8").tobytes())), shape, "anchors")
    for block in blocks.collect():
        points = shape.matrix(block.vectors)
        scores = hard_negatives._products(points[:5], points)
        least, most = vector_blocks.score_bounds(points[:5], shape.matrix(block.low), shape.matrix(block.high))
        assert (least <= scores).all() and (scores <= most).all()
    assert 0 < hard_negatives._chosen(anchors, blocks, shape, True, 5).count() < blocks.count() / 2


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_moves_to_a_neighbour_at_each_step(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)) == {1}
