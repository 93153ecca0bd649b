"""Document groups by shingle overlap on invented texts, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguelens.llm import count_tree, shingle_join
from leaguelens.llm.near_duplicates import shingles
from leaguelens.llm.shingle_join import joined_documents, part_keys


def changed(words: list[str], draw: np.random.Generator, edits: int) -> list[str]:
    words = list(words)
    for at in draw.integers(0, len(words), edits):
        words[at] = f"new{draw.integers(1 << 30)}"
    return words


def families(seed: int = 5) -> list[tuple[int, str]]:
    """Copies with more and more changed words, many near copies of one text, and texts with a common half."""
    draw = np.random.default_rng(seed)
    texts = []
    for length in (2, 9, 12, 40, 150, 900):
        base = [f"w{draw.integers(1 << 30)}" for _ in range(length)]
        texts += [changed(base, draw, edits) for edits in (0, 0, 1, 1, 2, 3, max(3, length // 60), length // 40, length // 25)]
    template = [f"t{i}" for i in range(120)]
    texts += [changed(template, draw, int(draw.integers(1, 4))) for _ in range(150)]
    texts += [template[:60] + [f"u{draw.integers(1 << 30)}" for _ in range(60)] for _ in range(40)]
    return [(i, " ".join(t).upper() if i % 7 == 0 else " ".join(t)) for i, t in enumerate(draw.permutation(np.array(texts, object)))]


def components(documents: list[tuple[int, str]], size: int, share: int) -> dict:
    sets = {i: set(shingles(t.encode(), size).tolist()) for i, t in documents}
    found = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= share * len(sets[a] | sets[b]) and found[a] != found[b]:
                least, most = sorted((found[a], found[b]))
                found = {i: least if c == most else c for i, c in found.items()}
    return {i: (len(sets[i]), c) for i, c in found.items()}


@pytest.mark.parametrize("size,share", [(3, 90), (5, 80)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, size, share):
    monkeypatch.setattr(shingle_join, "BLOCK", 40)
    monkeypatch.setattr(count_tree, "LEAF", 4)
    documents = families()
    rows = joined_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3), size, share).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(documents, size, share)


def test_similar_sets_have_a_part_in_common():
    draw = np.random.default_rng(1)
    for n in [*range(1, 40), 300, 5000]:
        for _ in range(20):
            whole = np.unique(draw.integers(0, 2**64, n, dtype=np.uint64))
            most = len(whole) - -(-90 * len(whole) // 100)  # as many as a set can lose
            less = np.delete(whole, draw.choice(len(whole), most, replace=False))
            assert most == 0 or np.isin(part_keys(whole, 90), part_keys(less, 90)).any()


def test_keys_are_shuffled_once(spark):
    rows = [(1, [7, 8, 9]), (2, [7, 8]), (3, [9, 5]), (4, [6]), (5, [])]
    buckets = shingle_join._buckets(spark.createDataFrame(rows, "class long, keys array<long>"))
    assert sorted(tuple(r) for r in buckets.collect()) == [(7, 1, 2), (7, 2, 2), (9, 1, 2), (9, 3, 2)]
    assert "ReusedExchange" in buckets._jdf.queryExecution().executedPlan().toString()


def test_one_text_of_a_repeated_id_is_compared(spark):
    words = [f"w{i}" for i in range(60)]
    texts = {"x": " ".join(words), "near x": " ".join([*words[:-1], "end"]), "y": " ".join(reversed(words)), "near y": " ".join(["end", *words[-2::-1]])}
    rows = [(1, texts["x"]), (1, texts["y"]), (1, texts["y"]), (2, texts["near x"]), (3, texts["near y"])]
    found = {(r.doc_id, r.component_id) for r in joined_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    compared = min("xy", key=lambda name: shingle_join._digest(shingles(texts[name].encode(), 5)))
    assert found == {(1, 1), (2, 1 if compared == "x" else 2), (3, 1 if compared == "y" else 3)}


def test_odd_documents(spark):
    rows = [(5, "one two"), (3, "ONE  two\n"), (4, None), (None, "one two"), (6, " "), (7, ""), (5, "one two"), (8, "two one")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"component": F.lit("x"), "bucket": F.lit("x")})
    found = sorted(map(tuple, joined_documents(documents).collect()), key=str)
    assert found == sorted([(5, 1, 3), (3, 1, 3), (4, 0, 4), (None, 1, None), (6, 0, 6), (7, 0, 7), (5, 1, 3), (8, 1, 8)], key=str)
    assert joined_documents(documents.limit(0)).collect() == []
