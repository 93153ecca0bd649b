"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark passages are rows of a matrix of word weights; how rare a word is follows from all
documents. A randomised singular value decomposition, whose products are summed up over the tasks
that hold the passages, gives a space with fewer dimensions than passages. Windows of each document
are projected into it and compared by cosine. A window that weighs more than the passage counts as if it weighed as much,
so the words around a short copy do not hide it, however rare they are. What comes close is checked
word by word: a passage counts as leaked if most of it stands in the document in the same order, or a
good part together with its last words, which hold the answer. So changed words do not hide a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.batches import map_texts
from leaguelens.llm.licence_scan import WORD_BYTES
from leaguelens.llm.storage import stored

#: Words from one window to the next; a window holds two steps, a passage at most four.
STEP = 16
#: Dimensions of the latent space for each passage, and further ones while it is sought.
RANK, EXTRA = 0.75, 16
#: A passage of which the space holds less than this share is compared by its own words.
LEAST_HELD = 0.2
LEAST_COSINE = 0.25
#: Share of a passage that must stand in order in the text, alone and together with the answer.
WHOLE, WITH_ANSWER = 0.8, 0.6
ANSWER = 5
#: Steps of a text that are compared at once.
AT_ONCE = 256
#: Passages that share a latent space, on average, and spaces that one scan of the documents looks in.
BLOCK, BLOCKS_AT_ONCE = 250, 20


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def passages_of(text: bytes | None) -> list[list[bytes]]:
    """An item in passages of equal length, as few as possible."""
    words = words_of(text)
    parts = -(-len(words) // (4 * STEP))
    return [words[len(words) * i // parts : len(words) * (i + 1) // parts] for i in range(parts)]


def common_in_order(passage: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit per word of the passage."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(passage)) - 1
    free = every
    for word in text:
        if met := places.get(word, 0) & free:
            free = (free + met | free - met) & every
    return len(passage) - free.bit_count()


def share_in_order(passage: list[bytes], region: list[bytes]) -> float:
    """Share of the passage that stands in the region in order, or 0 if too few of its words do at all.

    A short passage must stand within twice its length: over more text, common words meet its order by chance.
    """
    size = len(passage)
    there = set(region)
    if sum(word in there for word in passage) < WITH_ANSWER * size:
        return 0.0
    share = common_in_order(passage, region) / size
    if size >= STEP or share < WITH_ANSWER:
        return share
    starts = range(0, max(1, len(region) - size + 1), max(1, size // 2))
    return max(common_in_order(passage, region[i : i + 2 * size]) for i in starts) / size


@dataclass
class PassageIndex:
    """Passages by the words they know. ``near`` has, for each word, what it adds to the product of a
    window with each passage of length one in the latent space; ``squares`` are the squared weights of
    the words, last that of an unknown one. A window counts at most as much as ``most`` of a passage."""

    items: list[int]
    passages: list[list[bytes]]
    words: dict[bytes, int]
    near: np.ndarray
    squares: np.ndarray
    most: np.ndarray

    def candidates(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """Window starts and passages that are close to each other, with their cosine."""
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        steps = max(2, -(-len(words) // STEP))
        total = np.bincount(np.arange(len(words)) // STEP, self.squares[ids], steps)
        length = np.sqrt(total[:-1] + total[1:])
        for first in range(0, steps - 1, AT_ONCE):
            own = ids[first * STEP : (first + AT_ONCE + 1) * STEP]
            known = np.flatnonzero(own >= 0)
            if len(known):
                product = np.zeros((min(AT_ONCE + 1, steps - first), len(self.passages)), np.float32)
                filled, starts = np.unique(known // STEP, return_index=True)
                product[filled] = np.add.reduceat(self.near[own[known]], starts)
                product = product[:-1] + product[1:]
                here = length[first : first + AT_ONCE, None]
                least = LEAST_COSINE * np.minimum(here, self.most).astype(np.float32)
                for start, passage in np.argwhere((product >= least) & (product > 0)).tolist():
                    yield (first + start) * STEP, passage, min(float(product[start, passage] / here[start, 0]), 1.0)

    def leaks(self, words: list[bytes]) -> dict[int, tuple[float, float]]:
        """Items of which a passage stands among the words, with its share in order and the cosine."""
        found: dict[int, tuple[float, float]] = {}
        for start, number, cosine in self.candidates(words):
            passage = self.passages[number]
            region = words[max(0, start - len(passage)) : start + 2 * STEP + len(passage)]
            share = share_in_order(passage, region)
            answer = b" %b " % b" ".join(passage[-ANSWER:])
            if share >= WHOLE or share >= WITH_ANSWER and answer in b" %b " % b" ".join(region):
                item = self.items[number]
                if share > found.get(item, (0, 0))[0]:
                    found[item] = share, cosine
        return found


def leaks_of(text: bytes | None, indexes: list[PassageIndex]) -> list[dict]:
    words = words_of(text)
    found = [leak for index in indexes for leak in index.leaks(words).items()] if words else []
    return [{"item_id": i, "overlap": share, "cosine": cosine} for i, (share, cosine) in sorted(found)]


def _summed_products(benchmark: DataFrame, words: dict[bytes, int], weights: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The matrix of passages of length one times ``by``, times the transposed matrix: one partial sum per task."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(by)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for passage in passages_of(text):
                    ids, often = np.unique([words[w] for w in passage], return_counts=True)
                    own = weights[ids] * often
                    own /= max(np.sqrt((own**2).sum()), 1e-9)
                    total[ids] += own[:, None] * (own @ by[ids])
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    parts = benchmark.select(F.col("text").cast("binary")).mapInArrow(multiply, "part binary")
    return sum((np.frombuffer(r.part).reshape(by.shape) for r in parts.toLocalIterator()), np.zeros_like(by))


def _word_weights(documents: DataFrame, words: list[bytes], every: int) -> dict[bytes, float]:
    """How rare each of the words is among ``every`` document."""
    place = {w: i for i, w in enumerate(words)}
    seen = map_texts(documents, lambda batch: [[[place[w] for w in place.keys() & set(words_of(t))] for t in batch]], "known array<int>")
    counts = seen.select(F.explode("known").alias("word")).groupBy("word").count().toArrow()
    often = np.zeros(len(words))
    often[counts.column("word").to_numpy()] = counts.column("count").to_numpy()
    return dict(zip(words, np.log((every + 2) / (often + 1)).tolist(), strict=True))


def _index(passages: DataFrame, rows: list[tuple[int, list[bytes]]], rare: dict[bytes, float], unknown: float) -> PassageIndex:
    """The latent space of ``passages``, which ``rows`` has as item and words."""
    words = {w: i for i, w in enumerate(sorted({w for _, p in rows for w in p}))}
    weights = np.array([rare[w] for w in words])
    rank = max(1, int(RANK * len(rows)))
    start = np.random.default_rng(3).standard_normal((len(words), min(rank + EXTRA, len(words))))
    basis = np.linalg.qr(_summed_products(passages, words, weights, start))[0]
    values, turn = np.linalg.eigh(basis.T @ _summed_products(passages, words, weights, basis))
    space = basis @ turn[:, np.argsort(-values)[:rank]]

    near, lengths = np.zeros((len(words), len(rows)), np.float32), np.zeros(len(rows))
    for i, (_, passage) in enumerate(rows):
        own = np.zeros(len(words))
        np.add.at(own, [words[w] for w in passage], weights[[words[w] for w in passage]])
        lengths[i] = max(np.sqrt((own**2).sum()), 1e-9)
        own /= lengths[i]
        point = own @ space
        held = float(point @ point)
        # what the space does not hold of a passage must not make its copies look farther away
        near[:, i] = weights * (space @ point / held if held >= LEAST_HELD else own)
    # fewer words than an answer are a phrase of any text: they must outweigh what stands around them
    most = np.where([len(p) >= ANSWER for _, p in rows], lengths, np.inf)
    return PassageIndex([i for i, _ in rows], [p for _, p in rows], words, near, np.append(weights, unknown) ** 2, most)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id where a passage of the ``benchmark`` item stands in the document,
    with the share of the passage in order (``overlap``) and the ``cosine`` that led to it.

    Items without id or words match nothing. Passages are spread over latent spaces of about ``BLOCK``
    each. A scan of all documents looks in ``BLOCKS_AT_ONCE`` of them, after one that counts their words,
    so neither table has to fit into one task. The passages of a long item can lie in several spaces; the
    pair gets the one with most overlap.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    cut = map_texts(items, lambda batch: [[[b" ".join(p) for p in passages_of(t)] for t in batch]], "passages array<binary>", ["item_id"])
    passages = stored(cut.select("item_id", F.explode("passages").alias("text")).withColumn("place", F.rand(1)), "passages")
    blocks = -(-passages.count() // BLOCK)
    passages = passages.withColumn("block", F.floor(F.col("place") * blocks))
    every = documents.count() if blocks else 0
    leaks = spark.createDataFrame([], documents.select("doc_id").schema.add("item_id", "long").add("overlap", "double").add("cosine", "double"))
    for first in range(0, blocks, BLOCKS_AT_ONCE):
        rows: dict[int, list[tuple[int, list[bytes]]]] = {}
        for r in passages.where(F.col("block").between(first, first + BLOCKS_AT_ONCE - 1)).collect():
            rows.setdefault(r.block, []).extend((r.item_id, p) for p in passages_of(bytes(r.text)))
        rare = _word_weights(documents, sorted({w for block in rows.values() for _, p in block for w in p}), every)
        indexes = [_index(passages.where(F.col("block") == b), block, rare, float(np.log(every + 2))) for b, block in rows.items()]
        shared = spark.sparkContext.broadcast(indexes)
        found = map_texts(
            documents, lambda batch, shared=shared: [[leaks_of(t, shared.value) for t in batch]],
            "leaks array<struct<item_id: long, overlap: double, cosine: double>>",
        )
        leaks = leaks.union(found.select("doc_id", F.inline("leaks")))
    best = leaks.groupBy("doc_id", "item_id").agg(F.max(F.struct("overlap", "cosine")).alias("best"))
    return best.select("doc_id", "item_id", "best.overlap", "best.cosine")
