"""Language of texts by prediction by partial matching.

For each language a tree of byte contexts is learned: how often each symbol followed the last
three, two, one and no symbols. A symbol that never followed a context is coded by an escape and
then in the next shorter one. The code length of a text under the frozen counts of a language says
how well that language explains it; the shortest code wins.

Contexts run over 64 symbols: small and capital letters are one, other ASCII bytes are all the
same, and the bytes of further alphabets share the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.batches import map_texts
from leaguelens.llm.text_statistics import fold

UNKNOWN = "und"
SYMBOL = np.array(
    [(b | 32) - 96 if b < 128 and chr(b).isalpha() else 0 if b < 128 else 27 + b % 37 for b in range(256)], np.uint32
)
SIZE = 64


def grams(text: bytes) -> np.ndarray:
    """Each symbol with the three before it as one number of 24 bits; blanks stand around the text."""
    s = SYMBOL[np.frombuffer(b"   " + text + b" ", np.uint8)]
    return s[:-3] << 18 | s[1:-2] << 12 | s[2:-1] << 6 | s[3:]


def _bits(counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code lengths from counts by (context, symbol) and those of the shorter context; then the
    cost of an escape from each context."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        seen = np.log2(total + kinds) - np.log2(counts)
        escape = np.where(total > 0, np.log2(total + kinds) - np.log2(kinds), 0)
    repeated = np.broadcast_to(shorter, (len(counts) // len(shorter), *shorter.shape)).reshape(counts.shape)
    return np.where(counts > 0, seen, escape + repeated), escape[:, 0]


@dataclass
class LanguageModel:
    """``longest`` holds the bits of every seen run of four symbols, row i for ``keys[i]``. Other
    runs cost ``escape`` of their context and ``shorter`` for their last three symbols."""

    languages: list[str]
    keys: np.ndarray
    longest: np.ndarray
    escape: np.ndarray
    shorter: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> LanguageModel:
        keys = np.unique(gram)
        model = cls(languages, keys, *(np.zeros((n, len(languages)), np.float32) for n in (len(keys), SIZE**3, SIZE**3)))
        for i in range(len(languages)):
            own = language == i
            of_three = np.bincount(gram[own] % SIZE**3, count[own], SIZE**3)
            bits = np.full((1, SIZE), np.log2(SIZE))
            for length in range(3):
                counts = of_three.reshape(-1, SIZE ** (length + 1)).sum(0).reshape(-1, SIZE)
                bits, _ = _bits(counts, bits)
            model.shorter[:, i] = bits.ravel()
            rows = np.searchsorted(keys, gram[own])
            seen = np.zeros(len(keys))
            seen[rows] = count[own]
            context = keys // SIZE
            total, kinds = (np.bincount(context, x, SIZE**3) for x in (seen, seen > 0))
            with np.errstate(divide="ignore", invalid="ignore"):
                model.escape[:, i] = np.where(total > 0, np.log2(total + kinds) - np.log2(kinds), 0)
                known = np.log2(total + kinds)[context] - np.log2(seen)
            model.longest[:, i] = np.where(seen > 0, known, model.escape[context, i] + model.shorter[keys % SIZE**3, i])
        return model

    def rows(self) -> np.ndarray:
        """For every possible run of four symbols its row in ``longest``, or -1."""
        at = np.zeros(SIZE**4, np.int32)
        at[self.keys] = np.arange(1, len(self.keys) + 1)
        return at

    def code_lengths(self, text: bytes, rows: np.ndarray) -> np.ndarray:
        gram = grams(text)
        row = rows[gram]
        total = self.longest[row[row > 0] - 1].sum(0, dtype=float)
        if (new := gram[row == 0]).size:
            total += self.escape[new // SIZE].sum(0, dtype=float) + self.shorter[new % SIZE**3].sum(0, dtype=float)
        return total


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def learn_languages(documents: DataFrame, most_documents: int = 3000) -> LanguageModel:
    """Count symbols in their contexts over about ``most_documents`` documents per language.

    Documents are chosen by a hash of the id, the same in every run, and read whole. Rows without
    language or text are left out. There is one model per value of ``lang``, so few are expected.
    """
    known = documents.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    pick = (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1e6 * most_documents) / F.col("n"))
    chosen = known.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang").where(F.coalesce(pick, F.lit(False)))

    def count(texts: list[bytes | None]) -> list[list]:
        found = [np.unique(grams(t), return_counts=True) for t in texts]
        return [[g for g, _ in found], [n for _, n in found]]

    counted = map_texts(chosen, count, "gram array<int>, n array<int>", ["lang"])
    pairs = counted.select("lang", F.explode(F.arrays_zip("gram", "n")).alias("x"))
    total = pairs.groupBy("lang", "x.gram").agg(F.sum("x.n").alias("n")).toArrow()
    coded = pc.dictionary_encode(total.column("lang").combine_chunks())
    names = coded.dictionary.to_pylist() if total.num_rows else []
    order = sorted(names)
    place = np.array([order.index(n) for n in names], int)
    language = place[coded.indices.to_numpy()] if names else np.zeros(0, int)
    return LanguageModel.from_counts(order, language, *(total.column(c).to_numpy().astype(np.int64) for c in ("gram", "n")))


def identify_languages(
    documents: DataFrame, learn_from: DataFrame, most_documents: int = 3000, keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The language of every document and how sure the choice is, from 0 to 1, beside the columns of ``keep``.

    Null texts and texts without a letter get ``und`` and 0. Other texts get null and 0 when no
    language can be learned from ``learn_from`` (doc_id, text, lang).
    """
    model = documents.sparkSession.sparkContext.broadcast(learn_languages(learn_from, most_documents))

    def identify(texts: list[bytes | None]) -> list[list]:
        known = model.value
        rows = known.rows()  # made anew for each batch, so that it does not stay in memory
        found = []
        for text in texts:
            if text is None or not has_letter(text):
                found.append((UNKNOWN, 0.0))
            elif not known.languages:
                found.append((None, 0.0))
            else:
                bits = known.code_lengths(text, rows)
                best = int(bits.argmin())
                found.append((known.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())))
        return list(zip(*found, strict=True))

    return map_texts(documents, identify, "lang_pred string, score double", keep)


def identify_with_held_out(documents: DataFrame, folds: int = 3) -> DataFrame:
    """Languages of all documents, learned without fold 1 of ``folds``, which is held out."""
    held_out = F.coalesce(fold("doc_id", folds) == 1, F.lit(False))
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
