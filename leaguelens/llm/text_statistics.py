"""Statistics of whole texts, and samples of labelled documents to learn from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.batches import map_texts

#: What :func:`shape_of` returns, in order.
FEATURES = (
    "log_words", "word_length", "distinct_words", "commonest_word", "longest_repeat", "repeated_windows",
    "repeated_lines", "line_words", "symbols", "capitals", "digits", "exclamations", "punctuation",
)

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Bytes that are blanks or continue a character: what is left has one byte per character of a word.
NOT_FIRST = BLANKS + bytes(range(0x80, 0xC0))
CAPITALS, SMALL, DIGITS = (bytes(range(a, b)) for a, b in ((65, 91), (97, 123), (48, 58)))


def count_bytes(text: bytes, among: bytes) -> int:
    return len(text) - len(text.translate(None, among))


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Each word as the number of its first occurrence among the distinct words."""
    seen: dict[bytes, int] = {}
    return np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)


def in_repeated_windows(numbers: np.ndarray, size: int = 3) -> int:
    """Words that stand in a window of ``size`` words which occurs twice or more."""
    if len(numbers) < size:
        return 0
    windows = len(numbers) - size + 1
    keys = numbers[:windows]
    for i in range(1, size):
        keys = np.unique(keys, return_inverse=True)[1] if i > 1 else keys
        keys = keys * len(numbers) + numbers[i : i + windows]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(numbers), bool)
    for i in range(size):
        covered[i : i + windows] |= repeated
    return int(covered.sum())


def counts_of(text: bytes | None) -> tuple[list[int], np.ndarray, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows of a text;
    then its word numbers and the lines that hold a word. A null text counts as empty."""
    text = text or b""
    numbers = word_numbers(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = [
        len(numbers), len(text.translate(None, NOT_FIRST)), count_bytes(text, SYMBOLS),
        len(lines) - len(set(lines)), in_repeated_windows(numbers),
    ]
    return counts, numbers, len(lines)


def shape_of(text: bytes | None, counted: tuple[list[int], np.ndarray, int] | None = None) -> list[float]:
    """The statistics named by ``FEATURES``; all zero for a text without words."""
    (n, chars, symbols, same_lines, repeats), numbers, lines = counted or counts_of(text)
    if not n:
        return [0.0] * len(FEATURES)
    changes = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
    capitals, small = count_bytes(text, CAPITALS), count_bytes(text, SMALL)
    return [
        np.log1p(n), chars / n, (numbers.max() + 1) / n, np.bincount(numbers).max() / n,
        np.diff(changes).max() / n, repeats / n, same_lines / max(lines, 1), np.log1p(n / max(lines, 1)),
        symbols / chars, capitals / max(capitals + small, 1), count_bytes(text, DIGITS) / chars,
        text.count(b"!") / chars, count_bytes(text, b".,;:?") / chars,
    ]


def fold(key: Column | str, folds: int) -> Column:
    """A stable fold from 0 to ``folds`` - 1 for an id, the same in every run and table."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % folds


def labelled_shapes(documents: DataFrame, labels: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``most`` labelled documents, for fitting on the driver.

    The sample is taken in the order of a hash of the id, so it is the same in every run. Null
    labels are left out; of contradicting labels the mean decides. ``labels`` holds doc_id, label.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id")
    sample = known.agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    shapes = map_texts(texts, lambda batch: [list(map(shape_of, batch))], "shape array<double>", ["label"]).toArrow()
    rows = shapes.column("shape").to_pylist()
    return np.array(rows, float).reshape(len(rows), len(FEATURES)), shapes.column("label").to_numpy().astype(float)
