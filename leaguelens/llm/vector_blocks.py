"""Vectors packed into blocks of a Parquet table, in Hilbert order, with a zone map for each block.

A block holds up to ``BLOCK_ROWS`` neighbours in one row: their ids, labels and whole-number vectors.
Its zone map is the smallest and largest value of every dimension. From that alone follow bounds for
the inner product of a vector with anything in the block, so a search reads only blocks that matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaguelens.llm.hilbert import hilbert_keys
from leaguelens.llm.storage import stored

BLOCK_ROWS = 512
#: The curve runs through the dimensions of greatest spread, on a grid of so many bits each.
AXES, BITS = 8, 7
#: Bytes of one Arrow batch: blocks are large rows.
BATCH_BYTES = 16 * 2**20

ZONE = "block long, n int, label_low long, label_high long, low binary, high binary"
BLOCK = f"{ZONE}, ids binary, labels binary, vectors binary, windows binary"


@dataclass(frozen=True)
class Shape:
    """What all vectors of a table have in common: dimensions, number type, axes and grid of the curve."""

    dimensions: int
    dtype: str
    axes: tuple[int, ...]
    low: tuple[float, ...]
    step: tuple[float, ...]

    def matrix(self, values: bytes) -> np.ndarray:
        return np.frombuffer(values, self.dtype).reshape(-1, self.dimensions)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = (vectors[:, self.axes] - np.array(self.low)) / np.array(self.step)
        return hilbert_keys(cells.clip(0, 2**BITS - 1).astype(np.int64), BITS)


def shape_of(rows: DataFrame) -> Shape:
    """Measure ``vector`` (array of whole numbers) of all rows: one row for each dimension comes back."""
    at = rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis")
    found = sorted(at.agg(F.min("x"), F.max("x"), F.stddev_pop("x")).collect()) or [(0, 0, 0, 0.0)]
    axes = sorted(sorted(found, key=lambda r: (-r[3], r[0]))[:AXES])
    largest = max(max(-low, high) for _, low, high, _ in found)
    dtype = next((t for t in ("<i2", "<i4") if largest <= np.iinfo(t).max), "<i8")
    step = tuple((high - low + 1) / 2**BITS for _, low, high, _ in axes)
    return Shape(len(found), dtype, tuple(r[0] for r in axes), tuple(float(r[1]) for r in axes), step)


def map_columns(rows: DataFrame, run, schema: str) -> DataFrame:
    """Let ``run`` turn Arrow batches into tuples of columns."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    result = StructType.fromDDL(schema)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = to_arrow_schema(result)
        for columns in run(found):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, names, strict=True)], schema=names)

    return rows.mapInArrow(batches, result)


def keyed(rows: DataFrame, shape: Shape) -> DataFrame:
    """``id``, ``label``, the place on the curve and the packed vector. Missing last values count as 0."""

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                vectors = np.zeros((batch.num_rows, shape.dimensions), shape.dtype)
                for row, values in zip(vectors, batch.column(2), strict=True):
                    row[: len(values)] = values.values.to_numpy(zero_copy_only=False)
                yield batch.column(0), batch.column(1), shape.keys(vectors), [v.tobytes() for v in vectors]

    return map_columns(rows.select("id", "label", "vector"), run, "id long, label long, place long, vector binary")


def packed(rows: DataFrame, shape: Shape, name: str) -> DataFrame:
    """Store keyed ``rows`` as blocks. A column ``windows``, if there is one, is packed with them."""
    windows = F.col("windows") if "windows" in rows.columns else F.lit(b"")

    def run(batches: Iterator[pa.RecordBatch]):
        held: list[tuple] = []
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            held += zip(*(column.to_pylist() for column in batch.columns), strict=True)
            while len(held) >= BLOCK_ROWS:
                yield _block(block, held[:BLOCK_ROWS], shape)
                held, block = held[BLOCK_ROWS:], block + 1
        if held:
            yield _block(block, held, shape)

    ordered = rows.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    return stored(map_columns(ordered.select("id", "label", "vector", windows.alias("windows")), run, BLOCK), name)


def _block(block: int, rows: list[tuple], shape: Shape) -> list[list]:
    ids, labels, vectors, windows = zip(*rows, strict=True)
    matrix = shape.matrix(b"".join(vectors))
    low, high = matrix.min(0).tobytes(), matrix.max(0).tobytes()
    whole = [np.array(ids, "<i8").tobytes(), np.array(labels, "<i8").tobytes(), matrix.tobytes(), b"".join(windows)]
    return [[v] for v in (block, len(rows), min(labels), max(labels), low, high, *whole)]


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any point of each box."""
    up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
    low, high = low.T.astype(float), high.T.astype(float)
    return up @ low + down @ high, up @ high + down @ low
