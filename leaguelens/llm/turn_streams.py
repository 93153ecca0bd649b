"""Sorted streams of conversation turns: each conversation passes through one task in order, a batch
at a time, so that a very long one never has to fit into memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Reader(Protocol):
    """Reads one conversation: ``add`` gets the values of each turn, ``finished`` gives its result."""

    def add(self, *values: object) -> None: ...

    def finished(self, conv_id: object) -> tuple: ...


def per_conversation(
    rows: DataFrame, order: list[Column | str], values: list[Column | str], reader: Callable[[], Reader], schema: str,
) -> DataFrame:
    """One row of ``schema`` per ``conv_id``: a new reader gets ``values`` of its rows in ``order``."""
    result = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = to_arrow_schema(result)
        current, reading = None, None

        def made(results: list[tuple]) -> pa.RecordBatch:
            columns = zip(*results, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, names, strict=True)], schema=names)

        for batch in batches:
            done = []
            for conv_id, *found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if reading is None or conv_id != current:
                    if reading is not None:
                        done.append(reading.finished(current))
                    current, reading = conv_id, reader()
                reading.add(*found)
            if done:
                yield made(done)
        if reading is not None:
            yield made([reading.finished(current)])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return ordered.select("conv_id", *values).mapInArrow(run, result)
