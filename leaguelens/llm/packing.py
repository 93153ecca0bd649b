"""Packing of documents into training sequences of fixed length, in bounded space.

Every task reads its documents once and keeps a fixed number of sequences open. A document goes
where the least room is left over. When it fits nowhere, the fullest sequence is topped up with the
start of the document and closed. What is still open at the end of the tasks is merged in a second,
small step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaguelens.llm.batches import ROWS_PER_BATCH
from leaguelens.llm.storage import stored
from leaguelens.llm.tokens import token_ids, tokenizer_folder

#: A part of one document in one sequence; ``ids`` are little-endian integers of four bytes.
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
WIDTH = 4
#: Ends every document.
END = np.array([1], "<u4").tobytes()

Piece = tuple[int | None, int, int, bytes]  # document, start, its document's tokens, ids


@dataclass
class Window:
    used: int = 0
    pieces: list[Piece] = field(default_factory=list)


class Packer:
    """Open sequences of one task. Closed ones are numbered from ``first``."""

    def __init__(self, size: int, most_open: int, least_cut: int, first: int) -> None:
        self.size, self.most_open, self.least_cut, self.next = size, most_open, least_cut, first
        self.open: list[Window] = []

    def close(self, window: Window, number: bool = True) -> Iterator[tuple]:
        at = 0
        for doc, start, total, ids in window.pieces:
            yield doc, start, len(ids) // WIDTH, total, self.next if number else None, at, ids
            at += len(ids) // WIDTH
        self.next += number

    def place(self, piece: Piece) -> Iterator[tuple]:
        """Take a piece in; yields the rows of the sequences that this closes."""
        doc, start, total, ids = piece
        while ids:
            size = min(len(ids) // WIDTH, self.size)
            fitting = [w for w in self.open if self.size - w.used >= size]
            if fitting:
                window = max(fitting, key=lambda w: w.used)
            elif len(self.open) < self.most_open or size == self.size:
                window = Window()
                self.open.append(window)
            else:
                window = max(self.open, key=lambda w: w.used)
                size = self.size - window.used
            if size >= min(self.least_cut, len(ids) // WIDTH):
                window.pieces.append((doc, start, total, ids[: size * WIDTH]))
                window.used += size
                start, ids = start + size, ids[size * WIDTH :]
                if window.used < self.size:
                    continue
            self.open.remove(window)
            yield from self.close(window)


def _run_packer(rows: DataFrame, pieces: Callable[[pa.RecordBatch], Iterator[Piece]], merged: int, **options: int) -> DataFrame:
    """Pack the pieces of every partition; with ``merged`` what stays open is closed as well."""
    schema = StructType.fromDDL(PIECE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(first=(2 * TaskContext.get().partitionId() + merged) << 32, **options)
        names, closed = to_arrow_schema(schema), []

        def taken() -> pa.RecordBatch:
            columns = [pa.array(x, f.type) for x, f in zip(zip(*closed, strict=True), names, strict=True)]
            closed.clear()
            return pa.RecordBatch.from_arrays(columns, schema=names)

        for batch in batches:
            for piece in pieces(batch):
                closed.extend(packer.place(piece))
                if len(closed) >= ROWS_PER_BATCH:
                    yield taken()
        for window in packer.open:
            closed.extend(packer.close(window, number=bool(merged)))
        if closed:
            yield taken()

    return rows.mapInArrow(run, schema)


def pack_documents(
    documents: DataFrame, size: int = 2048, most_open: int = 16, least_cut: int = 16, tokenizer: str | None = None
) -> DataFrame:
    """Pieces of all documents with their ids, packed into sequences of at most ``size`` tokens.

    Every document ends with token 1; a null text has only that token. Each token lies in exactly
    one piece. Up to ``least_cut`` tokens of a sequence stay empty rather than cut a document there.
    ``tokenizer`` is the folder of the vocabulary files.
    """
    folder = tokenizer_folder(tokenizer)
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    options = {"size": size, "most_open": most_open, "least_cut": least_cut}

    def whole(batch: pa.RecordBatch) -> Iterator[Piece]:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = token_ids(folder, text).astype("<u4", copy=False).tobytes() + END
            yield doc, 0, len(ids) // WIDTH, ids

    def opened(batch: pa.RecordBatch) -> Iterator[Piece]:
        return zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids")), strict=True)

    packed = stored(_run_packer(documents.select("doc_id", "text"), whole, 0, **options), "packed", "zstd")
    left = packed.where("sequence_id is null")
    tokens = left.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = 1 + tokens // (256 * size)  # each fills some hundred sequences and leaves one with room
    merged = _run_packer(left.repartition(tasks, "doc_id", "start"), opened, 1, **options | {"most_open": 1})
    return packed.where("sequence_id is not null").union(merged)


def packing_layout(documents: DataFrame, **options: int) -> DataFrame:
    """The pieces of :func:`pack_documents` with a checksum in place of their ids."""
    pieces = pack_documents(documents, **options)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
