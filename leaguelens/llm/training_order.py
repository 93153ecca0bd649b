"""Token shards in training order.

Documents are encoded one after the other, each with its end token, and cut into sequences of fixed
length. A keyed Feistel network with cycle-walking permutes the sequence numbers, which gives every
sequence its place in the training order without sorting by random keys. Tasks get more numbers than
they can use, from the length of their texts, so that one pass of encoding is enough. Shards hold
equal ranges of places as 16-bit ids with a fixed stride and without the unused places, so a reader
finds any sequence by arithmetic, reads on from there, and can resume after a stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaguelens.llm.batches import ROWS_PER_BATCH
from leaguelens.llm.storage import new_folder, stored
from leaguelens.llm.tokens import token_ids, tokenizer_folder

END, PADDING = 1, 0
ROUNDS = 4
#: A sequence with its place, before and after it is written.
PLACED = "shard int, place long, ids binary, doc_ids array<long>"
WRITTEN = "shard int, byte_offset long, n_tokens int, doc_ids array<long>"
#: Tasks that write shards, however many there are.
MOST_TASKS = 20_000
#: Sequences of one Arrow batch.
AT_ONCE = 256


class TrainingOrder:
    """A permutation of 0 .. size - 1 that depends on ``key``."""

    def __init__(self, size: int, key: int) -> None:
        self.size, self.half = size, np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
        self.keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)

    def _once(self, numbers: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << int(self.half)) - 1)
        left, right = numbers >> self.half, numbers & mask
        for key in self.keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        return left << self.half | right

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        """The places of sequences; what falls outside the range is permuted again until it is inside."""
        slots = self._once(numbers.astype(np.uint64))
        while (outside := slots >= self.size).any():
            slots[outside] = self._once(slots[outside])
        return slots.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], folder: str, length: int) -> Iterator[tuple[np.ndarray, list[int | None]]]:
    """Ids and documents of the sequences of one partition; only the last can be short."""
    ids, docs = np.zeros(0, np.uint16), []
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = token_ids(folder, text).astype(np.uint16)
            ids, docs = np.concatenate([ids, own, np.array([END], np.uint16)]), [*docs, doc]
            whole = len(ids) - len(ids) % length
            for at in range(0, whole, length):
                yield ids[at : at + length], docs
                docs = [doc]
            ids = ids[whole:]
            docs = docs if len(ids) else []
    if len(ids):
        yield ids, docs


def write_training_order(
    documents: DataFrame, folder: str, length: int = 2048, places_per_shard: int = 32_768, key: int = 0, tokenizer: str | None = None
) -> DataFrame:
    """Write all documents as shards below ``folder`` and return where each sequence lies.

    ``slot`` counts the sequences in training order from 0. No text has more tokens than bytes, which
    bounds the sequences of each partition before any text is encoded; usually about a quarter of the
    places are taken. A shard gets its name when it is complete, so repeated tasks do no harm. Null
    texts have only an end token; a sequence that is not full is padded with 0.
    """
    vocabulary = tokenizer_folder(tokenizer)
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = sum(b.num_rows + (pc.sum(pc.binary_length(b.column(1))).as_py() or 0) for b in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [-(-most // length)]})

    room = {r.part: r.n for r in texts.mapInArrow(measure, "part long, n long").collect()}
    first = dict(zip(sorted(room), np.cumsum([0, *(room[p] for p in sorted(room))]).tolist(), strict=False))
    total = sum(room.values())
    order = TrainingOrder(total, key)
    shards = 1 + total // places_per_shard
    tasks = min(shards, MOST_TASKS)  # successive shards lie in one task

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), []
        places = order.slots(first[part] + np.arange(room[part])).tolist()

        def taken() -> pa.RecordBatch:
            columns = [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), placed_schema, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=placed_schema)

        for n, (ids, docs) in enumerate(_sequences(batches, vocabulary, length)):
            if n == len(places):
                raise RuntimeError(f"partition {part} changed between measuring and writing")
            rows.append((places[n] // places_per_shard, places[n], ids.tobytes(), docs))
            if len(rows) == AT_ONCE:
                yield taken()
        if rows:
            yield taken()

    placed_schema = to_arrow_schema(StructType.fromDDL(PLACED))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        shard, out, own = None, None, ""

        def finish() -> None:
            if out:
                out.close()
                files.move(own, f"{root}/shard-{shard:09d}.bin")

        for batch in batches:
            offsets, sizes = [], []
            for number, ids in zip(batch.column("shard").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if number != shard:
                    finish()
                    shard, own = number, f"{root}/.{uuid4().hex}"
                    out = files.open_output_stream(own)
                offsets.append(out.tell())
                sizes.append(len(ids) // 2)
                out.write(ids.ljust(2 * length, bytes([PADDING])))
            columns = [batch.column("shard"), pa.array(offsets, pa.int64()), pa.array(sizes, pa.int32()), batch.column("doc_ids")]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "byte_offset", "n_tokens", "doc_ids"])
        finish()

    ranges = texts.mapInArrow(place, PLACED).repartitionById(tasks, (F.col("shard").cast("long") * tasks / shards).cast("int"))
    written = stored(ranges.sortWithinPartitions("shard", "place").mapInArrow(write, WRITTEN), "training-order")
    # one row for each shard of some thousand sequences: small enough for one window and for every task
    before = F.sum("count").over(Window.orderBy("shard")) - F.col("count")
    starts = written.groupBy("shard").count().select("shard", before.alias("before"))
    slot = F.col("before") + (F.col("byte_offset") / (2 * length)).cast("long")
    return written.join(F.broadcast(starts), "shard").select(slot.alias("slot"), *written.columns)


def read_sequences(folder: str, start: int, length: int = 2048) -> Iterator[np.ndarray]:
    """Sequences in training order from slot ``start`` on."""
    files, root = FileSystem.from_uri(folder)
    shards = [f for f in files.get_file_info(FileSelector(root)) if f.base_name.startswith("shard-")]
    skip = start * 2 * length
    for shard in sorted(shards, key=lambda f: f.base_name):
        if skip < shard.size:
            with files.open_input_file(shard.path) as source:
                source.seek(skip)
                while ids := source.read(2 * length):
                    yield np.frombuffer(ids, np.uint16)
        skip = max(0, skip - shard.size)


def training_shards(documents: DataFrame, **options: int) -> DataFrame:
    """:func:`write_training_order` into a new folder of the session's shared storage. A folder without a
    scheme lies where Spark would look for it, in the default file system."""
    context = documents.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(new_folder(documents.sparkSession, "shards"))
    whole = folder.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return write_training_order(documents, f"file://{whole.getPath()}" if whole.getScheme() == "file" else whole.toString(), **options)
