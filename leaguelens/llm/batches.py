"""Arrow batches of texts: the way row-wise text operators run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows of one Arrow batch. Texts are long, so batches hold fewer rows than Spark's default.
ROWS_PER_BATCH = 500

#: Lower-cases A-Z and leaves every other byte as it is.
ASCII_LOWER = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def map_texts(
    documents: DataFrame,
    compute: Callable[[list[bytes | None]], Sequence[Sequence]],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add columns computed from whole texts, one row out for each row in.

    ``compute`` gets the UTF-8 texts of a batch (None where the text is null) and returns one
    sequence per column of ``schema``. Only ``keep`` and the text are read, so other columns of
    ``documents`` neither cost anything nor clash with the new ones.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    rows = documents.select(*keep, F.col("text").cast("binary").alias("text"))
    added = StructType.fromDDL(schema)
    result = StructType([*rows.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = to_arrow_schema(result)
        for batch in batches:
            if batch.num_rows:
                made = compute(batch.column(len(keep)).to_pylist())
                columns = [batch.column(i).cast(names.field(i).type) for i in range(len(keep))]
                columns += [pa.array(x, names.field(len(keep) + i).type) for i, x in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=names)

    return rows.mapInArrow(run, result)
