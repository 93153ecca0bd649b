"""An archive table that a stream adds to: by day, in few files, and complete at any moment.

Rows lie in folders that are never changed. A version lists the folders that make up the table; it takes
effect when it is complete, and readers use the last one. As soon as ``MERGED`` folders of a level have
gathered, they become one of the next level, so the number of folders grows with the logarithm of the
batches, and each row is rewritten as seldom. Columns that no message has filled yet are not stored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leaguelens.sources.storage import is_stored

MERGED = 8
DAY = "event_date"
VERSION = "batch_id long, columns array<string>, folders array<struct<path: string, level: int>>"


@dataclass(frozen=True)
class Version:
    """The folders and columns of the table after a batch."""

    number: int = 0
    batch_id: int = -1
    columns: tuple[str, ...] = ()
    folders: tuple[tuple[str, int], ...] = ()


@dataclass
class Archive:
    """A table of ``schema`` below ``root``; ``key`` tells messages apart that have landed twice.

    Folders and versions that are no longer needed are removed one merge later, so that readers of the
    version before can finish, and only if this object made them.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    made: set[str] = field(default_factory=set)
    outdated: list[str] = field(default_factory=list)

    def _files(self, path: str) -> tuple:
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def current(self) -> Version:
        versions = f"{self.root}/versions"
        if not is_stored(self.spark, versions):
            return Version()
        files, place = self._files(versions)
        numbers = sorted((int(s.getPath().getName()) for s in files.listStatus(place)), reverse=True)
        whole = next((n for n in numbers if is_stored(self.spark, f"{versions}/{n:09d}/_SUCCESS")), None)
        if whole is None:
            return Version()
        row = self.spark.read.schema(VERSION).parquet(f"{versions}/{whole:09d}").first()
        return Version(whole, row.batch_id, tuple(row.columns), tuple((f.path, f.level) for f in row.folders))

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of a version, by default the current one, with a column for every field filled so far."""
        version = version or self.current()
        fields = StructType([f for f in self.schema if f.name in version.columns]).add(DAY, "date")
        if not version.folders:
            return self.spark.createDataFrame([], fields)
        reader = self.spark.read.schema(fields).option("basePath", f"{self.root}/rows")
        return reader.parquet(*(path for path, _ in version.folders)).select(*fields.names)

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.root}/rows/folder={uuid.uuid4().hex}"
        rows.hint("rebalance", DAY).write.partitionBy(DAY).parquet(path)
        self.made.add(path)
        return path

    def _publish(self, version: Version) -> None:
        path = f"{self.root}/versions/{version.number:09d}"
        row = (version.batch_id, list(version.columns), list(version.folders))
        # a part of this version can only be left from a failed attempt; overwriting completes it
        self.spark.createDataFrame([row], VERSION).coalesce(1).write.mode("overwrite").parquet(path)
        self.made.add(path)

    def add(self, batch: DataFrame, batch_id: int, optional: tuple[str, ...] = ()) -> None:
        """Archive the messages of a batch that are not in the table yet. A batch that was added before the
        stream failed changes nothing. ``optional`` fields are stored once a message fills them."""
        before = self.current()
        if batch_id <= before.batch_id:
            return
        known = self.read(before).select(DAY, self.key) if before.folders else None
        new = batch.dropDuplicates([self.key])
        if known is not None:  # a message keeps its day, so only days of this batch matter
            same = (new[self.key] == known[self.key]) & new[DAY].eqNullSafe(known[DAY])
            new = new.join(known, same, "left_anti")
        filled = batch.agg(*(F.count(c).alias(c) for c in optional)).first() if optional else ()
        wanted = {*before.columns, *(set(self.schema.names) - set(optional)), *(c for c, n in zip(optional, filled, strict=True) if n)}
        columns = tuple(c for c in self.schema.names if c in wanted)
        folders = (*before.folders, (self._write(new.select(*columns, DAY)), 0))
        after = self._merged(replace(before, number=before.number + 1, batch_id=batch_id, columns=columns, folders=folders))
        self._publish(after)
        self._clean(before, after)

    def _merged(self, version: Version) -> Version:
        for level in range(len(version.folders)):
            own = tuple(f for f in version.folders if f[1] == level)
            if len(own) < MERGED:
                break
            whole = self._write(self.read(replace(version, folders=own)))
            version = replace(version, folders=(*(f for f in version.folders if f[1] != level), (whole, level + 1)))
        return version

    def _clean(self, before: Version, after: Version) -> None:
        for path in self.outdated:
            files, place = self._files(path)
            files.delete(place, True)
            self.made.discard(path)
        gone = [f"{self.root}/versions/{before.number:09d}", *(p for p, _ in set(before.folders) - set(after.folders))]
        self.outdated = [path for path in gone if path in self.made]


def start_archive(stream: DataFrame, archive: Archive, checkpoint: str, optional: tuple[str, ...] = ()) -> StreamingQuery:
    """Add all messages that have landed; ``stream`` has their day in ``event_date``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, batch_id: archive.add(batch, batch_id, optional)).trigger(availableNow=True).start()
