"""Groups of documents whose word shingles overlap almost wholly, found exactly.

1. Documents with equal sets of shingles are one class from here on.
2. Sets that overlap enough differ in few shingles. Shingles are dealt into more parts than that, so
   two such sets agree in a whole part: classes with an equal part form a bucket.
3. Within a bucket an R-tree of count vectors finds the pairs that may overlap enough.
4. Those pairs are compared in full. The tree first proposes only as many pairs as it takes to connect a
   bucket; then, for what is still apart, all that are left.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaguelens.llm.batches import map_texts
from leaguelens.llm.components import connected_components
from leaguelens.llm.count_tree import GROUPS, group_counts, possible_links
from leaguelens.llm.near_duplicates import STEP, shingles
from leaguelens.llm.storage import stored

#: Members of a bucket that one task compares with as many others.
BLOCK = 2048


@cache
def size_bands(share: int) -> list[int]:
    """Where bands of set sizes begin: sets that overlap enough lie in the same band or in neighbours."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(starts[-1] * 100 // share + 1)
    return starts


def part_keys(values: np.ndarray, share: int) -> np.ndarray:
    """Keys of which two sets have one in common if they share ``share`` per cent of their members.

    A set is cut up for its own band of sizes with the next, and for the band before with its own.
    Sets in two such bands that overlap enough differ in ``apart`` members at most, which touch as
    many parts. Empty parts say little and are left out, unless too few others remain.
    """
    starts, keys = size_bands(share), []
    own = bisect_right(starts, len(values)) - 1
    for band in range(max(own - 1, 0), own + 1) if len(values) else ():
        apart = 2 * (starts[band + 2] - 1) * (100 - share) // (100 + share)
        if apart:
            part = (values % np.uint64(apart + 2)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            filled, first = np.unique(part[order], return_index=True)
            sums = np.zeros(apart + 2, np.uint64)
            sums[filled] = np.add.reduceat((values * STEP)[order], first)
            used = filled if len(filled) > apart else np.arange(apart + 2)
            salted = (sums[used] ^ (sums[used] >> np.uint64(31))) * STEP + used.astype(np.uint64) + np.uint64(band << 40)
            keys.append((salted ^ (salted >> np.uint64(29))) * STEP)
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def _buckets(classes: DataFrame) -> DataFrame:
    """``bucket`` and ``class``: classes with a key in common. Of buckets with the same members one stays.

    Nearly all keys belong to one class only. They are shuffled once, and the others go on from there.
    """
    posted = classes.select("class", F.explode("keys").alias("bucket")).where("bucket is not null")
    bucket = Window.partitionBy("bucket")
    shared = posted.withColumn("n", F.count("*").over(bucket)).where("n > 1")
    members = {f"members_{i}": F.bit_xor(F.xxhash64("class", F.lit(i))).over(bucket) for i in range(2)}
    once = shared.withColumns(members).groupBy("n", *members).agg(F.min("bucket").alias("bucket"))
    return shared.join(once.select("bucket"), "bucket")


def _proposed(buckets: DataFrame, points: DataFrame, share: int, spanning: bool) -> DataFrame:
    """Distinct pairs (a, b) of classes in different components that may overlap enough.

    Large buckets are dealt into blocks, and every two blocks meet in a group of their own.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("class"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = buckets.withColumn("block", block).withColumn("other", other)
    dealt = dealt.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "class", "component")
    group = ["bucket", "i", "j"]
    rows = dealt.join(points, "class").repartition(*group).sortWithinPartitions(*group, "class")
    result = StructType.fromDDL("a long, b long")

    def links(members: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        classes, components, counts = zip(*members, strict=True)
        points = np.frombuffer(b"".join(counts), "<u4").reshape(-1, GROUPS)
        classes = np.array(classes)
        a, b = possible_links(points, np.array(components), share, spanning)
        return np.minimum(classes[a], classes[b]), np.maximum(classes[a], classes[b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, current, members = to_arrow_schema(result), None, []
        for batch in batches:
            made = []
            for *key, member, component, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != current:
                    if members:
                        made.append(links(members))
                    current, members = key, []
                members.append((member, component, counts))
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*made, strict=True)], schema=names)
        if members:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in links(members)], schema=names)

    return rows.select(*group, "class", "component", "counts").mapInArrow(run, result).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, share: int) -> DataFrame:
    """The pairs whose whole sets overlap enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def describe(batch: list[bytes | None]) -> list[list]:
        sets = [shingles(t, size) for t in batch]
        return [list(map(_digest, sets)), [s.view(np.int64) for s in sets]]

    sets = map_texts(texts.join(ends, "doc_id", "left_semi"), describe, "set_key binary, shingles array<long>")
    sets = stored(sets.groupBy("doc_id").agg(F.min_by("shingles", "set_key").alias("shingles")), "sets")
    a, b = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    common, sizes = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return pairs.join(a, "a").join(b, "b").where((100 + share) * common >= share * sizes).select("a", "b")


def _joined(classes: DataFrame, texts: DataFrame, size: int, share: int) -> DataFrame:
    """``class`` and the ``component`` that links lead to, for classes with a link."""
    buckets = stored(_buckets(classes), "buckets")
    points = classes.select("class", "counts")
    first = stored(_proposed(buckets.withColumn("component", F.col("class")), points, share, True), "pairs")
    links = stored(_confirmed(first, texts, size, share), "confirmed")
    parts = connected_components(links).withColumnRenamed("node", "class")
    placed = stored(buckets.join(parts, "class", "left").withColumn("component", F.coalesce("component", "class")), "placed")
    apart = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    left = placed.join(apart.where("least != most").select("bucket"), "bucket", "left_semi")
    more = stored(_proposed(left, points, share, False).join(first, ["a", "b"], "left_anti"), "pairs")
    return connected_components(links.union(_confirmed(more, texts, size, share))).withColumnRenamed("node", "class")


def joined_documents(documents: DataFrame, size: int = 5, share: int = 80) -> DataFrame:
    """The component of every document, linked where ``share`` per cent of two documents' shingles,
    runs of ``size`` words, are common to both.

    Returns doc_id, n_shingles and component_id, the smallest id in the component. A text with fewer
    words has one shingle of them all; texts without words are linked with nothing. Rows without an id
    have no component. Of rows that repeat an id only one text is compared, that whose set has the least
    digest; the others share its component.
    """
    def describe(batch: list[bytes | None]) -> list[list]:
        sets = [shingles(t, size) for t in batch]
        return [list(map(len, sets)), list(map(_digest, sets)), [part_keys(s, share).view(np.int64) for s in sets], [group_counts(s).tobytes() for s in sets]]

    rows = stored(map_texts(documents, describe, "n_shingles long, set_key binary, keys array<long>, counts binary"), "sets")
    linked = rows.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linked.groupBy("set_key").agg(F.min("doc_id").alias("class")), "classes")
    compared = classes.groupBy("class").agg(F.min("set_key").alias("set_key"))
    # The sets are wide: only once it is known which ones are compared are they moved, and then once.
    one_set = linked.withColumnRenamed("doc_id", "class").join(compared, ["class", "set_key"], "left_semi")
    one_set = one_set.dropDuplicates(["class", "set_key"]).select("class", "keys", "counts")
    found = _joined(stored(one_set, "compared"), documents, size, share)
    of_set = classes.join(found, "class", "left").select("set_key", F.coalesce("component", "class").alias("component_id"))
    key = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_key")).alias("set_key")
    joined = rows.select("doc_id", "n_shingles", key).join(of_set, "set_key", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
