"""Near-duplicate documents: MinHash signatures joined through an inverted index of coordinates.

1. Each document becomes the set of its word shingles and a signature: the smallest value of the set
   under each of ``COORDINATES`` hash functions. Documents with equal sets are one class from here on.
2. Two sets of the wanted similarity agree in ``least`` coordinates or more. Coordinate values are
   posted from rare to frequent. Of the values that another class shares, all but the ``least - 1``
   most frequent are posted, so any such pair meets in the index, while classes that only share a
   common passage are mostly not posted at all.
3. Classes posted together are first compared with a few of them, chosen by a hash. Those that are
   then still outside the main component of their list are compared with all its other members that
   agree in enough coordinates.
4. Every link is confirmed on the full sets. Documents that links connect form a component.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.batches import ASCII_LOWER, map_texts
from leaguelens.llm.components import connected_components
from leaguelens.llm.storage import stored

COORDINATES = 32
#: Chance that a pair of just the wanted similarity agrees in too few coordinates.
MISSED = 1e-5
#: Classes of each posting list that all others are compared with first.
LEADERS = 2
#: Members of a posting list that one more block of comparisons is made for.
BLOCK = 500

STEP = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z in lower case. A text with fewer
    words has one shingle of them all; without words there is none."""
    words = (text or b"").translate(ASCII_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.zeros(runs if size else 0, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * STEP + hashes[i : i + runs]
    return np.unique(total ^ (total >> np.uint64(31)))


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest product with each factor, in blocks so that long texts stay small in memory."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(values), 8192):
        least = np.minimum(least, np.multiply.outer(FACTORS, values[at : at + 8192]).min(1))
    return (least >> np.uint64(33)).astype(np.int32)


def least_agreement(similarity: float) -> int:
    """The most coordinates that a pair of this similarity agrees in, but for a chance of ``MISSED``."""
    below, agree = 0.0, 0
    while True:
        below += comb(COORDINATES, agree) * similarity**agree * (1 - similarity) ** (COORDINATES - agree)
        if below > MISSED:
            return max(agree, 1)
        agree += 1


def _posted(classes: DataFrame, least: int) -> DataFrame:
    """For each class the values to post, rarest first, so that any two classes which agree in
    ``least`` coordinates have a posted value in common. Classes with nothing to post are left out."""
    value = F.posexplode("coordinates").alias("place", "smallest")
    values = classes.select("class", value).select("class", (F.col("place") * F.lit(2**32) + F.col("smallest")).alias("value"))
    shared = values.groupBy("value").count().where("count > 1")
    ranked = values.join(shared, "value").groupBy("class").agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("shared"))
    posted = F.slice("shared", 1, F.size("shared") - least + 1).value.alias("values")
    return ranked.where(F.size("shared") >= least).select("class", posted).join(classes.select("class", "coordinates"), "class")


def _alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether two sets are similar enough, in whole per cents. The costly intersection stands in one
    place only: Spark would work out a repeated one before the cheaper conditions."""
    share = round(100 * similarity)
    return (100 + share) * F.size(F.array_intersect(a, b)) >= share * (F.size(a) + F.size(b))


def _agreement(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same)


def _first_links(lists: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare the classes of each posting list with ``LEADERS`` of them."""
    chosen = [F.min_by("class", F.xxhash64("class", "value", F.lit(i))) for i in range(LEADERS)]
    leaders = lists.groupBy("value").agg(F.array_distinct(F.array(*chosen)).alias("leaders"))
    led = lists.join(leaders, "value").select("class", F.explode("leaders").alias("leader")).where("class != leader")
    pairs = led.select(F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b")).distinct()
    a, b = (sets.select(F.col("class").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").where(_alike(F.col("set_a"), F.col("set_b"), similarity)).select("a", "b")


def _further_links(lists: DataFrame, sets: DataFrame, parts: DataFrame, similarity: float, least: int) -> DataFrame:
    """Compare classes outside the main component of a posting list with all others of the list, and
    return the components (a, b) that similar classes of theirs join.

    Two classes are compared in the first list they share. The work on a long list is dealt out in
    blocks: its outsiders are split, and all members go to each part.
    """
    placed = lists.join(parts, "class", "left").withColumn("component", F.coalesce("component", "class"))
    placed = stored(placed, "placed")
    blocks = (1 + F.count("*") / BLOCK).cast("int").alias("blocks")
    main = placed.groupBy("value").agg(F.mode("component").alias("main"), F.countDistinct("component").alias("n"), blocks)
    members = placed.join(main.where("n > 1"), "value")

    def side(rows: DataFrame, end: str) -> DataFrame:
        rows = rows.join(sets, "class")
        return rows.select("value", "block", *(F.col(c).alias(c + end) for c in (*sets.columns, "component", "main")))

    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int").alias("block")
    a = side(members.where("component != main").withColumn("block", block), "_a")
    b = side(members.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))), "_b")
    compared = (
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("component_b") == F.col("main_b")) | (F.col("class_a") < F.col("class_b")))
        & (F.array_intersect("values_a", "values_b")[0] == a["value"])
        & (_agreement(F.col("coordinates_a"), F.col("coordinates_b")) >= least)
        & _alike(F.col("shingles_a"), F.col("shingles_b"), similarity)
    )
    met = a.join(b, (a["value"] == b["value"]) & (a["block"] == b["block"]) & compared)
    return met.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))


def _joined_classes(classes: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """``class`` and its ``component``: the smallest class that a chain of similar classes leads to.
    Classes that are similar to no other may be missing."""
    least = least_agreement(similarity)
    posted = stored(_posted(classes, least), "posted")
    sets = map_texts(
        texts.join(posted.select(F.col("class").alias("doc_id")), "doc_id", "left_semi"),
        lambda batch: [[shingles(t, size).view(np.int64) for t in batch]], "shingles array<long>",
    )
    sets = sets.groupBy(F.col("doc_id").alias("class")).agg(F.first("shingles").alias("shingles"))
    sets = stored(posted.join(sets, "class"), "sets")
    lists = sets.select("class", F.explode("values").alias("value"))
    parts = connected_components(_first_links(lists, sets, similarity)).withColumnRenamed("node", "class")
    merged = connected_components(_further_links(lists, sets, parts, similarity, least)).withColumnRenamed("component", "wider")
    # a class without a link of its own in the first round can still be an end of a further one
    ends = sets.select("class").join(parts, "class", "left").withColumn("node", F.coalesce("component", "class"))
    return ends.join(merged, "node", "left").select("class", F.coalesce("wider", "node").alias("component"))


def near_duplicates(documents: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """The component of every document, linked by the Jaccard similarity of its shingles.

    Returns doc_id, n_shingles, component_id (the smallest id in the component) and kept (true for
    that document). Texts without words are linked with nothing. Rows without an id are kept and
    have no component. Rows that repeat an id and its text are all kept or all not.
    """
    def describe(batch: list[bytes | None]) -> list[list]:
        sets = [shingles(t, size) for t in batch]
        return [list(map(len, sets)), [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], list(map(signature, sets))]

    rows = stored(map_texts(documents, describe, "n_shingles long, set_key binary, coordinates array<int>"), "signatures")
    linked = rows.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linked.groupBy("set_key").agg(F.min("doc_id").alias("class"), F.first("coordinates").alias("coordinates")), "classes")
    one_set = classes.groupBy("class").agg(F.first("coordinates").alias("coordinates"))
    joined = _joined_classes(one_set, documents, size, similarity)
    of_set = classes.join(joined, "class", "left").select("set_key", F.coalesce("component", "class").alias("component_id"))
    found = rows.withColumn("set_key", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_key")))
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    found = found.join(of_set, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
