"""Model input preparation: medians, standardization, splits, class weights and encodings.

Whole-table statistics are computed as distributed aggregates whose results
are one small row (or one row per feature or class) and are then joined back
with a broadcast of that bounded row set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.joins import with_single_row
from leaguelens.operators.ranking import with_global_row_number, with_prefix_sum


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` into (feature, value) pairs, dropping NULL values."""
    return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "feature", "value").where(F.col("value").isNotNull()))


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact median of each column over its non-NULL values: (feature, median).

    The middle value, or the mean of the two middle values for an even count; NULL for a column without
    values. Equal values are counted first, so a very frequent one is a single row; a running count over
    the distinct values then tells which of them hold the middle ranks.
    """
    counted = _long(df, cols).groupBy("feature", "value").agg(F.count("*").alias("n"))
    totals = counted.groupBy("feature").agg(F.sum("n").alias("total"))
    ranked = with_prefix_sum(counted, ["feature"], ["value"], "n", "before").join(totals, "feature")
    held = [(F.col("before") < rank) & (rank <= F.col("before") + F.col("n"))
            for rank in (F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1)]
    middle = [F.max(F.when(rank, F.col("value"))) for rank in held]
    medians = ranked.groupBy("feature").agg(((middle[0] + middle[1]) / 2).alias("median"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(medians, "feature", "left")


def fill_with_medians(df: DataFrame, cols: list[str], medians: DataFrame) -> DataFrame:
    """Replace NULLs in ``cols`` by the medians in ``medians`` (feature, median); cast to double."""
    wide = medians.groupBy().pivot("feature", cols).agg(F.first("median"))
    wide = wide.select(*[F.col(c).alias(f"_median_{c}") for c in cols])
    filled = with_single_row(df, wide)
    return filled.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.col(f"_median_{c}")) for c in cols
    }).drop(*[f"_median_{c}" for c in cols])


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median per column (rank error about 1/accuracy of the count) and its count."""
    long = _long(df, cols)
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "_order int, feature string")
    return (names.join(stats, "feature", "left")
            .select("feature", F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"), "approx_median"))


def complete_rows(df: DataFrame, cols: list[str], label: str | None = "label") -> DataFrame:
    """Rows with a label and no NULL or NaN among ``cols``."""
    cond = F.lit(True) if label is None else F.col(label).isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """z = (x - mean) / sample sd per column; 0 where sd is 0 or undefined."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in cols],
                   *[F.stddev_samp(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols])
    joined = with_single_row(df, stats)
    z = {}
    for c in cols:
        sd = F.col(f"_sd_{c}")
        z[c] = F.when(sd.isNull() | (sd == 0) | F.isnan(sd), F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - F.col(f"_mean_{c}")) / sd)
    return joined.withColumns(z).drop(*[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def split_fraction(key: list[str], seed: int = 42):
    """A number in [0, 1) fixed by the row's key and the seed alone."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return F.pmod(h, F.lit(1 << 30)) / float(1 << 30)


def with_split(df: DataFrame, key: list[str], test_fraction: float = 0.2, seed: int = 42,
               out: str = "split") -> DataFrame:
    """'train' or 'test' from a seeded hash of the key: independent of order and partitioning."""
    return df.withColumn(out, F.when(split_fraction(key, seed) < 1 - test_fraction, F.lit("train"))
                         .otherwise(F.lit("test")))


def with_balanced_weights(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """weight = n / (k * n_c): each class carries the same total weight n / k.

    The weights, one row per class, are sent to the rows. Rows dealt by class would end up in as many
    tasks as there are classes, however many rows there are, and a model fitted on them stays there.
    """
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    totals = per_class.agg(F.sum("_n_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    per_class = with_single_row(per_class, totals)
    weights = per_class.select(label, (F.col("_n") / (F.col("_k") * F.col("_n_c"))).alias(out))
    return df.join(F.broadcast(weights), label, "left")


def position_codes(training: DataFrame, col: str = "position") -> DataFrame:
    """Distinct non-NULL values of the training rows, coded 0, 1, ... by code point order.

    Numbered with a distributed global row number, so a column with many
    distinct values is not ordered in one task.
    """
    values = training.where(F.col(col).isNotNull()).select(col).distinct()
    numbered = with_global_row_number(values, [F.col(col)], "_n")
    return numbered.select(col, (F.col("_n") - 1).cast("int").alias("code"))


def encode_positions(df: DataFrame, codes: DataFrame, col: str = "position",
                     out: str = "position_encoded") -> DataFrame:
    """The training code of each value; an unseen or NULL value gets 0, the first value's code."""
    joined = df.join(codes.withColumnRenamed("code", "_code"), col, "left")
    return joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(0)).cast("int")).drop("_code")


def align_features(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """Conform to the training columns: extras dropped, missing ones 0, training order."""
    present = set(df.columns)
    cols = [F.col(c).cast("double").alias(c) if c in present else F.lit(0.0).alias(c) for c in features]
    return df.select(*(keep or []), *cols)


def training_summary(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Rows, positive, negative and unlabelled counts, incomplete rows and league-seasons."""
    missing = F.lit(False)
    for c in features:
        missing = missing | F.col(c).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label).isNull()).alias("unlabelled"),
        F.count_if(missing).alias("incomplete_rows"),
        F.count_distinct("league", "season").alias("seasons"),
    )
