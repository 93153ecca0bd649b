"""Historical standings files: typing raw lines against the fixed schema.

Each landed line carries its 13 fields as text. A line is typed field by field
with built-in expressions; a field that does not fit makes the whole line a
reject, which is set apart with its first failing field and a message, and
the job goes on. Lines whose fields are all NULL or empty are blank and skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import plain_decimal, strict_int

FIELDS = [
    "season", "team_name", "games_played", "wins", "draws", "losses", "goals_for",
    "goals_against", "points", "xg", "xga", "ranking", "top_6_label",
]
INT_FIELDS = [
    "games_played", "wins", "draws", "losses", "goals_for", "goals_against", "points",
    "ranking", "top_6_label",
]
DECIMAL_FIELDS = ["xg", "xga"]
TYPED_COLUMNS = ["row_id", "league", "season", "team_name"] + INT_FIELDS[:7] + DECIMAL_FIELDS + INT_FIELDS[7:]


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def _typed(name: str) -> Column:
    raw = F.col(name)
    return (strict_int(raw) if name in INT_FIELDS else plain_decimal(raw, signed=False))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Type every line and tag it 'blank', 'accepted' or 'rejected', with the first bad field."""
    blank = F.lit(True)
    for name in FIELDS:
        blank = blank & _empty(F.col(name))
    checks = []
    typed = {}
    for name in INT_FIELDS + DECIMAL_FIELDS:
        raw = F.col(name)
        value = _typed(name)
        typed[name] = F.when(~_empty(raw), value)
        checks.append((name, ~_empty(raw) & value.isNull()))
    first_bad = F.coalesce(*[F.when(bad, F.lit(name)) for name, bad in checks])
    return lines.select(
        "row_id", "league", "season", "team_name",
        *[typed[name].alias(name) for name in INT_FIELDS + DECIMAL_FIELDS],
        first_bad.alias("bad_field"),
        *[F.col(name).alias(f"raw_{name}") for name in INT_FIELDS + DECIMAL_FIELDS],
        F.when(blank, F.lit("blank"))
        .when(first_bad.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted")).alias("line_status"),
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The typed accepted lines: row_id, league, season, team_name and the 11 typed fields."""
    return classify_lines(lines).where(F.col("line_status") == "accepted").select(*TYPED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """One row per rejected line: row_id, league, field, the text found and a message."""
    classified = classify_lines(lines).where(F.col("line_status") == "rejected")
    raw_value = F.coalesce(*[
        F.when(F.col("bad_field") == name, F.col(f"raw_{name}")) for name in INT_FIELDS + DECIMAL_FIELDS
    ])
    expected = F.when(F.col("bad_field").isin(*DECIMAL_FIELDS), F.lit("a plain decimal number")) \
        .otherwise(F.lit("a whole number"))
    return classified.select(
        "row_id", "league", F.col("bad_field").alias("field"), raw_value.alias("value"),
        F.format_string("field %s: '%s' is not %s", F.col("bad_field"), raw_value, expected).alias("message"),
    )


def read_standings_files(spark, path: str, league: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read raw standings CSV files as text lines in the landed-lines layout.

    Every field is read as text (comma separated, one header row, no quoting,
    nothing trimmed) so that ``classify_lines`` can type and reject them;
    ``row_id`` numbers the lines and ``file_name`` records their file.
    """
    schema = ", ".join(f"{name} string" for name in FIELDS)
    raw = (spark.read.schema(schema).option("header", True).option("sep", ",").option("quote", "\u0000")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("encoding", encoding).option("mode", "PERMISSIVE").csv(path))
    return raw.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.lit(league).cast("string").alias("league"),
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("int").alias("line_number"),
        *FIELDS,
    )
