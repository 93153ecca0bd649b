"""Scalar column functions: parsing, ratios, season labels and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Event-time text accepted as UTC: date, a space or 'T', time, optional
# fraction, optional 'Z' or '+00:00'.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|\+00:00)?\z"
EVENT_TIME_REWRITE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?\d*(?:Z|\+00:00)?\z"
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(divisor: ColumnOrName) -> Column:
    """The divisor, or 1 when it is 0, so that a zero divisor returns the numerator."""
    d = _col(divisor)
    return F.when(d == 0, F.lit(1)).otherwise(d)


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Read event-time text as a UTC timestamp; anything else, or an impossible date, is NULL.

    Accepts ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, an optional
    fraction (kept to microseconds) and an optional ``Z`` or ``+00:00``.
    One rewrite brings every accepted form to ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``,
    so the result does not depend on the session time zone.
    """
    t = _col(text)
    normalized = F.regexp_replace(t, EVENT_TIME_REWRITE, "$1 $2$3+00:00")
    return F.when(t.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")))


def strict_int(text: ColumnOrName) -> Column:
    """Whole-number text (optional minus, digits only, int range) as int; other text is NULL."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))


def plain_decimal(text: ColumnOrName, signed: bool = True) -> Column:
    """Plain decimal text (digits, optional fraction) as double; '-', 'n/a', 'NaN' or blanks are NULL."""
    t = _col(text)
    pattern = PLAIN_DECIMAL_PATTERN if signed else UNSIGNED_DECIMAL_PATTERN
    return F.when(t.rlike(pattern), t.try_cast("double"))


def season_label(start_year: ColumnOrName, offset: int = 0) -> Column:
    """2020 -> '2020/2021'; ``offset`` moves the label that many seasons ahead."""
    y = _col(start_year).cast("int") + F.lit(offset)
    return F.concat_ws("/", y.cast("string"), (y + 1).cast("string"))


def season_start_year(season: ColumnOrName) -> Column:
    """'2020/2021' -> '2020', as text."""
    return F.substring(_col(season), 1, 4)


def name_key(*parts: ColumnOrName) -> Column:
    """Lower-cased name parts joined by one blank; no trimming or accent folding; NULL if a part is."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(_col(p))
    return F.lower(F.concat(*pieces))


def hex_unescape(text: ColumnOrName) -> Column:
    r"""Decode ``\xNN`` escapes as UTF-8 bytes.

    ``%`` and ``+`` are protected first, every ``\xNN`` becomes ``%NN`` and the
    result is URL-decoded, which turns byte runs into UTF-8 text. Malformed
    input gives NULL.
    """
    protected = F.replace(F.replace(_col(text), F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(F.regexp_replace(protected, r"\\x([0-9A-Fa-f]{2})", "%$1"))


def confidence_text(probability: ColumnOrName) -> Column:
    """probability * 100, rounded half-even to one decimal, written with '%' (0.75 -> '75.0%')."""
    p = _col(probability)
    return F.when(p.isNotNull(), F.format_string("%.1f%%", F.bround(p * 100, 1)))


def percent_whole(probability: ColumnOrName) -> Column:
    """probability * 100 rounded half-even to a whole number."""
    return F.bround(_col(probability) * 100, 0).cast("int")


def top_label_text(prediction: ColumnOrName, n: int = 6) -> Column:
    """'Top 6' for a positive prediction, else 'Not Top 6'."""
    return F.when(_col(prediction) == 1, F.lit(f"Top {n}")).otherwise(F.lit(f"Not Top {n}"))
