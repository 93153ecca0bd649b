"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay in generated code."""

from leaguelens.functions.columns import (
    confidence_text,
    hex_unescape,
    name_key,
    nz,
    parse_utc_timestamp,
    percent_whole,
    plain_decimal,
    season_label,
    season_start_year,
    strict_int,
    top_label_text,
)
