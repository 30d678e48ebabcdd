"""Column expressions shared by every job: no Python UDF on the hot path."""

from nightload.functions.dates import iso_text, parse_mixed_date
from nightload.functions.numbers import (
    integer_part,
    is_numeric,
    is_whole,
    parse_decimal,
    round_money,
    strip_ws,
)
from nightload.functions.tokens import NULL_TOKENS, null_if_token
from nightload.functions.text import canonical_email, canonical_name, first_chars

__all__ = [
    "NULL_TOKENS",
    "canonical_email",
    "canonical_name",
    "first_chars",
    "integer_part",
    "is_numeric",
    "is_whole",
    "iso_text",
    "null_if_token",
    "parse_decimal",
    "parse_mixed_date",
    "round_money",
    "strip_ws",
]
