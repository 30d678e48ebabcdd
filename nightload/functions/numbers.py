"""Lenient number parsing of text cells.

A text is numeric when, after removing surrounding whitespace (spaces,
tabs, newlines), it is an optional sign, digits, and optionally a dot and
digits.  Exponents, comma decimals, currency signs and empty text are not
numeric.  Everything is a JVM-side column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"
# Whitespace removed around numbers: space, tab, newline, CR, form feed, VT.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column) -> Column:
    """Remove surrounding whitespace (space, tab, newline, CR, FF, VT)."""
    return F.btrim(c, F.lit(WHITESPACE))


def _stripped(c: Column, stripped: bool) -> Column:
    return c if stripped else strip_ws(c)


def is_numeric(c: Column, stripped: bool = False) -> Column:
    """True for numeric text, False for other text, NULL for NULL.

    With ``stripped=True`` the caller passes text already stripped, so a
    cell parsed by several rules is stripped once.
    """
    return F.regexp_like(_stripped(c, stripped), F.lit(NUMERIC_PATTERN))


def is_whole(c: Column, stripped: bool = False) -> Column:
    """True for numeric text without a non-zero fraction ('42', '42.00')."""
    return F.regexp_like(_stripped(c, stripped), F.lit(WHOLE_PATTERN))


def integer_part(c: Column, stripped: bool = False) -> Column:
    """The numeric value truncated toward zero, as bigint; NULL unless numeric.

    '42.9' gives 42 and '-0.5' gives 0.  The digits before the dot are
    cast, so a 13-digit id never goes through a narrow decimal.
    """
    s = _stripped(c, stripped)
    return F.when(is_numeric(s, True), F.substring_index(s, ".", 1).try_cast("bigint"))


def integer_key(c: Column, stripped: bool = False) -> tuple[Column, Column]:
    """A key for numeric text of any size: its whole part as bigint, and its digits where that is too small.

    The digits are '' for numbers of 64 bits; for larger ones the first part is 0.
    """
    whole = F.substring_index(_stripped(c, stripped), ".", 1)
    number = whole.try_cast("bigint")
    digits = F.when(number.isNull(), F.regexp_replace(whole, r"^\+?(-?)0*", "$1")).otherwise("")
    return F.coalesce(number, F.lit(0)), digits


def parse_decimal(c: Column, precision: int = 20, scale: int = 8, stripped: bool = False) -> Column:
    """The exact decimal value of numeric text, NULL for anything else."""
    s = _stripped(c, stripped)
    return F.when(is_numeric(s, True), s.try_cast(f"decimal({precision},{scale})"))


def or_largest(parsed: Column, c: Column, precision: int, scale: int = 0) -> Column:
    """``parsed``, or the largest decimal of this type where numeric text ``c`` is too large for it.

    A number beyond its column's range must fail a range check, which a NULL passes.
    """
    largest = F.lit("9" * (precision - scale)).cast(f"decimal({precision},{scale})")
    return F.when(is_numeric(c, True), F.coalesce(parsed, largest))


def round_money(c: Column, scale: int = 2) -> Column:
    """Round half-to-even to ``scale`` places (banker's rounding)."""
    return F.bround(c, scale)
