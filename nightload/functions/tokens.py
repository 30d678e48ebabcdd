"""Missing-value tokens of CSV cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing, matched exactly (case-sensitive, untrimmed):
# the default missing-value markers of the pandas CSV reader.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the cell is one of the missing-value tokens (NULL stays NULL)."""
    return c.isin(list(tokens))


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL for a NULL cell or a missing-value token, the cell unchanged otherwise."""
    return F.when(~is_token(c, tokens), c)
