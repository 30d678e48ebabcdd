"""Text helpers: truncation and canonical forms used to spot near-duplicates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def first_chars(c: Column, n: int) -> Column:
    """The first ``n`` Unicode characters (not bytes)."""
    return F.substring(c, 1, n)


def char_length(c: Column) -> Column:
    """Length in Unicode characters."""
    return F.char_length(c)


def canonical_email(c: Column) -> Column:
    """Surrounding whitespace removed, then lower-cased (full case mapping)."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def canonical_name(c: Column) -> Column:
    """NFC normalization, then surrounding whitespace removed, then lower case.

    Spark has no Unicode normalization function, so this is an Arrow-batched
    pandas UDF.  It is built here, inside the call, so that it is shipped to
    the executors by value.  Callers apply it to distinct values only.
    """

    def canonical(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: None if s is None else ud.normalize("NFC", s).strip().lower())

    return pandas_udf(canonical, T.StringType())(c)
