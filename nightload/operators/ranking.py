"""Exact ranks of values in a table of any size.

Equal values are counted first, so that each value is one row, and running
totals over ranges of values then tell how many rows lie below it.  No window
runs over the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.running import ranged, with_running


def rows_below(rows: DataFrame, value: str) -> DataFrame:
    """Each distinct ``value`` with ``below``, the number of rows that have a lower one (NULL is the lowest)."""
    counts = ranged(rows.groupBy(value).agg(F.count("*").alias("own")), [value], "ranks")
    return with_running(counts, [], [value], "up_to", F.col("own")).select(value, (F.col("up_to") - F.col("own")).alias("below"))


def with_score(rows: DataFrame, value: str, score: str, n: int, classes: int = 5) -> DataFrame:
    """Add ``score`` from 1 to ``classes``: the share of the ``n`` rows below the row's value.

    Equal values get equal scores, and the highest values the highest score.
    """
    scores = rows_below(rows, value).select(
        F.col(value).alias("_value"), (F.floor(F.col("below") * classes / n) + 1).cast("int").alias(score)
    )
    return rows.join(scores, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
