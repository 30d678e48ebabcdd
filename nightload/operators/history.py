"""Versions of keyed rows with the time that each was valid.

The open version of a key has no ``valid_to``.  A batch closes the versions that
it changes and opens new ones; versions already closed are copied as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.upsert import run_timestamp

VALIDITY = ["valid_from", "valid_to"]


def merge_versions(history: DataFrame, batch: DataFrame, key: str, columns: list[str], run_time: dt.datetime) -> DataFrame:
    """``history`` after a batch of unique keys, which may differ in ``columns``, at ``run_time``.

    NULL equals only NULL.  Keys that the batch lacks keep their open version,
    and an unchanged row adds none.
    """
    is_open, now = F.col("valid_to").isNull(), run_timestamp(run_time)
    stored = history.where(is_open).select(key, F.struct(*columns).alias("old"), F.lit(True).alias("known"), "valid_from")
    sent = batch.select(key, F.struct(*columns).alias("new"), F.lit(True).alias("sent"))
    both = stored.join(sent, key, "full_outer")
    changed = F.col("sent").isNotNull() & (F.col("known").isNull() | ~F.col("old").eqNullSafe(F.col("new")))
    ended = F.when(changed, now)
    old = F.when(F.col("known"), F.struct(F.col("old").alias("row"), "valid_from", ended.alias("valid_to")))
    new = F.when(changed, F.struct(F.col("new").alias("row"), now.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    versions = both.select(key, F.inline(F.array_compact(F.array(old, new)))).select(key, "row.*", *VALIDITY)
    return history.where(~is_open).select(versions.columns).unionByName(versions)
