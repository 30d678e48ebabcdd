"""Running totals over a sorted table, however large one group or the table is.

A window over a group, or over the whole table, reads all its rows in one
task.  Here the rows are dealt out by ranges of their order instead
(:func:`ranged`), so that a large group is cut into parts.  A running total is
the one inside the part plus what earlier parts of the same group add up to.
Only the group at a part's beginning can have earlier parts, so these carried
values are at most one row per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightload.session import work_dir

PART = "_part"


def ranged(rows: DataFrame, order: list[str], purpose: str = "ranges") -> DataFrame:
    """``rows`` dealt out by ranges of ``order`` and written once, with the range's number as ``_part``.

    Rows that are equal in ``order`` share a part.
    """
    path = work_dir(rows.sparkSession, purpose)
    rows.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def with_running(parts: DataFrame, keys: list[str], order: list[str], name: str, value: Column, xor: bool = False) -> DataFrame:
    """Add ``name``: the sum (or exclusive or) of ``value`` over the rows up to this one.

    ``parts`` comes from :func:`ranged`, whose order begins with ``keys``; each
    value of ``keys`` has totals of its own, and no keys mean one total for all rows.
    """
    total = F.bit_xor if xor else F.sum
    parts = parts.withColumn("_value", value)
    inside = Window.partitionBy(PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys or [F.lit(0)]).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        parts.groupBy(PART, *keys)
        .agg(total("_value").alias("_total"))
        .withColumn("_carried", total("_total").over(before))
        .where(F.col("_carried").isNotNull())
        .select(PART, F.struct(F.lit(0), *keys).alias("_key"), "_carried")
    )
    own = F.col("_key").eqNullSafe(F.struct(F.lit(0), *keys))
    here, earlier = F.col(name), F.when(own, F.col("_carried")).otherwise(0)
    return (
        parts.withColumn(name, total("_value").over(inside))
        .join(F.broadcast(carried), PART, "left")
        .withColumn(name, here.bitwiseXOR(earlier) if xor else here + earlier)
        .drop("_value", "_key", "_carried")
    )
