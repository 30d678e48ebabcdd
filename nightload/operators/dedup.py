"""Keep the first row per key in source order.

``dropDuplicates`` keeps an arbitrary row; here the first row in the
source-order columns is kept, so the choice depends only on the data,
never on partitioning.

Rows are shuffled by key before anything is sorted, so a task sorts one
shuffle partition and not all that it read.  The copies of a very frequent
key would then all land in one task.  A sketch of the keys finds such keys
first, and a small table of their first rows, which every task gets, tells
their later copies apart before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key with so many rows is frequent.
FREQUENT = 200_000


def frequent_firsts(rows: DataFrame, keys: list[str], order: list[str], frequent: int = FREQUENT) -> DataFrame:
    """``_first`` (the order columns of the first row) and the number of ``_rows`` of at most 100 very frequent keys.

    The sketch may name a key too many, which does no harm: what is said of each key is exact.
    """
    mark = F.xxhash64(*keys)
    top = rows.select(mark.alias("_mark")).agg(F.expr("approx_top_k(_mark, 100, 10000)").alias("_top"))
    marks = top.select(F.inline("_top").alias("_mark", "_n")).where(F.col("_n") >= frequent).select("_mark")
    return (
        rows.select(*keys, *order, mark.alias("_mark"))
        .join(F.broadcast(marks), "_mark")
        .groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    )


def with_later_copies(rows: DataFrame, keys: list[str], order: list[str], frequent: int = FREQUENT) -> DataFrame:
    """``rows`` with ``_later``, true for later copies of very frequent keys, and ``_rows`` of those keys."""
    firsts = F.broadcast(frequent_firsts(rows, keys, order, frequent))
    later = F.coalesce(F.struct(*order) != F.col("_first"), F.lit(False))
    return rows.join(firsts, keys, "left").withColumn("_later", later).drop("_first")


def keep_first(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    columns: list[str],
    copies: str | None = "copies",
    frequent: int = FREQUENT,
) -> DataFrame:
    """One row per ``key`` value with no NULL part: the row first in ``order``.

    ``order`` must have no ties within a key; ``columns`` are carried from
    the chosen row.  With ``copies`` the number of rows of the key is added
    under that name.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in columns if c not in order and c not in keys]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    rows = with_later_copies(df.where(present).select(*keys, *order, *carried), keys, order, frequent)
    dealt = rows.where(~F.col("_later")).drop("_later").repartition(*keys)
    if not copies:
        w = Window.partitionBy(*keys).orderBy(*order)
        return dealt.drop("_rows").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    out = dealt.groupBy(*keys).agg(
        F.min(F.struct(*order, *carried)).alias("_first"),
        F.coalesce(F.max("_rows"), F.count(F.lit(1))).alias(copies),
    )
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + carried], copies)
