"""Groups of rows linked directly or through others.

Every id points to smaller ones until all ids of a group point to its smallest
one.  In each round, an id hands its larger neighbours to the smallest id that it
knows, and then itself and its smaller neighbours.  Both steps are a minimum
and a join, so an id with very many links is reduced before the shuffle, and
a chain of n ids takes about log(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.session import work_dir


def _handed_over(links: DataFrame, larger: bool) -> DataFrame:
    """Link each id's larger (or smaller) neighbours, and itself, to the smallest id that it knows."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if larger else links
    known = both.toDF("id", "other")
    least = known.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
    moved = known.where("other > id") if larger else known
    pairs = moved.join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return pairs.unionByName(least.select(F.col("id").alias("high"), F.col("least").alias("low"))).where("high > low").distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """``id, root`` for every id that has a link to a smaller one, however many links lie between.

    ``links`` has two columns of ids; null ids and links from an id to itself
    count for nothing.  An id that is missing in the result is its own root.
    """
    spark, path, state = links.sparkSession, work_dir(links.sparkSession, "links"), None
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    for n in range(1_000):  # a safeguard: the rounds grow with the logarithm of the largest group
        links.write.parquet(f"{path}/{n}")
        links = spark.read.parquet(f"{path}/{n}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return links.toDF("id", "root")
        state, links = now, _handed_over(_handed_over(links, larger=True), larger=False)
    raise RuntimeError("the links did not settle")
