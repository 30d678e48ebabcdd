"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every vertex links its larger
neighbours, then its smaller ones, to the smallest vertex it knows.  Each step
is an aggregate and a join on the vertex, so a vertex with very many edges is
reduced before the shuffle; the number of rounds grows with the logarithm of
the largest component.  Both sides of a join are shuffled, as edges that take
little room in a file may be too many for the driver to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.llm.staging import staged


def _star(edges: DataFrame) -> DataFrame:
    """Replace each edge (u, v), u > v, by (u, m) and (v, m); m: the least neighbour of u."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(least.hint("merge"), "u")
    return linked.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e")).select("e.u", F.col("e.m").alias("v"))


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``(id, component)`` for every id that has an edge; a component is named by its smallest id.

    Null ends and edges from an id to itself are no edges.
    """
    now = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct()
    now, before = staged(now, "edges"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = now.groupBy("u").agg(F.min("v").alias("m"))
        # larger neighbours of u go to the least of u's neighbours and u itself
        large = (
            both.where("v > u")
            .join(least.hint("merge"), "u", "left")
            .select(F.col("v").alias("u"), F.coalesce("m", "u").alias("v"))
            .distinct()
        )
        now = staged(_star(large).where("u > v").distinct(), "edges")
