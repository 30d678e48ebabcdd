"""The trie of conversation beginnings, with totals over every subtree.

A node of depth d stands for one sequence of d turns; its members are the
conversations that begin with it.  The trie shows what a model server or a
training run saves when shared beginnings are processed once.

A conversation's beginnings are told apart by 128 bits, which combine the
hashes of its turns and their places.  Subtree totals are rolled up in bands of
``BAND`` levels: a node adds its values to its ancestors inside its band only.
The tops of the bands form a trie with ``BAND`` times fewer levels, whose
totals are rolled up in the same way, and each completed top then adds its total
to the nodes of the band above it.  A trie of depth n thus takes about
log(n) / log(BAND) rounds, and no node meets more than ``BAND`` ancestors.

Defined results: null roles and texts count as empty; turns of equal number are
ordered by role and text, null numbers first; rows without a ``conv_id`` are
left out; no rows give no nodes.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.llm.staging import staged
from nightload.operators.running import ranged, with_running

BAND = 16
ORDER = ["conv_id", "turn", "role", "text"]
ROOT = "named_struct('a', 0L, 'b', 0L)"
VALUES = ["n_leaves", "saved_tokens"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` with the turns of each conversation numbered from 1.

    A long conversation is numbered by several tasks.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    return with_running(ranged(rows, ORDER, "turns"), ["conv_id"], ORDER, "place", F.lit(1)).drop("turn")


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars``: one row per conversation and turn."""
    rows = numbered_turns(turns)
    for side in "ab":
        turn = F.xxhash64(F.lit(side), "place", "role", "text")
        rows = with_running(rows.withColumn(f"turn_{side}", turn), ["conv_id"], ["place"], side, F.col(f"turn_{side}"), xor=True)
    before = [F.col(s).bitwiseXOR(F.col(f"turn_{s}")).alias(s) for s in "ab"]
    return rows.select(
        "conv_id", F.col("place").alias("depth"), F.struct("a", "b").alias("node"), F.struct(*before).alias("parent"),
        F.char_length("text").cast("long").alias("chars"),
    )  # the root itself has no row here


def subtree_totals(rows: DataFrame, values: DataFrame, depth: int) -> DataFrame:
    """Sum ``values`` (``node`` and VALUES) over the subtree of every node.

    ``rows`` holds ``conv_id, depth, node`` of every beginning, the root
    included, and ``depth`` is the largest depth.
    """
    band = Window.partitionBy("conv_id", F.floor(F.col("depth") / BAND)).orderBy("depth")
    paths = rows.withColumn("path", F.collect_list("node").over(band)).groupBy("node", "depth").agg(F.any_value("path").alias("path"))
    sums = [F.sum(v).alias(v) for v in VALUES]
    inside = values.join(paths, "node").select(F.explode("path").alias("node"), *VALUES).groupBy("node").agg(*sums)
    if depth < BAND:
        return inside
    inside = staged(inside, "band-totals")
    tops = rows.where(F.col("depth") % BAND == 0).withColumn("depth", (F.col("depth") / BAND).cast("long"))
    complete = subtree_totals(tops, inside.join(tops.select("node").distinct(), "node"), depth // BAND)
    # the band above a top: the path of the deepest node over it
    above = rows.where(F.col("depth") % BAND == BAND - 1).select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("over"))
    above = above.join(rows, ["conv_id", "depth"]).select("node", "over").distinct()
    upward = complete.join(above, "node").groupBy("over").agg(*sums).withColumnRenamed("over", "node")
    upward = upward.join(paths, "node").select(F.explode("path").alias("node"), *VALUES)
    return inside.unionByName(upward).groupBy("node").agg(*sums)


def digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    The ids stream through, so a node where very many conversations end is never held whole.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out = []
        for (a, b), ids in groupby(rows, key=lambda r: r[:2]):
            digest = hashlib.sha256(str(next(ids)[2]).encode())
            for _, _, conv_id in ids:
                digest.update(f",{conv_id}".encode())
            out.append({"a": a, "b": b, "ends_sha256": digest.hexdigest()})
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out)

    sorted_ends = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    found = sorted_ends.mapInArrow(digested, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``conv_id, turn, role, text``.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (code points
    that members share with an earlier one) over the subtree, and
    ``ends_sha256`` of the members that end here.  ``conversations`` may name
    more members by ``conv_id``, which have no turns.
    """
    steps = staged(beginnings(turns), "beginnings")
    members = steps.select("conv_id") if conversations is None else steps.select("conv_id").unionByName(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
    )
    zero = F.lit(0).cast("long")
    roots = members.distinct().select("conv_id", zero.alias("depth"), F.expr(ROOT).alias("node"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"), zero.alias("chars"))
    rows = staged(steps.unionByName(roots), "beginnings")
    nodes = rows.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"), F.min("chars").alias("chars")
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")).where("node is not null")
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    values = nodes.select("node", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = subtree_totals(rows.select("conv_id", "depth", "node"), values, rows.agg(F.max("depth")).first()[0] or 0)
    ends = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(totals, "node")
        .join(digests(ends), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *VALUES, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    )
