"""Hard negatives: for an anchor and each of its positives, the other labels' rows scoring just below.

A row's score is its inner product with the anchor.  Components are first rounded
down to a multiple of ``1 / SCALE``, so scores are exact integers.

Largest inner products become nearest neighbours by one more coordinate, which
gives all vectors the same length.  These points lie in cover trees: the
children of a node are further apart than their level's radius and cover the
node's points within it; points that have no company there share a leaf.  A node's covering radius bounds the scores inside it
from both sides.  A search takes the nodes with the highest bound first, skips those
outside its window of scores, and computes the exact scores in the leaves it reaches.

The tops of the trees are at most ``PIVOTS`` points, which send an anchor only to cells
that can hold an answer; each cell is split into blocks of about ``BLOCK`` rows,
which one task each holds as a tree.  Where vectors point evenly in all directions no
bound excludes much, and an anchor meets every block.

Defined results: rows with a null id, label or vector, or with a null or
non-finite component take no part, nor do vectors of another length than most; of
rows with the same id the one with the smallest label and vector counts; ties go to the smaller
id; scores beyond 64 bits become the largest or smallest such number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightload.llm.staging import staged

SCALE = 256
PIVOTS, BLOCK, LEAF = 1024, 8192, 64
#: A level's radius, as a share of the level's above it.
SHRINK = 0.8
#: A child covers ``GROUP`` points at least.  After ``TRIES`` centres with fewer, the
#: points left have no groups at this radius and share one leaf, whatever their number.
GROUP, TRIES = 16, 32
#: The smallest score, as SQL.
LEAST = "(-9223372036854775807L - 1)"
FOUND = "anchor_id long, tag int, id long, score long"
WINDOWS = "array<struct<tag: int, low: long, high: long>>"


def matrix(vectors: pa.ListArray) -> np.ndarray:
    return np.array(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """The vectors with one more coordinate, which makes each as long as ``reach``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))])


def score_bounds(query: np.ndarray, centres: np.ndarray, radii: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest score that points within ``radii`` of lifted ``centres`` can have."""
    size = np.sqrt((query**2).sum())
    if not size or not reach:
        return np.zeros(len(centres)), np.zeros(len(centres))
    scale = reach / size  # the query as long as the points
    away = np.sqrt(np.maximum(2 * reach**2 - 2 * scale * (centres[:, :-1] @ query), 0))
    near, far = np.maximum(away - radii, 0), np.minimum(away + radii, 2 * reach)
    slack = 1e-6 + 1e-9 * size * reach  # for what floating-point numbers round off
    return (reach**2 - far**2 / 2) / scale - slack, (reach**2 - near**2 / 2) / scale + slack


class CoverTree:
    """A cover tree over one block of labelled vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, reach: float):
        self.reach, points = reach, lifted(vectors, reach)
        centres, radii, self.children, self.leaves, order = [], [], [], {}, []
        waiting = [(np.arange(len(ids)), 0, np.inf, -1)]
        while waiting:
            own, centre, level, parent = waiting.pop()
            node, radius = len(centres), np.sqrt(((points[own] - points[centre]) ** 2).sum(axis=1)).max()
            centres.append(centre)
            radii.append(radius)
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if len(own) <= LEAF or not radius or not level:
                begin = sum(map(len, order[-1:])) + (self.leaves[self.last].start if order else 0)
                self.leaves[node], self.last = slice(begin, begin + len(own)), node
                order.append(own)
                continue
            level, lonely = SHRINK * min(level, radius), []
            while len(own) and len(lonely) < TRIES:
                near = ((points[own] - points[own[0]]) ** 2).sum(axis=1) <= level**2
                if near.sum() < GROUP:
                    lonely.append(own[near])
                else:
                    waiting.append((own[near], own[0], level, node))
                own = own[~near]
            if lonely:
                rest = np.concatenate([*lonely, own])
                waiting.append((rest, rest[0], 0, node))
        self.centres, self.radii = points[centres], np.array(radii)
        places = np.concatenate(order)
        self.ids, self.labels, self.vectors = ids[places], labels[places], vectors[places]
        if reach**2 >= 2**53:  # doubles no longer hold every score
            self.vectors = np.array([[int(x) for x in v] for v in self.vectors], object)

    def scores(self, leaf: int, query: np.ndarray) -> np.ndarray:
        own = self.vectors[self.leaves[leaf]]
        return own @ (query if own.dtype != object else np.array([int(x) for x in query], object))

    def search(self, anchor: int, label: int, query: np.ndarray, windows: list[dict], k: int, same: bool) -> Iterator[tuple]:
        """``anchor, tag, id, score`` of the ``k`` highest scores in each window, of the same label or of others."""
        least, most = score_bounds(query, self.centres, self.radii, self.reach)
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for window in windows:
            floor, top, best = window["low"], window["high"], []
            heap = [(-most[0], 0)]
            while heap and -heap[0][0] >= floor:
                node = heapq.heappop(heap)[1]
                for child in self.children[node]:
                    if most[child] >= floor and least[child] <= top:
                        heapq.heappush(heap, (-most[child], child))
                if node not in self.leaves:
                    continue
                if node not in known:
                    own = self.leaves[node]
                    right = ((self.labels[own] == label) == same) & (self.ids[own] != anchor)
                    known[node] = self.ids[own][right], self.scores(node, query)[right]
                ids, scores = known[node]
                inside = (scores >= floor) & (scores <= top)
                if inside.sum() > k:
                    inside &= scores >= np.partition(scores[inside], -k)[-k]
                if inside.any():
                    best = sorted([*best, *zip((-scores[inside]).tolist(), ids[inside].tolist(), strict=True)])[:k]
                    floor = -best[-1][0] if len(best) == k else floor
            yield from ((anchor, window["tag"], i, min(max(int(-s), -(2**63)), 2**63 - 1)) for s, i in best)


def usable(vectors: DataFrame) -> DataFrame:
    """``id, label, vector`` of the rows that take part, with whole components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where("id is not null and label is not null and vector is not null").where(finite)
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("id", "row.*")
    rows = staged(rows, "vectors")
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual.length if usual else 0))


class Forest:
    """The points of a table in blocks, each searched through a cover tree."""

    def __init__(self, points: DataFrame):
        """``points`` (id, label, vector) must be written already."""
        spark = points.sparkSession
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        count, longest = points.agg(F.count("*"), F.max(square)).first()
        self.reach = reach = float(np.sqrt(longest or 0)) * (1 + 1e-12)
        n = int(np.clip(count // BLOCK, 1, PIVOTS))
        sample = points.orderBy(F.xxhash64("id"), "id").limit(n).select("vector").collect()
        self.pivots = pivots = lifted(np.array([r.vector for r in sample], np.float64), reach) if sample else np.zeros((1, 1))
        shared = spark.sparkContext.broadcast(pivots)

        @F.arrow_udf("cell int, away double")
        def nearest(vectors: pa.Array) -> pa.Array:
            far = 2 * reach**2 - 2 * lifted(matrix(vectors), reach) @ shared.value.T if len(vectors) else np.zeros((0, 1))
            columns = pa.array(far.argmin(axis=1), pa.int32()), pa.array(np.sqrt(np.maximum(far.min(axis=1), 0)))
            return pa.StructArray.from_arrays(columns, ["cell", "away"])

        placed = staged(points.withColumn("place", nearest("vector")).select("id", "label", "vector", "place.*"), "cells")
        self.radii, self.blocks = np.zeros(len(pivots)), np.zeros(len(pivots), int)
        for row in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("away")).collect():  # PIVOTS rows at most
            self.radii[row.cell], self.blocks[row.cell] = row.away * (1 + 1e-6) + 1e-3, -(-row.n // (2 * BLOCK))
        split = F.get(F.array(*[F.lit(int(b)) for b in self.blocks]), F.col("cell"))
        self.points = placed.select(
            "cell", F.pmod(F.xxhash64("id"), split).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast(WINDOWS).alias("windows")
        )

    def search(self, asked: DataFrame, k: int, same: bool, home: bool = False) -> DataFrame:
        """``anchor_id, tag, id, score, rank``: the ``k`` highest scores in every window of each anchor.

        ``asked`` has ``id, label, vector, windows``.  ``home`` looks into the nearest cell only.
        """
        reach = self.reach
        shared = asked.sparkSession.sparkContext.broadcast((self.pivots, self.radii, self.blocks))

        @F.arrow_udf("array<struct<cell: int, blocks: int>>")
        def cells(vectors: pa.Array, windows: pa.Array) -> pa.Array:
            pivots, radii, blocks = shared.value
            out = []
            for query, own in zip(matrix(vectors) if len(vectors) else [], windows.to_pylist(), strict=True):
                least, most = score_bounds(query, pivots, radii, reach)
                useful = np.any([(most >= w["low"]) & (least <= w["high"]) for w in own], axis=0) & (blocks > 0)
                if home:
                    useful &= np.arange(len(pivots)) == np.where(blocks > 0, pivots[:, :-1] @ query, -np.inf).argmax()
                out.append([{"cell": int(c), "blocks": int(blocks[c])} for c in np.flatnonzero(useful)])
            return pa.array(out, pa.list_(pa.struct([("cell", pa.int32()), ("blocks", pa.int32())])))

        sent = asked.withColumn("to", F.explode(cells("vector", "windows"))).select(
            "to.cell", F.explode(F.sequence(F.lit(0), F.col("to.blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "id", "label", "vector", "windows"
        )

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The points of each block come first, then the anchors that are sent to it."""
            now, held, tree = None, [], None
            for batch in batches:
                keys = np.column_stack([np.array(batch.column(i)).astype(int) for i in range(3)])
                cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
                found = []
                for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                    if start == stop:
                        continue
                    part = batch.slice(start, stop - start)
                    ids, labels, vectors = np.array(part.column(3)), np.array(part.column(4)), matrix(part.column(5))
                    if now != (block := tuple(keys[start, :2])):
                        now, held, tree = block, [], None
                    if not keys[start, 2]:
                        held.append((ids, labels, vectors))
                        continue
                    tree = tree or CoverTree(*map(np.concatenate, zip(*held, strict=True)), reach)
                    for row in zip(ids.tolist(), labels.tolist(), vectors, part.column(6).to_pylist(), strict=True):
                        found += tree.search(*row, k, same)
                columns = [*zip(*found, strict=True)] or [()] * 4
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["anchor_id", "tag", "id", "score"])

        met = self.points.unionByName(sent).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id"))
        return met.mapInArrow(searched, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def percent(score: str, share: int, up: bool) -> Column:
    """A whole share of a score in hundredths, rounded up or down without leaving integers."""
    n = F.col(score).cast("decimal(38,0)") * share
    return (F.ceil(n / 100) if up else F.floor(n / 100)).cast("long")


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor (a row for which the SQL condition ``anchors`` on ``id`` holds) has as positives its
    ``positives`` highest-scoring other rows of the same label.  For each of them come the ``negatives`` highest-scoring
    rows of other labels with ``low`` to ``high`` percent of the positive's score.
    """
    rows = usable(vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector")))
    # of equal vectors of one label only the smallest ids can be answers
    copy = F.row_number().over(Window.partitionBy("vector", "label").orderBy("id"))
    forest = Forest(staged(rows.withColumn("copy", copy).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy"), "points"))
    asked = rows.where(anchors)
    anywhere = "array(named_struct('tag', 0, 'low', {}, 'high', 9223372036854775807L))"
    first = forest.search(asked.withColumn("windows", F.expr(anywhere.format(LEAST))), positives, same=True, home=True)
    reached = first.where(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), F.col("score").alias("reached"))
    near = asked.join(reached, "id", "left").withColumn("windows", F.expr(anywhere.format(f"coalesce(reached, {LEAST})"))).drop("reached")
    found = staged(forest.search(near, positives, same=True), "positives")
    window = F.struct(F.col("rank").alias("tag"), percent("score", low, True).alias("low"), percent("score", high, False).alias("high"))
    windows = found.select(F.col("anchor_id").alias("id"), window.alias("w")).where("w.low <= w.high").groupBy("id").agg(F.collect_list("w").alias("windows"))
    chosen = found.select("anchor_id", F.col("rank").alias("tag"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        forest.search(asked.join(windows, "id"), negatives, same=False)
        .join(chosen, ["anchor_id", "tag"])
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
