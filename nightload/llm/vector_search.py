"""Nearest vectors by cosine, through an inverted multi-index.

Both halves of the unit vectors are quantised by a list of centroids each, so
a cell is a pair of centroids and a few hundred centroids make many thousands
of cells.  A query visits cells by the sum of its two distances, which a heap
brings in order, until they hold enough vectors, and the visited vectors are ranked by
their exact cosine.

Vectors of one first centroid lie together, in blocks of bounded size; a query is sent
once to each block that it visits, not to each cell.

Of equal vectors only those with the smallest ids can be among the nearest, so
only these are indexed.

Defined results: vectors that are null, zero, of another length than most, or hold a null
or a non-finite component take no part; ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightload.llm.staging import staged
from nightload.sources.tables import read_table

#: Vectors that the centroids are fitted to; every vector is indexed.
SAMPLE = 20_000
#: Share of all vectors that a query's cells hold together.  Vectors spread evenly
#: in all directions need this much to find 19 of 20 neighbours; clustered ones, far less.
VISITED = 0.4
#: Vectors in a block, at most about.
BLOCK = 20_000


def centroids(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` centres of the points, by a few rounds of k-means."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
    for _ in range(12):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=count)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each centre."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


class Index:
    """The centroids of both halves, and how many vectors each cell holds."""

    def __init__(self, sample: np.ndarray, cells_a_side: int):
        self.half = sample.shape[1] // 2
        units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.sides = [centroids(units[:, : self.half], cells_a_side), centroids(units[:, self.half :], cells_a_side)]
        self.sizes = np.zeros((cells_a_side, cells_a_side), np.int64)

    def near(self, vectors: np.ndarray) -> list[np.ndarray]:
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return [distances(units[:, : self.half], self.sides[0]), distances(units[:, self.half :], self.sides[1])]

    def visit(self, first: np.ndarray, second: np.ndarray, enough: int) -> dict[int, list[int]]:
        """The cells nearest to a query that hold ``enough`` vectors: second centroids by first one."""
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, held, cells = [(first[a[0]] + second[b[0]], 0, 0)], 0, {}
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            if size := int(self.sizes[a[i], b[j]]):
                cells.setdefault(int(a[i]), []).append(int(b[j]))
                held += size
            if j + 1 < len(b):
                heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
        return cells


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors of equal length as a matrix in double precision."""
    return np.array(vectors.flatten(), np.float64).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 2))


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` of the rows that can be compared."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = vectors.where(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.where(F.size("vector") == (lengths.length if lengths else 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding", visited: float = VISITED
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest other rows of ``vectors``.

    ``queries`` has the columns of ``vectors``; a row of ``vectors`` with a query's id is never its answer.
    """
    columns = [F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    points = usable(vectors.select(columns))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = staged(points.withColumn("copy", first).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    fitted = np.stack(sample["vector"]).astype(np.float64) if len(sample) else np.ones((1, 2))
    count = points.count()
    sides = int(np.clip((count / 3) ** 0.5, 1, min(1024, len(fitted))))
    enough = max(1000, int(visited * count))
    index = Index(fitted, sides)
    sc = vectors.sparkSession.sparkContext
    shape = sc.broadcast(index)

    @F.arrow_udf("first int, second int")
    def cell(batch: pa.Array) -> pa.Array:
        near = shape.value.near(matrix(batch)) if len(batch) else [np.zeros((0, 1))] * 2
        return pa.StructArray.from_arrays([pa.array(n.argmin(axis=1), pa.int32()) for n in near], ["first", "second"])

    entries = staged(points.withColumn("cell", cell("vector")).select("id", "vector", "cell.*"), "entries")
    for row in entries.groupBy("first", "second").count().collect():  # at most 1024 x 1024 cells
        index.sizes[row["first"], row["second"]] = row["count"]
    blocks = -(-index.sizes.sum(axis=1) // BLOCK)
    full = sc.broadcast(index)

    @F.arrow_udf("array<struct<first: int, blocks: int, seconds: array<int>>>")
    def visits(batch: pa.Array) -> pa.Array:
        near = full.value.near(matrix(batch)) if len(batch) else [[], []]
        cells = (full.value.visit(a, b, enough) for a, b in zip(*near, strict=True))
        kind = pa.list_(pa.struct([("first", pa.int32()), ("blocks", pa.int32()), ("seconds", pa.list_(pa.int32()))]))
        return pa.array([[{"first": i, "blocks": int(blocks[i]), "seconds": js} for i, js in c.items()] for c in cells], kind)

    split = F.get(F.array(*[F.lit(int(b)) for b in blocks]), F.col("first")) if blocks.max() > 1 else F.lit(1)
    held = entries.select(
        "first", F.pmod(F.xxhash64("id"), split).cast("int").alias("block"), F.lit(0).alias("query"), "id", "vector", F.array("second").alias("seconds")
    )
    asked = usable(queries.select(columns)).where(F.size("vector") == fitted.shape[1]).select("id", "vector", F.explode(visits("vector")).alias("v"))
    asked = asked.select(
        "v.first", F.explode(F.sequence(F.lit(0), F.col("v.blocks") - 1)).alias("block"), F.lit(1).alias("query"), "id", "vector", "v.seconds"
    )

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vectors come first, then the queries that visit it."""
        rows = (r for b in batches for r in zip(*(b.column(i).to_pylist() for i in range(6)), strict=True))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            own, out, ready = [], [], None
            for _, _, query, row_id, row_vector, seconds in group:
                if not query:
                    own.append((seconds[0], row_id, row_vector))
                    continue
                if not own:
                    continue
                if ready is None:
                    second, ids, own_vectors = (np.array(x) for x in zip(*own, strict=True))
                    ready = np.sqrt((own_vectors**2).sum(axis=1))
                visited_cells = np.zeros(sides, bool)
                visited_cells[seconds] = True
                at = np.flatnonzero(visited_cells[second] & (ids != row_id))
                asked_for = np.array(row_vector)
                # sums by row, so that equal vectors get equal scores
                scores = (own_vectors[at] * asked_for).sum(axis=1) / (ready[at] * np.sqrt((asked_for**2).sum()))
                best = np.lexsort((ids[at], -scores))[:k]
                out += zip([row_id] * len(best), ids[at][best].tolist(), scores[best].tolist(), strict=True)
            columns = [*zip(*out, strict=True)] or [()] * 3
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    met = held.unionByName(asked).repartition("first", "block").sortWithinPartitions("first", "block", "query", "id")
    found = met.mapInArrow(ranked, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = read_table(spark, base_dir, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 50 = 0"))
