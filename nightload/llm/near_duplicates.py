"""Near-duplicate documents by an inverted join over MinHash coordinates.

1. Documents with equal shingle sets become one class, so exact copies cost
   one row each.
2. Each class posts under its signature's (coordinate, value) pairs.  Links
   agree in at least m of the n coordinates, so two of them meet already in
   the rarest n - m + 1 pairs of each; the rest is never posted, above all not
   the pairs that very many documents share.
3. In every posting list the coordinates' collisions are counted, and what
   agrees often enough falls into one family.
4. Within a family, links are confirmed on the full shingle sets.

Long posting lists and large families are cut into blocks, and every pair of
blocks is a task's group of bounded size.  A group returns one edge for each
member that it links, never all pairs.

All tables here grow with the documents.  The joins ask for a shuffle on both
sides: a small file may hold very many rows, and a broadcast would pass them
through the driver.

Defined results: texts without words are linked with nothing and form a
component of their own; shorter texts than a shingle are one shingle; the
smallest id names a component.  A row without an id can't be named: it is
linked with nothing, has no component, and is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm.components import connected_components
from nightload.llm.staging import staged
from nightload.llm.words import shingles
from nightload.sources.tables import read_table

#: Coordinates of a signature.
COORDINATES = 32
#: Members of a block; a task's group holds two blocks.
BLOCK = 400
FACTORS = np.random.default_rng(8).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def matches_for(similarity: float) -> int:
    """The collisions that all but a few in 100,000 links of this similarity have."""
    return max(1, int(COORDINATES * similarity - 4.5 * (COORDINATES * similarity * (1 - similarity)) ** 0.5))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of the hashes under each of the coordinates' orders."""
    return np.array([(hashes * f).min() >> np.uint64(32) for f in FACTORS], np.uint32)


def signatures(df: DataFrame, words: int, text: str = "text") -> DataFrame:
    """Add ``sketch``: size and digest of the set of shingles, and its signature."""

    @F.arrow_udf("n long, digest binary, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            own = shingles((t.as_py() or b"").lower(), words)
            rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), signature(own).tobytes()) if len(own) else (0, None, None))
        n, digest, sign = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(sign, pa.binary())], ["n", "digest", "signature"])

    return df.withColumn("sketch", sketch(F.col(text).cast("binary")))


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's component, from a matrix of links."""
    found = np.full(len(linked), -1)
    for i in range(len(linked)):
        if found[i] < 0:
            found[i], edge = i, np.array([i])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (found < 0))
                found[edge] = i
    return found


def edges_in_groups(rows: DataFrame, link: Callable[[list], np.ndarray]) -> DataFrame:
    """Edges ``u, v`` between members of the same ``key`` that ``link`` finds linked.

    Takes ``key, id, value``; ``link`` gets a group's values and returns the
    matrix of links.  Each linked member has one edge, to its component's
    smallest id in the group.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(pairs: list) -> pa.RecordBatch:
            u, v = zip(*pairs, strict=True) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

        members = (m for b in batches for m in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True))
        pairs: list[tuple[int, int]] = []
        for _, group in groupby(members, key=lambda m: m[0]):
            own = [*group]
            if len(own) > 1:
                first = roots(link([value for _, _, value in own]))
                pairs += [(own[i][1], own[r][1]) for i, r in enumerate(first) if i != r]
            if len(pairs) > 50_000:
                yield out(pairs)
                pairs = []
        yield out(pairs)

    return rows.select("key", "id", "value").repartition("key").sortWithinPartitions("key", "id").mapInArrow(edges, "u long, v long")


def in_blocks(members: DataFrame, keys: DataFrame) -> DataFrame:
    """Give each member ``(group, id)`` the keys of the groups of two blocks that it belongs to.

    ``keys`` has ``group, size``.  A group of one block has one key.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    return (
        members.join(keys.where("size > 1").withColumn("blocks", blocks).hint("merge"), "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")
        .select(F.xxhash64("group", F.least("own", other), F.greatest("own", other)).alias("key"), "id")
    )


def collisions(least: int) -> Callable[[list], np.ndarray]:
    def link(signatures: list[bytes]) -> np.ndarray:
        own = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, COORDINATES)
        count = np.zeros((len(own), len(own)), np.uint8)
        for values in own.T:
            count += values[:, None] == values
        return count >= least

    return link


def similar_sets(words: int, percent: int) -> Callable[[list], np.ndarray]:
    def link(texts: list[bytes]) -> np.ndarray:
        sets = [shingles(t.lower(), words) for t in texts]
        sizes = np.array([len(s) for s in sets])
        values, which = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = np.bincount(which, minlength=len(values)) > 1
        column = np.cumsum(shared) - 1
        keep = shared[which]
        column, owner = column[which[keep]], owner[keep]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        cuts = np.searchsorted(column, np.arange(0, int(shared.sum()) + width, width))
        for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            has = np.zeros((len(sets), width), np.float32)
            has[owner[a:b], column[a:b] - n * width] = 1
            both += has @ has.T
        both = both.astype(np.int64)
        return 100 * both >= percent * (sizes[:, None] + sizes - both)

    return link


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the component of each document.

    Two documents are linked if their sets of ``words``-word shingles, A-Z
    in lower case, have a Jaccard similarity of ``percent`` hundredths or more.
    """
    texts = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = staged(signatures(texts, words).select("id", "sketch.*"), "sketches")
    first = F.min(F.struct("id", "n", "signature")).alias("first")
    with_id = sketches.where("n > 0 and id is not null")
    classes = staged(with_id.groupBy("digest").agg(first).select("digest", "first.*"), "classes")

    least = matches_for(percent / 100)
    coordinate = F.explode(F.sequence(F.lit(0), F.lit(COORDINATES - 1)))
    posted = classes.select("id", "signature", coordinate.alias("k")).select(
        "id", F.xxhash64("k", F.expr("substring(signature, 4 * k + 1, 4)")).alias("group")
    )
    lists = posted.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    prefix = F.slice("lists", 1, F.greatest(F.lit(0), F.size("lists") - least + 1))
    shared = posted.join(lists.hint("merge"), "group").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("size", "group"))).alias("lists"))
    rare = shared.select("id", F.explode(prefix).alias("list")).select("id", "list.group", "list.size")
    rare = staged(rare, "postings")
    sizes = rare.groupBy("group").agg(F.count("*").alias("size"))
    posts = in_blocks(rare.select("group", "id"), sizes).join(classes.select("id", F.col("signature").alias("value")).hint("merge"), "id")
    families = connected_components(edges_in_groups(posts, collisions(least)))
    families = staged(families.select(F.col("component").alias("group"), "id"), "families")

    sizes = families.groupBy("group").agg(F.count("*").alias("size"))
    members = texts.select("id", F.col("text").cast("binary").alias("value")).join(in_blocks(families, sizes).hint("merge"), "id")
    components = connected_components(edges_in_groups(members, similar_sets(words, percent)))

    named = classes.select("digest", "id").join(components.hint("merge"), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return sketches.join(named.hint("merge"), "digest", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles; the smallest id is kept."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
