"""Documents that hold passages of benchmark items.

Windows as long as an item get a SimHash fingerprint of their five-word
shingles.  Fingerprints within ``RADIUS`` bits of an item's agree with it in
one of eight bytes up to ``RADIUS // 8`` bits, so a table of each byte's
neighbours finds them all.  The Jaccard similarity of the shingles then
decides, once with a lower weight for shingles that several of all item texts share
and once with equal weights; the higher one counts.  So an item is found by what is its
own, and a near copy of it also if most of its text stands in other items too.
Each of the two has its own fingerprints.

A window can only be similar to an item if they share a shingle, so windows
are laid where the document has a shingle of an item, aligned with it.

Defined results: texts are compared in lower case (A-Z) and by words; a text of
fewer than five words is one shingle, so an item as short is found as a whole text only, not in each text
that happens to say it; null and empty texts match nothing; of an item
found several times in a document, the first best window is returned.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm.words import Words
from nightload.sources.tables import read_table

SHINGLE = 5
#: Bits that the fingerprints of texts of similarity 0.8 differ in: 10 on average, over 20 once in 5,000 times.
RADIUS = 20
#: Items searched in one pass over the documents; more items take more passes.
ITEMS = 10_000
FILTER_BITS = np.uint64((1 << 22) - 1)
FOUND = "array<struct<item_id: long, start: int, words: int, similarity: double>>"


def shingle_runs(words: Words) -> np.ndarray:
    return words.runs(min(SHINGLE, len(words))) if len(words) else np.zeros(0, np.uint64)


@dataclass
class Item:
    item_id: int
    words: int
    shingles: np.ndarray


class Benchmark:
    """Some of the items, indexed by shingle and by bytes of their fingerprints.

    ``shared`` has the weights of shingles that several item texts have, those of other parts included.
    """

    def __init__(self, rows: list[tuple[int, bytes]], shared: dict[int, float]):
        texts = [(item_id, Words(text.lower())) for item_id, text in rows]
        self.items = [Item(item_id, len(w), shingle_runs(w)) for item_id, w in texts if len(w)]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for n, item in enumerate(self.items):
            for at, shingle in enumerate(item.shingles.tolist()):
                self.places.setdefault(shingle, []).append((n, at))
        self.weight = shared
        known = np.fromiter(self.places, np.uint64, len(self.places))
        self.maybe = np.zeros(int(FILTER_BITS) + 1, bool)
        self.maybe[known & FILTER_BITS] = True
        flips = [sum(1 << b for b in c) for k in range(RADIUS // 8 + 1) for c in combinations(range(8), k)]
        self.near: dict[tuple[int, int, int], list[int]] = {}
        self.prints = [self.fingerprints(item.shingles) for item in self.items]
        for n, both in enumerate(self.prints):
            for kind, own in enumerate(both):
                for block, byte in enumerate(own.to_bytes(8, "little")):
                    for flip in flips:
                        self.near.setdefault((kind, block, byte ^ flip), []).append(n)

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        return np.array([self.weight.get(s, 1.0) for s in shingles.tolist()])

    def fingerprints(self, shingles: np.ndarray) -> list[int]:
        """Each bit is the majority of that bit over the distinct shingles, first by weight, then by number."""
        shingles = np.unique(shingles)
        bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.stack([self.weights(shingles), np.ones(len(shingles))]) @ (bits * 2.0 - 1.0)
        return [int.from_bytes(np.packbits(v > 0, bitorder="little").tobytes(), "little") for v in votes]

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        both, either = np.intersect1d(a, b), np.union1d(a, b)
        return float(max(self.weights(both).sum() / self.weights(either).sum(), len(both) / len(either)))

    def found_in(self, text: bytes, least: float) -> list[dict]:
        words = Words(text.lower())
        runs = shingle_runs(words)
        hits = np.flatnonzero(self.maybe[runs & FILTER_BITS])
        windows: dict[tuple[int, int], set[int]] = defaultdict(set)
        for at in hits.tolist():
            for n, place in self.places.get(int(runs[at]), ()):
                windows[self.items[n].words, max(0, min(at - place, len(words) - self.items[n].words))].add(n)
        best: dict[int, dict] = {}
        for (size, start), aligned in sorted(windows.items()):
            own = runs[start : start + max(1, size - SHINGLE + 1)]
            prints = self.fingerprints(own)
            near = {
                n
                for kind, print_ in enumerate(prints)
                for block, byte in enumerate(print_.to_bytes(8, "little"))
                for n in self.near.get((kind, block, byte), ())
                if n in aligned and (self.prints[n][kind] ^ print_).bit_count() <= RADIUS
            }
            for n in near:
                item, similarity = self.items[n], self.similarity(own, self.items[n].shingles)
                if similarity >= least and (item.item_id not in best or similarity > best[item.item_id]["similarity"]):
                    best[item.item_id] = {"item_id": item.item_id, "start": start, "words": min(size, len(words)), "similarity": similarity}
        return [best[i] for i in sorted(best)]


def shared_shingles(items: DataFrame) -> dict[int, float]:
    """The weight of each shingle that several different texts of ``items`` have: 1 / their number."""

    @F.arrow_udf("array<long>")
    def runs(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_runs(Words(t.as_py().lower())).view(np.int64).tolist() for t in texts], pa.list_(pa.int64()))

    texts = items.select(runs("text").alias("runs")).distinct().select(F.explode(F.array_distinct("runs")).alias("shingle"))
    return {r.shingle % 2**64: 1 / r["count"] for r in texts.groupBy("shingle").count().where("count > 1").collect()}


def passages(text: str | Column, items: DataFrame, least: float = 0.8) -> Column:
    """A column: the benchmark items found in each text, with place and similarity.

    ``items`` has ``item_id, text``.  They are broadcast in parts of
    ``ITEMS`` items, so their number has no limit and doesn't change what is found.
    """
    known = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    parts = max(1, -(-known.count() // ITEMS))
    shared = shared_shingles(known)
    sc = items.sparkSession.sparkContext

    def search(part: int) -> Column:
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        benchmark = sc.broadcast(Benchmark(sorted((r.item_id, bytes(r.text)) for r in rows), shared))

        @F.arrow_udf(FOUND)
        def found(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("words", pa.int32()), ("similarity", pa.float64())]))
            return pa.array([benchmark.value.found_in(t.as_py() or b"", least) for t in texts], kind)

        return found(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))

    return F.concat(*[search(part) for part in range(parts)]) if parts > 1 else search(0)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it begins."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", passages("text", read_table(spark, base_dir, "benchmark")).alias("found"))
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
