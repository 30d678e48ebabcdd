"""Removal of passages that stand in more than one place.

A passage is ``WINDOW`` consecutive words.  All passages of the corpus are compared
without moving them all as text: consecutive windows that share their smallest hash of
``SEED`` words travel together, under that hash, as eight bytes each.  Equal windows
have equal smallest seeds, so they meet in one task, in hash order, and that
task needs to remember only the windows of the seed it is at.

The windows confirmed to recur go back to their documents.  Each shard of documents
compiles the texts of its recurring passages into an Aho-Corasick automaton
and streams its documents through it, which finds every occurrence.

Defined results: null texts have no words; texts shorter than a passage stay
whole; a passage repeated within one document counts as repeated, and every
occurrence goes, the first one included; kept words are joined by one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm.words import Words, mix
from nightload.sources.tables import read_table

WINDOW, SEED = 35, 8
#: Seeds in a window; also the most windows that travel in one row.
SEEDS = WINDOW - SEED + 1
#: Characters of the passages in one automaton, about; each takes some 50 bytes.
SHARD = 400_000


def least_seed(seeds: np.ndarray) -> np.ndarray:
    """The smallest of each ``SEEDS`` consecutive hashes."""
    least, width = seeds, 1
    while width < SEEDS:
        step = min(width, SEEDS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def travelling(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a text: smallest seed, first window, and where the next row begins."""
    words = Words(text)
    windows = words.runs(WINDOW)
    if not len(windows):
        return np.zeros(0, np.int64), np.zeros(1, np.int64), windows
    seeds = least_seed(words.runs(SEED))
    new = np.flatnonzero(np.concatenate(([True], seeds[1:] != seeds[:-1])))
    ends = np.append(new[1:], len(seeds))
    if (ends - new).max() > SEEDS:  # a seed that comes again and again
        new = np.concatenate([np.arange(a, b, SEEDS) for a, b in zip(new, ends, strict=True)])
    return seeds[new].view(np.int64), np.append(new, len(seeds)), windows


def windows_by_seed(texts: DataFrame) -> DataFrame:
    """``seed, id, start, windows``: the passages of ``id, text``, eight bytes each."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                seeds, ids, starts, sizes, windows = [], [], [], [np.zeros(1, np.int64)], []
                for row_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    own, bounds, hashes = travelling(text.as_py())
                    seeds.append(own)
                    ids.append(np.full(len(own), row_id, np.int64))
                    starts.append(bounds[:-1])
                    sizes.append(np.diff(bounds))
                    windows.append(hashes)
                offsets = np.cumsum(np.concatenate(sizes)) * 8
                blob = pa.py_buffer(np.concatenate(windows).tobytes())
                packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), blob])
                first = np.concatenate(starts).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(seeds)), pa.array(np.concatenate(ids)), pa.array(first), packed], ["seed", "id", "start", "windows"]
                )

    return texts.where("id is not null").select("id", "text").mapInArrow(rows, "seed long, id long, start int, windows binary")


def recurring(windows: DataFrame) -> DataFrame:
    """``id, start, bits``: bit n tells that window ``start + n`` stands in another place too."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # of the last seed so far: each distinct window, where it was first, and whether it was returned
        kept = [np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, bool)]
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            seeds, ids, starts = (batch.column(i).to_numpy() for i in range(3))
            packed = batch.column(3)
            blob = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
            sizes = np.array(pa.compute.binary_length(packed)) // 8
            row = np.repeat(np.arange(len(ids)), sizes)
            bit = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            key = mix(seeds.view(np.uint64))[row] ^ blob
            new = [key, ids[row], starts[row].astype(np.int64), bit, np.zeros(len(row), bool)]
            if seeds[0] == last:
                new = [np.concatenate(both) for both in zip(kept, new, strict=True)]
                row = np.concatenate((np.full(len(kept[0]), -1), row))
            _, first, which, count = np.unique(new[0], return_index=True, return_inverse=True, return_counts=True)
            again = (count > 1) | new[4][first]
            out = again[which] & ~new[4]
            own = [column[out] for column in new[1:4]]
            heads = np.flatnonzero(np.concatenate(([True], (np.diff(own[0]) != 0) | (np.diff(own[1]) != 0)))) if out.any() else np.zeros(0, np.int64)
            bits = np.bitwise_or.reduceat(1 << own[2], heads) if out.any() else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own[0][heads]), pa.array(own[1][heads].astype(np.int32)), pa.array(bits)], ["id", "start", "bits"])
            same = np.concatenate((seeds, [seeds[0]]))[row[first]] == seeds[-1]
            last = seeds[-1]
            kept = [column[first[same]] for column in new[:4]] + [again[same]]

    return windows.repartition("seed").sortWithinPartitions("seed").mapInArrow(found, "id long, start int, bits long")


def marked(words: Words, spans: list[dict]) -> np.ndarray:
    """The first words of the windows that ``spans`` names."""
    if not spans:
        return np.zeros(0, np.int64)
    starts, bits = (np.array([s[k] for s in spans], np.int64) for k in ("start", "bits"))
    at, bit = np.nonzero((bits[:, None] >> np.arange(SEEDS)) & 1)
    return np.unique(starts[at] + bit)


def passages(words: Words, windows: np.ndarray) -> set[str]:
    """Windows that together cover all the given ones: of each run the first, every 35th and the last."""
    if not len(windows):
        return set()
    heads = np.flatnonzero(np.concatenate(([True], np.diff(windows) > 1)))
    tails = np.append(heads[1:], len(windows)) - 1
    chosen = {n for a, b in zip(windows[heads].tolist(), windows[tails].tolist(), strict=True) for n in (*range(a, b, WINDOW), b)}
    return {f" {words.text(n, n + WINDOW).decode('latin-1')} " for n in chosen}


def covered(words: Words, automaton: ahocorasick.Automaton) -> np.ndarray:
    """Which words lie in a passage of the automaton."""
    text = " " + words.joined.decode("latin-1")
    ends = np.array([end for end, _ in automaton.iter(text)], np.int64)
    last = np.searchsorted(words.stops, ends)  # a match ends with the space after its last word
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - WINDOW + 1, 1)
    np.add.at(change, last + 1, -1)
    return np.cumsum(change[:-1]) > 0


def without(texts: list[bytes | None], spans: list[list[dict]]) -> Iterator[tuple[int, int, str]]:
    """Words, removed words and kept text of each document; one automaton for a shard of them."""
    shard: list[tuple[Words, bool]] = []
    phrases: set[str] = set()
    size = 0

    def done() -> Iterator[tuple[int, int, str]]:
        automaton = ahocorasick.Automaton()
        for phrase in phrases:
            automaton.add_word(phrase, 1)
        if phrases:
            automaton.make_automaton()
        for words, repeated in shard:
            gone = covered(words, automaton) if repeated else np.zeros(len(words), bool)
            kept = words.joined[:-1]
            if gone.any():
                kept = b" ".join(w for w, g in zip(kept.split(b" "), gone.tolist(), strict=True) if not g)
            yield len(words), int(gone.sum()), kept.decode()

    for text, own in zip(texts, spans, strict=True):
        words = Words(text)
        new = passages(words, marked(words, own or [])) - phrases
        shard.append((words, bool(own)))
        phrases |= new
        size += sum(map(len, new)) + len(words.joined) // 20
        if size > SHARD:
            yield from done()
            shard, phrases, size = [], set(), 0
    yield from done()


def drop_repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed`` to documents with unique ids."""
    texts = documents.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    spans = recurring(windows_by_seed(texts)).groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "bits")).alias("_spans"))

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [*without(texts.to_pylist(), spans.to_pylist())]
        columns = [*zip(*rows, strict=True)] or [()] * 3
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n_words", "n_removed", "kept_text"])

    # the documents with repeated passages have no bound on their number, so this is a shuffle at any size
    joined = documents.join(spans.hint("merge"), F.col(id).cast("long") == F.col("_id"), "left")
    cuts = joined.withColumn("_cut", cut(F.col(text).cast("binary"), "_spans"))
    return cuts.withColumns({c: F.col(f"_cut.{c}") for c in ("n_words", "n_removed", "kept_text")}).drop("_id", "_spans", "_cut")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left without its repeated passages, and a digest of that."""
    kept = drop_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
