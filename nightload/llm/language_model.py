"""Log-probabilities of texts under a log-bilinear neural language model.

Words are counted over the whole corpus.  The most frequent ones form a class of their own,
the others share one with the words of the same ending.  The network predicts
a word's class from the two words before it; within its class a word is as likely as
its count says.

The log-bilinear network sums a matrix product of each context word's vector
and compares the sum with every class's vector.  It is trained in numpy by
noise-contrastive estimation on the counts of all class triples, whose number
is bounded by ``CLASSES`` to the third power whatever the corpus.  One batched matrix product then
gives the normalised log-probabilities of every class after every context.

The counts of the ``FREQUENT`` most frequent words are broadcast.  Those of all
other words stay distributed and join the texts by word.

Defined results: words are in lower case (A-Z); every text ends with an end token, so a
null or empty text is that token alone; a word that was never seen counts as one further word of its class.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm.staging import staged
from nightload.sources.tables import read_table

FREQUENT = 150_000
CLASSES, OWN = 96, 40
SIZE, STEPS, NOISE = 24, 250, 10
#: The end token; no word is empty.
END = b""
#: Added to every word's count.
ADDED = 0.1


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over a column ``text`` of bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > 300_000:
                    yield out()
                    counts.clear()
        yield out()

    return texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of the frequent words and the class of any word."""

    def __init__(self, frequent: list[tuple[bytes, int]], endings: list[bytes]):
        self.number = {w: i for i, (w, _) in enumerate(frequent)}
        own = [END, *[w for w, _ in frequent if w != END][: OWN - 1]]
        self.own = {w: i for i, w in enumerate(own)}
        self.ending = {e: OWN + i for i, e in enumerate(endings[: CLASSES - OWN - 1])}
        self.classes = np.array([self.class_of(w) for w, _ in frequent], np.int32)
        self.log_counts = np.log10([n + ADDED for _, n in frequent])

    def class_of(self, word: bytes) -> int:
        return self.own.get(word, -1) if word in self.own else self.ending.get(word[-2:], CLASSES - 1)

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Of each token the number (-1: not frequent) and the class; and the tokens that aren't frequent."""
        words = tokens(text)
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int32, len(words))
        classes = self.classes[numbers] if len(self.classes) else np.zeros(len(words), np.int32)
        at = np.flatnonzero(numbers < 0)
        rare = [words[i] for i in at]
        classes[at] = [self.class_of(w) for w in rare]
        return numbers, classes, rare


def triples(classes: np.ndarray) -> np.ndarray:
    """Each token's class with those of the two tokens before it, as one number; a text follows an end."""
    before = np.concatenate(([0, 0], classes)).astype(np.int64)
    return (before[:-2] * CLASSES + before[1:-1]) * CLASSES + before[2:]


def train(counts: np.ndarray) -> np.ndarray:
    """Log10-probabilities of a class after two others, from how often that happened.

    Both arrays have the shape (contexts, classes).
    """
    rng = np.random.default_rng(3)
    first, second = np.divmod(np.arange(CLASSES**2), CLASSES)
    total = max(1.0, counts.sum())
    seen, context = counts / total, counts.sum(axis=1, keepdims=True) / total
    noise = (counts.sum(axis=0) + 1) / (counts.sum() + CLASSES)
    weights = {
        "words": rng.normal(0, 0.1, (CLASSES, SIZE)), "near": np.eye(SIZE), "far": np.eye(SIZE) * 0.5,
        "classes": rng.normal(0, 0.1, (CLASSES, SIZE)), "bias": np.log(noise),
    }
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def scores() -> tuple[np.ndarray, np.ndarray]:
        sums = (weights["words"] @ weights["far"])[first] + (weights["words"] @ weights["near"])[second]
        return sums, sums @ weights["classes"].T + weights["bias"]

    for step in range(1, STEPS + 1):
        sums, score = scores()
        real = 1 / (1 + np.exp(np.clip(np.log(NOISE * noise) - score, -30, 30)))
        # data should be told from noise, and noise from data; the expectation over the noise is exact
        push = NOISE * context * noise * real - seen * (1 - real)
        back = push @ weights["classes"]
        by_far, by_near = back.reshape(CLASSES, CLASSES, -1).sum(axis=1), back.reshape(CLASSES, CLASSES, -1).sum(axis=0)
        slopes = {
            "words": by_far @ weights["far"].T + by_near @ weights["near"].T, "far": weights["words"].T @ by_far,
            "near": weights["words"].T @ by_near, "classes": push.T @ sums, "bias": push.sum(axis=0),
        }
        for k, slope in slopes.items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            weights[k] -= 0.05 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)
    score = scores()[1]
    score -= score.max(axis=1, keepdims=True)
    return (score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / math.log(10)


@dataclass
class Model:
    """What scoring needs: the counts of all words as a table, the rest in memory."""

    counts: DataFrame
    vocabulary: Vocabulary
    total: int
    distinct: int
    #: Log10-probability of a token's class after two others, less the log10 of the class's total count.
    table: np.ndarray


def learn(texts: DataFrame) -> Model:
    """Train on a column ``text`` of bytes."""
    counts = staged(word_counts(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    ending = F.expr("substring(word, greatest(1, octet_length(word) - 1), 2)").alias("ending")
    endings = counts.groupBy(ending).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(CLASSES).collect()
    vocabulary = Vocabulary(frequent, [bytes(r.ending) for r in endings])
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("int")
    def class_of(words: pa.Array) -> pa.Array:
        return pa.array([shared.value.class_of(w.as_py()) for w in words], pa.int32())

    sizes = np.full(CLASSES, ADDED)
    for row in counts.groupBy(class_of("word").alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[row["class"]] = row["n"] + ADDED * (row["words"] + 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                numbers, n = np.unique(triples(shared.value.read(text.as_py())[1]), return_counts=True)
                found[numbers] += n
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(found[at])], ["triple", "n"])

    seen = texts.select("text").mapInArrow(counted, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros(CLASSES**3)
    together[seen["triple"].to_numpy(np.int64)] = seen["n"]
    table = train(together.reshape(-1, CLASSES)) - np.log10(sizes)
    return Model(counts, vocabulary, total, distinct, table.astype(np.float32).ravel())


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Log10-probabilities of each text; takes ``id`` and ``text`` in bytes, ids being unique.

    ``base_score`` is that of a model which only counts words.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.vocabulary, model.table))
    kinds = {"n_tokens": pa.int64(), "n_frequent": pa.int64(), "counts": pa.float64(), "rest": pa.float64()}
    rare_kind = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))

    @F.arrow_udf("n_tokens long, n_frequent long, counts double, rest double, rare array<struct<word: binary, times: long>>")
    def read(texts: pa.Array) -> pa.Array:
        vocabulary, table = shared.value
        rows, rares = [], []
        for text in texts:
            numbers, classes, rare = vocabulary.read(text.as_py())
            frequent = numbers[numbers >= 0]
            rows.append((len(numbers), len(frequent), vocabulary.log_counts[frequent].sum(), table[triples(classes)].sum(dtype=np.float64)))
            rares.append([{"word": w, "times": n} for w, n in Counter(rare).items()])
        columns = [*zip(*rows, strict=True)] or [()] * 4
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)]
        return pa.StructArray.from_arrays([*arrays, pa.array(rares, rare_kind)], [*kinds, "rare"])

    found = staged(documents.select("id", read("text").alias("r")).select("id", "r.*"), "scores")
    rare = found.select("id", F.explode("rare").alias("w")).select("id", "w.*")
    known = rare.join(model.counts, "word", "left").groupBy("id").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_counts"),
    )
    counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    per_token = math.log10(model.total + ADDED * (model.distinct + 1))
    return found.drop("rare").join(known, "id", "left").select(
        "id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (counts - F.col("n_tokens") * per_token).alias("base_score"),
        (counts + F.col("rest")).alias("score"),
    )


def held_out(id: str) -> Column:
    """One tenth of the ids, by their CRC."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 10 == 0


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log-probability; one tenth of them is never learned from."""
    documents = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    scored = score(documents, learn(documents.where(~held_out("id"))))
    return scored.withColumnRenamed("id", "doc_id").select("doc_id", held_out("doc_id").alias("held_out"), *scored.columns[1:])
