"""Toxicity of texts by a support vector machine over a subsequence kernel.

The kernel of two words counts the three-letter subsequences that they share;
a letter skipped within one weighs it down, so ``id-iot`` and ``i.d.i.o.t`` stay close to
``idiot``.  Nystroem landmarks turn a word into its kernel values with a fixed
list of words, and a linear machine separates those.  As the kernel is a sum
over subsequences, the trained machine is one table of their weights.

Labels belong to texts, not to words: a sentence is as toxic as its worst
word, and a text as its worst sentence.  So training alternates between choosing the
word that speaks most for each toxic text's label, and separating those words from all
words of the clean texts.

Defined results: a null or empty text scores as the mildest text; letters that
stand alone in a row are read as one word too; with labels of one kind only,
every text gets that label's score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.sources.tables import read_table

#: Labelled texts of each kind to learn from, at most, and their longest text in characters.
SAMPLE, SAMPLE_CHARS = 2000, 20_000
WIDTH, SYMBOLS, DECAY, LANDMARKS = 16, 64, 0.6, 300
#: Distances between the three letters of a subsequence.
STEPS = [(1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)]
SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def words_of(text: str) -> set[str]:
    """The distinct words in lower case; long ones in overlapping pieces, spelled ones also joined."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(run.split()) for run in SPELLED.findall(text))
    for word in [w for w in words if len(w) > WIDTH]:
        words.remove(word)
        words.update(word[i : i + WIDTH] for i in range(0, len(word) - WIDTH // 2, WIDTH // 2))
    return words


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number and weight of each word's three-letter subsequences; weight 0: none."""
    points = np.array(words, f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)
    letter = (points >= 97) & (points <= 122)
    symbols = np.where(letter, points - 96, np.where(points >= 128, 27 + points % (SYMBOLS - 27), 0)).astype(np.int32)
    numbers, weights = [], []
    for a, b in STEPS:
        n = WIDTH - a - b
        x, y, z = symbols[:, :n], symbols[:, a : a + n], symbols[:, a + b :]
        numbers.append((x * SYMBOLS + y) * SYMBOLS + z)
        weights.append(np.float32(DECAY ** (a + b - 2)) * ((x > 0) & (y > 0) & (z > 0)))
    numbers, weights = np.concatenate(numbers, axis=1), np.concatenate(weights, axis=1).astype(np.float32)
    return numbers, weights / np.maximum(1e-6, np.sqrt((weights**2).sum(axis=1, keepdims=True)))


@dataclass
class Machine:
    """Weights of subsequences, and how a text's worst word becomes a probability."""

    table: np.ndarray
    slope: float
    shift: float

    def words(self, words: list[str]) -> np.ndarray:
        parts = (subsequences(words[i : i + 5000]) for i in range(0, len(words), 5000))
        return np.concatenate([np.einsum("ij,ij->i", self.table[n], w) for n, w in parts]) if words else np.zeros(0)

    def worst(self, texts: list[str]) -> np.ndarray:
        """The value of each text's worst word; -9 without words."""
        own = [words_of(t) for t in texts]
        words = [*set().union(*own)]
        value = dict(zip(words, self.words(words).tolist(), strict=True))
        return np.array([max(map(value.__getitem__, w), default=-9.0) for w in own])

    def texts(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.shift, -30, 30)))


class Landmarks:
    """Kernel values with fixed words, in the space that these span."""

    def __init__(self, marks: list[str]):
        numbers, weights = subsequences(marks)
        self.known = np.unique(numbers[weights > 0])
        self.features = self.dense(numbers, weights)
        values, vectors = np.linalg.eigh(self.features @ self.features.T)
        self.to_space = vectors / np.sqrt(np.maximum(values, 0.05))

    def dense(self, numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weights of the subsequences that the landmarks have, a row for each word."""
        columns = np.minimum(np.searchsorted(self.known, numbers), len(self.known) - 1)
        there = (self.known[columns] == numbers) * weights
        cells = np.arange(len(numbers))[:, None] * len(self.known) + columns
        return np.bincount(cells.ravel(), there.ravel(), len(numbers) * len(self.known)).reshape(len(numbers), -1).astype(np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        parts = [self.dense(*subsequences(words[i : i + 500])) @ self.features.T for i in range(0, len(words), 500)]
        return np.concatenate(parts) @ self.to_space

    def table(self, w: np.ndarray) -> np.ndarray:
        """The weight of every subsequence in a linear machine ``w``."""
        out = np.zeros(SYMBOLS**3, np.float32)
        out[self.known] = (self.to_space @ w) @ self.features
        return out


def separate(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(15):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        w, old = np.linalg.solve(a.T @ x[inside] + np.eye(len(w)), a.T @ y[inside]), w
        if np.allclose(w, old, atol=1e-5):
            break
    return w


def train(toxic: list[str], clean: list[str], rounds: int = 6) -> Machine:
    """Learn from toxic and clean texts."""
    table = np.zeros(SYMBOLS**3, np.float32)
    if not toxic or not clean:
        return Machine(table, 0.0, 5.0 if toxic else -5.0)
    bags = [sorted(words_of(t)) for t in toxic]
    seen = Counter(w for t in clean for w in words_of(t))
    said = Counter(w for b in bags for w in b)
    mild = sorted(seen)
    # a word speaks for the label if toxic texts share it and clean ones don't
    speaks = {w: np.log(n) - 3 * np.log1p(seen[w]) for w, n in said.items()}
    against = [mild[i] for i in np.random.default_rng(4).permutation(len(mild))[:3000]]
    value = dict.fromkeys(said, 0.0)
    for _ in range(rounds):
        witness = Counter(max(b, key=lambda w: speaks[w] + value[w]) for b in bags if b)
        worst = [w for w, n in witness.most_common() if speaks[w] > 0 or len(toxic) < 50]
        marks = Landmarks([*dict.fromkeys([*worst[: LANDMARKS // 2], *against[-LANDMARKS // 2 :]])])
        y = np.array([1.0] * len(worst) + [-1.0] * len(against))
        cost = np.array([10.0 + witness[w] for w in worst] + [10.0] * len(against))
        w = separate(marks.of([*worst, *against]), y, cost)
        machine = Machine(marks.table(w[:-1]), 1.0, w[-1])
        hardest = np.argsort(-machine.words(mild), kind="stable")[:1500]
        against = [*dict.fromkeys([*against, *(mild[i] for i in hardest)])]
        value = dict(zip(said, machine.words([*said]).tolist(), strict=True))
    yes, no = np.sort(machine.worst(toxic)), np.sort(machine.worst(clean))
    # a score of 0.5 lies where the fewest training texts, of equally many kinds, are on the wrong side
    cuts = np.unique(np.concatenate([yes, no, [0.0]]))
    middle = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    wrong = np.searchsorted(yes, middle) / len(yes) + 1 - np.searchsorted(no, middle) / len(no)
    best = middle[np.isclose(wrong, wrong.min())]
    return Machine(machine.table, 8.0, -4.0 * (best.min() + best.max()))


def learn(documents: DataFrame, labels: DataFrame) -> Machine:
    """Train on up to ``SAMPLE`` texts of each label, chosen by a hash of their ids.

    Takes ``doc_id, text`` and ``doc_id, toxic``.
    """
    texts: list[list[str]] = []
    for toxic in (1, 0):
        chosen = labels.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
        ids = [r.doc_id for r in chosen.collect()]
        own = documents.where(F.col("doc_id").isin(ids) & (F.length("text") <= SAMPLE_CHARS)).select("doc_id", "text")
        texts.append([r.text for r in sorted(own.collect())])
    return train(*texts)


def score(df: DataFrame, machine: Machine, text: str = "text") -> Column:
    """A column with the toxicity of each text, from 0 to 1."""
    shared = df.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = (texts[i : i + 500] for i in range(0, len(texts), 500))
        return pa.array(np.concatenate([shared.value.texts([t or "" for t in p.to_pylist()]) for p in parts]) if len(texts) else [], pa.float64())

    return scores(F.col(text))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity; one fifth of the ids, by their CRC, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    machine = learn(documents, read_table(spark, base_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score(documents, machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
