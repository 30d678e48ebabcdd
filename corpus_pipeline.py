"""From raw documents to token ids: the stages of a training corpus.

Each stage takes what the stage before it kept, and all but the last return
the columns of ``documents``.  Between two stages the documents are written as
Parquet to the folder that the cluster shares, so a lost executor repeats one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm import bpe, decontamination, line_dedup, near_duplicates, toxicity
from nightload.llm.staging import staged
from nightload.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, trained on the labelled ones, finds toxic."""
    machine = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(docs, machine) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line in its first place only; a document left without any text goes."""
    kept = line_dedup.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one of the smallest id, of each group of near duplicates; those without an id stay."""
    first = near_duplicates.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first.hint("merge"), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return docs.where(F.size(decontamination.passages("text", read_table(spark, sf_dir, "benchmark"))) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    vocabulary = bpe.read_tokenizer()
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    ids = F.col("coded.token_ids")
    return bpe.encode_and_decode(texts, vocabulary).select(
        "doc_id", "lang", "source", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), ids, (F.col("coded.decoded") == F.col("text")).alias("intact")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
