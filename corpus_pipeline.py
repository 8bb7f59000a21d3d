"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes all documents that the one before kept and returns documents
with the same columns, the last one their tokens. Stages are written as Parquet
and read again, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe, decontamination, minhash, suffixes, toxicity
from contrail.session import work_dir

#: Passages of more than 50 words must not repeat; so many bytes fit into any 51 ordinary words.
PASSAGE_BYTES = 240


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet")))


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.without_near_duplicates(docs)


def unrepeated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that stand more than once in the corpus.

    A character that a cut leaves incomplete goes with it.
    """
    kept = suffixes.without_repeats(docs, as_text=True, length=PASSAGE_BYTES)
    columns = {c: F.col("kept") if c == "text" else F.length("kept").cast("long") if c == "n_chars" else F.col("doc")[c] for c in docs.columns}
    return kept.select(*(value.alias(name) for name, value in columns.items()))


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokens = bpe.round_trip(docs.select("doc_id", "text"), bpe.read_ranks())
    return tokens.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", clean),
    ("near_duplicates", distinct),
    ("repeated_strings", unrepeated),
    ("benchmark_items", decontaminated),
    ("tokens", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; each result stays in the shared work folder."""
    target = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
