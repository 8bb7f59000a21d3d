"""Jobs over the corpus tables: ``job(spark, root)`` reads ``<root>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    alignment,
    bpe,
    chat,
    decontamination,
    embeddings,
    fingerprints,
    language,
    minhash,
    negatives,
    pages,
    suffixes,
    toxicity,
    urls,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token ids and their decoding, as counts and digests."""
    return bpe.round_trip(table(spark, root, "documents").select("doc_id", "text"), bpe.read_ranks()).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles are alike, and the one of each to keep."""
    return minhash.near_duplicate_groups(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that occur twice are removed."""
    return suffixes.without_repeats(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth of ids that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones that are not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, root, "labels").where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def benchmark_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that is there."""
    found = decontamination.contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the labelled ones that are not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_spans")


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """What each conversation's tokens say once they are read back from the prefix trees."""
    ranks = bpe.read_ranks()
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.conversations(chat.prefix_trees(messages, ranks), ranks).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def judged_pages(table: DataFrame, rules: Sequence[urls.Rule]) -> DataFrame:
    """Whether to keep each page, by rules and by what its host's path templates learn from them."""
    return urls.judge(table.select("page_id", "url"), rules).select("page.page_id", "host", "path", "rule", "verdict", "template")


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article of each page without what its host puts around it."""
    return pages.main_text(table(spark, root, "pages")).select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors that point almost the same way, whatever their labels."""
    return embeddings.near_duplicate_vectors(table(spark, root, "embeddings"))


def fingerprinted_edits(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and of edited versions, and how alike they are.

    ``versions`` has, for each ``doc_id``, its ``text``, an ``edited`` one, and the
    ``next_id`` of another document to compare with.
    """
    compared = fingerprints.with_fingerprint(fingerprints.with_fingerprint(versions), "edited", "edited_fingerprint").select(
        "doc_id", "next_id", fingerprints.n_chars("fingerprint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint")
    others = fingerprints.with_fingerprint(docs.select(F.col("doc_id").alias("next_id"), "text"), into="next_fingerprint").drop("text")
    compared = compared.join(others, "next_id")
    for other, name in (("edited_fingerprint", "near_edited"), ("next_fingerprint", "near_next")):
        compared = fingerprints.with_likeness(compared, "fingerprint", other, name)
    return compared.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Vectors of other labels that score almost as high as the positives of every fiftieth vector."""
    rows = negatives.coded(vectors, "vec_id", "embedding", "label")
    return negatives.hard_negatives(rows, rows.where(F.col("id") % 50 == 0))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common their links are."""
    docs = alignment.aligned(table(spark, root, "documents").select("doc_id", "text"), alignment.read_vocabularies())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_link_totals(docs.withColumn("groups_sha256", digest).drop("text", "groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
