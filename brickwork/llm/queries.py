"""Corpus jobs over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.llm import chat, decontamination, language_id, line_dedup, minhash, packing, quality, simhash, surrogates, token_counts, toxicity, whitening
from brickwork.llm.common import held_out, read_table, sized, stored

GOOD = 0.7
TOXIC = 0.5
LONG_DOCUMENT = 1024


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    net = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.score(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    models = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs, models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and its edited version, with their likeness.

    ``class_id`` is the smallest id among the document's near copies, itself included.
    """
    docs = read_table(spark, tables_dir, "documents")
    copies = minhash.near_copies(docs).where("class_id <> doc_id").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    compared = minhash.compare_edited(docs).join(sized(stored(copies)), "doc_id", "left")
    return compared.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they belong to."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    hits = decontamination.find_hits(docs, benchmark)
    n_hit = decontamination.words_hit(F.col("spans")).cast("long")
    return hits.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def render_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once from each participant's point of view."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def replace_personal_data(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with personal data replaced by surrogates that depend on ``key``."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "n_replaced")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_dedup.remove_repeats(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document with its nearest examples; a fifth of the labels is held out."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return toxicity.judge_documents(docs, labels.where(~apart)).select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the four whitened principal components.

    A deviation beyond the range of a long is null.
    """
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
