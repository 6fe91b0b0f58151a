"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the
columns of ``docs``; the last returns the packed pieces. ``run`` writes every stage's result as
Parquet, so a lost executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.llm import decontamination, line_dedup, packing, quality, simhash
from brickwork.llm.common import held_out, read_table, sized, stored
from brickwork.llm.queries import GOOD
from brickwork.session import ensure_workers_import, work_dir


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def _apart(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``docs``, whose other columns can't clash with those it adds."""
    others = {c: f"other_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    done = step(docs.withColumnsRenamed(others))
    return done.select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality network rejects."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    net = quality.fit(docs, labels)
    return _apart(docs, lambda rows: quality.score(rows, net).where(F.col("score") >= GOOD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that repeat earlier ones, and documents of which nothing else is left."""
    return _measured(_apart(docs, lambda rows: line_dedup.remove_repeats(rows).where((F.col("n_removed") == 0) | (F.trim("text") != ""))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keeps one row: that with the smallest id.

    Rows without an id come last. Rows of one id are told apart by their text, so different
    texts with the same id, or with none, all stay; of rows with equal id and text one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = stored(simhash.near_duplicates(docs.select(key.alias("doc_id"), "text")).select("doc_id", "component_id"))
    copies = stored(groups.where("doc_id <> component_id").select("doc_id.*").distinct())
    repeated = stored(groups.where("doc_id = component_id").groupBy("doc_id.doc_id", "doc_id.text_hash").count().where("count > 1"))

    def among(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_hash"])

    kept = docs.join(sized(copies), among(copies), "left_anti")
    if repeated.isEmpty():
        return kept
    again = docs.join(sized(repeated), among(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(sized(repeated), among(repeated), "left_anti").unionByName(again)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages of benchmark items, and documents that consist of nothing else."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return _measured(_apart(docs, lambda rows: decontamination.remove_hits(rows, benchmark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    ensure_workers_import(spark)
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
