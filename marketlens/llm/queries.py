"""Corpus operators applied to whole tables: functions of (spark, data_dir).

``data_dir`` holds ``documents``, ``benchmark``, ``labels`` and ``conversations`` as Parquet.
Vocabulary files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (compression, decontaminate, language, language_model, lines, packing, quality, simhash,
                            tokens, toxicity)
from marketlens.llm.common import id_remainder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens.

    One row per piece of a document: where the piece starts in its document, its length, a
    checksum of its ids, and its place in a sequence.
    """
    pieces = tokens.token_pieces(read(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    sized = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(sized)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = read(spark, data_dir, "documents")
    model = language_model.fit(docs.where(id_remainder("doc_id", 7) != 2))
    return language_model.score(docs, model).select(
        F.col("id").alias("doc_id"), (id_remainder("id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read(spark, data_dir, "documents")
    model = language.fit(docs.where(id_remainder("doc_id", 3) != 1))
    return language.predict(docs, model).select(
        F.col("id").alias("doc_id"), (id_remainder("id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("similarity").alias("score"), "rejected")


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and how many were dropped."""
    cleaned = lines.drop_boilerplate(read(spark, data_dir, "documents").select("doc_id", "source", "text"), "source",
                                     dropped_col="lines_dropped")
    return cleaned.select("doc_id", "source", "text", "lines_dropped")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.fit(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return quality.score(docs, model).select(
        F.col("id").alias("doc_id"), (id_remainder("id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document's toxicity."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit(docs, read(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(F.col("id").alias("doc_id"), "severity", "p_toxic", "toxic")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items concerned."""
    docs = read(spark, data_dir, "documents")
    found = decontaminate.find_hits(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def judge_by_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, its compression ratio, and whether the quality rules keep it."""
    return compression.judge(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
