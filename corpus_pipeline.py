"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps, with the columns of
``documents``; the last returns the packed pieces. ``run`` writes each stage's result as
Parquet to the shared checkpoint folder and goes on from there, so that a lost
executor costs no earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, language, lines, packing, simhash, tokens
from marketlens.llm.common import checkpoint_folder
from marketlens.llm.queries import read, vocabulary


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; the others get the language found."""
    return language.keep_identified(docs, language.fit(docs))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that stand on many documents of one source."""
    cleaned = lines.drop_boilerplate(docs, "source")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences: those of a ``sequence_id`` in the order of ``offset``."""
    pieces = tokens.token_pieces(docs, vocabulary("word_bpe_49k.json"))
    return packing.pack(pieces.withColumnRenamed("id", "doc_id"))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = f"{checkpoint_folder(spark)}/corpus_pipeline-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
