"""Writing result tables.

A result table is a Parquet folder under the session's output root. Writes
use overwrite mode: Spark's commit protocol stages task output and publishes
it at job commit, so a rerun after a stop replaces the table whole and never
appends to a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import output_root


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/marketlens/{name}"


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing any earlier run); read it back."""
    spark = df.sparkSession
    target = path or table_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
