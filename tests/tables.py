"""Small raw tables built inside tests.

Rows are dicts; missing columns are NULL. Tables are written as Parquet into
a scratch folder laid out like a data folder, so jobs can read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.catalog import type_table
from marketlens.sources.schemas import RAW_SCHEMAS


def raw(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def typed(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return type_table(raw(spark, name, rows), name)


def write_folder(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every table of RAW_SCHEMAS (empty unless given) under ``folder``."""
    for name in RAW_SCHEMAS:
        raw(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
