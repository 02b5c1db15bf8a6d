"""Read raw CSV exports of the marketplace tables.

An export folder holds one entry per table named ``<stem>.csv``: a single
file, or a folder of CSV part files as Spark writes them. Fields may hold
quoted line breaks (CR-LF included) and doubled quotes; several spellings
mean "missing". Every column is read as text and then typed by name, so
extra columns and any column order are accepted.

Quoted line breaks force whole-file parsing (a multi-line CSV file cannot be
split), so a large export should be written as many part files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.ingest import ingest_tables, table_name

# Text that the common CSV readers treat as a missing value (exact match).
NA_SPELLINGS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "inferSchema": "false", "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def list_exports(spark: SparkSession, folder: str) -> dict[str, str]:
    """Stem -> path of every ``*.csv`` entry directly inside ``folder``.

    Listing goes through Spark's file index (``binaryFile`` with the content
    column pruned), so any Hadoop-compatible store works.
    """
    root = folder.rstrip("/")
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
             .load(root).select("path"))
    bare = re.sub(r"^[a-zA-Z][\w+.-]*:/*", "/", root)
    rel = F.regexp_extract("path", "^.*?" + re.escape(bare) + "/([^/]+)", 1)
    entries = [r[0] for r in files.select(rel.alias("entry")).distinct().collect()]
    return {e[:-4]: f"{root}/{e}" for e in sorted(entries) if e.endswith(".csv")}


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """One export as text columns, with missing-value spellings turned NULL."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    return df.select(*[F.when(~F.col(c).isin(*NA_SPELLINGS), F.col(c)).alias(c)
                       for c in df.columns])


def read_csv_exports(spark: SparkSession, folder: str,
                     strip_tokens: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Every export of a folder, keyed by table name (stem without the strip
    tokens), as text columns. Two exports with one name are an error."""
    out = {}
    for stem, path in list_exports(spark, folder).items():
        name = table_name(stem, strip_tokens)
        if name in out:
            raise ValueError(f"two exports map to table {name!r}")
        out[name] = read_csv_table(spark, path)
    return out


def ingest_csv_exports(spark: SparkSession, folder: str, output_dir: str,
                       strip_tokens: tuple[str, ...] = (),
                       strict: bool = False) -> DataFrame:
    """Type and write every known table of a CSV export folder; report counts."""
    return ingest_tables(spark, read_csv_exports(spark, folder, strip_tokens), output_dir,
                         (), strict)
