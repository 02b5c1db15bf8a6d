"""Ingest raw marketplace tables into typed tables.

Each table is typed by column name (extra columns ignored), time text is
parsed to ``timestamp_ntz`` (other text -> NULL, or a failure in strict mode
for seller-side times) and the result is written whole, replacing any earlier
output. Row counts and the numbers of unreadable times and numbers are collected while the
table is written (``DataFrame.observe``), so each table is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import unparsable_time, unreadable_number
from marketlens.sources.catalog import typed_columns
from marketlens.sources.schemas import RAW_SCHEMAS, TABLE_NAMES, TIME_COLUMNS

INGEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_written", T.LongType(), False),
    T.StructField("bad_timestamps", T.LongType(), False),
    T.StructField("bad_numbers", T.LongType(), False),
])


def table_name(file_stem: str, strip_tokens: tuple[str, ...] = ()) -> str:
    """Table name of an export: the stem with every strip token removed."""
    name = file_stem
    for token in strip_tokens:
        name = name.replace(token, "")
    return name


def bad_time_count(df: DataFrame, name: str):
    """Per-row count of present time texts that do not parse."""
    flags = [unparsable_time(F.col(c).cast("string")).cast("int")
             for c in TIME_COLUMNS.get(name, ())
             if not isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType))]
    return reduce(lambda a, b: a + b, flags) if flags else F.lit(0)


def bad_number_count(df: DataFrame, name: str):
    """Per-row count of present values in number columns that can't be read as such."""
    flags = [unreadable_number(F.col(f.name), f.dataType).cast("int")
             for f in (RAW_SCHEMAS[name].fields if name in RAW_SCHEMAS else ())
             if isinstance(f.dataType, T.NumericType) and df.schema[f.name].dataType != f.dataType]
    return reduce(lambda a, b: a + b, flags) if flags else F.lit(0)


def ingest_tables(spark: SparkSession, raw: dict[str, DataFrame], output_dir: str,
                  strip_tokens: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Type and write every table of ``raw`` as ``output_dir``/<table name>.parquet.

    The output folder can then serve as the data folder of every job (a job
    reads a Parquet file or a folder of part files alike), skipping text
    parsing.

    Returns one row per table: table_name, rows_read, rows_written,
    bad_timestamps, bad_numbers (values present in a number column that can't be read
    as its type). Nothing is dropped or de-duplicated. Tables other than the
    eight declared ones are written with the columns they were read with.
    """
    names = {}
    for stem in raw:
        name = table_name(stem, strip_tokens)
        if name in names.values():
            raise ValueError(f"two inputs map to table {name!r}")
        names[stem] = name
    results = []
    for stem, df in raw.items():
        name = names[stem]
        obs = Observation(f"ingest_{name}")
        # Tables without a declared schema are kept as they were read.
        columns = typed_columns(df, name, strict) if name in RAW_SCHEMAS else df.columns
        typed = (df.withColumns({"_bad_times": bad_time_count(df, name), "_bad_numbers": bad_number_count(df, name)})
                 .observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.coalesce(F.sum("_bad_times"), F.lit(0)).alias("times"),
                          F.coalesce(F.sum("_bad_numbers"), F.lit(0)).alias("numbers"))
                 .select(*columns))
        path = f"{output_dir.rstrip('/')}/{name}.parquet"
        typed.write.mode("overwrite").parquet(path)
        metrics = obs.get
        written = spark.read.parquet(path).count()
        results.append((name, int(metrics["rows"]), int(written), int(metrics["times"]), int(metrics["numbers"])))
    return spark.createDataFrame(results, INGEST_SCHEMA)


def ingest_parquet_catalog(spark: SparkSession, data_dir: str, output_dir: str,
                           strip_tokens: tuple[str, ...] = (), strict: bool = False,
                           names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Ingest the eight raw tables stored as ``data_dir``/<name>.parquet."""
    raw = {n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in names}
    return ingest_tables(spark, raw, output_dir, strip_tokens, strict)
