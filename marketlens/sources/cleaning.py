"""Clean copies of the raw tables that fit together.

Repeated rows collapse into one. Rows with a time that can't be read, or that refer to
a row missing from the clean tables, are set aside with their reasons. Parents are
cleaned first, so an order that is set aside takes its items, payments and reviews with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import parse_time, unparsable_time
from marketlens.sources.schemas import TIME_COLUMNS

# Table and the columns that must lead to a clean row: column -> (parent table, its column).
# Parents stand before the tables that refer to them.
REFERENCES: dict[str, dict[str, tuple[str, str]]] = {
    "customers": {},
    "sellers": {},
    "products": {},
    "product_category_name_translation": {},
    "geolocation": {},
    "shop_orders": {"customer_id": ("customers", "customer_id")},
    "order_items": {"order_id": ("shop_orders", "order_id"), "product_id": ("products", "product_id"),
                    "seller_id": ("sellers", "seller_id")},
    "order_payments": {"order_id": ("shop_orders", "order_id")},
    "order_reviews": {"order_id": ("shop_orders", "order_id")},
}

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False), T.StructField("rows_read", T.LongType(), False),
    T.StructField("repeated_rows", T.LongType(), False), T.StructField("quarantined_rows", T.LongType(), False),
    T.StructField("clean_rows", T.LongType(), False)])


def typed_time(rows: DataFrame, column: str) -> Column:
    """A time column parsed from text, or as it is where it has been parsed before."""
    text = isinstance(rows.schema[column].dataType, T.StringType)
    return parse_time(column) if text else F.col(column).cast("timestamp_ntz")


def with_reasons(rows: DataFrame, name: str, clean: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with an array ``reasons``: every fault of the row, empty for a clean one.

    NULL times and references are no fault. ``clean`` holds the clean parent tables.
    """
    reasons = []
    for column in TIME_COLUMNS.get(name, ()):
        if isinstance(rows.schema[column].dataType, T.StringType):
            reasons.append(F.when(unparsable_time(column), F.lit(f"unreadable {column}")))
    for column, (parent, key) in REFERENCES[name].items():
        keys = clean[parent].where(F.col(key).isNotNull()).select(F.col(key).alias(f"_{column}")).distinct()
        rows = rows.join(keys, F.col(column) == F.col(f"_{column}"), "left")
        missing = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        reasons.append(F.when(missing, F.lit(f"{column} not in {parent}")))
    found = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    return rows.withColumn("reasons", found).drop(*(f"_{column}" for column in REFERENCES[name]))


def clean_tables(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ``clean/<table>.parquet`` and ``quarantine/<table>.parquet`` under ``output_dir``.

    Clean tables have their times typed, keep every other column as it is, and can serve as the data
    folder of every job.
    Quarantined rows keep their text and list every reason. A rerun replaces both. Returns one
    row per table: table_name, rows_read, repeated_rows, quarantined_rows, clean_rows.
    """
    clean: dict[str, DataFrame] = {}
    report = []
    for name in REFERENCES:
        raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        judged_path = f"{output_dir}/judged/{name}.parquet"
        with_reasons(raw.distinct(), name, clean).write.mode("overwrite").parquet(judged_path)
        judged = spark.read.parquet(judged_path)
        fine = F.size("reasons") == 0
        columns = [typed_time(raw, c).alias(c) if c in TIME_COLUMNS.get(name, ()) else F.col(f"`{c}`") for c in raw.columns]
        clean_path = f"{output_dir}/clean/{name}.parquet"
        judged.where(fine).select(*columns).write.mode("overwrite").parquet(clean_path)
        judged.where(~fine).write.mode("overwrite").parquet(f"{output_dir}/quarantine/{name}.parquet")
        clean[name] = spark.read.parquet(clean_path)
        read, kept, good = raw.count(), judged.count(), clean[name].count()
        report.append((name, read, read - kept, kept - good, good))
    return spark.createDataFrame(report, REPORT_SCHEMA)
