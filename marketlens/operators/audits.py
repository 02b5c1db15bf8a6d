"""Data-quality audits over the raw tables: time text, references, repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import unparsable_time

# Relations between the tables: (child table, child column, parent table,
# parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "product_category_name_translation",
     "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)

# Time columns audited per table, as stored text.
AUDITED_TIME_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("shop_orders", ("order_purchase_timestamp", "order_approved_at",
                     "order_delivered_carrier_date", "order_delivered_customer_date",
                     "order_estimated_delivery_date")),
    ("order_items", ("shipping_limit_date",)),
    ("order_reviews", ("review_creation_date", "review_answer_timestamp")),
)


def timestamp_parse_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per (table, time column): rows, NULLs, unparsable texts and parsed values.

    One aggregation pass per table counts every column at once; the counts
    are then unpivoted to one row per column.
    """
    parts = []
    for table, columns in AUDITED_TIME_COLUMNS:
        df = raw[table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
                     F.count(F.when(unparsable_time(F.col(c).cast("string")), 1))
                      .alias(f"{c}__bad")]
        counts = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                     F.col(f"{c}__bad").alias("unparsable")) for c in columns])).alias("s")
        parts.append(counts.select(F.lit(table).alias("table_name"), "rows", stacked)
                     .select("table_name", "s.column_name", "rows", "s.nulls", "s.unparsable"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("parsed", F.col("rows") - F.col("nulls") - F.col("unparsable"))


def referential_integrity_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows, NULL references and orphan references.

    Child references are first counted per distinct value (map-side combined),
    so a value that a third of the rows share is one row by the time it meets
    the parent keys.
    """
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        refs = (raw[child].groupBy(F.col(ccol).alias("ref"))
                .agg(F.count(F.lit(1)).alias("n")))
        keys = (raw[parent].where(F.col(pcol).isNotNull())
                .select(F.col(pcol).alias("ref")).distinct()
                .withColumn("found", F.lit(True)))
        joined = refs.join(keys, "ref", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0))
             .cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(F.col("ref").isNotNull() & F.col("found").isNull(),
                                    F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"))
            .select(F.lit(f"{child}.{ccol}").alias("relation"),
                    "child_rows", "null_refs", "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows, distinct keys, repeated keys.

    The key is the table's first column; a key repeats when it appears in two
    or more distinct rows. Whole rows are grouped with map-side combining, so a
    row copied many times is collapsed before the shuffle.
    """
    parts = []
    for table, df in raw.items():
        key = df.columns[0]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = (distinct_rows.groupBy(key)
                   .agg(F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows")))
        has_key = F.col(key).isNotNull()
        parts.append(per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.when(has_key, 1)).alias("distinct_keys"),
            F.count(F.when(has_key & (F.col("_variants") >= 2), 1)).alias("repeated_keys"))
            .select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "distinct_keys", "repeated_keys"))
    return reduce(DataFrame.unionByName, parts)
