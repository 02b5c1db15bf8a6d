"""Incremental versions of the order, seller, daily-status and product
review-cost tables.

All four run without a watermark: late rows are never dropped, and the
state they need (per key running sums, the distinct pairs seen so far, or the
reviews and products of each order) is kept by Spark's state store in the checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.functions.expressions import review_cost
from marketlens.operators.blocks import safe_ratio
from marketlens.session import checkpoint_root, output_root
from marketlens.sources.catalog import type_table
from marketlens.sources.schemas import RAW_SCHEMAS, TIME_COLUMNS
from marketlens.streaming.changelog import ChangelogTable


FILES_PER_BATCH = 1000


def _stored_schema(spark: SparkSession, source: str, name: str) -> T.StructType:
    """Declared columns of ``name``; time columns as stored, text or typed by an earlier ingest."""
    try:
        stored = {f.name: f.dataType for f in spark.read.parquet(source).schema}
    except AnalysisException as error:  # nothing has arrived yet
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        stored = {}
    times = TIME_COLUMNS.get(name, ())
    return T.StructType([T.StructField(f.name, stored.get(f.name, f.dataType) if f.name in times else f.dataType)
                         for f in RAW_SCHEMAS[name].fields])


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Typed stream of the files of table ``name`` that are added under ``source``.

    A backlog is taken in batches of ``FILES_PER_BATCH`` files, so that one batch stays small.
    """
    reader = spark.readStream.schema(_stored_schema(spark, source, name)).option("maxFilesPerTrigger", FILES_PER_BATCH)
    return type_table(reader.parquet(source), name)


def _locations(spark: SparkSession, job: str, source_id: str) -> tuple[str, str]:
    """Checkpoint and output folders of one job on one source.

    The checkpoint is keyed by the output folder too: progress is only valid
    together with the table it was written into.
    """
    out_tag = hashlib.sha1(source_id.encode()).hexdigest()[:12]
    out = f"{output_root(spark)}/marketlens/streams/{job}/{out_tag}"
    ck_tag = hashlib.sha1(f"{source_id}|{out}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marketlens/{job}/{ck_tag}", out


def _sink(table: ChangelogTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
    return write


@dataclass
class IncrementalJob:
    """A stream of changed rows, the changelog table it keeps and its checkpoint.

    ``run_available()`` processes what has arrived and returns the current
    result (for scheduled runs); ``start(interval)`` keeps the table updated
    as rows arrive and returns the running query. Both share one checkpoint,
    so either may take over from the other.
    """

    updates: DataFrame
    table: ChangelogTable
    checkpoint: str
    finish: Callable[[DataFrame], DataFrame] | None = None
    output_mode: str = "update"
    sink: Callable[[DataFrame, int], None] | None = None  # by default, each batch's rows replace earlier ones

    def current(self) -> DataFrame:
        rows = self.table.current()
        return self.finish(rows) if self.finish else rows

    def _writer(self) -> DataStreamWriter:
        """Each micro-batch becomes one batch of the table, under the stream's batch id, so a
        replay after a failure rewrites the same one."""
        return (self.updates.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.sink or _sink(self.table)))

    def run_available(self) -> DataFrame:
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.current()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        return self._writer().trigger(processingTime=interval).start()


# Order totals -----------------------------------------------------------------

ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("number_of_items", T.LongType()),
    T.StructField("number_of_sellers", T.LongType()), T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType())])


def _counted_with_distinct(items: DataFrame, key: str, other: str) -> DataFrame:
    """Item rows tagged for counting, plus one marker row per new (key, other)."""
    rows = items.where(F.col(key).isNotNull()).select(
        key, F.lit(1).alias("_unit"), F.lit(0).alias("_pair"), "price", "freight_value",
        F.col("order_id").isNotNull().cast("int").alias("_with_order"))
    firsts = (items.where(F.col(key).isNotNull() & F.col(other).isNotNull())
              .dropDuplicates([key, other])
              .select(key, F.lit(0).alias("_unit"), F.lit(1).alias("_pair"),
                      F.lit(None).cast("double").alias("price"),
                      F.lit(None).cast("double").alias("freight_value"),
                      F.lit(0).alias("_with_order")))
    return rows.unionByName(firsts)


def order_totals_updates(items: DataFrame) -> DataFrame:
    """Running item count, distinct sellers, price and freight per order."""
    return (_counted_with_distinct(items, "order_id", "seller_id").groupBy("order_id")
            .agg(F.sum("_unit").cast("long").alias("number_of_items"),
                 F.sum("_pair").cast("long").alias("number_of_sellers"),
                 F.coalesce(F.sum("price"), F.lit(0.0)).alias("price"),
                 F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_value")))


def order_totals_job(spark: SparkSession, source: str) -> IncrementalJob:
    """Per-order totals kept from appended item files."""
    checkpoint, out = _locations(spark, "order_totals", source)
    return IncrementalJob(
        order_totals_updates(stream_table(spark, source, "order_items")),
        ChangelogTable(spark, out, ["order_id"], ORDER_TOTALS_SCHEMA), checkpoint)


def streaming_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Bring per-order totals up to date with the item files; return them."""
    return order_totals_job(spark, source).run_available()


# Seller sales -------------------------------------------------------------------

SELLER_SALES_SCHEMA = T.StructType([
    T.StructField("seller_id", T.StringType()), T.StructField("n_orders", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("sales", T.DoubleType())])


def seller_sales_updates(items: DataFrame) -> DataFrame:
    """Running distinct orders, units with an order and sales per seller."""
    return (_counted_with_distinct(items, "seller_id", "order_id").groupBy("seller_id")
            .agg(F.sum("_pair").cast("long").alias("n_orders"),
                 F.sum("_with_order").cast("long").alias("quantity"),
                 F.coalesce(F.sum("price"), F.lit(0.0)).alias("sales")))


def seller_sales_job(spark: SparkSession, source: str) -> IncrementalJob:
    """Per-seller orders, units and sales kept from appended item files."""
    checkpoint, out = _locations(spark, "seller_sales", source)
    return IncrementalJob(
        seller_sales_updates(stream_table(spark, source, "order_items")),
        ChangelogTable(spark, out, ["seller_id"], SELLER_SALES_SCHEMA), checkpoint)


def streaming_seller_sales(spark: SparkSession, source: str) -> DataFrame:
    """Bring per-seller orders, units and sales up to date; return them."""
    return seller_sales_job(spark, source).run_available()


# Daily order status ---------------------------------------------------------------

DAILY_STATUS_SCHEMA = T.StructType([
    T.StructField("purchase_date", T.DateType()), T.StructField("order_status", T.StringType()),
    T.StructField("orders", T.LongType())])


def daily_order_status_updates(orders: DataFrame) -> DataFrame:
    """Running order count per purchase day and status; late rows land in
    their own day (no watermark, nothing dropped)."""
    return (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status")
            .agg(F.count(F.lit(1)).cast("long").alias("orders")))


def daily_order_status_job(spark: SparkSession, source: str) -> IncrementalJob:
    """Orders per purchase day and status kept from appended order files."""
    checkpoint, out = _locations(spark, "daily_order_status", source)
    return IncrementalJob(
        daily_order_status_updates(stream_table(spark, source, "shop_orders")),
        ChangelogTable(spark, out, ["purchase_date", "order_status"], DAILY_STATUS_SCHEMA),
        checkpoint)


def streaming_daily_order_status(spark: SparkSession, source: str) -> DataFrame:
    """Bring orders per purchase day and status up to date; return them."""
    return daily_order_status_job(spark, source).run_available()


# Product review cost ---------------------------------------------------------------

_SUMS = ["review_rows", "scored_rows", "score_sum", "one_star_rows", "five_star_rows"]

PRODUCT_REVIEW_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("share_of_one_stars", T.DoubleType()),
    T.StructField("share_of_five_stars", T.DoubleType()), T.StructField("review_score", T.DoubleType()),
    T.StructField("cost_of_reviews", T.DoubleType()),
    # Running sums from which the next batch goes on.
    *(T.StructField(name, T.LongType()) for name in _SUMS)])


def product_review_rows(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """A row per review and product of its order, once both have arrived, in either order."""
    def never_null(column: str) -> Column:
        # Kept state must have one schema, also after a batch in which one side had no rows.
        return F.coalesce(column, F.lit("")).alias(column)

    pairs = (items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select(never_null("order_id"), never_null("product_id")).dropDuplicates(["order_id", "product_id"]))
    return pairs.join(reviews.where(F.col("order_id").isNotNull()).select(never_null("order_id"), "review_score"), "order_id")


def _add_product_reviews(table: ChangelogTable):
    """Adds each batch's review rows to the products' figures before that batch.

    A batch replayed after a failure starts from the same figures and replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        score = F.col("review_score")
        new = batch.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("review_rows"), F.count(score).alias("scored_rows"),
            F.coalesce(F.sum(score), F.lit(0)).alias("score_sum"), F.count(F.when(score == 1, 1)).alias("one_star_rows"),
            F.count(F.when(score == 5, 1)).alias("five_star_rows"), F.sum(review_cost(score)).alias("cost_of_reviews"))
        before = table.current(batch_id - 1).select("product_id", *(
            F.col(c).alias(f"_{c}") for c in [*_SUMS, "cost_of_reviews"]))
        sums = new.join(before, "product_id", "left").select("product_id", *(
            (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in [*_SUMS, "cost_of_reviews"]))
        table.write_batch(sums.select(
            "*", safe_ratio(F.col("one_star_rows"), F.col("review_rows")).alias("share_of_one_stars"),
            safe_ratio(F.col("five_star_rows"), F.col("review_rows")).alias("share_of_five_stars"),
            safe_ratio(F.col("score_sum"), F.col("scored_rows")).alias("review_score")), batch_id)
    return write


def product_review_cost_job(spark: SparkSession, items_source: str, reviews_source: str) -> IncrementalJob:
    """Product review shares, mean score and cost kept from item and review files."""
    checkpoint, out = _locations(spark, "product_reviews", f"{items_source}|{reviews_source}")
    items = stream_table(spark, items_source, "order_items")
    reviews = stream_table(spark, reviews_source, "order_reviews")
    table = ChangelogTable(spark, out, ["product_id"], PRODUCT_REVIEW_SCHEMA)
    return IncrementalJob(product_review_rows(items, reviews), table, checkpoint,
                          finish=lambda rows: rows.drop(*_SUMS), output_mode="append",
                          sink=_add_product_reviews(table))


def streaming_product_review_cost(spark: SparkSession, items_source: str, reviews_source: str) -> DataFrame:
    """Bring product review shares, mean score and cost up to date; return them."""
    return product_review_cost_job(spark, items_source, reviews_source).run_available()
