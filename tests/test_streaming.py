"""Incremental jobs: a restart resumes without losing or double counting rows,
late rows land where they belong, and the final tables equal the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import orders, products, sellers
from marketlens.plans import jobs
from marketlens.sources.ingest import ingest_parquet_catalog
from marketlens.sources.catalog import type_table
from marketlens.streaming import jobs as sj
from tests.helpers import data_dir


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


def _pieces(spark, name, source, parts):
    """A raw table cut into ``parts`` pieces that arrive one run after another."""
    df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    return df.randomSplit([1.0] * parts, seed=7)


def test_order_totals_and_seller_sales_survive_restarts(spark, scratch_dir):
    src = data_dir("odd")
    inbox = os.path.join(scratch_dir, "order_items")
    for piece in _pieces(spark, "order_items", src, 3):
        piece.write.mode("append").parquet(inbox)
        totals = sj.streaming_order_totals(spark, inbox)
        seller_totals = sj.streaming_seller_sales(spark, inbox)
    items = type_table(spark.read.parquet(os.path.join(src, "order_items.parquet")), "order_items")
    assert _rows(totals) == _rows(orders.item_totals(items), totals.columns)
    batch = sellers.seller_quantity(items).join(sellers.seller_sales(items), "seller_id")
    assert _rows(seller_totals) == _rows(batch, seller_totals.columns)
    again = sj.streaming_order_totals(spark, inbox)
    assert _rows(again) == _rows(totals)


def test_daily_status_counts_late_rows_in_their_day(spark, scratch_dir):
    src = data_dir("odd")
    raw = spark.read.parquet(os.path.join(src, "shop_orders.parquet"))
    inbox = os.path.join(scratch_dir, "shop_orders")
    # The newest purchases arrive first; the older ones come later, into days
    # that have already been counted.
    newest = raw.orderBy(F.col("order_purchase_timestamp").desc())
    first = newest.limit(2000)
    rest = raw.join(first.select("order_id"), "order_id", "left_anti")
    first.write.mode("append").parquet(inbox)
    sj.streaming_daily_order_status(spark, inbox)
    rest.write.mode("append").parquet(inbox)
    got = sj.streaming_daily_order_status(spark, inbox)
    typed = type_table(raw, "shop_orders")
    expected = (typed.where(F.col("order_purchase_timestamp").isNotNull())
                .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status")
                .agg(F.count(F.lit(1)).alias("orders")))
    assert _rows(got) == _rows(expected, got.columns)


def test_reviews_arriving_before_items_still_count(spark, scratch_dir):
    src = data_dir("odd")
    inbox = os.path.join(scratch_dir, "mixed")
    spark.read.parquet(os.path.join(src, "order_reviews.parquet")) \
        .write.mode("append").parquet(os.path.join(inbox, "order_reviews"))
    item_box, review_box = os.path.join(inbox, "order_items"), os.path.join(inbox, "order_reviews")
    os.makedirs(item_box)
    sj.streaming_product_review_cost(spark, item_box, review_box)
    for piece in _pieces(spark, "order_items", src, 2):
        piece.write.mode("append").parquet(os.path.join(inbox, "order_items"))
        got = sj.streaming_product_review_cost(spark, item_box, review_box)
    items = type_table(spark.read.parquet(os.path.join(src, "order_items.parquet")), "order_items")
    revs = type_table(spark.read.parquet(os.path.join(src, "order_reviews.parquet")), "order_reviews")
    expected = products.product_review_score(items, revs, with_cost=True)
    assert _rows(got) == _rows(expected, got.columns)


def test_running_stream_updates_the_table_as_files_arrive(spark, scratch_dir):
    src = data_dir("odd")
    inbox = os.path.join(scratch_dir, "live_items")
    pieces = _pieces(spark, "order_items", src, 2)
    pieces[0].write.mode("append").parquet(inbox)
    job = sj.seller_sales_job(spark, inbox)
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        pieces[1].write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    items = type_table(spark.read.parquet(os.path.join(src, "order_items.parquet")), "order_items")
    batch = sellers.seller_quantity(items).join(sellers.seller_sales(items), "seller_id")
    got = job.current()
    assert _rows(got) == _rows(batch, got.columns)


@pytest.mark.parametrize("layout", ["file", "folder", "ingested"])
def test_streams_read_every_layout_of_a_table(spark, scratch_dir, layout):
    src = folder = data_dir("sf0.001")
    if layout == "folder":
        folder = scratch_dir
        for name in ("order_items", "order_reviews", "shop_orders"):
            spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    elif layout == "ingested":
        folder = scratch_dir
        ingest_parquet_catalog(spark, src, folder)
    assert _rows(jobs.streaming_seller_sales(spark, folder), ["seller_id", "sales"]) == _rows(jobs.seller_sales(spark, src), ["seller_id", "sales"])
    assert jobs.streaming_order_totals(spark, folder).count() == jobs.order_item_count(spark, src).count()
    assert jobs.streaming_daily_order_status(spark, folder).agg(F.sum("orders")).first()[0] > 0
    cost = jobs.streaming_product_review_cost(spark, folder)
    assert _rows(cost) == _rows(jobs.product_review_cost(spark, src), cost.columns)


def test_a_stream_goes_on_after_compaction(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "items")
    pieces = _pieces(spark, "order_items", data_dir("sf0.001"), 3)
    for piece in pieces:
        piece.write.mode("append").parquet(inbox)
        job = sj.seller_sales_job(spark, inbox)
        got = job.run_available()
        job.table.compact()
    items = type_table(spark.read.parquet(inbox), "order_items")
    expected = sellers.seller_quantity(items).join(sellers.seller_sales(items), "seller_id")
    assert _rows(job.current()) == _rows(expected, got.columns)
