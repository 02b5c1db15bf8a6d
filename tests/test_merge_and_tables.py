"""Merging into a kept table, and jobs that write tables."""

import os

from pyspark.sql import functions as F

from marketlens.plans import jobs, upsert
from marketlens.operators import sellers
from marketlens.plans.tables import write_table
from marketlens.sources.catalog import Catalog
from marketlens.streaming.changelog import ChangelogTable
from tests.helpers import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_inserts_updates_deletes_and_is_idempotent(spark, scratch_dir):
    schema = "k string, city string, v double"
    table = ChangelogTable(spark, os.path.join(scratch_dir, "t"), ["k", "city"],
                           spark.createDataFrame([], schema).schema)
    first = spark.createDataFrame([("a", "x", 1.0), ("b", "y", 2.0), ("c", None, 3.0)], schema)
    assert upsert.merge_into(table, first) == {"insert": 3, "update": 0, "delete": 0}
    assert _rows(table.current()) == _rows(first)
    batches = table.last_batch()
    assert upsert.merge_into(table, first) == {"insert": 0, "update": 0, "delete": 0}
    assert table.last_batch() == batches
    second = spark.createDataFrame([("a", "x", 1.0), ("b", "y", 5.0), ("d", "z", None),
                                    ("c", None, 3.0)], schema).where(F.col("k") != "c")
    result = upsert.merge_into(table, second)
    assert _rows(table.current()) == _rows(second)
    assert result == {"insert": 1, "update": 1, "delete": 1}


def test_seller_economics_upsert_holds_the_recomputed_rows(spark):
    folder = data_dir("sf0.001")
    merged = jobs.seller_economics_upsert(spark, folder)
    fresh = jobs.build_seller_economics(spark, folder)
    assert _rows(merged) == _rows(fresh)
    assert _rows(jobs.seller_economics_upsert(spark, folder)) == _rows(fresh)


def test_unchanged_sellers_are_not_written_again(spark, scratch_dir):
    """Another file layout and partitioning of the same rows changes no figure."""
    folder = data_dir("sf0.001")
    c = Catalog(spark, folder)
    rows = [c.sellers(), c.items(), c.orders(), c.reviews()]
    first = sellers.seller_economics(*rows)
    table = ChangelogTable(spark, os.path.join(scratch_dir, "s"), sellers.SELLER_KEY, first.schema)
    assert upsert.merge_into(table, first)["insert"] > 0
    shuffled = [df.orderBy(F.rand(3)).repartition(5) for df in rows]
    assert upsert.merge_into(table, sellers.seller_economics(*shuffled)) == {"insert": 0, "update": 0, "delete": 0}


def test_written_tables_are_replaced_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "w")
    write_table(spark.range(5).toDF("x"), "w", path)
    assert write_table(spark.range(3).toDF("x"), "w", path).count() == 3


def test_feature_refresh_reports_the_sizes_of_the_tables_it_wrote(spark):
    folder = data_dir("sf0.001")
    sizes = {r["table_name"]: r["rows"] for r in jobs.feature_refresh(spark, folder).collect()}
    assert sizes["order_training_table"] == jobs.order_training_table(spark, folder).count()
    assert sizes["seller_economics"] == jobs.build_seller_economics(spark, folder).count()
    assert sizes["review_training_table"] == jobs.review_length(spark, folder).count()


def test_compaction_keeps_the_table_and_prunes_old_batches(spark, scratch_dir):
    schema = "k string, v double"
    table = ChangelogTable(spark, os.path.join(scratch_dir, "c"), ["k"],
                           spark.createDataFrame([], schema).schema)
    table.write_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 3.0)], schema), 1,
                      spark.createDataFrame([("b",)], "k string"))
    before = _rows(table.current())
    snap = table.compact()
    assert snap == 1 and _rows(table.current()) == before == [("a", 3.0)]
    # The next batch of a stream has the id after the last one.
    table.write_batch(spark.createDataFrame([("c", 4.0)], schema), 2)
    assert _rows(table.current()) == [("a", 3.0), ("c", 4.0)]
    plan = table.current()._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "> 1" in plan
