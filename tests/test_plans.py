"""Plan shape: no Python evaluation or cartesian products in the relational
jobs, pruned scans, and results that do not depend on partitioning or the
session time zone."""

import pytest

from marketlens.plans import jobs
from tests.helpers import data_dir

RELATIONAL = ["order_training_table", "order_training_with_distance", "seller_economics",
              "product_economics", "review_training_table", "category_rollup_median",
              "top_products_by_category", "referential_integrity_audit", "duplicate_row_audit",
              "grouped_kde", "monthly_order_kpis", "customer_repeat_purchases"]
BUILDERS = {"seller_economics": jobs.build_seller_economics,
            "product_economics": jobs.build_product_economics,
            "review_training_table": jobs.build_review_training,
            "order_training_table": jobs.build_order_training}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL)
def test_no_python_or_cartesian(spark, job):
    build = BUILDERS.get(job, getattr(jobs, job))
    if job == "order_training_with_distance":
        from marketlens.operators import orders
        from marketlens.sources.catalog import Catalog
        c = Catalog(spark, data_dir("sf0.001"))
        df = orders.order_training_with_distance(c.orders(), c.items(), c.reviews(), c.customers(),
                                                 c.sellers(), c.geolocation())
    else:
        df = build(spark, data_dir("sf0.001"))
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("job,most", [("seller_economics", 6), ("product_economics", 7),
                                      ("review_training_table", 4), ("order_training_table", 3)])
def test_item_rows_are_shuffled_once_by_order(spark, job, most):
    """With no side small enough to broadcast, each input is shuffled once per join key."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(BUILDERS[job](spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("Exchange hashpartitioning") <= most


def test_scan_reads_only_needed_columns(spark):
    df = jobs.order_item_count(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<order_id:string>" in plan


def test_results_do_not_depend_on_time_zone_or_partitions(spark):
    folder = data_dir("odd")
    base = sorted(tuple(r) for r in jobs.build_seller_economics(spark, folder).collect())
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(tuple(r) for r in jobs.build_seller_economics(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert len(base) == len(other)
    for a, b in zip(base, other):
        assert all(x == pytest.approx(y, rel=1e-9) if isinstance(x, float) else x == y
                   for x, y in zip(a, b))


def test_sales_totals_reconcile(spark):
    folder = data_dir("odd")
    from pyspark.sql import functions as F
    def total(df, c):
        return df.agg(F.sum(c)).first()[0]
    orders_total = total(jobs.order_price_freight(spark, folder), "price")
    assert orders_total == pytest.approx(total(jobs.product_sales(spark, folder), "sales"))
    assert orders_total >= total(jobs.seller_sales(spark, folder), "sales") - 1e-6
