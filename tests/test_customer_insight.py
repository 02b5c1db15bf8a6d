"""Buying together, one-star risk and clean tables on small made-up tables and the given ones."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import baskets, risk, stats
from marketlens.plans import jobs
from marketlens.sources import cleaning
from marketlens.sources.catalog import Catalog
from tests.helpers import data_dir
from tests.tables import typed


def test_products_bought_by_the_same_people(spark):
    people = {"c1": "ann", "c2": "ann", "c3": "ben", "c4": "cem"}
    customers = typed(spark, "customers", [{"customer_id": c, "customer_unique_id": p} for c, p in people.items()])
    orders = typed(spark, "shop_orders", [{"order_id": c.replace("c", "o"), "customer_id": c} for c in people])
    bought = [("o1", "x"), ("o1", "x"), ("o2", "y"), ("o3", "x"), ("o3", "y"), ("o3", "z"), ("o4", "x"), ("o4", None), ("o9", "y")]
    items = typed(spark, "order_items", [{"order_id": o, "product_id": p} for o, p in bought])
    got = {(r["product_a"], r["product_b"]): tuple(r)[2:] for r in baskets.also_bought(items, orders, customers).collect()}
    assert got == {("x", "y"): (3, 2, 2, 1.0), ("x", "z"): (3, 1, 1, 1.0), ("y", "z"): (2, 1, 1, 1.5)}
    assert baskets.also_bought(items.limit(0), orders, customers).count() == 0


def test_one_star_risk_is_a_calibrated_chance(spark):
    folder = data_dir("sf0.01")
    c = Catalog(spark, folder)
    training = jobs.build_order_training(spark, folder)
    model, used = stats.fit_model(training, "dim_is_one_star", jobs.ORDER_FEATURES, "binomial", drop_constant=True)
    mean = stats.predict(model, used, training, "p").agg(F.avg("p"), F.avg("dim_is_one_star")).first()
    assert mean[0] == pytest.approx(mean[1], abs=1e-9)
    got = jobs.one_star_risk(spark, folder)
    assert got.count() == got.select("order_id").distinct().count() > 0
    assert got.where("one_star_probability BETWEEN 0 AND 1").count() == got.count()
    scored = c.reviews().where("review_score IS NOT NULL")
    assert got.join(scored, "order_id").count() == 0
    with pytest.raises(ValueError):
        risk.one_star_risk(c.orders(), c.items(), c.reviews().where("review_score = 1"), jobs.ORDER_FEATURES)


def test_features_with_a_large_mean_and_collinear_ones(spark):
    rows = spark.range(200).select((F.col("id") % 7).alias("y"), (1e9 + F.col("id")).alias("a"), F.lit(1.0).alias("one"),
                                   (F.col("id") * 3 + 1).cast("double").alias("b"))
    assert stats.usable_features(rows, ["a", "one"], drop_constant=True) == ["a"]
    for bad in (["a", "b"], ["a", "one"]):
        with pytest.raises(stats.RankDeficientError):
            stats.usable_features(rows, bad)


def test_clean_tables_fit_together_and_stay_as_they_are(spark, scratch_dir):
    first, again = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "again")
    report = {r["table_name"]: r for r in cleaning.clean_tables(spark, data_dir("odd"), first).collect()}
    assert len(report) == 9
    for r in report.values():
        assert r["rows_read"] == r["repeated_rows"] + r["quarantined_rows"] + r["clean_rows"]
    orders = spark.read.parquet(f"{first}/clean/shop_orders.parquet")
    for name in ("order_items", "order_payments", "order_reviews"):
        rows = spark.read.parquet(f"{first}/clean/{name}.parquet").where("order_id IS NOT NULL")
        assert rows.join(orders, "order_id", "left_anti").count() == 0
    aside = spark.read.parquet(f"{first}/quarantine/shop_orders.parquet")
    assert aside.count() == report["shop_orders"]["quarantined_rows"] > 0 == aside.where("size(reasons) = 0").count()
    for r in cleaning.clean_tables(spark, f"{first}/clean", again).collect():
        assert r["clean_rows"] == r["rows_read"] == report[r["table_name"]]["clean_rows"]


def test_cleaning_keeps_extra_columns_and_their_rows(spark, scratch_dir):
    source, first, again = (os.path.join(scratch_dir, d) for d in ("source", "first", "again"))
    for name in cleaning.REFERENCES:
        table = spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
        # Two rows that differ in the extra column only are no repeats.
        table.crossJoin(spark.createDataFrame([(1.5, "a"), (float("nan"), None)], "extra double, note string")) \
             .write.parquet(f"{source}/{name}.parquet")
    report = {r["table_name"]: r for r in cleaning.clean_tables(spark, source, first).collect()}
    assert report["sellers"]["clean_rows"] == 2 * spark.read.parquet(
        os.path.join(data_dir("odd"), "sellers.parquet")).distinct().count()
    for r in cleaning.clean_tables(spark, f"{first}/clean", again).collect():
        assert r["clean_rows"] == r["rows_read"] == report[r["table_name"]]["clean_rows"]
        before, after = (spark.read.parquet(f"{d}/clean/{r['table_name']}.parquet") for d in (first, again))
        assert before.schema == after.schema and "extra" in before.columns
        assert before.exceptAll(after).count() == 0
