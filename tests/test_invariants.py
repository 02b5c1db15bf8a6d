"""Invariants that hold on any input: shares in [0, 1], units at least
orders, money totals that agree across entities."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import jobs
from tests.helpers import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_entity_invariants(spark, scale):
    folder = data_dir(scale)
    for df in (jobs.build_seller_economics(spark, folder), jobs.build_product_economics(spark, folder)):
        bad = df.where((F.col("share_of_one_stars") < 0) | (F.col("share_of_one_stars") > 1)
                       | (F.col("share_of_five_stars") < 0) | (F.col("share_of_five_stars") > 1)
                       | (F.col("share_of_one_stars") + F.col("share_of_five_stars") > 1 + 1e-12)
                       | (F.col("quantity") < F.col("n_orders"))
                       | (F.col("review_score") < 1) | (F.col("review_score") > 5))
        assert bad.count() == 0
    items_total = jobs.order_price_freight(spark, folder).agg(F.sum("price")).first()[0]
    product_total = jobs.product_sales(spark, folder).agg(F.sum("sales")).first()[0]
    assert items_total == pytest.approx(product_total)
    late = jobs.seller_late_share(spark, folder)
    assert late.where((F.col("late_share") < 0) | (F.col("late_share") > 1)).count() == 0
