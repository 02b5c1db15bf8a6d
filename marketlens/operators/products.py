"""Per-product feature blocks, the product training table and economics.

Product figures count each (order, product) pair once for delivery time and
reviews, keep unscored review rows in the share denominators, and need a
translated category, a delivered order and a review row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import exact_sum
from marketlens.operators.blocks import entity_order_facts, order_review_summary, safe_ratio
from marketlens.operators.economics import DEFAULT_ECONOMICS, Economics

PRODUCT_FEATURE_COLUMNS = [
    "product_id", "product_name_length", "product_description_length",
    "product_photos_qty", "product_weight_g", "product_length_cm",
    "product_height_cm", "product_width_cm", "category",
]
PRODUCT_TRAINING_COLUMNS = PRODUCT_FEATURE_COLUMNS + [
    "wait_time", "price", "share_of_one_stars", "share_of_five_stars", "review_score",
    "n_orders", "quantity", "sales",
]
PRODUCT_ECONOMICS_COLUMNS = PRODUCT_FEATURE_COLUMNS + [
    "wait_time", "price", "share_of_one_stars", "share_of_five_stars", "review_score",
    "cost_of_reviews", "n_orders", "quantity", "sales", "revenues", "profits",
]


def product_features(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Product attributes with the English category; untranslated products drop.

    The translation table has one row per source category; the planner
    broadcasts it when its measured size is small.
    """
    names = translation.select(
        "product_category_name",
        F.col("product_category_name_english").alias("category"))
    return (products.join(names, "product_category_name", "inner")
            .withColumnsRenamed({"product_name_lenght": "product_name_length",
                                 "product_description_lenght": "product_description_length"})
            .select(*PRODUCT_FEATURE_COLUMNS))


def product_price(items: DataFrame) -> DataFrame:
    """Mean item price per product (NULL prices skipped)."""
    return (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.avg("price").alias("price")))


def product_quantity(items: DataFrame) -> DataFrame:
    """Distinct orders and item rows with an order per product, any status."""
    return (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count("order_id").alias("quantity")))


def product_sales(items: DataFrame) -> DataFrame:
    """Total item price per product, freight excluded; 0.0 when none."""
    return (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("sales")))


def product_wait_time(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean delivery time over the distinct delivered orders of each product."""
    facts = entity_order_facts(items.where(F.col("order_id").isNotNull()), "product_id", orders)
    return (facts.where(F.col("is_delivered")).groupBy("product_id")
            .agg(F.avg("wait_days").alias("wait_time")))


def _review_aggs():
    rows = F.sum("review_rows")
    return [F.coalesce(rows, F.lit(0)).alias("_review_rows"),
            safe_ratio(F.sum("one_star_rows"), rows).alias("share_of_one_stars"),
            safe_ratio(F.sum("five_star_rows"), rows).alias("share_of_five_stars"),
            safe_ratio(F.sum("score_sum"), F.sum("scored_rows")).alias("review_score"),
            F.coalesce(F.sum("review_cost"), F.lit(0.0)).alias("cost_of_reviews")]


def product_review_score(items: DataFrame, reviews: DataFrame, with_cost: bool = False,
                         economics: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """One- and five-star shares, mean score (and review cost) per product.

    Over the distinct (order, product) pairs joined to every review row of the
    order; unscored rows stay in the share denominators.
    """
    summary = order_review_summary(reviews, economics.review_costs)
    facts = entity_order_facts(items.where(F.col("order_id").isNotNull()), "product_id",
                               review_summary=summary)
    cols = ["product_id", "share_of_one_stars", "share_of_five_stars", "review_score"]
    if with_cost:
        cols.append("cost_of_reviews")
    return (facts.groupBy("product_id").agg(*_review_aggs())
            .where(F.col("_review_rows") > 0).select(*cols))


def product_training(products: DataFrame, translation: DataFrame, items: DataFrame,
                     orders: DataFrame, reviews: DataFrame,
                     economics: Economics | None = None) -> DataFrame:
    """The per-product training table, or with ``economics`` the economics table.

    One pass over the item rows (joined to orders and to the per-order review
    summary, collapsed per (product, order)) yields every item-based block.
    Revenue = commission * sales; profit = revenue - review cost.
    """
    econ = economics or DEFAULT_ECONOMICS
    summary = order_review_summary(reviews, econ.review_costs)
    facts = entity_order_facts(items, "product_id", orders, summary)
    has_order = F.col("order_id").isNotNull()
    blocks = (facts.groupBy("product_id")
              .agg(F.count(F.when(F.col("is_delivered") & has_order, 1)).alias("_delivered_pairs"),
                   safe_ratio(exact_sum(F.when(has_order, F.col("wait_days"))),
                              F.count(F.when(has_order, F.col("wait_days")))).alias("wait_time"),
                   safe_ratio(F.sum("price_sum"), F.sum("price_count")).alias("price"),
                   *_review_aggs(),
                   F.count("order_id").alias("n_orders"),
                   F.coalesce(F.sum(F.when(has_order, F.col("units"))), F.lit(0)).cast("bigint")
                    .alias("quantity"),
                   F.coalesce(F.sum("price_sum").cast("double"), F.lit(0.0)).alias("sales"))
              .where((F.col("_delivered_pairs") > 0) & (F.col("_review_rows") > 0)))
    out = product_features(products, translation).join(blocks, "product_id", "inner")
    if economics is None:
        return out.select(*PRODUCT_TRAINING_COLUMNS)
    return (out.withColumn("revenues", F.lit(econ.commission) * F.col("sales"))
            .withColumn("profits", F.col("revenues") - F.col("cost_of_reviews"))
            .select(*PRODUCT_ECONOMICS_COLUMNS))


def product_economics(products: DataFrame, translation: DataFrame, items: DataFrame,
                      orders: DataFrame, reviews: DataFrame,
                      economics: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Product training table plus review costs, commission revenue and profit."""
    return product_training(products, translation, items, orders, reviews, economics)
