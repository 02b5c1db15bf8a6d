"""Per-order feature blocks and the order training tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between, positive_part, star_flag
from marketlens.operators.geo import order_distance

DELIVERED = "delivered"

ORDER_TRAINING_COLUMNS = [
    "order_id", "wait_time", "expected_wait_time", "delay_vs_expected",
    "order_status", "dim_is_five_star", "dim_is_one_star", "review_score",
    "number_of_items", "number_of_sellers", "price", "freight_value",
]


def wait_time_columns() -> list[Column]:
    """wait_time, expected_wait_time and delay_vs_expected of an order row."""
    wait = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    expected = days_between("order_purchase_timestamp", "order_estimated_delivery_date")
    return [wait.alias("wait_time"), expected.alias("expected_wait_time"),
            positive_part(wait - expected).alias("delay_vs_expected")]


def order_wait_time(orders: DataFrame, delivered_only: bool = True,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivery time, promised time and delay in fractional days per order.

    Durations keep their sign; the delay is floored at 0 and NULL when either
    duration is NULL. By default only orders with status exactly 'delivered'.
    ``keep`` names further order columns to carry along (for example
    ``customer_id``), which saves joining the orders back.
    """
    if delivered_only:
        orders = orders.where(F.col("order_status") == DELIVERED)
    return orders.select("order_id", *wait_time_columns(), "order_status", *keep)


def order_review_flags(reviews: DataFrame) -> DataFrame:
    """Five-star and one-star flags for every review row (no de-duplication)."""
    return reviews.select(
        "order_id",
        star_flag("review_score", 5).alias("dim_is_five_star"),
        star_flag("review_score", 1).alias("dim_is_one_star"),
        "review_score")


def item_totals(items: DataFrame) -> DataFrame:
    """Item count, distinct sellers, price and freight sums per order.

    One aggregation serves all four figures; sums over no value are 0.0. An order has few
    sellers, so they are gathered in a set, which takes one shuffle where a distinct count
    takes two.
    """
    return (items.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("number_of_items"),
                 F.size(F.collect_set("seller_id")).cast("bigint").alias("number_of_sellers"),
                 F.coalesce(F.sum("price"), F.lit(0.0)).alias("price"),
                 F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_value")))


def order_item_count(items: DataFrame) -> DataFrame:
    """Item rows per order (repeated rows count)."""
    return (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("number_of_items")))


def order_seller_count(items: DataFrame) -> DataFrame:
    """Distinct non-NULL sellers per order (0 if all are NULL)."""
    return (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count_distinct("seller_id").alias("number_of_sellers")))


def order_price_freight(items: DataFrame) -> DataFrame:
    """Total item price and freight per order; 0.0 when all are NULL."""
    return (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("price"),
                 F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_value")))


def order_training(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                   delivered_only: bool = True, distance: DataFrame | None = None) -> DataFrame:
    """The per-order training table: one row per review row of each order.

    Orders need item rows, a scored review and all three dates; rows with any
    NULL are dropped, which is written as inner joins and NOT NULL filters so
    that Catalyst can push them below the joins. All inputs are joined on
    ``order_id``, so the item aggregate and both sides share one partitioning.
    ``distance`` (order_id, distance_seller_customer) adds the mean distance.
    """
    base = (order_wait_time(orders, delivered_only)
            .where(F.col("order_id").isNotNull()
                   & F.col("wait_time").isNotNull()
                   & F.col("expected_wait_time").isNotNull()
                   & F.col("order_status").isNotNull()))
    flags = order_review_flags(reviews.where(F.col("review_score").isNotNull()))
    # Orders meet their (unique) item totals first; the review fan-out is the
    # last join, so adaptive execution may split a skewed review partition.
    out = base.join(item_totals(items), "order_id", "inner")
    cols = list(ORDER_TRAINING_COLUMNS)
    if distance is not None:
        out = out.join(distance.where(F.col("distance_seller_customer").isNotNull()),
                       "order_id", "inner")
        cols.append("distance_seller_customer")
    return out.join(flags, "order_id", "inner").select(*cols)


def order_training_with_distance(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                                 customers: DataFrame, sellers: DataFrame,
                                 geolocation: DataFrame, delivered_only: bool = True) -> DataFrame:
    """Order training table plus the mean seller-to-customer km."""
    dist = order_distance(items, orders, customers, sellers, geolocation)
    return order_training(orders, items, reviews, delivered_only, dist)
