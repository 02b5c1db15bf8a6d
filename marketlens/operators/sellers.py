"""Per-seller feature blocks, the seller training table and seller economics.

Seller figures weigh item rows (delay and wait), count an order once per
seller (orders, reviews) and use only scored reviews. A seller needs a
delivered order and an approved order to enter the training table; review
figures are optional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between, exact_sum
from marketlens.operators.blocks import entity_order_facts, order_review_summary, safe_ratio
from marketlens.operators.economics import DEFAULT_ECONOMICS, Economics

SELLER_TRAINING_COLUMNS = [
    "seller_id", "seller_city", "seller_state", "delay_to_carrier", "wait_time",
    "date_first_sale", "date_last_sale", "months_active", "share_of_one_stars",
    "share_of_five_stars", "review_score", "n_orders", "quantity",
    "quantity_per_order", "sales",
]
SELLER_ECONOMICS_COLUMNS = SELLER_TRAINING_COLUMNS + ["cost_of_reviews", "revenues", "profits"]
SELLER_KEY = ["seller_id", "seller_city", "seller_state"]


def seller_features(sellers: DataFrame) -> DataFrame:
    """Seller id, city and state, with exactly repeated rows collapsed.

    Text compares exactly, so one seller may keep several rows.
    """
    return sellers.select(*SELLER_KEY).distinct()


# Aggregates over (seller, order) pair rows; see blocks.entity_order_facts.
def _delay_wait_aggs():
    delivered = F.col("is_delivered")
    return [
        F.count(F.when(delivered, 1)).alias("_delivered_pairs"),
        F.greatest(safe_ratio(exact_sum("carrier_delay_sum"), F.sum("carrier_delay_count")),
                   F.lit(0.0)).alias("delay_to_carrier"),
        safe_ratio(exact_sum(F.when(delivered, F.col("wait_days") * F.col("units"))),
                   F.sum(F.when(delivered & F.col("wait_days").isNotNull(),
                                F.col("units")))).alias("wait_time"),
    ]


def _active_aggs():
    return [F.count("approved_at").alias("_approved_pairs"),
            F.min("approved_at").alias("date_first_sale"),
            F.max("approved_at").alias("date_last_sale")]


def _months_active():
    span_days = days_between("date_first_sale", "date_last_sale")
    return F.bround(span_days / 30.0, 0).cast("double").alias("months_active")


def _quantity_aggs():
    has_order = F.col("order_id").isNotNull()
    return [F.count("order_id").alias("n_orders"),
            F.coalesce(F.sum(F.when(has_order, F.col("units"))), F.lit(0)).cast("bigint")
             .alias("quantity"),
            F.coalesce(F.sum("price_sum").cast("double"), F.lit(0.0)).alias("sales")]


def _review_aggs():
    scored = F.sum("scored_rows")
    return [F.coalesce(scored, F.lit(0)).alias("_scored"),
            safe_ratio(F.sum("one_star_rows"), scored).alias("share_of_one_stars"),
            safe_ratio(F.sum("five_star_rows"), scored).alias("share_of_five_stars"),
            safe_ratio(F.sum("score_sum"), scored).alias("review_score"),
            F.coalesce(F.sum("review_cost"), F.lit(0.0)).alias("cost_of_reviews")]


def seller_delay_wait(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean carrier delay (floored at 0 after averaging) and mean delivery time.

    Over item rows of delivered orders; the delay is 0.0 when no row has both
    dates, the wait NULL when no row has a delivery date.
    """
    facts = entity_order_facts(items, "seller_id", orders)
    return (facts.where(F.col("is_delivered")).groupBy("seller_id")
            .agg(*_delay_wait_aggs()).drop("_delivered_pairs"))


def seller_active_dates(items: DataFrame, orders: DataFrame) -> DataFrame:
    """First and last approval time over the seller's orders, and the span in
    30-day months rounded half to even."""
    approved = orders.where(F.col("order_approved_at").isNotNull()) \
                     .select("order_id", "order_approved_at")
    return (items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
            .join(approved, "order_id", "inner")
            .groupBy("seller_id")
            .agg(F.min("order_approved_at").alias("date_first_sale"),
                 F.max("order_approved_at").alias("date_last_sale"))
            .select("seller_id", "date_first_sale", "date_last_sale", _months_active()))


def seller_quantity(items: DataFrame) -> DataFrame:
    """Distinct orders, units and units per order per seller, any status."""
    return (items.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count("order_id").alias("quantity"))
            .withColumn("quantity_per_order",
                        safe_ratio(F.col("quantity"), F.col("n_orders"))))


def seller_sales(items: DataFrame) -> DataFrame:
    """Total item price per seller, freight excluded, any status."""
    return (items.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
            .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("sales")))


def seller_review_score(items: DataFrame, reviews: DataFrame, with_cost: bool = False,
                        economics: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Mean score and one- and five-star shares over the scored review rows of
    each seller's distinct orders; optionally the cost of those reviews.

    An order's reviews count in full for every seller in it.
    """
    summary = order_review_summary(reviews.where(F.col("review_score").isNotNull()),
                                   economics.review_costs)
    facts = entity_order_facts(items.where(F.col("order_id").isNotNull()), "seller_id",
                               review_summary=summary)
    cols = ["seller_id", "share_of_one_stars", "share_of_five_stars", "review_score"]
    if with_cost:
        cols.append("cost_of_reviews")
    return (facts.groupBy("seller_id").agg(*_review_aggs())
            .where(F.col("_scored") > 0).select(*cols))


def seller_training(sellers: DataFrame, items: DataFrame, orders: DataFrame,
                    reviews: DataFrame, economics: Economics | None = None) -> DataFrame:
    """The per-seller training table, or with ``economics`` the economics table.

    All item-based blocks come from one pass: items joined to orders and to
    the per-order summary of scored reviews, collapsed per (seller, order) and
    then aggregated per seller. Sellers need a delivered and an approved
    order; review figures stay NULL (cost 0.0) for unreviewed sellers.
    Revenue = commission * sales + monthly fee * max(minimum, ceil(months)).
    """
    econ = economics or DEFAULT_ECONOMICS
    summary = order_review_summary(reviews.where(F.col("review_score").isNotNull()),
                                   econ.review_costs)
    facts = entity_order_facts(items, "seller_id", orders, summary)
    blocks = (facts.groupBy("seller_id")
              .agg(*_delay_wait_aggs(), *_active_aggs(), *_quantity_aggs(), *_review_aggs())
              .where((F.col("_delivered_pairs") > 0) & (F.col("_approved_pairs") > 0))
              .withColumn("months_active", _months_active())
              .withColumn("quantity_per_order", safe_ratio(F.col("quantity"), F.col("n_orders"))))
    out = seller_features(sellers.where(F.col("seller_id").isNotNull())).join(
        blocks, "seller_id", "inner")
    if economics is None:
        return out.select(*SELLER_TRAINING_COLUMNS)
    billed = F.greatest(F.lit(float(econ.minimum_months)),
                        F.ceil(F.col("months_active")).cast("double"))
    revenues = F.lit(econ.commission) * F.col("sales") + F.lit(econ.monthly_fee) * billed
    return (out.withColumn("revenues", revenues)
            .withColumn("profits", F.col("revenues") - F.col("cost_of_reviews"))
            .select(*SELLER_ECONOMICS_COLUMNS))


def seller_economics(sellers: DataFrame, items: DataFrame, orders: DataFrame,
                     reviews: DataFrame, economics: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Seller training table plus review costs, platform revenue and profit."""
    return seller_training(sellers, items, orders, reviews, economics)
