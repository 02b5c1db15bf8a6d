"""Building blocks shared by the product and seller tables.

Both entities are summarised from item rows in two steps:

1. ``entity_order_facts``: item rows partitioned by order, collapsed to one row
   per (entity, order), then left-joined to their order and to a per-order
   review summary on ``order_id``.
2. The entity tables aggregate those pair rows by entity id. A hot seller or
   product only adds partial aggregates per partition to the final shuffle.

Reviews are summarised per order *before* they meet the items ("pre-aggregate
before the join"): an order's review rows enter every (entity, order) pair of
the order once, with counts that keep the row-level weighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import (REVIEW_COSTS, SECONDS_PER_DAY, days_between, exact_sum,
                                              review_cost, seconds_between)

DELIVERED = "delivered"


def order_review_summary(reviews: DataFrame, costs: dict[int, float] | None = None) -> DataFrame:
    """Per order: review rows, scored rows, score sum, 1- and 5-star rows, cost.

    Repeated review rows each count.
    """
    score = F.col("review_score")
    return (reviews.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.count(score).alias("scored_rows"),
                 F.sum(score).alias("score_sum"),
                 F.count(F.when(score == 1, 1)).alias("one_star_rows"),
                 F.count(F.when(score == 5, 1)).alias("five_star_rows"),
                 F.sum(review_cost(score, costs or REVIEW_COSTS)).alias("review_cost")))


def _epoch_seconds(col: str):
    """Exact seconds since 1970-01-01 00:00:00 of a zone-less time, as a decimal."""
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col)) \
        .cast("decimal(20,6)")


def entity_order_facts(items: DataFrame, key: str, orders: DataFrame | None = None,
                       review_summary: DataFrame | None = None) -> DataFrame:
    """One row per (entity ``key``, order_id) of the item rows.

    Always: units (item rows), price_sum, price_count.
    With ``orders`` (left join, any status): is_delivered, wait_days (the
    order's delivery time, delivered orders only), carrier_delay_sum and
    carrier_delay_count (days from shipping limit to carrier hand-over over the
    pair's delivered item rows), approved_at.
    With ``review_summary``: its columns for the order (NULL when none).
    Item rows with a NULL ``key`` are dropped.

    Item rows are shuffled once, by order: collapsing them per (entity, order)
    and both joins use that partitioning. The carrier delay of a pair is
    exact: (rows with a limit) * carrier time - sum of limit times, in decimal
    seconds.
    """
    limit = _epoch_seconds("shipping_limit_date")
    facts = (items.where(F.col(key).isNotNull()).repartition("order_id")
             .groupBy(key, "order_id")
             .agg(F.count(F.lit(1)).alias("units"),
                  exact_sum("price").alias("price_sum"),
                  F.count("price").alias("price_count"),
                  F.sum(limit).alias("_limit_sum"),
                  F.count(limit).alias("_limit_count")))
    if orders is not None:
        o = orders.select(
            "order_id",
            (F.col("order_status") == DELIVERED).alias("_delivered"),
            days_between("order_purchase_timestamp",
                         "order_delivered_customer_date").alias("_wait"),
            _epoch_seconds("order_delivered_carrier_date").alias("_carrier"),
            "order_approved_at")
        delivered = F.coalesce(F.col("_delivered"), F.lit(False))
        with_delay = delivered & F.col("_carrier").isNotNull() & (F.col("_limit_count") > 0)
        delay_seconds = F.col("_limit_count") * F.col("_carrier") - F.col("_limit_sum")
        facts = (facts.join(o, "order_id", "left")
                 .select(key, "order_id", "units", "price_sum", "price_count",
                         delivered.alias("is_delivered"),
                         F.when(delivered, F.col("_wait")).alias("wait_days"),
                         F.when(with_delay, delay_seconds.cast("double") / F.lit(SECONDS_PER_DAY))
                          .alias("carrier_delay_sum"),
                         F.when(with_delay, F.col("_limit_count")).otherwise(F.lit(0))
                          .alias("carrier_delay_count"),
                         F.col("order_approved_at").alias("approved_at")))
    else:
        facts = facts.drop("_limit_sum", "_limit_count")
    if review_summary is not None:
        facts = facts.join(review_summary, "order_id", "left")
    return facts


def safe_ratio(num, den):
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))
