"""Business reports built from the order, seller and review tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between, exact_sum
from marketlens.operators.blocks import safe_ratio
from marketlens.operators.geo import item_distances, one_place_per_seller
from marketlens.operators.orders import DELIVERED, order_wait_time
from marketlens.operators.sellers import SELLER_KEY, seller_active_dates


def state_delivery_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery time, mean delay and late share per
    customer state."""
    waits = order_wait_time(orders, delivered_only=True, keep=("customer_id",))
    delay = F.col("delay_vs_expected")
    return (waits.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
            .where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("wait_time").alias("mean_wait_time"),
                 F.avg(delay).alias("mean_delay"),
                 safe_ratio(F.count(F.when(delay > 0, 1)), F.count(delay)).alias("late_share")))


def monthly_order_kpis(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per month of purchase: orders, delivered and late orders, item sales and
    mean review score.

    Items and reviews are summed per order before meeting the orders, so each
    side is shuffled once on ``order_id`` with map-side combining.
    """
    item_sales = (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
                  .agg(F.sum("price").alias("_sales")))
    review_sums = (reviews.where(F.col("order_id").isNotNull()).groupBy("order_id")
                   .agg(F.sum("review_score").alias("_score_sum"),
                        F.count("review_score").alias("_scored")))
    delivered = F.col("order_status") == DELIVERED
    late = delivered & (F.col("order_delivered_customer_date")
                        > F.col("order_estimated_delivery_date"))
    return (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .select("order_id", "order_status", "order_delivered_customer_date",
                    "order_estimated_delivery_date",
                    F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
            .join(item_sales, "order_id", "left")
            .join(review_sums, "order_id", "left")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(delivered, 1)).alias("delivered_orders"),
                 F.count(F.when(late, 1)).alias("late_orders"),
                 F.coalesce(F.sum("_sales"), F.lit(0.0)).alias("sales"),
                 safe_ratio(F.sum("_score_sum"), F.sum("_scored")).alias("mean_review_score")))


def review_score_by_delay_day(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Scored reviews of delivered orders grouped by whole days of delay."""
    waits = order_wait_time(orders, delivered_only=True) \
        .where(F.col("delay_vs_expected").isNotNull())
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    return (waits.join(scored, "order_id", "inner")
            .withColumn("delay_days", F.floor("delay_vs_expected").cast("int"))
            .groupBy("delay_days")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("review_score").alias("mean_score"),
                 F.avg(F.when(F.col("review_score") == 1, 1.0).otherwise(0.0))
                  .alias("one_star_share")))


def customer_repeat_purchases(customers: DataFrame, orders: DataFrame,
                              items: DataFrame) -> DataFrame:
    """Orders, first and last purchase and total spend per person."""
    spend = (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sum("price").alias("_spent")))
    return (customers.where(F.col("customer_unique_id").isNotNull())
            .select("customer_id", "customer_unique_id")
            .join(orders.select("order_id", "customer_id", "order_purchase_timestamp"),
                  "customer_id", "inner")
            .join(spend, "order_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.coalesce(F.sum("_spent"), F.lit(0.0)).alias("total_spent")))


def category_review_summary(review_training: DataFrame) -> DataFrame:
    """Review count, mean score and one-star share per main source category."""
    score = F.col("review_score")
    return (review_training.where(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(score).alias("scored"),
                 F.avg(score).alias("mean_score"),
                 safe_ratio(F.count(F.when(score == 1, 1)), F.count(score))
                  .alias("one_star_share")))


def seller_late_share(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered orders, late orders and late share per seller (order counted
    once per seller)."""
    waits = order_wait_time(orders, delivered_only=True) \
        .where(F.col("delay_vs_expected").isNotNull()) \
        .select("order_id", (F.col("wait_time") - F.col("expected_wait_time")).alias("_delay"))
    pairs = (items.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
             .select("order_id", "seller_id")
             .join(waits, "order_id", "inner")
             .groupBy("seller_id", "order_id").agg(F.max("_delay").alias("_delay")))
    return (pairs.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count(F.when(F.col("_delay") > 0, 1)).alias("late_orders"))
            .withColumn("late_share", safe_ratio(F.col("late_orders"), F.col("delivered_orders"))))


def seller_state_economics(seller_economics: DataFrame) -> DataFrame:
    """Seller count and totals of sales, review costs, revenue and profit per
    seller state."""
    return (seller_economics.where(F.col("seller_state").isNotNull())
            .groupBy("seller_state")
            .agg(F.count(F.lit(1)).alias("sellers"),
                 F.sum("sales").alias("sales"),
                 F.sum("cost_of_reviews").alias("cost_of_reviews"),
                 F.sum("revenues").alias("revenues"),
                 F.sum("profits").alias("profits")))


def seller_removal_what_if(seller_economics: DataFrame) -> DataFrame:
    """Profit left if the least profitable sellers are removed one by one.

    Sellers are ranked by profit ascending (ties by id, city, state) and each
    row gets the sum of the profits ranked after it. The ranking is a global
    sort; windows within each sorted partition number its rows and sum its tail, and
    a table with one row per partition supplies the offsets.
    """
    order = [F.col("profits").asc_nulls_first()] + [F.col(c).asc_nulls_first()
                                                    for c in SELLER_KEY]
    # Checkpointed (to the shared checkpoint folder) so that both uses below
    # see the same partition numbering, even if a stage is recomputed.
    ranked = (seller_economics.select(*SELLER_KEY, F.col("profits").cast("double"))
              .orderBy(*order).withColumn("part", F.spark_partition_id())
              .checkpoint(eager=True))
    profit = F.coalesce("profits", F.lit(0.0))
    parts = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum(profit).alias("total"))
    offsets = parts.selectExpr(
        "part",
        "coalesce(sum(rows) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING"
        " AND 1 PRECEDING), 0) AS rows_before",
        "coalesce(sum(total) OVER (ORDER BY part ROWS BETWEEN 1 FOLLOWING"
        " AND UNBOUNDED FOLLOWING), 0.0) AS profits_after")
    within = Window.partitionBy("part")
    # The tail is a running sum over the reversed order, which keeps one value at a time.
    backwards = [F.col("profits").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in SELLER_KEY]
    later = F.sum(profit).over(within.orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1))
    placed = ranked.select("*", F.row_number().over(within.orderBy(*order)).alias("local_rank"),
                           F.coalesce(later, F.lit(0.0)).alias("local_after"))
    return (placed.join(F.broadcast(offsets), "part", "inner")
            .select(*SELLER_KEY, "profits",
                    (F.col("rows_before") + F.col("local_rank")).cast("bigint").alias("rank"),
                    (F.col("profits_after") + F.col("local_after")).alias("remaining_profits")))


def approx_distinct_buyers_per_seller(items: DataFrame, orders: DataFrame,
                                      customers: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct people (customer_unique_id) who bought from each seller.

    One theta sketch per seller keeps up to 2^``log_entries`` hashed buyers: sellers with
    fewer are counted exactly, larger ones within about 1%.
    """
    buyers = (items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
              .join(orders.select("order_id", "customer_id"), "order_id", "inner")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
              .where(F.col("customer_unique_id").isNotNull()))
    sketch = F.theta_sketch_agg("customer_unique_id", log_entries)
    return buyers.groupBy("seller_id").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("buyers_estimate"))


def approx_wait_percentiles_by_state(orders: DataFrame, customers: DataFrame,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery time per customer
    state, from mergeable quantile sketches (rank error about 1/accuracy)."""
    waits = (order_wait_time(orders, delivered_only=True, keep=("customer_id",))
             .where(F.col("wait_time").isNotNull())
             .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
             .where(F.col("customer_state").isNotNull()))
    q = F.percentile_approx("wait_time", [0.5, 0.9], accuracy)
    return (waits.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders", F.col("_q")[0].alias("p50_wait"),
                    F.col("_q")[1].alias("p90_wait")))


def seller_distance_summary(items: DataFrame, orders: DataFrame, customers: DataFrame,
                            sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """How far each seller ships: located item rows and the mean, shortest and
    longest seller-to-customer km over them (item rows with no distance are
    counted in ``items`` only)."""
    d = F.col("distance_km")
    return (item_distances(items, orders, customers, one_place_per_seller(sellers), geolocation)
            .where(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("items"), F.count(d).alias("located_items"),
                 F.avg(d).alias("mean_km"), F.min(d).alias("min_km"), F.max(d).alias("max_km")))


def category_delivery_delay(products: DataFrame, translation: DataFrame, items: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Lateness of delivered orders per English category: each order counts
    once per category it contains; orders with an unknown delay are left out."""
    names = translation.select("product_category_name",
                               F.col("product_category_name_english").alias("category"))
    cats = products.select("product_id", "product_category_name").join(
        names, "product_category_name", "inner")
    waits = order_wait_time(orders, delivered_only=True) \
        .where(F.col("delay_vs_expected").isNotNull()).select("order_id", "delay_vs_expected")
    pairs = (items.where(F.col("order_id").isNotNull()).select("order_id", "product_id")
             .join(cats, "product_id", "inner")
             .groupBy("category", "order_id").agg(F.count(F.lit(1)).alias("_units"))
             .join(waits, "order_id", "inner"))
    delay = F.col("delay_vs_expected")
    return (pairs.groupBy("category")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count(F.when(delay > 0, 1)).alias("late_orders"),
                 F.avg(delay).alias("mean_delay"))
            .withColumn("late_share", safe_ratio(F.col("late_orders"), F.col("delivered_orders"))))


def seller_cohort_retention(items: DataFrame, orders: DataFrame,
                            horizons: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Per month of a seller's first approved sale: sellers in the cohort and
    how many still made an approved sale at least 3, 6 and 12 30-day months
    after their first one (subscription churn). A figure is NULL where the data
    end before every seller of the cohort could reach that age."""
    active = seller_active_dates(items, orders).withColumn(
        "_span", days_between("date_first_sale", "date_last_sale"))
    cohorts = (active.groupBy(F.trunc(F.to_date("date_first_sale"), "month").alias("cohort_month"))
               .agg(F.count(F.lit(1)).alias("sellers"), F.max("date_first_sale").alias("_newest"),
                    F.max("date_last_sale").alias("_last"),
                    *[F.count(F.when(F.col("_span") >= 30 * h, 1)).alias(f"active_after_{h}m")
                      for h in horizons]))
    # One row per month is left here, so the window over all of them is small.
    seen = days_between(F.col("_newest"), F.max("_last").over(Window.partitionBy()))
    return cohorts.withColumn("_seen", seen).select(
        "cohort_month", "sellers",
        *[F.when(F.col("_seen") >= 30 * h, F.col(f"active_after_{h}m")).alias(f"active_after_{h}m")
          for h in horizons])


def monthly_state_lateness(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, late orders and late share per month of purchase and
    customer state. Orders with an unknown delivery or estimated time count in
    ``delivered_orders`` only."""
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = F.count(F.when(delivered > estimated, 1))
    return (orders.where((F.col("order_status") == DELIVERED) & F.col("order_purchase_timestamp").isNotNull())
            .select("customer_id", delivered, estimated,
                    F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
            .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
            .groupBy("month", "customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), late.alias("late_orders"),
                 safe_ratio(late, F.count(F.when(delivered.isNotNull() & estimated.isNotNull(), 1)))
                 .alias("late_share")))


def payment_reconciliation(payments: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose payments differ from their item prices and freight, in whole cents.

    Repeated rows count once and missing amounts as 0. Orders found in either table are
    compared, also without a row in ``orders``. Both tables are summed per order first.
    """
    def per_order(rows: DataFrame, amount: Column, name: str) -> DataFrame:
        return (rows.distinct().where(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.round(exact_sum(amount), 2).alias(name)))

    zero = F.lit(0.0)
    charged = per_order(items, F.coalesce("price", zero).cast("decimal(27,10)")
                        + F.coalesce("freight_value", zero).cast("decimal(27,10)"), "charged")
    paid = per_order(payments, F.coalesce("payment_value", zero), "paid")
    difference = F.coalesce("paid", F.lit(0)) - F.coalesce("charged", F.lit(0))
    return (charged.join(paid, "order_id", "full_outer").where(difference != 0)
            .join(orders.select("order_id", "order_status"), "order_id", "left")
            .select("order_id", "order_status", F.coalesce("charged", F.lit(0)).cast("double").alias("charged"),
                    F.coalesce("paid", F.lit(0)).cast("double").alias("paid"),
                    difference.cast("double").alias("difference")))


def payment_plan_revenue(payments: DataFrame) -> DataFrame:
    """Payments, orders and revenue per payment type and number of instalments.

    Repeated rows count once. An order paid in several ways counts in each of its groups.
    """
    plans = (payments.distinct().groupBy("payment_type", "payment_installments")
             .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
                  F.coalesce(exact_sum("payment_value"), F.lit(0)).alias("_revenue")))
    # One row per plan is left here, so the window over all of them is small.
    total = F.sum("_revenue").over(Window.partitionBy())
    return plans.select("payment_type", "payment_installments", "payments", "orders",
                        F.col("_revenue").cast("double").alias("revenue"),
                        F.when(total != 0, F.col("_revenue").cast("double") / total.cast("double"))
                        .alias("revenue_share"))


def product_repeat_buyers(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product: distinct buyers (customer_unique_id) and how many of them
    bought it in two or more distinct orders.

    Item rows are first reduced to distinct (product, order) pairs, then to
    per (product, person) order counts; both steps aggregate map-side, so a
    best-selling product or a frequent buyer never gathers its rows in one
    task.
    """
    people = (orders.select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
              .where(F.col("customer_unique_id").isNotNull())
              .select("order_id", "customer_unique_id"))
    pairs = (items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
             .select("product_id", "order_id").distinct())
    per_person = (pairs.join(people, "order_id", "inner")
                  .groupBy("product_id", "customer_unique_id")
                  .agg(F.count(F.lit(1)).alias("_orders")))
    return (per_person.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_share", safe_ratio(F.col("repeat_buyers"), F.col("buyers"))))


def seller_review_answer_time(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: review rows of its orders that were answered (both times
    parse), mean days from review creation to answer, and the share answered
    within one day (answers dated before the review don't count there). Reviews are summed per order before meeting the distinct
    (order, seller) pairs, so every seller of an order sees its reviews once."""
    days = days_between("review_creation_date", "review_answer_timestamp")
    per_order = (reviews.where(F.col("order_id").isNotNull())
                 .select("order_id", days.alias("_days"))
                 .where(F.col("_days").isNotNull())
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("_days").alias("_sum"),
                      F.count(F.when(F.col("_days").between(0.0, 1.0), 1)).alias("_fast")))
    pairs = (items.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
             .select("order_id", "seller_id").distinct())
    return (pairs.join(per_order, "order_id", "inner")
            .groupBy("seller_id")
            .agg(F.sum("_n").alias("answered_reviews"),
                 (F.sum("_sum") / F.sum("_n")).alias("mean_answer_days"),
                 (F.sum("_fast") / F.sum("_n")).alias("answered_within_day_share")))


def freight_share_by_category(products: DataFrame, translation: DataFrame,
                              items: DataFrame) -> DataFrame:
    """Per English category: item rows, price and freight totals, freight as a
    share of price and mean freight per unit, any order status. Item rows are
    summed per product before meeting the products, so a best seller is one
    row by then."""
    names = translation.select("product_category_name",
                               F.col("product_category_name_english").alias("category"))
    per_product = (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_price"),
                        F.sum("freight_value").alias("_freight"),
                        F.count("freight_value").alias("_freight_n")))
    return (products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "inner")
            .join(per_product, "product_id", "inner")
            .groupBy("category")
            .agg(F.sum("_n").alias("items"),
                 F.coalesce(F.sum("_price"), F.lit(0.0)).alias("price"),
                 F.coalesce(F.sum("_freight"), F.lit(0.0)).alias("freight_value"),
                 safe_ratio(F.sum("_freight"), F.sum("_freight_n")).alias("mean_freight"))
            .withColumn("freight_share", F.when(F.col("price") != 0,
                                                F.col("freight_value") / F.col("price"))))
