"""Seller figures as they were known at some moment: at an order's purchase, or on a past day.

An event (an order, a delivery, a review) counts from the moment it is known. Sums up to a moment are
taken per seller and day first and then within the day, so that no task holds a large seller's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between, exact_sum, review_cost
from marketlens.operators.blocks import safe_ratio
from marketlens.operators.economics import DEFAULT_ECONOMICS, Economics
from marketlens.operators.orders import item_totals, order_review_flags, order_wait_time
from marketlens.operators.sellers import seller_active_dates

DAY = 86_400


def seconds(time: str) -> Column:
    """Whole seconds of a zone-less time since 1970."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})")


def known_before(events: DataFrame, asked: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """``asked`` with each whole-number column of ``measures`` summed over the events of its ``key`` before its time.

    Both have the columns ``key`` and ``at`` (seconds); an event at the same second doesn't count. Sums of nothing are 0.
    """
    others = [c for c in asked.columns if c not in (key, "at")]
    day = F.floor(F.col("at") / DAY).alias("day")
    nothing = F.lit(None).cast(asked.select(F.struct(*others)).schema[0].dataType)
    # Checkpointed, in the shared checkpoint folder, since it is read twice.
    both = (events.select(key, "at", day, *measures, nothing.alias("asked"))
            .union(asked.select(key, "at", day, *(F.lit(0) for _ in measures), F.struct(*others)))
            .repartition(key, "day").checkpoint())
    earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_today = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(key, "day").agg(*(F.sum(m).alias(m) for m in measures)).select(
        key, "day", *(F.coalesce(F.sum(m).over(earlier_days), F.lit(0)).alias(f"_{m}") for m in measures))
    today = both.select(key, "at", "day", "asked", *(F.coalesce(F.sum(m).over(earlier_today), F.lit(0)).alias(m) for m in measures))
    return today.where("asked IS NOT NULL").join(days, [key, "day"]).select(
        key, "at", "asked.*", *((F.col(m) + F.col(f"_{m}")).alias(m) for m in measures))


def seller_orders(items: DataFrame, orders: DataFrame, *aggregates: Column) -> DataFrame:
    """One row per seller and order with item rows of it, with the order's times and ``aggregates`` of those rows."""
    pairs = items.where("seller_id IS NOT NULL AND order_id IS NOT NULL").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("units"), *aggregates)
    return pairs.join(orders.drop("order_status", "customer_id"), "order_id")


def order_training_at_purchase(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per scored review of an order, with only what was known when the order was placed.

    ``seller_*`` describe the earlier orders of the order's sellers, one of each seller and order: their number, the mean
    delivery time of those delivered by then, the number and mean score of reviews answered by then. Orders of any
    status count; those without items, purchase or estimated time get no row.
    """
    pairs = seller_orders(items, orders).where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", "seller_id", seconds("order_purchase_timestamp").alias("at"),
        seconds("order_delivered_customer_date").alias("delivered"))
    answers = reviews.where("review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL").select(
        "order_id", "review_score", seconds("review_answer_timestamp").alias("answered"))
    measures = ["seller_orders", "waited", "deliveries", "scores", "seller_reviews"]

    def event(rows: DataFrame, at: Column, **values: Column) -> DataFrame:
        return rows.select("seller_id", at.alias("at"), *(values.get(m, F.lit(0)).cast("long").alias(m) for m in measures))

    one = F.lit(1)
    events = (event(pairs, F.col("at"), seller_orders=one)
              .union(event(pairs.where("delivered IS NOT NULL"), F.greatest("at", "delivered"),
                           waited=F.col("delivered") - F.col("at"), deliveries=one))
              .union(event(pairs.join(answers, "order_id"), F.greatest("at", "answered"), scores=F.col("review_score"), seller_reviews=one)))
    known = known_before(events, pairs.select("seller_id", "at", "order_id"), "seller_id", measures)
    known = known.groupBy("order_id").agg(*(F.sum(m).alias(m) for m in measures))
    placed = order_wait_time(orders, delivered_only=False).where("expected_wait_time IS NOT NULL")
    count = {m: F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures}
    return (placed.select("order_id", "expected_wait_time").join(item_totals(items), "order_id").join(known, "order_id", "left")
            .join(order_review_flags(reviews.where("review_score IS NOT NULL")), "order_id")
            .select("order_id", "expected_wait_time", "number_of_items", "number_of_sellers", "price", "freight_value",
                    count["seller_orders"], (safe_ratio(F.col("waited"), F.col("deliveries")) / DAY).alias("seller_wait_time"),
                    count["seller_reviews"], safe_ratio(F.col("scores"), F.col("seller_reviews")).alias("seller_review_score"),
                    "review_score", "dim_is_one_star", "dim_is_five_star"))


def seller_workload_delay(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How long sellers take to hand an order over, by the number of other orders they had open when it came in.

    An order is open between its purchase and its hand-over to the carrier. A hand-over is late if it is after the latest
    shipping limit among the seller's items of the order.
    """
    jobs = seller_orders(items, orders, F.max("shipping_limit_date").alias("limit")).where(
        "order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date IS NOT NULL")
    jobs = jobs.select("seller_id", seconds("order_purchase_timestamp").alias("at"),
                       seconds("order_delivered_carrier_date").alias("handed"), seconds("limit").alias("limit"))
    opened = jobs.select("seller_id", "at", F.lit(1).cast("long").alias("open_orders"))
    # Handed over at the very second of a purchase: no longer open then. Only orders that were open before can close.
    closed = jobs.select("seller_id", F.greatest("at", F.col("handed") - 1).alias("at"), F.lit(-1).cast("long"))
    known = known_before(opened.union(closed), jobs, "seller_id", ["open_orders"])
    late = F.col("handed") > F.col("limit")
    return (known.groupBy("open_orders")
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum(F.col("handed") - F.col("at")).alias("waited"),
                 F.count(F.when(late, 1)).alias("late_jobs"), F.count("limit").alias("limited"))
            .select("open_orders", "jobs", (safe_ratio(F.col("waited"), F.col("jobs")) / DAY).alias("handover_days"), "late_jobs",
                    safe_ratio(F.col("late_jobs"), F.col("limited")).alias("late_share")))


def monthly_platform_profit(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                            economics: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Commission, seller fees, cost of bad reviews and profit per calendar month, months without any included.

    Sales count in the month of their order's approval, fees every 30 days from a seller's first sale on, and the cost of
    a review, borne by each seller of the order, in the month of its answer.
    """
    sales = seller_orders(items, orders, exact_sum("price").alias("price")).where("order_approved_at IS NOT NULL")
    month = lambda time: F.trunc(time, "month").alias("month")
    nothing = F.lit(0).cast("decimal(38,10)")
    commission = sales.groupBy(month("order_approved_at")).agg(F.sum("price").alias("sold"), nothing.alias("fees"), nothing.alias("cost"))
    due = F.greatest(F.lit(economics.minimum_months), F.col("months_active")).cast("int")
    payments = seller_active_dates(items, orders).select(
        "date_first_sale", F.explode(F.sequence(F.lit(0), due - 1)).alias("number"))
    fees = payments.groupBy(month(F.expr("timestampadd(DAY, 30 * number, date_first_sale)"))).agg(
        nothing, F.count(F.lit(1)).cast("decimal(38,10)"), nothing)
    bearing = sales.groupBy("order_id").agg(F.count(F.lit(1)).alias("sellers"))
    borne = reviews.where("review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL").join(bearing, "order_id")
    costs = borne.groupBy(month("review_answer_timestamp")).agg(
        nothing, nothing, exact_sum(review_cost("review_score", economics.review_costs) * F.col("sellers")))
    months = commission.union(fees).union(costs).groupBy("month").agg(*(F.sum(c).cast("double").alias(c) for c in ("sold", "fees", "cost")))
    every = months.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month"))
    amount = lambda column, factor: F.coalesce(F.col(column), F.lit(0.0)) * factor
    return every.join(months, "month", "left").select(
        "month", amount("sold", economics.commission).alias("commission"), amount("fees", economics.monthly_fee).alias("seller_fees"),
        amount("cost", 1.0).alias("cost_of_reviews")).withColumn(
        "profits", F.col("commission") + F.col("seller_fees") - F.col("cost_of_reviews"))


def seller_economics_history(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                             economics: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Each seller's orders, sales, review costs, revenue and profit, with the days on which they held.

    A day's figures rest on the orders approved and their reviews answered by its end. ``valid_to`` is NULL for the latest ones.
    """
    sales = seller_orders(items, orders, exact_sum("price").alias("price")).where("order_approved_at IS NOT NULL").select(
        "seller_id", "order_id", "order_approved_at", "price")
    answers = reviews.where("review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL").select(
        "order_id", review_cost("review_score", economics.review_costs).alias("cost"), "review_answer_timestamp")
    known = sales.select("seller_id", F.to_date("order_approved_at").alias("day"), "order_approved_at", F.lit(1).alias("orders"), "price",
                         F.lit(0.0).alias("cost"))
    known = known.union(sales.join(answers, "order_id").select(
        "seller_id", F.to_date(F.greatest("order_approved_at", "review_answer_timestamp")), F.lit(None), F.lit(0), F.lit(None), "cost"))
    days = known.groupBy("seller_id", "day").agg(
        F.min("order_approved_at").alias("first"), F.max("order_approved_at").alias("last"), F.sum("orders").alias("orders"),
        F.sum("price").alias("price"), exact_sum("cost").alias("cost"))
    so_far = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy("seller_id").orderBy("day")
    total = lambda column: F.coalesce(F.sum(column).over(so_far).cast("double"), F.lit(0.0)).alias(column)
    months = F.bround(days_between(F.min("first").over(so_far), F.max("last").over(so_far)) / 30).alias("months")
    figures = ["n_orders", "sales", "cost_of_reviews", "revenues", "profits"]
    revenue = economics.commission * F.col("price") + economics.monthly_fee * F.greatest(F.lit(float(economics.minimum_months)), F.col("months"))
    states = days.select("seller_id", "day", F.sum("orders").over(so_far).alias("n_orders"), total("price"), total("cost"), months) \
        .withColumn("revenues", revenue).select(
            "seller_id", "day", F.struct("n_orders", F.col("price").alias("sales"), F.col("cost").alias("cost_of_reviews"), "revenues",
                                         (F.col("revenues") - F.col("cost")).alias("profits")).alias("figures"))
    changed = states.withColumn("before", F.lag("figures").over(by_day)).where("before IS NULL OR before != figures")
    return changed.select("seller_id", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"),
                          *(f"figures.{f}" for f in figures))
