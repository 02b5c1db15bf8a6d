"""Products bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_buyers(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(person, product_id): who bought what, each once, whatever the order's status."""
    bought = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    return (bought.join(orders.select("order_id", "customer_id"), "order_id")
            .join(customers.where(F.col("customer_unique_id").isNotNull())
                  .select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id")
            .select("person", "product_id").distinct())


def also_bought(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of products with a common buyer, and how much more often than by chance they have one.

    One row per pair, product_a < product_b: the buyers of each, of both, and lift =
    buyers_both * people / (buyers_a * buyers_b), where people are all who bought anything.
    Pairs are formed within one person's products only, so their number follows how much
    people buy, not how popular a product is.
    """
    buyers = product_buyers(items, orders, customers)
    products = buyers.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    people = buyers.agg(F.count_distinct("person").alias("people"))
    # Most people buy a single product; only the others take part in the pairing. A join pairs them, so that
    # adaptive execution can split the partition of a person who buys very much.
    several = buyers.groupBy("person").agg(F.count(F.lit(1)).alias("products")).where("products > 1").select("person")
    chosen = buyers.join(several, "person")
    pairs = (chosen.withColumnRenamed("product_id", "product_a").join(chosen.withColumnRenamed("product_id", "product_b"), "person")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers_both")))

    def sizes(side: str) -> DataFrame:
        return products.select(F.col("product_id").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}"))

    lift = F.col("buyers_both").cast("double") * F.col("people") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return (pairs.join(sizes("a"), "product_a").join(sizes("b"), "product_b").crossJoin(F.broadcast(people))
            .select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift")))
