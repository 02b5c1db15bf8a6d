"""Per-review features: comment length and the order's main source category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def review_length(reviews: DataFrame) -> DataFrame:
    """Comment length in Unicode code points (0 when absent) and score, per row."""
    return reviews.select(
        "review_id",
        F.coalesce(F.char_length("review_comment_message"), F.lit(0)).cast("int")
         .alias("length_review"),
        "review_score")


def order_main_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, the source category with the most item rows.

    Ties go to the smallest name in code-point order (Spark compares strings by
    their UTF-8 bytes, which orders code points the same way). Items without a
    product row or category are ignored. After meeting the products, item rows
    are shuffled once, by order, for both countings and the join to the reviews.
    """
    cats = products.where(F.col("product_category_name").isNotNull()) \
                   .select("product_id", "product_category_name")
    counts = (items.where(F.col("order_id").isNotNull()).select("order_id", "product_id")
              .join(cats, "product_id", "inner").repartition("order_id")
              .groupBy("order_id", "product_category_name")
              .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"),
                          F.col("product_category_name").alias("name")))
    return (counts.groupBy("order_id").agg(best.alias("_best"))
            .select("order_id", F.col("_best.name").alias("product_category_name")))


def review_main_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every review row with its order's main source category (NULL if none)."""
    return (reviews.select("review_id", "order_id")
            .join(order_main_category(items, products), "order_id", "left")
            .select("review_id", "order_id", "product_category_name"))


def review_training(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per review row: id, order, comment length, score, main category."""
    return (reviews.select(
                "review_id", "order_id",
                F.coalesce(F.char_length("review_comment_message"), F.lit(0)).cast("int")
                 .alias("length_review"),
                "review_score")
            .join(order_main_category(items, products), "order_id", "left")
            .select("review_id", "order_id", "length_review", "review_score",
                    "product_category_name"))
