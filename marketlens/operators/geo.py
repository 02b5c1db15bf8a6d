"""Zip-code centroids and seller-to-customer distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import haversine_km


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Plain mean latitude and longitude per zip prefix (repeated points count).

    One row per non-NULL prefix; a partial aggregation collapses points
    map-side, so a crowded prefix costs no more shuffle than a quiet one.
    """
    return (geolocation
            .where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy("geolocation_zip_code_prefix")
            .agg(F.avg("geolocation_lat").alias("geolocation_lat"),
                 F.avg("geolocation_lng").alias("geolocation_lng")))


def _located(df: DataFrame, zip_col: str, centroids: DataFrame, prefix: str) -> DataFrame:
    c = centroids.select(
        F.col("geolocation_zip_code_prefix").alias(zip_col),
        F.col("geolocation_lat").alias(f"{prefix}_lat"),
        F.col("geolocation_lng").alias(f"{prefix}_lng"))
    return df.join(c, zip_col, "left")


def _points(orders: DataFrame, customers: DataFrame, sellers: DataFrame,
            geolocation: DataFrame, with_states: bool = False) -> tuple[DataFrame, DataFrame]:
    """(seller_id, seller_lat, seller_lng) per sellers row and
    (order_id, customer_lat, customer_lng) per order with a customer row,
    optionally with seller_state and customer_state."""
    centroids = zip_centroids(geolocation)
    seller_cols = ["seller_id", "seller_zip_code_prefix"] + (["seller_state"] if with_states else [])
    customer_cols = (["customer_id", "customer_zip_code_prefix"]
                     + (["customer_state"] if with_states else []))
    seller_points = _located(
        sellers.select(*seller_cols).where(F.col("seller_id").isNotNull()),
        "seller_zip_code_prefix", centroids, "seller").drop("seller_zip_code_prefix")
    customer_points = _located(
        customers.select(*customer_cols),
        "customer_zip_code_prefix", centroids, "customer").drop("customer_zip_code_prefix")
    order_points = (orders.select("order_id", "customer_id")
                    .join(customer_points, "customer_id", "inner")
                    .drop("customer_id"))
    return seller_points, order_points


def _distance() -> Column:
    return haversine_km(F.col("seller_lng"), F.col("seller_lat"),
                        F.col("customer_lng"), F.col("customer_lat"))


def item_distances(items: DataFrame, orders: DataFrame, customers: DataFrame,
                   sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Seller-to-customer km per item row and per sellers row of its seller.

    Coordinates are attached at the grain of each dimension first (sellers and
    customers get their centroids, orders get their customer's point), so the
    item rows take part in only two joins: on ``seller_id`` (a hot seller is
    split by adaptive skew handling, or the seller side is broadcast when its
    measured size allows) and then on ``order_id``.
    Columns: order_id, order_item_id, seller_id, distance_km.
    """
    seller_points, order_points = _points(orders, customers, sellers, geolocation)
    rows = (items.select("order_id", "order_item_id", "seller_id")
            .join(seller_points, "seller_id", "left")
            .join(order_points, "order_id", "left"))
    return rows.select("order_id", "order_item_id", "seller_id", _distance().alias("distance_km"))


def order_distance(items: DataFrame, orders: DataFrame, customers: DataFrame,
                   sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Mean seller-to-customer km over the item rows of each order, any status.

    Unlocated item rows are skipped; NULL when none is located. Item rows are
    first counted per (order, seller) on the map side, so repeated rows and
    crowded orders are one weighted row each before any join; each sellers
    row of the seller then contributes its distance with that weight.
    """
    seller_points, order_points = _points(orders, customers, sellers, geolocation)
    pairs = (items.where(F.col("order_id").isNotNull())
             .groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n")))
    d = _distance()
    return (pairs.join(seller_points, "seller_id", "left")
            .join(order_points, "order_id", "left")
            .groupBy("order_id")
            .agg((F.sum(d * F.col("n")) / F.sum(F.when(d.isNotNull(), F.col("n"))))
                 .alias("distance_seller_customer")))


def one_place_per_seller(sellers: DataFrame) -> DataFrame:
    """(seller_id, seller_zip_code_prefix, seller_state), one row per seller.

    Of a seller listed with several zip prefixes or states, the smallest prefix counts, then the
    smallest state, so that its items and sales aren't counted several times.
    """
    place = F.min(F.struct("seller_zip_code_prefix", "seller_state")).alias("place")
    return (sellers.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(place)
            .select("seller_id", "place.*"))


def state_flows(items: DataFrame, orders: DataFrame, customers: DataFrame,
                sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Item rows, sales and mean seller-to-customer km per (seller state,
    customer state) pair.

    Each item row counts once, at its seller's one place; pairs with a missing
    state on either side are left out. Item rows are first collapsed per (order,
    seller) with their count and price sum.
    """
    seller_points, order_points = _points(orders, customers, one_place_per_seller(sellers),
                                          geolocation, True)
    pairs = (items.where(F.col("order_id").isNotNull())
             .groupBy("order_id", "seller_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("p")))
    d = _distance()
    return (pairs.join(seller_points, "seller_id", "inner")
            .join(order_points, "order_id", "inner")
            .where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
            .groupBy("seller_state", "customer_state")
            .agg(F.sum("n").alias("items"),
                 F.coalesce(F.sum("p"), F.lit(0.0)).alias("sales"),
                 (F.sum(d * F.col("n")) / F.sum(F.when(d.isNotNull(), F.col("n"))))
                 .alias("mean_km")))
