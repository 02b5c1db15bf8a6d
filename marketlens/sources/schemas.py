"""Declared column types of the eight raw marketplace tables.

Raw exports keep every time column as zone-less text; ``TIME_COLUMNS`` lists
the columns that are parsed into ``timestamp_ntz`` when a table is typed.
Ids are opaque strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw (as exported) column types, in export order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "product_category_name_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Time columns stored as 'YYYY-MM-DD HH:MM:SS' text in the exports.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Time columns that seller figures depend on; strict loading fails on bad text
# in any of them instead of treating it as missing.
SELLER_TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date"),
    "order_items": ("shipping_limit_date",),
}


def typed_schema(name: str) -> T.StructType:
    """Schema after typing: time text becomes ``timestamp_ntz``."""
    times = set(TIME_COLUMNS.get(name, ()))
    return T.StructType([
        T.StructField(f.name, T.TimestampNTZType() if f.name in times else f.dataType, True)
        for f in RAW_SCHEMAS[name].fields])
