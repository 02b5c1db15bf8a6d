"""Typed ingest from Parquet and from CSV exports."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from marketlens.sources.catalog import Catalog
from marketlens.sources.csv import ingest_csv_exports, read_csv_exports
from marketlens.sources.ingest import ingest_parquet_catalog, ingest_tables
from marketlens.sources.schemas import RAW_SCHEMAS
from tests.helpers import data_dir
from tests.tables import write_folder


def test_parquet_ingest_counts_rows_and_bad_times(spark, scratch_dir):
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "typed")
    report = {r["table_name"]: r for r in ingest_parquet_catalog(spark, folder, out).collect()}
    assert len(report) == 8
    for name, r in report.items():
        assert r["rows_read"] == r["rows_written"] == spark.read.parquet(
            os.path.join(folder, f"{name}.parquet")).count()
    orders = spark.read.parquet(os.path.join(out, "shop_orders.parquet"))
    assert dict(orders.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    raw = spark.read.parquet(os.path.join(folder, "shop_orders.parquet"))
    times = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date", "order_estimated_delivery_date"]
    parsed = {c: orders.where(F.col(c).isNotNull()).count() for c in times}
    present = {c: raw.where(F.col(c).isNotNull()).count() for c in times}
    assert report["shop_orders"]["bad_timestamps"] == sum(present[c] - parsed[c] for c in times)
    assert report["product_category_name_translation"]["bad_timestamps"] == 0


def test_strict_mode_fails_on_bad_seller_side_time(spark, scratch_dir):
    folder = write_folder(spark, os.path.join(scratch_dir, "data"), {
        "order_items": [{"order_id": "o", "order_item_id": 1, "shipping_limit_date": "not a date"}]})
    lenient = Catalog(spark, folder).items().first()
    assert lenient["shipping_limit_date"] is None
    with pytest.raises(Exception, match="unparsable time"):
        ingest_parquet_catalog(spark, folder, os.path.join(scratch_dir, "out"), strict=True)


def test_csv_exports_round_trip(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "csv")
    os.makedirs(exports)
    # Made-up export rows for the test: a comment with a quoted CR-LF line break
    # and doubled quotes, several missing-value spellings, a zip with a leading zero.
    with open(os.path.join(exports, "shop_order_reviews_dataset.csv"), "w", newline="") as f:
        f.write('review_id,order_id,review_score,review_comment_title,review_comment_message,'
                'review_creation_date,review_answer_timestamp,extra\n')
        f.write('r1,o1,5,NA,"bom ""muito"" bom\r\nobrigado",2021-01-02 00:00:00,n/a,x\n')
        f.write('r2,o2,,,  spaced  ,not a date,2021-01-03 10:00:00,y\n')
    with open(os.path.join(exports, "shop_customers_dataset.csv"), "w", newline="") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write("c1,u1,01037,sao paulo,SP\n")
    with open(os.path.join(exports, "notes.txt"), "w") as f:
        f.write("not a table\n")
    with open(os.path.join(exports, "shop_campaigns_dataset.csv"), "w", newline="") as f:
        f.write("campaign,budget\nspring,100\n")
    tables = read_csv_exports(spark, exports, ("shop_", "_dataset"))
    assert sorted(tables) == ["campaigns", "customers", "order_reviews"]
    out = os.path.join(scratch_dir, "typed")
    report = {r["table_name"]: r for r in ingest_csv_exports(
        spark, exports, out, ("shop_", "_dataset")).collect()}
    assert report["order_reviews"]["rows_written"] == 2
    assert report["order_reviews"]["bad_timestamps"] == 1
    revs = {r["review_id"]: r for r in spark.read.parquet(os.path.join(out, "order_reviews.parquet")).collect()}
    assert revs["r1"]["review_comment_message"] == 'bom "muito" bom\r\nobrigado'
    assert revs["r1"]["review_comment_title"] is None and revs["r1"]["review_answer_timestamp"] is None
    assert revs["r2"]["review_score"] is None and revs["r2"]["review_comment_message"] == "  spaced  "
    cust = spark.read.parquet(os.path.join(out, "customers.parquet")).first()
    assert cust["customer_zip_code_prefix"] == 1037
    assert spark.read.parquet(os.path.join(out, "campaigns.parquet")).first()["budget"] == "100"
    with pytest.raises(ValueError, match="two exports"):
        read_csv_exports(spark, exports, ("shop_", "_dataset", "campaigns", "customers"))


def test_typed_folder_serves_as_data_folder(spark, scratch_dir):
    from marketlens.plans import jobs
    folder = data_dir("odd")
    typed = os.path.join(scratch_dir, "typed")
    ingest_parquet_catalog(spark, folder, typed)
    raw_rows = sorted(tuple(r) for r in jobs.build_seller_economics(spark, folder).collect())
    typed_rows = sorted(tuple(r) for r in jobs.build_seller_economics(spark, typed).collect())
    assert raw_rows == typed_rows


def test_strict_times_setting_applies_to_jobs(spark, scratch_dir):
    from marketlens.plans import jobs
    folder = write_folder(spark, os.path.join(scratch_dir, "strict"), {
        "shop_orders": [{"order_id": "o", "customer_id": "c", "order_status": "delivered",
                         "order_purchase_timestamp": "2022-01-01 00:00:00",
                         "order_delivered_carrier_date": "2022-01-03 00:00:00",
                         "order_estimated_delivery_date": "2022-01-10 00:00:00"}],
        "order_items": [{"order_id": "o", "order_item_id": 1, "seller_id": "s",
                         "shipping_limit_date": "not a date", "price": 1.0}]})
    assert jobs.seller_sales(spark, folder).count() == 1
    spark.conf.set("spark.marketlens.strict.times", "true")
    try:
        with pytest.raises(Exception, match="unparsable time"):
            jobs.seller_delay_wait(spark, folder).collect()
    finally:
        spark.conf.unset("spark.marketlens.strict.times")


def test_csv_integers_written_as_decimals_are_read(spark, scratch_dir):
    # Made-up export rows: whole numbers with a decimal point, and values that aren't whole numbers.
    exports = os.path.join(scratch_dir, "csv")
    os.makedirs(exports)
    numbers = {t: [f.name for f in RAW_SCHEMAS[t].fields if isinstance(f.dataType, IntegerType)] for t in RAW_SCHEMAS}
    numbers = {t: columns for t, columns in numbers.items() if columns}
    assert sum(map(len, numbers.values())) == 12
    for table, columns in numbers.items():
        with open(os.path.join(exports, f"{table}.csv"), "w") as f:
            f.write(",".join(f.name for f in RAW_SCHEMAS[table].fields) + "\n")
            for value in ("40.0", "7", " 8.00", "4e1", "", "NaN", "40.5", "many", "9999999999.0"):
                f.write(",".join(value if field.name in columns else "" for field in RAW_SCHEMAS[table].fields) + "\n")
    out = os.path.join(scratch_dir, "typed")
    report = {r["table_name"]: r for r in ingest_csv_exports(spark, exports, out).collect()}
    for table, columns in numbers.items():
        assert report[table]["bad_numbers"] == 3 * len(columns)
        rows = spark.read.parquet(os.path.join(out, f"{table}.parquet")).select(columns).collect()
        for column in columns:
            assert sorted(r[column] for r in rows if r[column] is not None) == [7, 8, 40, 40], (table, column)


def test_numbers_stored_as_another_type(spark, scratch_dir):
    rows = [("p1", 40.0, "5"), ("p2", 40.5, "5.0"), ("p3", float("nan"), "x"), ("p4", None, None)]
    df = spark.createDataFrame(rows, "product_id string, product_weight_g double, product_photos_qty string")
    for field in RAW_SCHEMAS["products"].fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    report = ingest_tables(spark, {"products": df}, os.path.join(scratch_dir, "typed")).first()
    typed = {r["product_id"]: (r["product_weight_g"], r["product_photos_qty"])
             for r in spark.read.parquet(os.path.join(scratch_dir, "typed", "products.parquet")).collect()}
    assert typed == {"p1": (40, 5), "p2": (None, 5), "p3": (None, None), "p4": (None, None)}
    assert report["bad_numbers"] == 2
