"""One job per published table or report.

Each job takes a session and the folder holding the raw marketplace tables
(one Parquet file per table) and returns a DataFrame. Jobs that publish a
feature table write it under the session's output root first (replacing any
earlier run) and return the written table.

What the groups are for:

- Order jobs measure delivery performance (how long delivery took, how late
  it was against the promise) and join it to review flags, item counts and
  money, giving one training row per review of each order, for models of what
  drives review scores.
- Product and seller jobs summarise the same facts per product and per
  seller, and the economics tables turn them into platform revenue (sales
  commission, seller subscription) minus the cost of bad reviews, so that
  unprofitable products and sellers can be found.
- Roll-ups, reports and the what-if answer the questions a marketplace team
  asks of those tables: which categories, states, months, sellers and
  products do well or badly, and how much profit is left if the weakest
  sellers leave.
- Statistics fit the review-score models on Spark and return only the
  significant terms; density jobs return delivery-time curves as rows for
  plotting.
- Audits and ingest check and type the raw exports before anything else
  relies on them; incremental jobs keep the busiest tables current as new
  files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (audits, baskets, cities, geo, history, nearest, orders, products, reports, reviews,
                                  risk, rollups, sellers, stats, words)
from marketlens.operators.economics import DEFAULT_ECONOMICS
from marketlens.plans import upsert
from marketlens.plans.tables import table_path, write_table
from marketlens.sources import cleaning, ingest
from marketlens.sources.catalog import Catalog
from marketlens.sources.schemas import TABLE_NAMES
from marketlens.streaming import jobs as streaming_jobs
from marketlens.streaming.changelog import ChangelogTable


# Orders -----------------------------------------------------------------

def order_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery, promised time and delay in days per delivered order."""
    return orders.order_wait_time(Catalog(spark, data_dir).orders(), delivered_only=True)


def order_wait_time_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery, promised time and delay in days per order, any status."""
    return orders.order_wait_time(Catalog(spark, data_dir).orders(), delivered_only=False)


def order_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five- and one-star flags for every review row."""
    return orders.order_review_flags(Catalog(spark, data_dir).reviews())


def order_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows per order."""
    return orders.order_item_count(Catalog(spark, data_dir).items())


def order_seller_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sellers per order."""
    return orders.order_seller_count(Catalog(spark, data_dir).items())


def order_price_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and freight totals per order."""
    return orders.order_price_freight(Catalog(spark, data_dir).items())


def order_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the delivered-order training table."""
    return write_table(build_order_training(spark, data_dir), "order_training_table")


def order_training_all_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table over orders of every status."""
    c = Catalog(spark, data_dir)
    df = orders.order_training(c.orders(), c.items(), c.reviews(), delivered_only=False)
    return write_table(df, "order_training_all_statuses")


def order_training_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the delivered-order training table with mean distance."""
    c = Catalog(spark, data_dir)
    df = orders.order_training_with_distance(c.orders(), c.items(), c.reviews(),
                                             c.customers(), c.sellers(), c.geolocation())
    return write_table(df, "order_training_with_distance")


def order_training_all_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table of every status with mean distance."""
    c = Catalog(spark, data_dir)
    df = orders.order_training_with_distance(c.orders(), c.items(), c.reviews(), c.customers(),
                                             c.sellers(), c.geolocation(), delivered_only=False)
    return write_table(df, "order_training_all_with_distance")


# Geography ----------------------------------------------------------------

def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude and longitude per zip prefix."""
    return geo.zip_centroids(Catalog(spark, data_dir).geolocation())


def item_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller-to-customer km per item row."""
    c = Catalog(spark, data_dir)
    return geo.item_distances(c.items(), c.orders(), c.customers(), c.sellers(), c.geolocation())


def order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seller-to-customer km per order, any status."""
    c = Catalog(spark, data_dir)
    return geo.order_distance(c.items(), c.orders(), c.customers(), c.sellers(), c.geolocation())


# Products -----------------------------------------------------------------

def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product attributes with the English category."""
    c = Catalog(spark, data_dir)
    return products.product_features(c.products(), c.translation())


def product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean item price per product."""
    return products.product_price(Catalog(spark, data_dir).items())


def product_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery time over each product's distinct delivered orders."""
    c = Catalog(spark, data_dir)
    return products.product_wait_time(c.items(), c.orders())


def product_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review shares and mean score per product."""
    c = Catalog(spark, data_dir)
    return products.product_review_score(c.items(), c.reviews())


def product_review_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review shares, mean score and review cost per product."""
    c = Catalog(spark, data_dir)
    return products.product_review_score(c.items(), c.reviews(), with_cost=True)


def product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and units per product."""
    return products.product_quantity(Catalog(spark, data_dir).items())


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product."""
    return products.product_sales(Catalog(spark, data_dir).items())


def build_product_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product economics plan, not written."""
    c = Catalog(spark, data_dir)
    return products.product_economics(c.products(), c.translation(), c.items(),
                                      c.orders(), c.reviews(), DEFAULT_ECONOMICS)


def product_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product training table."""
    c = Catalog(spark, data_dir)
    df = products.product_training(c.products(), c.translation(), c.items(),
                                   c.orders(), c.reviews())
    return write_table(df, "product_training_table")


def product_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product economics table."""
    return write_table(build_product_economics(spark, data_dir), "product_economics")


# Sellers ------------------------------------------------------------------

def seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller city and state with repeated rows collapsed."""
    return sellers.seller_features(Catalog(spark, data_dir).sellers())


def seller_delay_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier delay and delivery time per seller."""
    c = Catalog(spark, data_dir)
    return sellers.seller_delay_wait(c.items(), c.orders())


def seller_active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last approved sale and months active per seller."""
    c = Catalog(spark, data_dir)
    return sellers.seller_active_dates(c.items(), c.orders())


def seller_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and units per order per seller."""
    return sellers.seller_quantity(Catalog(spark, data_dir).items())


def seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per seller."""
    return sellers.seller_sales(Catalog(spark, data_dir).items())


def seller_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored-review shares and mean score per seller."""
    c = Catalog(spark, data_dir)
    return sellers.seller_review_score(c.items(), c.reviews())


def seller_review_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored-review shares, mean score and review cost per seller."""
    c = Catalog(spark, data_dir)
    return sellers.seller_review_score(c.items(), c.reviews(), with_cost=True)


def build_seller_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seller economics plan, not written."""
    c = Catalog(spark, data_dir)
    return sellers.seller_economics(c.sellers(), c.items(), c.orders(), c.reviews())


def seller_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the seller training table."""
    c = Catalog(spark, data_dir)
    df = sellers.seller_training(c.sellers(), c.items(), c.orders(), c.reviews())
    return write_table(df, "seller_training_table")


def seller_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the seller economics table."""
    return write_table(build_seller_economics(spark, data_dir), "seller_economics")


def order_training_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order training table with only what was known at purchase time."""
    c = Catalog(spark, data_dir)
    return write_table(history.order_training_at_purchase(c.orders(), c.items(), c.reviews()), "order_training_at_purchase")


def seller_workload_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-over time and lateness by the number of orders a seller has open."""
    c = Catalog(spark, data_dir)
    return history.seller_workload_delay(c.orders(), c.items())


def monthly_platform_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission, seller fees, cost of bad reviews and profit per month."""
    c = Catalog(spark, data_dir)
    return history.monthly_platform_profit(c.orders(), c.items(), c.reviews())


def seller_economics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each seller's economics with the days on which they held."""
    c = Catalog(spark, data_dir)
    return write_table(history.seller_economics_history(c.orders(), c.items(), c.reviews()), "seller_economics_history")


# Reviews ------------------------------------------------------------------

def review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment length and score per review row."""
    return reviews.review_length(Catalog(spark, data_dir).reviews())


def review_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main source category of the reviewed order, per review row."""
    c = Catalog(spark, data_dir)
    return reviews.review_main_category(c.reviews(), c.items(), c.products())


def build_review_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review training plan, not written."""
    c = Catalog(spark, data_dir)
    return reviews.review_training(c.reviews(), c.items(), c.products())


def review_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review training table."""
    return write_table(build_review_training(spark, data_dir), "review_training_table")


# Roll-ups -----------------------------------------------------------------

def category_rollup_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric product economics column per category."""
    return rollups.category_rollup(build_product_economics(spark, data_dir), "mean")


def category_rollup_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric product economics column per category."""
    return rollups.category_rollup(build_product_economics(spark, data_dir), "median")


def category_rollup_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every numeric product economics column per category."""
    return rollups.category_rollup(build_product_economics(spark, data_dir), "sum")


def category_rollup_approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the product economics columns per category."""
    return rollups.category_rollup(build_product_economics(spark, data_dir), "approx_median")


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products of each English category."""
    c = Catalog(spark, data_dir)
    return rollups.top_products_by_category(c.products(), c.translation(), c.items(), 10)


# Statistics ---------------------------------------------------------------

ORDER_FEATURES = ["wait_time", "delay_vs_expected", "number_of_items", "number_of_sellers",
                  "price", "freight_value"]
SELLER_FEATURES = ["delay_to_carrier", "wait_time", "months_active", "n_orders",
                   "quantity_per_order", "sales"]
PRODUCT_FEATURES = ["wait_time", "price", "product_photos_qty", "product_description_length",
                    "product_weight_g", "n_orders"]


def build_order_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered-order training plan, not written."""
    c = Catalog(spark, data_dir)
    return orders.order_training(c.orders(), c.items(), c.reviews(), delivered_only=True)


def significant_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of review score on order features: terms significant at 5%."""
    return stats.significant_coefficients(build_order_training(spark, data_dir), "review_score",
                                          ORDER_FEATURES, "gaussian", 0.05)


def significant_coefficients_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of the one-star flag on order features: terms
    significant at 5%."""
    return stats.significant_coefficients(build_order_training(spark, data_dir),
                                          "dim_is_one_star", ORDER_FEATURES, "binomial", 0.05)


def seller_review_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of seller mean score on seller figures: significant terms.

    Figures that are the same for every seller are left out.
    """
    return stats.significant_coefficients(build_seller_economics(spark, data_dir), "review_score",
                                          SELLER_FEATURES, "gaussian", 0.05, drop_constant=True)


def product_review_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of product mean score on product figures: significant terms."""
    return stats.significant_coefficients(build_product_economics(spark, data_dir),
                                          "review_score", PRODUCT_FEATURES, "gaussian", 0.05)


def grouped_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curve of delivery time per review score."""
    return stats.grouped_kde(build_order_training(spark, data_dir), "wait_time", "review_score")


def wait_time_density_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curve of delivery time per customer state."""
    c = Catalog(spark, data_dir)
    waits = (orders.order_wait_time(c.orders(), delivered_only=True, keep=("customer_id",))
             .join(c.customers().select("customer_id", "customer_state"), "customer_id", "inner"))
    return stats.grouped_kde(waits, "wait_time", "customer_state")


# Reports ------------------------------------------------------------------

def state_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery speed and lateness per customer state."""
    c = Catalog(spark, data_dir)
    return reports.state_delivery_summary(c.orders(), c.customers())


def monthly_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lateness, sales and review score per month of purchase."""
    c = Catalog(spark, data_dir)
    return reports.monthly_order_kpis(c.orders(), c.items(), c.reviews())


def review_score_by_delay_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores by whole days of delivery delay."""
    c = Catalog(spark, data_dir)
    return reports.review_score_by_delay_day(c.orders(), c.reviews())


def customer_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, first and last purchase and spend per person."""
    c = Catalog(spark, data_dir)
    return reports.customer_repeat_purchases(c.customers(), c.orders(), c.items())


def category_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean score and one-star share per main source category."""
    return reports.category_review_summary(build_review_training(spark, data_dir))


def seller_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and late orders per seller."""
    c = Catalog(spark, data_dir)
    return reports.seller_late_share(c.items(), c.orders())


def seller_state_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller economics totals per seller state."""
    return reports.seller_state_economics(build_seller_economics(spark, data_dir))


def seller_removal_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit left as the least profitable sellers are removed one by one."""
    return reports.seller_removal_what_if(build_seller_economics(spark, data_dir))


def approx_distinct_buyers_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per seller."""
    c = Catalog(spark, data_dir)
    return reports.approx_distinct_buyers_per_seller(c.items(), c.orders(), c.customers())


def approx_wait_percentiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile delivery time per state."""
    c = Catalog(spark, data_dir)
    return reports.approx_wait_percentiles_by_state(c.orders(), c.customers())


def seller_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located items and mean, shortest and longest shipping distance per seller."""
    c = Catalog(spark, data_dir)
    return reports.seller_distance_summary(c.items(), c.orders(), c.customers(), c.sellers(),
                                           c.geolocation())


def freight_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and freight totals, freight share and mean freight per category."""
    c = Catalog(spark, data_dir)
    return reports.freight_share_by_category(c.products(), c.translation(), c.items())


def seller_review_answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered reviews, mean days to answer and same-day share per seller."""
    c = Catalog(spark, data_dir)
    return reports.seller_review_answer_time(c.items(), c.reviews())


def product_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers and repeat buyers per product."""
    c = Catalog(spark, data_dir)
    return reports.product_repeat_buyers(c.items(), c.orders(), c.customers())


def seller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers per first-sale month still selling 3, 6 and 12 months later."""
    c = Catalog(spark, data_dir)
    return reports.seller_cohort_retention(c.items(), c.orders())


def customer_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows, sales and mean distance per (seller state, customer state)."""
    c = Catalog(spark, data_dir)
    return geo.state_flows(c.items(), c.orders(), c.customers(), c.sellers(), c.geolocation())


def monthly_state_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and late orders per month of purchase and customer state."""
    c = Catalog(spark, data_dir)
    return reports.monthly_state_lateness(c.orders(), c.customers())


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments don't add up to their items and freight."""
    c = Catalog(spark, data_dir)
    return reports.payment_reconciliation(c.raw("order_payments"), c.raw("order_items"), c.orders())


def payment_plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per payment type and number of instalments."""
    return reports.payment_plan_revenue(Catalog(spark, data_dir).raw("order_payments"))


def category_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, late orders, mean delay and late share per English category."""
    c = Catalog(spark, data_dir)
    return reports.category_delivery_delay(c.products(), c.translation(), c.items(), c.orders())


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought by the same people, with their lift."""
    c = Catalog(spark, data_dir)
    return baskets.also_bought(c.items(), c.orders(), c.customers())


def review_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of review comments and the scores that go with them."""
    return words.review_word_scores(Catalog(spark, data_dir).reviews())


def one_star_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a one-star review for each delivered order without a score."""
    c = Catalog(spark, data_dir)
    return risk.one_star_risk(c.orders(), c.items(), c.reviews(), ORDER_FEATURES)


def one_star_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the one-star risk, learned before each month, foretold that month's reviews."""
    c = Catalog(spark, data_dir)
    return risk.one_star_risk_backtest(c.orders(), c.items(), c.reviews(), ORDER_FEATURES)


def nearest_category_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest sellers of each category that an area's customers buy."""
    c = Catalog(spark, data_dir)
    return nearest.nearest_category_sellers(c.items(), c.orders(), c.customers(), c.sellers(), c.products(),
                                            c.translation(), c.geolocation())


def city_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard name for every spelling of a city."""
    c = Catalog(spark, data_dir)
    return cities.standard_city_names(
        [(c.customers(), "customer"), (c.sellers(), "seller"), (c.geolocation(), "geolocation")])


# Audits and ingest ----------------------------------------------------------

def _raw_tables(spark: SparkSession, data_dir: str) -> dict:
    c = Catalog(spark, data_dir)
    return {name: c.raw(name) for name in TABLE_NAMES}


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, NULL and unparsable time texts per table and column."""
    return audits.timestamp_parse_audit(_raw_tables(spark, data_dir))


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and orphan references per relation."""
    return audits.referential_integrity_audit(_raw_tables(spark, data_dir))


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and repeated keys per table."""
    return audits.duplicate_row_audit(_raw_tables(spark, data_dir))


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed table per raw table; report rows and bad time texts."""
    report = ingest.ingest_parquet_catalog(spark, data_dir, table_path(spark, "typed"),
                                           strict=Catalog(spark, data_dir).strict)
    return report.select("table_name", "rows_read", "rows_written", "bad_timestamps")


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean tables that fit together, and the rows set aside; report their numbers."""
    return cleaning.clean_tables(spark, data_dir, table_path(spark, "cleaned"))


# Feature tables ----------------------------------------------------------------

def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the order, product, seller and review feature tables in
    one run (each replaced whole) and report their row counts."""
    plans = {
        "order_training_table": build_order_training(spark, data_dir),
        "product_economics": build_product_economics(spark, data_dir),
        "seller_economics": build_seller_economics(spark, data_dir),
        "review_training_table": build_review_training(spark, data_dir),
    }
    sizes = [(name, write_table(df, name).count()) for name, df in plans.items()]
    return spark.createDataFrame(sizes, "table_name string, rows bigint")


def seller_economics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recomputed seller economics into the kept table; return its rows."""
    source = build_seller_economics(spark, data_dir)
    table = ChangelogTable(spark, table_path(spark, "seller_economics_merged"),
                           sellers.SELLER_KEY, source.schema)
    upsert.merge_into(table, source)
    return table.current()


# Streaming ------------------------------------------------------------------------

def _arriving(data_dir: str, name: str) -> str:
    """Path of one raw table for a stream: a glob, which takes a single file and a folder of
    part files alike."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def streaming_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order totals kept current while item files arrive."""
    return streaming_jobs.streaming_order_totals(spark, _arriving(data_dir, "order_items"))


def streaming_seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller orders, units and sales kept current while item files arrive."""
    return streaming_jobs.streaming_seller_sales(spark, _arriving(data_dir, "order_items"))


def streaming_daily_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase day and status kept current while order files arrive."""
    return streaming_jobs.streaming_daily_order_status(spark, _arriving(data_dir, "shop_orders"))


def streaming_product_review_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product review shares, score and cost kept current while item and
    review files arrive."""
    return streaming_jobs.streaming_product_review_cost(
        spark, _arriving(data_dir, "order_items"), _arriving(data_dir, "order_reviews"))
