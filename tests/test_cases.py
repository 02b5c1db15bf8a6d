"""Hand-computed cases for the metric definitions."""

import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions.expressions import haversine_km
from marketlens.operators import geo, orders, products, reviews, rollups, sellers, stats
from marketlens.operators.stats import RankDeficientError
from tests.tables import typed

T0 = "2020-01-01 00:00:00"


def _order(oid, status="delivered", purchase=T0, approved=T0, carrier="2020-01-03 00:00:00",
           delivered="2020-01-11 12:00:00", estimated="2020-01-09 00:00:00", customer="c1"):
    return {"order_id": oid, "customer_id": customer, "order_status": status,
            "order_purchase_timestamp": purchase, "order_approved_at": approved,
            "order_delivered_carrier_date": carrier, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated}


def _item(oid, n, product="p1", seller="s1", price=10.0, limit="2020-01-05 00:00:00"):
    return {"order_id": oid, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": limit, "price": price, "freight_value": 1.0}


def test_wait_time_and_delay(spark):
    o = typed(spark, "shop_orders", [
        _order("late"), _order("early", delivered="2020-01-05 00:00:00"),
        _order("open", delivered=None), _order("bad", delivered="not a date")])
    got = {r["order_id"]: r for r in orders.order_wait_time(o).collect()}
    assert (got["late"]["wait_time"], got["late"]["expected_wait_time"],
            got["late"]["delay_vs_expected"]) == (10.5, 8.0, 2.5)
    assert (got["early"]["wait_time"], got["early"]["delay_vs_expected"]) == (4.0, 0.0)
    assert got["open"]["wait_time"] is None and got["open"]["delay_vs_expected"] is None
    assert got["open"]["expected_wait_time"] == 8.0
    assert got["bad"]["wait_time"] is None


def test_order_training_drops_incomplete_and_keeps_review_fanout(spark):
    o = typed(spark, "shop_orders", [_order("a"), _order("open", delivered=None)])
    i = typed(spark, "order_items", [_item("a", 1), _item("open", 1)])
    r = typed(spark, "order_reviews", [
        {"review_id": "r1", "order_id": "a", "review_score": 1},
        {"review_id": "r2", "order_id": "a", "review_score": 5},
        {"review_id": "r3", "order_id": "open", "review_score": 4}])
    rows = orders.order_training(o, i, r).collect()
    assert sorted(x["review_score"] for x in rows) == [1, 5]
    assert {x["price"] for x in rows} == {10.0}
    assert {(x["dim_is_one_star"], x["dim_is_five_star"]) for x in rows} == {(1, 0), (0, 1)}


def test_seller_delay_is_floored_after_averaging(spark):
    o = typed(spark, "shop_orders", [
        _order("o1", carrier="2020-01-08 00:00:00"), _order("o2", carrier="2019-12-31 00:00:00"),
        _order("o3", carrier="2020-01-08 00:00:00"), _order("o4", carrier="2020-01-04 00:00:00"),
        _order("o5", carrier=None)])
    i = typed(spark, "order_items", [
        _item("o1", 1, seller="a"), _item("o2", 1, seller="a"),
        _item("o3", 1, seller="b"), _item("o4", 1, seller="b"), _item("o5", 1, seller="c")])
    got = {r["seller_id"]: r["delay_to_carrier"]
           for r in sellers.seller_delay_wait(i, o).collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": 0.0}


def test_product_wait_counts_orders_and_seller_wait_counts_items(spark):
    o = typed(spark, "shop_orders", [
        _order("x", delivered="2020-01-11 00:00:00"), _order("y", delivered="2020-01-05 00:00:00")])
    i = typed(spark, "order_items", [_item("x", 1), _item("x", 2), _item("y", 1)])
    assert products.product_wait_time(i, o).first()["wait_time"] == 7.0
    assert sellers.seller_delay_wait(i, o).first()["wait_time"] == 8.0


def test_review_shares_treat_missing_scores_differently(spark):
    i = typed(spark, "order_items", [_item("x", 1), _item("y", 1)])
    r = typed(spark, "order_reviews", [
        {"review_id": "r1", "order_id": "x", "review_score": 5},
        {"review_id": "r2", "order_id": "y", "review_score": None}])
    p = products.product_review_score(i, r).first()
    s = sellers.seller_review_score(i, r).first()
    assert (p["share_of_five_stars"], p["review_score"]) == (0.5, 5.0)
    assert (s["share_of_five_stars"], s["review_score"]) == (1.0, 5.0)


def test_months_round_half_to_even_and_billing_minimum(spark):
    o = typed(spark, "shop_orders", [
        _order("a0", approved="2020-01-01 00:00:00"), _order("a1", approved="2020-01-16 00:00:00"),
        _order("b0", approved="2020-01-01 00:00:00"), _order("b1", approved="2020-02-15 00:00:00"),
        _order("c0", approved="2020-01-01 00:00:00"), _order("c1", approved="2020-03-16 00:00:00")])
    i = typed(spark, "order_items", [
        _item("a0", 1, seller="a"), _item("a1", 1, seller="a"),
        _item("b0", 1, seller="b"), _item("b1", 1, seller="b"),
        _item("c0", 1, seller="c"), _item("c1", 1, seller="c")])
    s = typed(spark, "sellers", [{"seller_id": x, "seller_zip_code_prefix": 1,
                                  "seller_city": "t", "seller_state": "S"} for x in "abc"])
    r = typed(spark, "order_reviews", [])
    econ = {x["seller_id"]: x for x in sellers.seller_economics(s, i, o, r).collect()}
    assert [econ[k]["months_active"] for k in "abc"] == [0.0, 2.0, 2.0]
    assert [econ[k]["revenues"] - 0.1 * econ[k]["sales"] for k in "abc"] == \
        pytest.approx([80.0, 160.0, 160.0])


def test_review_costs_for_sellers_and_products(spark):
    oids = ["o1", "o2", "o3", "o4"]
    approved = ["2020-01-01 00:00:00", "2020-01-21 00:00:00", "2020-02-10 00:00:00",
                "2020-03-01 00:00:00"]
    o = typed(spark, "shop_orders", [_order(x, approved=a) for x, a in zip(oids, approved)])
    i = typed(spark, "order_items", [_item(x, 1, price=250.0) for x in oids])
    r = typed(spark, "order_reviews", [{"review_id": f"r{k}", "order_id": x, "review_score": k}
                                       for k, x in enumerate(oids, start=1)])
    s = typed(spark, "sellers", [{"seller_id": "s1", "seller_zip_code_prefix": 1,
                                  "seller_city": "t", "seller_state": "S"}])
    p = typed(spark, "products", [{"product_id": "p1", "product_category_name": "src"}])
    t = typed(spark, "product_category_name_translation",
              [{"product_category_name": "src", "product_category_name_english": "en"}])
    se = sellers.seller_economics(s, i, o, r).first()
    assert (se["months_active"], se["cost_of_reviews"]) == (2.0, 190.0)
    assert (se["revenues"], se["profits"]) == pytest.approx((260.0, 70.0))
    pe = products.product_economics(p, t, i, o, r).first()
    assert (pe["cost_of_reviews"], pe["revenues"], pe["profits"]) == pytest.approx((190, 100, -90))


def test_every_seller_of_an_order_bears_its_review(spark):
    i = typed(spark, "order_items", [_item("o", 1, seller="a"), _item("o", 2, seller="b")])
    r = typed(spark, "order_reviews", [{"review_id": "r", "order_id": "o", "review_score": 1}])
    got = {x["seller_id"]: x["cost_of_reviews"]
           for x in sellers.seller_review_score(i, r, with_cost=True).collect()}
    assert got == {"a": 100.0, "b": 100.0}


def test_unreviewed_seller_and_empty_review_table(spark):
    o = typed(spark, "shop_orders", [_order("o")])
    i = typed(spark, "order_items", [_item("o", 1)])
    s = typed(spark, "sellers", [{"seller_id": "s1", "seller_zip_code_prefix": 1,
                                  "seller_city": "t", "seller_state": "S"}])
    r = typed(spark, "order_reviews", [])
    scores = sellers.seller_review_score(i, r, with_cost=True)
    assert scores.count() == 0 and scores.columns[-1] == "cost_of_reviews"
    econ = sellers.seller_economics(s, i, o, r)
    assert len(econ.columns) == 18
    row = econ.first()
    assert row["review_score"] is None and row["cost_of_reviews"] == 0.0
    p = typed(spark, "products", [{"product_id": "p1", "product_category_name": "src"}])
    t = typed(spark, "product_category_name_translation",
              [{"product_category_name": "src", "product_category_name_english": "en"}])
    assert products.product_training(p, t, i, o, r).count() == 0


def test_missing_prices_sum_to_zero_and_null_sellers_are_no_group(spark):
    i = typed(spark, "order_items", [_item("o", 1, price=None, seller=None)])
    assert orders.order_price_freight(i).first()["price"] == 0.0
    assert sellers.seller_sales(i).count() == 0
    assert orders.order_seller_count(i).first()["number_of_sellers"] == 0


@pytest.mark.parametrize("p1,p2,km", [
    ((0.0, 0.0), (1.0, 0.0), 111.194927), ((0.0, 0.0), (180.0, 0.0), 20015.086796),
    ((0.0, 60.0), (1.0, 60.0), 55.596934), ((0.0, 0.0), (None, 0.0), None)])
def test_haversine_takes_longitude_first(spark, p1, p2, km):
    df = spark.createDataFrame([(p1[0], p1[1], p2[0], p2[1])], "a double, b double, c double, d double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == (None if km is None else pytest.approx(km, abs=1e-6))


def test_order_distance_skips_unlocated_items(spark):
    o = typed(spark, "shop_orders", [_order("o", customer="c")])
    c = typed(spark, "customers", [{"customer_id": "c", "customer_unique_id": "u",
                                    "customer_zip_code_prefix": 0}])
    s = typed(spark, "sellers", [
        {"seller_id": "near", "seller_zip_code_prefix": 1},
        {"seller_id": "far", "seller_zip_code_prefix": 4},
        {"seller_id": "lost", "seller_zip_code_prefix": 99}])
    g = typed(spark, "geolocation", [
        {"geolocation_zip_code_prefix": z, "geolocation_lat": 0.0, "geolocation_lng": float(z)}
        for z in (0, 1, 4)])
    i = typed(spark, "order_items", [_item("o", 1, seller="near"), _item("o", 2, seller="near"),
                                     _item("o", 3, seller="far"), _item("o", 4, seller="lost")])
    got = geo.order_distance(i, o, c, s, g).first()["distance_seller_customer"]
    assert got == pytest.approx(222.389853, abs=1e-6)


def test_rollup_mean_median_and_summed_quantity(spark):
    df = spark.createDataFrame(
        [("a", "x", 100, 1), ("b", "x", 200, 2), ("c", "x", 900, 3), ("d", "y", None, 4)],
        "product_id string, category string, product_weight_g int, quantity bigint")
    mean = {r["category"]: r for r in rollups.category_rollup(df, "mean").collect()}
    median = {r["category"]: r for r in rollups.category_rollup(df, "median").collect()}
    assert (mean["x"]["product_weight_g"], mean["x"]["quantity"]) == (400.0, 6)
    assert (median["x"]["product_weight_g"], median["x"]["quantity"]) == (200.0, 6)
    assert median["y"]["product_weight_g"] is None and median["y"]["quantity"] == 4
    assert "product_id" not in mean["x"].asDict()
    with pytest.raises(ValueError):
        rollups.category_rollup(df, "mode")


def test_median_of_even_count_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([("a", "x", 1.0, 1), ("b", "x", 2.0, 1), ("c", "x", 2.0, 1),
                                ("d", "x", 7.0, 1)],
                               "product_id string, category string, v double, quantity bigint")
    assert rollups.category_rollup(df, "median").first()["v"] == 2.0
    df2 = df.where(F.col("product_id") != "c")
    assert rollups.category_rollup(df2, "median").first()["v"] == 2.0
    df3 = df.where(F.col("product_id") != "b").where(F.col("product_id") != "c")
    assert rollups.category_rollup(df3, "median").first()["v"] == 4.0


def test_least_squares_p_values(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])],
                               "x double, y double")
    rows = {r["variable"]: r for r in stats.fit_coefficients(df, "y", ["x"]).collect()}
    assert rows["x"]["coef"] == pytest.approx(0.6) and rows["x"]["p_value"] == pytest.approx(0.124027, abs=1e-6)
    assert rows["intercept"]["coef"] == pytest.approx(2.2)
    assert rows["intercept"]["p_value"] == pytest.approx(0.100743, abs=1e-6)
    assert stats.significant_coefficients(df, "y", ["x"], alpha=0.05).count() == 0
    assert [r["variable"] for r in stats.significant_coefficients(df, "y", ["x"], alpha=0.11).collect()] == ["intercept"]


def test_rank_deficient_design_fails(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x, float(x % 3)) for x in range(10)],
                               "a double, b double, y double")
    with pytest.raises(RankDeficientError):
        stats.fit_coefficients(df, "y", ["a", "b"])
    const = spark.createDataFrame([(1.0, float(x)) for x in range(10)], "a double, y double")
    with pytest.raises(RankDeficientError):
        stats.fit_coefficients(const, "y", ["a"])


def test_kde_bandwidth_grid_and_skipped_groups(spark):
    df = spark.createDataFrame([("g", 0.0), ("g", 2.0), ("flat", 3.0), ("flat", 3.0), ("one", 1.0)],
                               "k string, v double")
    rows = stats.grouped_kde(df, "v", "k").collect()
    assert {r["k"] for r in rows} == {"g"} and len(rows) == 200
    xs = sorted(rows, key=lambda r: r["grid_index"])
    assert xs[0]["x"] == pytest.approx(-3.693433, abs=1e-6)
    assert xs[-1]["x"] == pytest.approx(5.693433, abs=1e-6)
    h = math.sqrt(2) * 2 ** -0.2
    assert h == pytest.approx(1.231144, abs=1e-6)
    mid = xs[0]["x"] + 100 * (xs[-1]["x"] - xs[0]["x"]) / 199
    expected = sum(math.exp(-0.5 * ((mid - v) / h) ** 2) for v in (0.0, 2.0)) / (2 * h * math.sqrt(2 * math.pi))
    assert xs[100]["density"] == pytest.approx(expected, rel=1e-12)


def test_seller_features_compare_text_exactly(spark):
    s = typed(spark, "sellers", [
        {"seller_id": "a", "seller_zip_code_prefix": 1, "seller_city": "x", "seller_state": "S"},
        {"seller_id": "a", "seller_zip_code_prefix": 2, "seller_city": "x", "seller_state": "S"},
        {"seller_id": "b", "seller_zip_code_prefix": 1, "seller_city": "y", "seller_state": "S"},
        {"seller_id": "b", "seller_zip_code_prefix": 1, "seller_city": "Y", "seller_state": "S"}])
    got = sorted(tuple(r) for r in sellers.seller_features(s).collect())
    assert got == [("a", "x", "S"), ("b", "Y", "S"), ("b", "y", "S")]


def test_main_category_ties_go_to_smallest_name(spark):
    i = typed(spark, "order_items", [_item("o", 1, product="pb"), _item("o", 2, product="pa"),
                                     _item("q", 1, product="pb"), _item("q", 2, product="pb"),
                                     _item("q", 3, product="pa")])
    p = typed(spark, "products", [{"product_id": "pb", "product_category_name": "b"},
                                  {"product_id": "pa", "product_category_name": "a"}])
    r = typed(spark, "order_reviews", [{"review_id": "r1", "order_id": "o"},
                                       {"review_id": "r2", "order_id": "q"},
                                       {"review_id": "r3", "order_id": "none"}])
    got = {x["review_id"]: x["product_category_name"]
           for x in reviews.review_main_category(r, i, p).collect()}
    assert got == {"r1": "a", "r2": "b", "r3": None}


def test_comment_length_counts_code_points(spark):
    # Made-up review texts for the test: accents, an emoji and a CR-LF break.
    r = typed(spark, "order_reviews", [
        {"review_id": "a", "review_comment_message": " olá\r\n😀 "},
        {"review_id": "b", "review_comment_message": None}])
    got = {x["review_id"]: x["length_review"] for x in reviews.review_length(r).collect()}
    assert got == {"a": 8, "b": 0}


def test_durations_ignore_daylight_saving_of_the_session_zone(spark):
    o = typed(spark, "shop_orders", [_order("dst", purchase="2023-03-12 01:00:00",
                                            delivered="2023-03-12 03:00:00",
                                            estimated="2023-11-05 01:30:00")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = orders.order_wait_time(o).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["wait_time"] == pytest.approx(2 / 24)
    assert row["expected_wait_time"] == pytest.approx(238 + 0.5 / 24)


def test_median_stays_exact_when_the_bracket_misses(spark, monkeypatch):
    df = spark.createDataFrame([(f"p{k}", "x", float(v), 1) for k, v in enumerate([5, 1, 9, 3, 7, 2])],
                               "product_id string, category string, v double, quantity bigint")
    monkeypatch.setattr(rollups, "MEDIAN_BRACKET", 0.0)
    assert rollups.category_rollup(df, "median").first()["v"] == 4.0


def test_rollup_accepts_named_and_callable_aggregations(spark):
    df = spark.createDataFrame([("a", "x", 1.0, 1), ("b", "x", 3.0, 2), ("c", "y", 5.0, 3)],
                               "product_id string, category string, v double, quantity bigint")
    got = {r["category"]: r for r in rollups.category_rollup(df, lambda c: F.max(c) - F.min(c)).collect()}
    assert (got["x"]["v"], got["x"]["quantity"]) == (2.0, 3)
    for how in ("sum", "min", "max", "count", "nunique", "std", "var", "approx_median"):
        assert rollups.category_rollup(df, how).count() == 2
