"""Monthly backtest of the one-star risk against single fits and pairwise comparison."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import backtest, risk, stats
from marketlens.plans import jobs
from marketlens.sources.catalog import Catalog
from tests.helpers import data_dir


def by_month(df):
    rows = df.collect()
    assert len({r["month"] for r in rows}) == len(rows)
    return {r["month"]: r for r in rows}


@pytest.fixture(scope="module")
def catalog(spark):
    return Catalog(spark, data_dir("sf0.01"))


def test_each_month_is_judged_by_a_fit_on_earlier_answers(spark, catalog):
    got = by_month(jobs.one_star_risk_backtest(spark, data_dir("sf0.01")))
    answered = catalog.reviews().where("review_score IS NOT NULL").select(
        "order_id", "review_score", F.col("review_answer_timestamp").alias("answered"))
    purchases = catalog.orders().select("order_id", F.col("order_purchase_timestamp").alias("bought"))
    rows = jobs.orders.order_wait_time(catalog.orders()).join(jobs.orders.item_totals(catalog.items()), "order_id") \
        .join(answered, "order_id").join(purchases, "order_id").dropna(subset=["wait_time"]) \
        .withColumn("one", (F.col("review_score") == 1).cast("int")).toPandas()
    assert sum(r["reviews"] for r in got.values()) == len(rows)
    for month in (dt.date(2021, 1, 1), dt.date(2022, 2, 1), dt.date(2023, 9, 1)):
        begin = dt.datetime(month.year, month.month, 1)
        earlier = rows[rows.answered < begin]
        now = rows[(rows.bought.dt.year == month.year) & (rows.bought.dt.month == month.month)]
        r = got[month]
        assert (r["training_rows"], r["reviews"]) == (len(earlier), len(now))
        assert r["one_star_share"] == pytest.approx(now.one.mean())
        if earlier.empty:
            assert r["mean_probability"] is None and r["auc"] is None
            continue
        names = ["one", *jobs.ORDER_FEATURES]
        model, used = stats.fit_model(spark.createDataFrame(earlier[names]), "one", jobs.ORDER_FEATURES, "binomial", drop_constant=True)
        judged = stats.predict(model, used, spark.createDataFrame(now[names]), "p").toPandas()
        assert r["mean_probability"] == pytest.approx(judged.p.mean(), rel=1e-6)
        ones, others = judged.p[judged.one == 1], judged.p[judged.one == 0]
        won = sum((a > b) + (a == b) / 2 for a in ones for b in others)
        assert r["auc"] == pytest.approx(won / (len(ones) * len(others)), abs=1e-4)


def test_later_answers_change_no_earlier_month(spark, catalog):
    cut = dt.datetime(2022, 6, 1)
    later = F.col("review_answer_timestamp") >= cut
    changed = catalog.reviews().withColumn("review_score", F.when(later, 6 - F.col("review_score")).otherwise(F.col("review_score")))
    results = [by_month(risk.one_star_risk_backtest(catalog.orders(), catalog.items(), reviews, jobs.ORDER_FEATURES))
               for reviews in (catalog.reviews(), changed)]
    for month, r in results[0].items():
        if month <= cut.date():
            p, same = r["mean_probability"], results[1][month]["mean_probability"]
            assert (p is None and same is None) or p == pytest.approx(same, rel=1e-9)
    empty = risk.one_star_risk_backtest(catalog.orders(), catalog.items(), catalog.reviews().limit(0), jobs.ORDER_FEATURES)
    assert empty.count() == 0


def test_periods_without_a_finite_fit(spark):
    # Period 1: separated labels. 2: they overlap. "same" never varies;
    rows = [(1, int(n > 5), float(n), 1.0) for n in range(10)] + [(2, n % 2, float(n), 1.0) for n in range(20)]
    df = spark.createDataFrame(rows, "known_from int, y int, x double, same double")
    inputs = [F.lit(1.0), F.col("x") / 10, F.col("same")]
    fits = backtest.growing_fits(df, "y", inputs, [0, 1, 2, 3])
    assert sorted(fits) == [2, 3] and fits[2][2] == 0.0
    model, _ = stats.fit_model(df, "y", ["x"], "binomial")
    assert list(fits[3][:2]) == pytest.approx([model.intercept, model.coefficients[0] * 10], rel=1e-6)
    twins = backtest.growing_fits(df, "y", [F.lit(1.0), F.col("x"), F.col("x") * 2], [2])
    assert twins == {}


def test_equal_estimates_count_half(spark):
    rows = [(1, 1, 0.5), (1, 0, 0.5), (1, 0, 0.50001), (1, 0, 0.2), (1, 1, 0.9), (2, 1, 0.1)]
    got = dict(backtest.ranking_quality(spark.createDataFrame(rows, "m int, y int, p double"), "m", "y", "p").collect())
    assert got == {1: pytest.approx((1.5 + 3) / 6), 2: None}
