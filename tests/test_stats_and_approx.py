"""Regressions and densities against brute-force numpy versions; approximate
jobs against exact answers within their stated error."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import reports, stats
from marketlens.plans import jobs
from marketlens.sources.catalog import Catalog
from tests.helpers import data_dir


def _ols(x, y):
    X = np.column_stack([x, np.ones(len(y))])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dof = len(y) - X.shape[1]
    cov = resid @ resid / dof * np.linalg.inv(X.T @ X)
    return beta, np.sqrt(np.diag(cov)), dof


def _logit(x, y, iters=100):
    X = np.column_stack([x, np.ones(len(y))])
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        w = p * (1 - p)
        step = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (y - p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ beta))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    return beta, np.sqrt(np.diag(cov))


@pytest.fixture(scope="module")
def training(spark):
    return jobs.build_order_training(spark, data_dir("sf0.01")).toPandas()


def test_least_squares_matches_numpy(spark, training):
    feats = jobs.ORDER_FEATURES
    beta, se, dof = _ols(training[feats].to_numpy(float), training["review_score"].to_numpy(float))
    got = {r["variable"]: r for r in stats.fit_coefficients(
        spark.createDataFrame(training), "review_score", feats).collect()}
    names = feats + ["intercept"]
    for n, b, s in zip(names, beta, se):
        assert got[n]["coef"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        # With thousands of degrees of freedom the t tail is the normal tail
        # to within a fraction of a percent.
        p = math.erfc(abs(b / s) / math.sqrt(2))
        assert got[n]["p_value"] == pytest.approx(p, rel=2e-2, abs=1e-12)
    sig = jobs.significant_coefficients(spark, data_dir("sf0.01")).collect()
    assert [r["coef"] for r in sig] == sorted((r["coef"] for r in sig), reverse=True)
    assert all(r["p_value"] < 0.05 for r in sig)


def test_logistic_matches_numpy(spark, training):
    feats = jobs.ORDER_FEATURES
    beta, se = _logit(training[feats].to_numpy(float), training["dim_is_one_star"].to_numpy(float))
    got = {r["variable"]: r for r in stats.fit_coefficients(
        spark.createDataFrame(training), "dim_is_one_star", feats, "binomial").collect()}
    for n, b, s in zip(feats + ["intercept"], beta, se):
        assert got[n]["coef"] == pytest.approx(b, rel=1e-5, abs=1e-7)
        z = abs(b / s)
        p = math.erfc(z / math.sqrt(2))
        assert got[n]["p_value"] == pytest.approx(p, rel=1e-4, abs=1e-10)


def test_seller_regression_leaves_out_constant_figures(spark):
    folder = data_dir("sf0.01")
    sellers = jobs.build_seller_economics(spark, folder).toPandas().dropna(subset=[*jobs.SELLER_FEATURES, "review_score"])
    varying = [f for f in jobs.SELLER_FEATURES if sellers[f].nunique() > 1]
    assert len(varying) < len(jobs.SELLER_FEATURES)
    beta, _, _ = _ols(sellers[varying].to_numpy(float), sellers["review_score"].to_numpy(float))
    expected = dict(zip([*varying, "intercept"], beta))
    got = jobs.seller_review_regression(spark, folder).collect()
    assert got and all(r["coef"] == pytest.approx(expected[r["variable"]], rel=1e-6) for r in got)


def test_grouped_kde_matches_brute_force(spark, training):
    got = jobs.grouped_kde(spark, data_dir("sf0.01")).toPandas()
    for score, grp in training.groupby("review_score"):
        v = grp["wait_time"].to_numpy(float)
        if len(v) < 2 or v.std(ddof=1) == 0:
            assert (got["review_score"] == score).sum() == 0
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
        mine = got[got["review_score"] == score].sort_values("grid_index")
        assert np.allclose(mine["x"].to_numpy(), xs, rtol=1e-12, atol=1e-9)
        assert np.allclose(mine["density"].to_numpy(), dens, rtol=1e-9, atol=1e-15)


def test_distinct_buyers_estimate_within_five_percent(spark):
    c = Catalog(spark, data_dir("sf0.01"))
    approx = reports.approx_distinct_buyers_per_seller(c.items(), c.orders(), c.customers())
    exact = (c.items().where(F.col("seller_id").isNotNull())
             .join(c.orders(), "order_id").join(c.customers(), "customer_id")
             .groupBy("seller_id").agg(F.count_distinct("customer_unique_id").alias("n")))
    rows = approx.join(exact, "seller_id").collect()
    assert rows and all(abs(r["buyers_estimate"] - r["n"]) <= 0.05 * r["n"] for r in rows)
    small = jobs.approx_distinct_buyers_per_seller(spark, data_dir("sf0.01")).join(exact, "seller_id")
    assert all(r["buyers_estimate"] == r["n"] for r in small.collect() if r["n"] < 100)


def _rank_ok(values, got, q, tol):
    v = np.sort(values)
    n = len(v)
    target = math.ceil(q * n)
    lo = np.searchsorted(v, got, "left") + 1
    hi = np.searchsorted(v, got, "right")
    return got in v and (lo - tol * n <= target <= hi + tol * n)


def test_wait_percentiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_wait_percentiles_by_state(spark, folder).collect()
    c = Catalog(spark, folder)
    waits = (jobs.order_wait_time(spark, folder).where(F.col("wait_time").isNotNull())
             .join(c.orders().select("order_id", "customer_id"), "order_id")
             .join(c.customers(), "customer_id").toPandas())
    for r in got:
        v = waits.loc[waits["customer_state"] == r["customer_state"], "wait_time"].to_numpy()
        assert r["orders"] == len(v)
        assert _rank_ok(v, r["p50_wait"], 0.5, 0.01) and _rank_ok(v, r["p90_wait"], 0.9, 0.01)


def test_approx_median_rollup_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    econ = jobs.build_product_economics(spark, folder).toPandas()
    got = jobs.category_rollup_approx_median(spark, folder).toPandas().set_index("category")
    for cat, grp in econ.groupby("category"):
        assert got.loc[cat, "quantity"] == grp["quantity"].sum()
        for col in ["price", "product_weight_g", "wait_time"]:
            v = grp[col].dropna().to_numpy(float)
            if len(v):
                assert _rank_ok(v, got.loc[cat, col], 0.5, 0.01)


def test_removal_what_if_is_a_running_tail_sum(spark):
    folder = data_dir("sf0.01")
    rows = sorted(jobs.seller_removal_what_if(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    profits = [r["profits"] for r in rows]
    assert profits == sorted(profits)
    for k, r in enumerate(rows):
        assert r["remaining_profits"] == pytest.approx(sum(profits[k + 1:]), abs=1e-6)
