"""Delivered orders likely to get a one-star review, and how well that was foretold so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import star_flag
from marketlens.operators.backtest import growing_fits, ranking_quality, with_probability
from marketlens.operators.orders import item_totals, order_training, order_wait_time
from marketlens.operators.stats import fit_model, predict


def one_star_risk(orders: DataFrame, items: DataFrame, reviews: DataFrame, features: list[str]) -> DataFrame:
    """Chance of a one-star review for each delivered order that has no scored review yet.

    A logistic regression learns it from the order training table. ``features`` are columns
    of that table; those with one single value there are left out of the fit. Orders without
    items or with a NULL feature are left out.
    """
    model, used = fit_model(order_training(orders, items, reviews), "dim_is_one_star", features,
                            "binomial", drop_constant=True)
    scored = reviews.where("order_id IS NOT NULL AND review_score IS NOT NULL").select("order_id")
    waiting = (order_wait_time(orders).join(item_totals(items), "order_id")
               .join(scored, "order_id", "left_anti").dropna(subset=features))
    return predict(model, used, waiting, "one_star_probability").select("order_id", "one_star_probability")


def _month(time: str) -> Column:
    """Months since the year 0, so that following months have following numbers."""
    return F.year(time) * 12 + F.month(time) - 1


def one_star_risk_backtest(orders: DataFrame, items: DataFrame, reviews: DataFrame, features: list[str]) -> DataFrame:
    """One row per month of purchase: how well a model learned before it foretold the month's one-star reviews.

    Each month's model is that of ``one_star_risk``, learned from the reviews answered before the month began; later
    answers never change it. ``training_rows`` counts them. ``mean_probability`` should come near ``one_star_share``;
    ``auc`` is the chance that a one-star review was given a higher risk than another one. Both are NULL where the
    earlier reviews don't determine a model.
    """
    columns = [F.col(f).cast("double").alias(f) for f in features]
    scored = reviews.where("order_id IS NOT NULL AND review_score IS NOT NULL").select(
        "order_id", star_flag("review_score", 1).alias("one_star"), (_month("review_answer_timestamp") + 1).alias("known_from"))
    # Checkpointed, in the shared checkpoint folder, since every step of the fits reads it.
    rows = (order_wait_time(orders, keep=("order_purchase_timestamp",))
            .dropna(subset=["wait_time", "expected_wait_time"]).join(item_totals(items), "order_id").join(scored, "order_id")
            .select(_month("order_purchase_timestamp").alias("period"), "known_from", "one_star", *columns).checkpoint())
    months = rows.groupBy("period").agg(F.count(F.lit(1)).alias("reviews"), F.avg("one_star").alias("one_star_share"))
    periods = sorted(r["period"] for r in months.select("period").collect())
    spread = rows.agg(*(F.avg(f) for f in features), *(F.stddev_pop(f) for f in features)).first()
    inputs = [F.lit(1.0)] + [(F.col(f) - F.lit(mean)) / F.lit(sd or 1.0)
                             for f, mean, sd in zip(features, spread, spread[len(features):])]
    fits = growing_fits(rows.drop("period"), "one_star", inputs, periods) if periods else {}
    judged = with_probability(rows, inputs, fits)
    # Both sides have one row per month.
    known = rows.groupBy("known_from").agg(F.count(F.lit(1)).alias("n"))
    training = (months.join(known, F.col("known_from") <= F.col("period")).groupBy("period")
                .agg(F.sum("n").alias("training_rows")))
    return (months.join(training, "period", "left")
            .join(judged.groupBy("period").agg(F.avg("p").alias("mean_probability")), "period", "left")
            .join(ranking_quality(judged, "period", "one_star", "p"), "period", "left")
            .select(F.make_date(F.floor(F.col("period") / 12).cast("int"), F.col("period") % 12 + 1, F.lit(1)).alias("month"),
                    F.coalesce("training_rows", F.lit(0)).alias("training_rows"), "reviews", "one_star_share",
                    "mean_probability", "auc"))
