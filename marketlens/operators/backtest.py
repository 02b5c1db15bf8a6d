"""Logistic regressions on growing histories: one fit per period, all of them in the same passes over the rows.

A fit per period would read the history once per period and step. Here every step is one aggregation by period, so
the number of passes doesn't grow with the number of periods. Only sums over all rows, a few dozen numbers per
period, reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Without a finite maximum, scores grow by about 1 a step for ever. With one, they stay far below this number.
MAX_STEPS = 25
# A fit has arrived when no coefficient, for features of unit spread, moves by more than this share of its size.
TOLERANCE = 1e-9


def with_probability(rows: DataFrame, inputs: list[Column], fits: dict[int, np.ndarray]) -> DataFrame:
    """``rows`` of the periods in ``fits`` with ``p``, the chance of label 1 under their period's coefficients."""
    # One row per period: small enough to be sent to every task.
    table = rows.sparkSession.createDataFrame(pa.table({
        "period": pa.array(list(fits), pa.int32()),
        "coefficients": pa.array([c.tolist() for c in fits.values()], pa.list_(pa.float64()))}))
    score = sum((F.col("coefficients")[i] * x for i, x in enumerate(inputs)), F.lit(0.0))
    return rows.join(F.broadcast(table), "period").withColumn("p", 1 / (1 + F.exp(-score))).drop("coefficients")


def _step(gradient: np.ndarray, curvature: np.ndarray, used: np.ndarray) -> np.ndarray | None:
    """Newton's step for the ``used`` coefficients; None if the rows don't determine them."""
    size = np.sqrt(np.diag(curvature)[used])
    if not np.all(size > 0):
        return None
    scaled = curvature[np.ix_(used, used)] / np.outer(size, size)
    if np.linalg.matrix_rank(scaled, tol=1e-10, hermitian=True) < len(used):
        return None
    step = np.zeros(len(gradient))
    step[used] = np.linalg.solve(scaled, gradient[used] / size) / size
    return step


def growing_fits(rows: DataFrame, label: str, inputs: list[Column], periods: list[int]) -> dict[int, np.ndarray]:
    """Coefficients of the logistic regression of ``label`` on ``inputs`` for each period that has a fit.

    Period p learns from the rows whose ``known_from`` is at most p, without regularisation. The first input is the
    constant 1, the others are features brought to similar sizes. A feature with one single value among a period's
    rows is left out (coefficient 0). A period has no fit if its rows have one label only, are too few, or give no
    unique, finite maximum. Steps that would lower the likelihood are halved.
    """
    k = len(inputs)
    pairs = [(i, j) for j in range(k) for i in range(j + 1)]
    xs = [F.col(f"x{i}") for i in range(k)]
    history = rows.where(F.col("known_from") <= periods[-1]).select(
        F.explode(F.sequence(F.greatest("known_from", F.lit(periods[0])), F.lit(periods[-1]))).alias("period"),
        F.col(label).alias("y"), *(x.alias(f"x{i}") for i, x in enumerate(inputs)))
    open_fits, done = {}, {}
    vary = [F.min(x) < F.max(x) for x in xs[1:]]
    for row in history.groupBy("period").agg(F.array(F.lit(True), *vary), F.min("y") < F.max("y")).collect():
        if row[2] and row[0] in periods:
            start = np.zeros(k)
            open_fits[row[0]] = (np.flatnonzero(row[1]), start, start, -np.inf)  # used, now, before, likelihood before

    p, y, weight = F.col("p"), F.col("y"), F.col("weight")
    sums = ([F.sum(F.ln(F.when(y == 1, p).otherwise(1 - p)))] + [F.sum((y - p) * x) for x in xs]
            + [F.sum(weight * xs[i] * xs[j]) for i, j in pairs])
    for _ in range(MAX_STEPS):
        if not open_fits:
            break
        now = with_probability(history, xs, {period: fit[1] for period, fit in open_fits.items()})
        step_sums = now.withColumn("weight", p * (1 - p)).groupBy("period").agg(*sums).collect()
        for period, likelihood, *values in step_sums:
            used, at, before, reached = open_fits.pop(period)
            if likelihood is None or not np.isfinite(likelihood):
                likelihood = -np.inf
            if likelihood < reached - 1e-9 * abs(reached):
                open_fits[period] = (used, (at + before) / 2, before, reached)
                continue
            curvature = np.zeros((k, k))
            for (i, j), value in zip(pairs, values[k:]):
                curvature[i, j] = curvature[j, i] = value
            step = _step(np.array(values[:k]), curvature, used)
            if step is None:
                continue
            if np.all(np.abs(step) <= TOLERANCE * (1 + np.abs(at))):
                done[period] = at + step
            else:
                open_fits[period] = (used, at + step, at, likelihood)
    return done


def ranking_quality(scored: DataFrame, period: str, label: str, estimate: str) -> DataFrame:
    """(period, auc): the chance that a row with label 1 has a higher estimate than one with label 0.

    Equal estimates count half; NULL if a period lacks either label. Rows are counted per estimate and ranked within
    narrow ranges of estimates first, so that no task sorts a whole period.
    """
    values = (scored.groupBy(period, estimate)
              .agg(F.sum(label).alias("ones"), F.sum(1 - F.col(label)).alias("others"))
              .withColumn("range", F.floor(F.col(estimate) * 10_000)))
    lower_values = Window.partitionBy(period, "range").orderBy(estimate).rowsBetween(Window.unboundedPreceding, -1)
    lower_ranges = Window.partitionBy(period).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inside = values.withColumn("below", F.coalesce(F.sum("others").over(lower_values), F.lit(0)) + F.col("others") / 2)
    ranges = (inside.groupBy(period, "range")
              .agg(F.sum("ones").alias("ones"), F.sum("others").alias("others"),
                   F.sum(F.col("ones") * F.col("below")).alias("won"))
              .withColumn("below", F.coalesce(F.sum("others").over(lower_ranges), F.lit(0))))
    chances = F.sum("ones").cast("double") * F.sum("others")
    won = F.sum(F.col("won") + F.col("ones").cast("double") * F.col("below"))
    return ranges.groupBy(period).agg(F.when(chances > 0, won / chances).alias("auc"))
