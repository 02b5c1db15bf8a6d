"""Statistics as Spark jobs: significant regression terms and grouped
kernel density curves."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark import StorageLevel
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "intercept"
MAX_STEPS = 100
COEF_SCHEMA = T.StructType([T.StructField("variable", T.StringType(), False),
                            T.StructField("p_value", T.DoubleType(), True),
                            T.StructField("coef", T.DoubleType(), True)])


class RankDeficientError(ValueError):
    """The design matrix (features plus intercept) does not have full rank."""


def usable_features(rows: DataFrame, features: list[str], drop_constant: bool = False) -> list[str]:
    """The features to fit; raises ``RankDeficientError`` unless [1, X] has full column rank.

    One distributed aggregation gives the range of each feature and their covariances,
    whose matrix has full rank exactly if the design has. Covariances look at deviations
    from the mean, so a large mean with a small spread does no harm. With
    ``drop_constant``, features with one single value are left out instead of failing.
    """
    pairs = [(i, j) for j in range(len(features)) for i in range(j + 1)]
    row = rows.agg(F.count(F.lit(1)).alias("n"),
                   *[(F.min(f) < F.max(f)).alias(f"varies{i}") for i, f in enumerate(features)],
                   *[F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    used = [i for i in range(len(features)) if row[f"varies{i}"]]
    names = [features[i] for i in used]
    if row["n"] <= len(used) + 1:
        raise RankDeficientError(f"{row['n']} rows cannot fit {len(used)} features and an intercept")
    if not used or (len(used) < len(features) and not drop_constant):
        raise RankDeficientError(f"constant features among {features}")
    cov = np.array([[row[f"c{min(a, b)}_{max(a, b)}"] for a in used] for b in used])
    spread = np.sqrt(np.diag(cov))
    corr = cov / np.outer(spread, spread)
    rank = np.linalg.matrix_rank(corr, tol=1e-10)
    if rank < len(used):
        raise RankDeficientError(f"collinear features among {names} (rank {rank} of {len(used)})")
    return names


def _assembled(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


def fit_model(df: DataFrame, label: str, features: list[str], family: str = "gaussian",
              drop_constant: bool = False):
    """A fitted model and the features it uses, without regularisation.

    Rows with a NULL label or feature are dropped; a rank-deficient design raises
    ``RankDeficientError``, a logistic fit without a finite maximum ``ValueError``.
    """
    if family not in ("gaussian", "binomial"):
        raise ValueError(f"unsupported family {family!r}")
    # The rank check and the fit both read the rows; keep them between the two
    # passes (a lost block is recomputed from the plan).
    rows = df.select(F.col(label).cast("double").alias("label"),
                     *[F.col(f).cast("double").alias(f) for f in features]).dropna() \
             .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        used = usable_features(rows, features, drop_constant)
        data = _assembled(rows, used)
        if family == "gaussian":
            return LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                                    regParam=0.0, elasticNetParam=0.0,
                                    fitIntercept=True).fit(data), used
        if rows.select("label").distinct().limit(2).count() < 2:
            raise ValueError(f"all rows have the same {label}, so the fit has no finite maximum")
        model = GeneralizedLinearRegression(featuresCol="features", labelCol="label",
                                            family="binomial", link="logit", regParam=0.0,
                                            maxIter=MAX_STEPS, tol=1e-10, fitIntercept=True).fit(data)
        if model.summary.numIterations >= MAX_STEPS:
            raise ValueError(f"the features separate the values of {label}, so the fit has no finite maximum")
        return model, used
    finally:
        rows.unpersist()


def predict(model, used: list[str], rows: DataFrame, output: str) -> DataFrame:
    """``rows`` with the fitted value as column ``output``: for a logistic model, the chance of label 1."""
    return model.transform(_assembled(rows, used)).withColumnRenamed("prediction", output).drop("features")


def fit_coefficients(df: DataFrame, label: str, features: list[str],
                     family: str = "gaussian", drop_constant: bool = False) -> DataFrame:
    """All terms of a fitted model: variable, p_value, coef.

    ``gaussian``: ordinary least squares (normal equations, classical
    standard errors, t test with n - k - 1 degrees of freedom).
    ``binomial``: logistic regression by iteratively reweighted least squares,
    Wald z test. See ``fit_model`` for the rows used and the failures.
    """
    model, used = fit_model(df, label, features, family, drop_constant)
    coefs = list(model.coefficients.toArray()) + [model.intercept]
    out = [(n, float(p), float(c)) for n, p, c in zip([*used, INTERCEPT], model.summary.pValues, coefs)]
    return df.sparkSession.createDataFrame(out, COEF_SCHEMA)


def significant_coefficients(df: DataFrame, label: str, features: list[str],
                             family: str = "gaussian", alpha: float = 0.05,
                             drop_constant: bool = False) -> DataFrame:
    """Terms (intercept included) with p_value < alpha, by signed coef, largest first."""
    return (fit_coefficients(df, label, features, family, drop_constant)
            .where(F.col("p_value") < alpha)
            .orderBy(F.col("coef").desc()))


GRID_POINTS = 200


def grouped_kde(df: DataFrame, variable: str, group: str, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of ``variable`` for each value of ``group``.

    Per group with at least two values and non-zero sample deviation sd:
    bandwidth h = sd * n^(-1/5) (Scott's rule), ``points`` grid points from
    min - 3h to max + 3h, and density(x) = sum over values v of
    exp(-((x - v) / h)^2 / 2) / (n h sqrt(2 pi)). Returns rows
    (group, grid_index, x, density).

    Equal values are collapsed into counts first; each distinct value is then
    evaluated at the grid points and the sums are aggregated per
    (group, grid_index), partially on the map side, so a large group spreads
    over all tasks. The per-group statistics have one row per group.
    """
    values = df.select(F.col(group).alias("g"), F.col(variable).cast("double").alias("v")) \
               .where(F.col("g").isNotNull() & F.col("v").isNotNull())
    stats = (values.groupBy("g")
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                  F.min("v").alias("lo_v"), F.max("v").alias("hi_v"))
             .where((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
             .withColumn("lo", F.col("lo_v") - 3 * F.col("h"))
             .withColumn("hi", F.col("hi_v") + 3 * F.col("h")))
    weighted = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid = (weighted.join(stats.select("g", "n", "h", "lo", "hi"), "g", "inner")
            .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("x", F.col("lo") + F.col("i") * step)
            .withColumn("k", F.col("w") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v"))
                                                              / F.col("h"), 2))))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    # Not grouped by the computed x and h: recomputed after a lost task, they may differ in the last digit.
    return (grid.groupBy("g", "i")
            .agg(F.sum("k").alias("s"), *(F.min(c).alias(c) for c in ("x", "n", "h")))
            .select(F.col("g").alias(group), F.col("i").cast("int").alias("grid_index"),
                    "x", (F.col("s") / norm).alias("density")))
