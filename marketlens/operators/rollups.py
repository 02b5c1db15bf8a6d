"""Category roll-ups of the product economics table and best sellers.

Every numeric column is aggregated per English category; ``quantity`` is
always summed. Means and sums are single partial/final aggregations. The
exact median does not hold a category's values in a hash map: the table is
unpivoted to (category, column, value), equal values are counted, and a
sort-based window (which spills to disk) finds the two middle ranks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import exact_sum

ROLLUP_KEY = "category"
ALWAYS_SUMMED = "quantity"
AGGREGATIONS = ("mean", "median", "approx_median", "sum", "min", "max", "count",
                "nunique", "std", "var")


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("product_id",)) -> list[str]:
    """Numeric columns of ``df`` in order, without the key and ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude
            and f.name != ROLLUP_KEY]


def _agg_expr(how: str, name: str) -> Column:
    c = F.col(name)
    exprs = {
        "mean": F.avg(c),
        "sum": F.sum(c).cast("double"),
        "min": F.min(c).cast("double"),
        "max": F.max(c).cast("double"),
        "count": F.count(c).cast("double"),
        "nunique": F.count_distinct(c).cast("double"),
        "std": F.stddev_samp(c),
        "var": F.var_samp(c),
        "approx_median": F.percentile_approx(c.cast("double"), 0.5, 10000),
    }
    return exprs[how].alias(name)


MEDIAN_BRACKET = 0.01
SKETCH_ACCURACY = 10000


def _unpivot(df: DataFrame, columns: list[str]) -> DataFrame:
    """(category, column, value) for every non-NULL value of ``columns``.

    Several passes read these values; a reliable checkpoint (in the shared
    checkpoint folder) computes the input plan once and cuts its lineage.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("kv")
    return (df.select(ROLLUP_KEY, pairs)
            .select(ROLLUP_KEY, "kv.column", "kv.value")
            .where(F.col("value").isNotNull())
            .checkpoint(eager=True))


def _exact_medians(long: DataFrame, columns: list[str]) -> DataFrame:
    """(category, <column>...) exact medians: mean of the two middle values.

    No group is gathered whole into one task. Per (category, column), a
    mergeable quantile sketch brackets the middle ranks with the values at
    ranks 0.5 -/+ ``MEDIAN_BRACKET``; values below the bracket are only
    counted, and only values inside it (about 2% of a group) go through the
    sort-based window that picks the middle ranks. A group whose bracket does
    not hold both middle ranks (possible only through sketch error) is
    searched over its whole range, so the result stays exact.
    """
    long = long.where(F.col("column").isin(*columns))
    group = [ROLLUP_KEY, "column"]
    lo_q, hi_q = 0.5 - MEDIAN_BRACKET, 0.5 + MEDIAN_BRACKET
    sketch = F.percentile_approx("value", [lo_q, hi_q], SKETCH_ACCURACY)
    bracket = (long.groupBy(*group)
               .agg(F.count(F.lit(1)).alias("n"), sketch.alias("q"))
               .select(*group, "n", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))
               .withColumn("k1", F.floor((F.col("n") + 1) / 2))
               .withColumn("k2", F.floor(F.col("n") / 2) + 1))
    value = F.col("value")
    checked = (long.join(bracket, group, "inner")
               .groupBy(*group)
               .agg(F.count(F.when(value < F.col("lo"), 1)).alias("below"),
                    F.count(F.when(value <= F.col("hi"), 1)).alias("upto_hi"),
                    F.first("lo").alias("lo"), F.first("hi").alias("hi"),
                    F.first("k1").alias("k1"), F.first("k2").alias("k2")))
    holds = (F.col("below") < F.col("k1")) & (F.col("upto_hi") >= F.col("k2"))
    ranges = checked.select(
        *group, "k1", "k2",
        F.when(holds, F.col("lo")).alias("lo"), F.when(holds, F.col("hi")).alias("hi"),
        F.when(holds, F.col("below")).otherwise(F.lit(0)).alias("below"))
    inside = (long.join(ranges, group, "inner")
              .where(F.col("lo").isNull() | ((value >= F.col("lo")) & (value <= F.col("hi")))))
    counts = (inside.groupBy(*group, "value", "below", "k1", "k2")
              .agg(F.count(F.lit(1)).alias("w")))
    upto = F.col("below") + F.sum("w").over(
        Window.partitionBy(*group).orderBy("value")
              .rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("upto", upto)

    def holds_rank(k: Column) -> Column:
        return (F.col("upto") - F.col("w") < k) & (k <= F.col("upto"))

    medians = (ranked.groupBy(*group)
               .agg(((F.max(F.when(holds_rank(F.col("k1")), value))
                      + F.max(F.when(holds_rank(F.col("k2")), value))) / 2).alias("median")))
    return (medians.groupBy(ROLLUP_KEY).pivot("column", columns)
            .agg(F.first("median")))


def category_rollup(economics: DataFrame,
                    how: str | Callable[[Column], Column] = "mean") -> DataFrame:
    """Per category, ``how`` over every numeric column; quantity summed.

    ``how`` is one of mean, median (exact), approx_median, sum, min, max,
    count, nunique, std (sample) or var (sample), or a function from a column
    to an aggregate column (for example ``lambda c: F.kurtosis(c)``). Each
    product weighs the same.
    """
    columns = numeric_columns(economics)
    rows = economics.where(F.col(ROLLUP_KEY).isNotNull())
    if callable(how):
        aggs = [F.sum(c).cast("bigint").alias(c) if c == ALWAYS_SUMMED
                else how(F.col(c)).alias(c) for c in columns]
        return rows.groupBy(ROLLUP_KEY).agg(*aggs).select(ROLLUP_KEY, *columns)
    if how not in AGGREGATIONS:
        raise ValueError(f"unsupported aggregation {how!r}; choose from {AGGREGATIONS}")
    if how != "median":
        aggs = [F.sum(c).cast("bigint").alias(c) if c == ALWAYS_SUMMED else _agg_expr(how, c)
                for c in columns]
        return rows.groupBy(ROLLUP_KEY).agg(*aggs).select(ROLLUP_KEY, *columns)
    others = [c for c in columns if c != ALWAYS_SUMMED]
    long = _unpivot(rows, columns)
    base = (long.where(F.col("column") == ALWAYS_SUMMED).groupBy(ROLLUP_KEY)
            .agg(F.sum("value").cast("bigint").alias(ALWAYS_SUMMED)))
    categories = long.select(ROLLUP_KEY).distinct()
    medians = _exact_medians(long, others)
    out = (categories.join(base, ROLLUP_KEY, "left").join(medians, ROLLUP_KEY, "left"))
    return out.select(ROLLUP_KEY, *[F.col(c).cast("double").alias(c) if c != ALWAYS_SUMMED
                                    else F.col(c) for c in columns])


def top_products_by_category(products: DataFrame, translation: DataFrame, items: DataFrame,
                             k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each English category.

    Sales are all item prices of the product, any status. Ranking keeps ties
    apart by product id. Spark limits each category to ``k`` rows per
    partition before the window shuffle, so a crowded category moves only
    its candidates.
    """
    names = translation.select("product_category_name",
                               F.col("product_category_name_english").alias("category"))
    sales = (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.coalesce(exact_sum("price").cast("double"), F.lit(0.0)).alias("sales")))
    ranked = (products.select("product_id", "product_category_name")
              .join(names, "product_category_name", "inner")
              .join(sales, "product_id", "inner")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("category")
                        .orderBy(F.col("sales").desc(), F.col("product_id").asc()))))
    return (ranked.where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "sales"))
