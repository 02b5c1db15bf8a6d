"""One name for every spelling of a city.

Spellings that differ only in case, accents or spaces have one plain name. Plain names that are one typing mistake
apart and occur with one zip prefix belong to one city.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str | None) -> str | None:
    """``name`` in lower case, without accents and with single spaces."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return WHITE_SPACE.sub(" ", "".join(letters).lower()).strip(" ")


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def one_typo_apart(names: DataFrame) -> DataFrame:
    """Links (state, a, b) between names of one state and zip that differ by one character added, left out or replaced.

    ``names`` has distinct rows (state, zip, plain). Each name is looked up by what is left of it without one
    character, so no two names are compared unless they are linked. Names that differ only in one place are all linked
    to the first of them, which joins them as well as all their pairs would.
    """
    shorter = (names.where(F.length("plain") > 0)
               .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("plain"))))
               .withColumn("rest", F.expr("concat(left(plain, at - 1), substring(plain, at + 1))")))
    same_place = Window.partitionBy("state", "zip", "at", "rest")
    replaced = shorter.select("state", F.min("plain").over(same_place).alias("a"), F.col("plain").alias("b"))
    added = (shorter.select("state", "zip", F.col("rest").alias("a"), F.col("plain").alias("b"))
             .join(names.withColumnRenamed("plain", "a"), ["state", "zip", "a"]).select("state", "a", "b"))
    return replaced.where("a != b").union(added).distinct()


def linked_names(links: DataFrame) -> DataFrame:
    """(state, plain, first): each linked name and the first name of its state that it is linked to, directly or not.

    Every name takes over the first name known to its neighbours, then what that name itself has found, until
    nothing changes. The second step makes long chains short work.
    """
    both = links.union(links.select("state", F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    found = both.groupBy("state", F.col("a").alias("plain")).agg(F.least(F.min("b"), F.first("a")).alias("first"))
    while True:
        near = (both.join(found.withColumnRenamed("plain", "b"), ["state", "b"])
                .groupBy("state", F.col("a").alias("plain")).agg(F.min("first").alias("near")))
        closer = found.join(near, ["state", "plain"]).select("state", "plain", F.least("first", "near").alias("next"), "first")
        jump = closer.select("state", F.col("plain").alias("next"), F.col("next").alias("beyond"))
        after = closer.join(jump, ["state", "next"]).select(
            "state", "plain", "beyond", (F.col("beyond") != F.col("first")).alias("changed")).checkpoint()
        found = after.select("state", "plain", F.col("beyond").alias("first"))
        if after.where("changed").isEmpty():
            return found


def standard_city_names(tables: list[tuple[DataFrame, str]]) -> DataFrame:
    """Each spelling of a city per state, its standard name and its number of rows: (state, city, standard_city, uses).

    ``tables`` are pairs of a table and the prefix of its columns: ``customer`` for customer_city, customer_state and
    customer_zip_code_prefix. The standard name is the plain name with the most rows among those that belong together,
    then the first in code point order. Rows without a state are linked with none; a missing city stays missing.
    """
    rows = None
    for table, prefix in tables:
        part = table.groupBy(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_zip_code_prefix").alias("zip"),
                             F.col(f"{prefix}_city").alias("city")).agg(F.count(F.lit(1)).alias("uses"))
        rows = part if rows is None else rows.union(part)
    # Checkpointed, in the shared checkpoint folder: one row per spelling and zip prefix, read several times below.
    spellings = (rows.groupBy("state", "zip", "city").agg(F.sum("uses").alias("uses"))
                 .withColumn("plain", _plain_names("city")).checkpoint())
    names = spellings.where("state IS NOT NULL AND zip IS NOT NULL AND plain IS NOT NULL").select("state", "zip", "plain").distinct()
    groups = linked_names(one_typo_apart(names))
    most_used = F.min_by("plain", F.struct(-F.col("uses"), F.col("plain")))
    standard = (spellings.groupBy("state", "plain").agg(F.sum("uses").alias("uses")).join(groups, ["state", "plain"])
                .groupBy("state", "first").agg(most_used.alias("standard")))
    return (spellings.groupBy("state", "city", "plain").agg(F.sum("uses").alias("uses"))
            .join(groups, ["state", "plain"], "left").join(standard, ["state", "first"], "left")
            .select("state", "city", F.coalesce("standard", "plain").alias("standard_city"), "uses"))
