"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpoint


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    Edges are rewired until every node points straight at the smallest node of
    its component: first each node's larger neighbours, then its smaller ones,
    are attached to the smallest node seen around it. Both steps are a grouped
    minimum and a join, so a node with very many neighbours is summed in partial
    aggregates and its join partition can be split. Self-links are ignored; an
    empty input gives an empty result.
    """
    u, v = F.greatest(a, b), F.least(a, b)
    edges = checkpoint(links.select(u.alias("u"), v.alias("v")).where("u != v").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if tuple(state) == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = tuple(state)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        around = both.groupBy("u").agg(F.min("v").alias("m")) \
                     .select("u", F.least("u", "m").alias("m"))
        down = (both.where("v > u").join(around, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        below = down.join(down.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = checkpoint(below.select("u", F.col("m").alias("v"))
                           .union(below.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                           .distinct())
