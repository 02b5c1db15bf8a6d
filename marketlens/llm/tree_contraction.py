"""Sums over all subtrees of a forest by parallel tree contraction.

Each round rakes all leaves, whose sums are then known, into their parents, and compresses unary chains: of
neighbours in a chain, every other node or so is taken out and its value moves to the link below it.
So the number of rounds grows with the logarithm of the tree's size, also for a chain of any length.
Afterwards the nodes taken out of chains are put back, last round first: such a node's sum is
its child's and the value noted with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpoint


def _rank(node: Column, depth: Column) -> Column:
    """Order in which chain neighbours go: odd depths first, then those divisible by 2, by 4, and so on."""
    return F.when(depth > 0, F.struct(depth.bitwiseAND(-depth).alias("power"), F.xxhash64(node).alias("chance")))


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): each whole-number column of ``values`` summed over the node and all below it.

    ``tree`` has each node once: node, parent (NULL for a root), depth (0 for a root), n_children and the
    ``values``. Children are summed in partial aggregates, so a node may have any number of them. An
    empty tree gives no rows.
    """
    own, above = [f"own_{v}" for v in values], [f"above_{v}" for v in values]
    # above_*: what was noted of the nodes taken out between a node and its present parent.
    live = tree.select(
        "node", "parent", _rank(F.col("node"), F.col("depth")).alias("rank"),
        _rank(F.col("parent"), F.col("depth") - 1).alias("parent_rank"), F.col("n_children").cast("long").alias("children"),
        *(F.col(v).cast("long").alias(o) for v, o in zip(values, own)), *(F.lit(0).cast("long").alias(a) for a in above))
    live, rounds = checkpoint(live), []
    while not live.isEmpty():
        live, done, chained = _contract(live, own, above)
        rounds.append((done, chained))
    known = None
    for done, chained in reversed(rounds):
        parts = [done] if known is None else [done, known]
        if chained is not None:
            below = known.select(F.col("node").alias("child"), *(F.col(o).alias(f"_{o}") for o in own))
            parts.append(chained.join(below, "child").select("node", *((F.col(o) + F.col(f"_{o}")).alias(o) for o in own)))
        known = reduce(DataFrame.union, parts)
        if chained is not None:
            known = checkpoint(known)
    if known is None:
        known = live.select("node", *own)
    return known.select("node", *(F.col(o).alias(v) for o, v in zip(own, values)))


def _contract(live: DataFrame, own: list[str], above: list[str]) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """One round: the remaining tree, the leaves with their sums, and (node, child, noted values) of compressed nodes."""
    leaf = F.col("children") == 0
    raked = [F.coalesce(F.sum(F.when(leaf, F.col(o) + F.col(a))), F.lit(0)).alias(f"raked_{o}") for o, a in zip(own, above)]
    inner = F.struct("node", "rank", *above)
    below = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("_parent")).agg(
        F.count(F.when(leaf, 1)).alias("leaves"), F.min(F.when(~leaf, inner)).alias("child"), *raked)
    rest = live.where(~leaf).join(below, F.col("node") == F.col("_parent")).select(
        "node", "parent", "rank", "parent_rank", (F.col("children") - F.col("leaves")).alias("children"),
        *((F.col(o) + F.col(f"raked_{o}")).alias(o) for o in own), *above, "child")
    chain = ((F.col("children") == 1) & F.col("parent").isNotNull() & (F.col("rank") < F.col("child.rank"))
             & (F.col("parent_rank").isNull() | (F.col("rank") < F.col("parent_rank"))))
    rest = checkpoint(rest.withColumn("compressed", F.coalesce(chain, F.lit(False))))
    done = live.where(leaf).select("node", *own)
    out = rest.where("compressed")
    rest_columns = ["node", "parent", "rank", "parent_rank", "children", *own, *above]
    stays = rest.where("NOT compressed").select(*rest_columns)
    if out.isEmpty():
        return stays, done, None
    moved = out.select(F.col("child.node").alias("_child"), F.col("parent").alias("_parent"), F.col("parent_rank").alias("_rank"),
                       *((F.col(o) + F.col(a)).alias(f"_{a}") for o, a in zip(own, above)))
    linked = F.col("_child").isNotNull()
    stays = stays.join(moved, F.col("node") == F.col("_child"), "left").select(
        "node", F.when(linked, F.col("_parent")).otherwise(F.col("parent")).alias("parent"), "rank",
        F.when(linked, F.col("_rank")).otherwise(F.col("parent_rank")).alias("parent_rank"), "children", *own,
        *((F.col(a) + F.coalesce(F.col(f"_{a}"), F.lit(0))).alias(a) for a in above))
    noted = out.select("node", F.col("child.node").alias("child"),
                       *((F.col(o) + F.col(f"child.{a}")).alias(o) for o, a in zip(own, above)))
    return checkpoint(stays), done, noted
