"""The tree of all beginnings that conversations share.

A node stands for one sequence of first turns, told apart by role and text; the root for no turn at all.
Every conversation is a member of the nodes on its path. Turns are hashed where they are read, so only numbers are
shuffled. A beginning is known by 128 bits, the hashes of its turns and their places taken
together, and a node is later named by its smallest member and its depth.
Sums over whole subtrees come from tree contraction, which no long conversation slows down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import checkpoint
from marketlens.llm.tree_contraction import subtree_sums

IDS_AT_ONCE = 1 << 16


def member_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of its first turns, from 0 on.

    (conv_id, depth, key, parent_key, chars, is_end): ``key`` is equal for equal beginnings, ``chars`` are the code points of
    the last turn's text. A conversation's rows are sorted in one task, which can spill; each is about 60 bytes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.char_length(text).alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    placed = rows.withColumn("depth", F.row_number().over(order)).withColumns(
        {"a": F.xxhash64("a", "depth"), "b": F.xxhash64("b", "depth")})
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.select("conv_id", "depth", "chars", "a", "b", F.bit_xor("a").over(so_far).alias("key_a"),
                           F.bit_xor("b").over(so_far).alias("key_b"), F.lead("depth").over(by_depth).isNull().alias("is_end"))
    key = F.struct(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
    parent = F.struct(F.col("key_a").bitwiseXOR(F.col("a")).alias("a"), F.col("key_b").bitwiseXOR(F.col("b")).alias("b"))
    nodes = placed.select("conv_id", "depth", key.alias("key"), parent.alias("parent_key"), "chars", "is_end")
    everyone = rows.select("conv_id", F.lit(True).alias("has_turns"))
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(False)))
    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = everyone.groupBy("conv_id").agg(F.max("has_turns").alias("has_turns")).select(
        "conv_id", F.lit(0).alias("depth"), none.alias("key"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent_key"),
        F.lit(0).alias("chars"), (~F.col("has_turns")).alias("is_end"))
    return nodes.union(roots)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree.

    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256): ``conv_id`` is the smallest
    member and, with ``depth``, the node's name; ``parent_conv_id`` the parent's. ``n_leaves`` counts the childless nodes of the
    subtree. ``saved_tokens`` is what emitting shared turns once saves in the subtree, in characters: for each node, its last text
    times its members but one. ``ends_sha256`` identifies the conversations that end here (see ``digest_ids``).

    ``turns`` has a row per turn: conv_id, turn, role, text. Turns follow their number, NULL first; rows that share
    one each count, in a fixed order. NULL roles and texts are empty, rows with a NULL conv_id are
    left out, other columns are ignored. ``conversations`` (conv_id) may name conversations without a turn; they are members of
    the root. Without any conversation there is no node.
    """
    members = checkpoint(member_beginnings(turns, conversations))
    nodes = checkpoint(members.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
        F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars")))
    inner = nodes.where("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = checkpoint(nodes.join(inner, "key", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}).withColumn("n_leaves", (F.col("n_children") == 0).cast("long")))
    sums = subtree_sums(tree.withColumnsRenamed({"key": "node", "parent_key": "parent"}), ["n_leaves", "saved_tokens"])
    parents = tree.where("n_children > 0").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    ends = digest_ids(members.where("is_end"), "key", "conv_id")
    return (tree.drop("n_leaves", "saved_tokens").join(sums.withColumnRenamed("node", "key"), "key")
            .join(ends, "key", "left").join(parents, "parent_key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def digest_ids(rows: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """(group, sha256): digest of each group's ids in ascending order, in decimal, joined by commas.

    Ids are gathered in pieces of bounded size. A group's digest is taken piece by piece, so no task holds
    a whole group, whatever its size.
    """
    ids = F.transform(F.array_sort(F.collect_list(id_col)), lambda i: i.cast("string"))
    pieces = rows.groupBy(group_col, F.floor(F.col(id_col) / IDS_AT_ONCE).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))
    key = rows.select(group_col).schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest = None, None
        for batch in batches:
            groups, found = [], []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or own != group:
                    if digest is not None:
                        groups.append(group)
                        found.append(digest.hexdigest())
                    group, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(groups, batch.schema.field(0).type), pa.array(found, pa.string())],
                                             names=[group_col, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([group], batch.schema.field(0).type), pa.array([digest.hexdigest()])],
                                             names=[group_col, "sha256"])

    return (pieces.repartition(group_col).sortWithinPartitions(group_col, "piece").select(group_col, "ids")
            .mapInArrow(run, f"`{group_col}` {key.dataType.simpleString()}, sha256 string"))
