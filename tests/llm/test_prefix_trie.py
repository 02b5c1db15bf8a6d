"""Prefix tree and subtree sums against brute force."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm.prefix_trie import digest_ids, prefix_trie
from marketlens.llm.tree_contraction import subtree_sums

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def slow_trie(conversations):
    """{(smallest member, depth): the other columns} from {conv_id: [(role, text), ...]}."""
    members, children, leaves, saved, nodes = defaultdict(list), defaultdict(list), {}, {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
        nodes[members[path][0], len(path)] = (members[path[:-1]][0] if path else None, len(members[path]), len(below),
                                              leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def test_trie_of_odd_conversations(spark):
    rng = random.Random(1)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "go on"])) for _ in range(rng.randint(1, 6))]
                     for c in range(120)}
    conversations[200] = [("user", "hi")] + [("user", str(i)) for i in range(150)]  # a long chain
    conversations[201] = conversations[200][:70]
    conversations |= {300: [], 301: []}
    rows = [(c, i if i else None, r if r != "user" or i % 2 else r, t or None, "x", 1)
            for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", "x", 1))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in [*conversations, 300, None]], "conv_id long")
    found = {(r["conv_id"], r["depth"]): tuple(r[2:]) for r in prefix_trie(turns, everyone).collect()}
    assert found == slow_trie(conversations)


def test_turns_with_one_number_count_each(spark):
    rows = [(c, 1, "user", t, "", 0) for c, texts in ((1, "ab"), (2, "ba"), (3, "ccd")) for t in texts]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in found if r["n_children"] == 0) == [(1, 2, 2), (3, 3, 1)]


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shape", ["random", "chain", "star", "caterpillar"])
def test_subtree_sums(spark, shape):
    rng = random.Random(shape)
    parent_of = {"random": lambda i: rng.randrange(i), "chain": lambda i: i - 1, "star": lambda i: 0,
                 "caterpillar": lambda i: i - 1 if i % 2 else max(0, i - 2)}[shape]
    parents = {0: None, 1000: None} | {i: parent_of(i) for i in range(1, 300)}
    depth, totals, children = {}, dict.fromkeys(parents, 0), defaultdict(int)
    for node in sorted(parents):
        depth[node] = 0 if parents[node] is None else depth[parents[node]] + 1
        children[parents[node]] += 1
    for node in parents:
        at = node
        while at is not None:
            totals[at] += node + 1
            at = parents[at]
    tree = spark.createDataFrame([(n, p, depth[n], children[n], n + 1) for n, p in parents.items()],
                                 "node long, parent long, depth int, n_children int, size long")
    found = subtree_sums(tree, ["size"])
    assert {r["node"]: r["size"] for r in found.collect()} == totals


def test_digest_is_that_of_the_joined_ids(spark):
    ids = spark.range(150_000).withColumn("side", F.col("id") % 3 == 0).repartition(5)
    found = {r["side"]: r["sha256"] for r in digest_ids(ids, "side", "id").collect()}
    for side in (True, False):
        joined = ",".join(str(i) for i in range(150_000) if (i % 3 == 0) == side)
        assert found[side] == hashlib.sha256(joined.encode()).hexdigest()
