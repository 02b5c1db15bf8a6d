"""Best-fit packing of pieces into fixed-size sequences by a grouping genetic algorithm.

A plan is a set of sequences, each a group of pieces. A child takes whole well-filled
sequences of one parent, then those sequences of the other parent that hold none of
their pieces; the pieces left over go, largest first, where they fit best.

The pieces are dealt evenly into shards of bounded size. Several islands evolve plans for
each shard side by side; between two epochs every island's best plan migrates to the
next one. The best island's plan counts. Pieces of sequences with room to spare are
then dealt and packed anew, until one shard holds all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import checkpoint

SHARD = 4096
ISLANDS = 2
POPULATION = 4
GENERATIONS = 4
# A sequence with more than this share free is dissolved while other shards have such ones too.
SPARE = 0.005


def best_fit(lengths: np.ndarray, order: np.ndarray, groups: np.ndarray, free: dict[int, int],
             next_group: int, capacity: int) -> int:
    """Place ``order``'s pieces, each in the fullest group with room; return the next unused group number.

    ``groups`` is filled in, ``free`` maps groups to free room. A bit mask of the
    occurring free sizes finds the smallest sufficient one at once.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for group, room in free.items():
        by_room[room].append(group)
        mask |= 1 << room
    for i in order.tolist():
        size = int(lengths[i])
        rooms = mask >> size
        if rooms:
            room = size + (rooms & -rooms).bit_length() - 1
            group = by_room[room].pop()
            if not by_room[room]:
                mask ^= 1 << room
        else:
            room, group, next_group = capacity, next_group, next_group + 1
        groups[i] = group
        by_room[room - size].append(group)
        mask |= 1 << (room - size)
    return next_group


def _value(lengths: np.ndarray, groups: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences first; among equals, unevenly filled ones (negated, so smaller is better)."""
    fill = np.bincount(groups, lengths)
    fill = fill[np.bincount(groups) > 0]
    return len(fill), -float(np.square(fill / capacity).sum())


def _child(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng) -> np.ndarray:
    fill = np.bincount(a, lengths)
    well = (fill >= capacity * (1 - SPARE)) & (rng.random(len(fill)) < 0.7)
    taken = well[a]
    broken = np.zeros(b.max() + 1, bool)
    broken[b[taken]] = True
    left = ~taken & broken[b]
    groups = np.where(taken, a, b + len(fill))
    groups[left] = -1
    kept, groups[~left] = np.unique(groups[~left], return_inverse=True)
    used = np.bincount(groups[~left], lengths[~left], minlength=len(kept)).astype(int)
    free = {g: capacity - n for g, n in enumerate(used.tolist()) if n < capacity}
    order = np.flatnonzero(left)
    order = order[np.argsort(-lengths[order] * rng.uniform(0.97, 1, len(order)), kind="stable")]
    best_fit(lengths, order, groups, free, len(kept), capacity)
    return groups


def evolve(lengths: np.ndarray, capacity: int, seed: list[int], elites: list[np.ndarray] = ()) -> np.ndarray:
    """Group number per piece of the best plan found from ``elites`` and best-fit starts."""
    rng = np.random.default_rng(seed)
    plans = []
    for k in range(max(2, POPULATION - len(elites))):
        groups = np.full(len(lengths), -1)
        noise = rng.uniform(1 - 0.05 * (k + seed[-1] > 0), 1, len(lengths))
        best_fit(lengths, np.argsort(-lengths * noise, kind="stable"), groups, {}, 0, capacity)
        plans.append(groups)
    ranked = sorted(((_value(lengths, p, capacity), i, p) for i, p in enumerate([*elites, *plans])))
    bound = -(-int(lengths.sum()) // capacity)
    count = len(ranked)
    for _ in range(GENERATIONS * POPULATION):
        if ranked[0][0][0] <= bound:
            break
        first, second = sorted(rng.choice(len(ranked), 2, replace=False))
        plan = _child(ranked[first][2], ranked[second][2], lengths, capacity, rng)
        count += 1
        ranked = sorted([*ranked, (_value(lengths, plan, capacity), count, plan)])[:POPULATION]
    return ranked[0][2]


def _pack_shards(items: DataFrame, shards: int, level: int, capacity: int) -> DataFrame:
    """(item, length, shard, group, at, fill) of each shard's best island."""

    def epoch(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["origin", "item"])
        shard, island = int(frame["shard"].iloc[0]), int(frame["island"].iloc[0])
        plans = [p for _, p in frame.groupby("origin")]
        lengths = plans[0]["length"].to_numpy()
        elites = [p["group"].to_numpy() for p in plans if p["group"].iloc[0] >= 0]
        groups = evolve(lengths, capacity, [level, shard, len(elites), island], elites)
        out = plans[0][["item", "length", "shard", "island"]].copy()
        out["group"] = groups
        return out.assign(n_groups=len(np.unique(groups)), origin=island)

    schema = "item long, length long, shard long, island long, `group` long, n_groups long, origin long"
    dealt = items.select(
        "item", "length", F.pmod(F.xxhash64(F.lit(level), "item"), F.lit(shards)).alias("shard"),
        F.explode(F.array(*(F.lit(i).cast("long") for i in range(ISLANDS)))).alias("island"),
        F.lit(-1).cast("long").alias("group"), F.lit(0).cast("long").alias("n_groups"),
        F.lit(0).cast("long").alias("origin"))
    first = dealt.groupBy("shard", "island").applyInPandas(epoch, schema)
    both = first.withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)))
    second = checkpoint(both.groupBy("shard", "island").applyInPandas(epoch, schema))
    best = second.groupBy("shard").agg(F.min(F.struct("n_groups", "island")).alias("best")) \
                 .select("shard", F.col("best.island").alias("island"))
    return second.join(best, ["shard", "island"]).select("item", "length", "shard", "group")


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's sequence and place in it.

    Every row is a piece of its own, equal rows too, and lies in exactly one sequence.
    Offsets run from 0 without gaps. Sequence ids are unique, not consecutive. Lengths must
    be between 1 and ``capacity``, else the job fails; a NULL length fails likewise. An
    empty input gives an empty result. Columns named ``sequence_id`` or ``offset`` are
    replaced, all others are kept.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = checkpoint(pieces.withColumn("_item", F.monotonically_increasing_id()))
    length = F.col(length_col).cast("long")
    bad = numbered.where(length.isNull() | ~length.between(1, capacity)).limit(1).count()
    if bad:
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    full = numbered.where(length == capacity).select(
        F.col("_item"), (-F.col("_item") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    items = numbered.where(length < capacity).select(F.col("_item").alias("item"), length.alias("length"))
    count, level, placed = items.count(), 0, full
    while count:
        shards = -(-count // SHARD)
        plan = _pack_shards(items, shards, level, capacity)
        last = shards == 1 or level == 15
        if not last:
            fill = plan.groupBy("shard", "group").agg(F.sum("length").alias("fill"))
            plan = checkpoint(plan.join(fill, ["shard", "group"]))
            items = plan.where(F.col("fill") < capacity * (1 - SPARE)).select("item", "length")
            plan = plan.where(F.col("fill") >= capacity * (1 - SPARE))
        sequence = (F.lit(level << 58) + F.shiftleft(F.col("shard"), 20) + F.col("group")).alias("sequence_id")
        before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy(F.desc("length"), "item"))
        placed = placed.union(plan.select("item", "length", sequence)
                              .select("item", "sequence_id", (before - F.col("length")).alias("offset")))
        if last:
            break
        remaining = items.count()
        count, level = remaining, level + 1 if remaining < 0.8 * count else 15
    return numbered.join(placed, "_item").drop("_item")
