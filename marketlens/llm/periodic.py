"""Stretches of a text that repeat themselves: maximal runs of words with a period.

Found by internal pattern matching. All blocks of 2, 4, 8, ... words at multiples of their length are
looked up in the neighbouring windows: where a block occurs next, and where it did last, is a range
successor query in a wavelet tree over the suffix array. Occurrences of a block that overlap or touch form a
progression, whose step is the period of the stretch around them. Each such step is a
candidate period, and its stretch is extended both ways by comparing blocks again.

A run of at least four periods is never missed. Take the smallest block size that is no shorter than its period
(2 words at least): the run holds such a block together with its next or last occurrence, one period away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows, text_bytes, word_codes

MIN_PERIODS = 4
MIN_WORDS = 6
WORDS_AT_ONCE = 1 << 17


class WaveletTree:
    """Numbers below ``len(values)`` in a row, split by their bits from the highest on."""

    def __init__(self, values: np.ndarray):
        self.levels = []  # per bit: how many numbers before each place have it 0
        for bit in reversed(range(max(1, int(len(values) - 1).bit_length()))):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero, dtype=np.int32)]).astype(np.int32)))
            values = np.concatenate([values[zero], values[~zero]])

    def smaller(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers between places ``start`` and ``end`` are below ``value``."""
        found = np.zeros(len(value), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[start], zeros[end]
            one = (value >> bit) & 1 == 1
            found += np.where(one, b - a, 0)
            start, end = (np.where(one, zeros[-1] + x - z, z) for x, z in ((start, a), (end, b)))
        return found

    def smallest(self, start: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with ``rank`` smaller ones between places ``start`` and ``end``."""
        found = np.zeros(len(rank), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[start], zeros[end]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            found |= one.astype(np.int64) << bit
            start, end = (np.where(one, zeros[-1] + x - z, z) for x, z in ((start, a), (end, b)))
        return found


def sorted_blocks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``codes``, and the ranks of the blocks of 1, 2, 4, ... words from each place on.

    Equal blocks have one rank: the first place of the suffix array that starts with them. The last ranks
    are all different. Only places whose block occurs again are sorted further.
    """
    order = np.argsort(codes, kind="stable")
    ranked, places = codes[order], np.arange(len(codes))
    ranks, size = [], 1
    rank = np.zeros(len(codes), np.int64)
    while True:
        first = np.append(True, ranked[1:] != ranked[:-1])
        group = np.flatnonzero(first)
        rank = rank.copy()
        rank[order[places]] = np.repeat(places[group], np.diff(group, append=len(places)))
        ranks.append(rank)
        again = ~(first & np.append(first[1:], True))
        places = places[again]
        if not len(places):
            return order, ranks
        at = order[places]
        after = np.where(at + size < len(codes), rank[np.minimum(at + size, len(codes) - 1)] + 1, 0)
        key = rank[at] * (len(codes) + 1) + after
        by_key = np.argsort(key, kind="stable")
        order[places], ranked = at[by_key], key[by_key]
        size *= 2


def candidates(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(place, period): the words from ``place`` on equal those ``period`` later, for at least a period."""
    tree = None
    places, periods = [], []
    for level, rank in enumerate(ranks[1:-1], 1):
        size = 1 << level
        block = np.arange(0, len(rank), size)
        start = rank[block]
        end = start + np.bincount(rank, minlength=len(rank))[start]
        block, start, end = (x[end - start > 1] for x in (block, start, end))
        if not len(block):
            continue
        tree = tree or WaveletTree(order)
        before = tree.smaller(start, end, block)
        for step in (1, -1):
            has = (before + step >= 0) & (before + step < end - start)
            other = tree.smallest(start[has], end[has], before[has] + step)
            period = np.abs(other - block[has])
            near = period <= size
            places.append(np.minimum(other, block[has])[near])
            periods.append(period[near])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(places), np.concatenate(periods)


def shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on (``step`` 1), or before them (``step`` -1)."""
    total = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        size, rank = 1 << level, ranks[level]
        x, y = (p + total if step == 1 else p - total - size for p in (a, b))
        inside = (x >= 0) & (y >= 0) & (x < len(rank)) & (y < len(rank))
        same = inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])
        total += np.where(same, size, 0)
    return total


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period."""
    if len(codes) < MIN_WORDS:
        return np.empty((0, 3), np.int64)
    order, ranks = sorted_blocks(codes)
    place, period = candidates(order, ranks)
    start = place - shared_words(ranks, place, place + period, -1)
    end = place + period + shared_words(ranks, place, place + period, 1)
    runs = np.unique(np.stack([start, end - start, period], axis=1), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _parts(texts: list[bytes]) -> Iterator[tuple[list[list[bytes]], np.ndarray, np.ndarray]]:
    """Texts that are searched together: their words, word codes and word counts."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text) // 6
        if size > WORDS_AT_ONCE:
            yield word_codes(part)
            part, size = [], 0
    if part:
        yield word_codes(part)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) for every row of ``docs``.

    ``runs`` lists (start, length, period) in words, by start and then period: every longest stretch whose words
    equal those ``period`` later, ``period`` being the smallest such number, with at least
    ``MIN_PERIODS`` periods and ``MIN_WORDS`` words. ``collapsed`` is the text's words joined by spaces, without those that
    only repeat: of each run the first period stays. Words are compared exactly. NULL and empty texts have no runs. Equal
    texts get equal results, repeated rows one each. Other columns are ignored.
    """

    def prepare():
        def batch(ids, texts):
            runs, collapsed, n_words = [], [], []
            for split, codes, lengths in _parts(texts):
                found = find_runs(codes)
                # +1 where words of a run go that are no longer its first period, -1 where they end.
                edges = np.zeros(len(codes) + 1, np.int64)
                np.add.at(edges, found[:, 0] + found[:, 2], 1)
                np.add.at(edges, found[:, 0] + found[:, 1], -1)
                stays = np.cumsum(edges[:-1]) == 0
                starts = np.cumsum(lengths) - lengths
                own = np.searchsorted(found[:, 0], np.append(starts, len(codes)))
                for i, (words, at, n) in enumerate(zip(split, starts.tolist(), lengths.tolist())):
                    mine = found[own[i]:own[i + 1]]
                    runs.append([{"start": s - at, "length": m, "period": p} for s, m, p in mine.tolist()])
                    if len(mine):
                        words = [words[k] for k in np.flatnonzero(stays[at:at + n]).tolist()]
                    collapsed.append(b" ".join(words))
                n_words += lengths.tolist()
            return ids, n_words, runs, [c.decode() for c in collapsed]
        return batch

    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return map_rows(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), prepare, pa.schema([
        ("id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]))
