"""Text quality by gradient-boosted trees over document statistics.

The trees are grown on histograms of binned statistics and kept as flat arrays, so that
a batch of documents walks down all of them with a few numpy look-ups.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows, share_below, text_bytes

MAX_ROWS = 20_000
BINS = 32

_UPPER = np.arange(65, 91)
_LOWER = np.arange(97, 123)
_DIGITS = np.arange(48, 58)
_SENTENCE = np.frombuffer(b".,;:?'\"()-", np.uint8)
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{}~", np.uint8)

STATISTICS = ["log_bytes", "words", "upper", "lower", "digits", "sentence_marks", "symbols", "exclamations", "bars",
              "other_bytes", "word_bytes", "distinct_words", "top_word", "repeats", "repeats_apart", "lines",
              "distinct_lines", "longest_word"]


def statistics(text: bytes) -> list[float]:
    """The document statistics of one text; all 0 for an empty one."""
    if not text:
        return [0.0] * len(STATISTICS)
    n = len(text)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    count = max(1, len(words))
    tally = Counter(words)
    lines = text.split(b"\n")
    share = [seen[group].sum() / n for group in (_UPPER, _LOWER, _DIGITS, _SENTENCE, _SYMBOLS, 33, 124)]
    return [np.log(n), np.log1p(len(words)), *share, seen[128:].sum() / n, n / count, len(tally) / count,
            max(tally.values(), default=0) / count, sum(map(eq, words, words[1:])) / count,
            # words that stand again in the second half of the text
            len(set(words[:count // 2]) & set(words[count // 2:])) / count,
            len(lines) / count, len(set(lines)) / len(lines), max(map(len, tally), default=0)]


@dataclass
class Trees:
    """Complete binary trees as arrays of (tree, node); leaves as (tree, leaf)."""
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        depth = int(np.log2(self.leaf.shape[1]))
        trees, rows = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
         smoothing: float = 5.0) -> Trees:
    """Boosted trees for the chance that ``y`` is 1, by second-order logistic loss."""
    inner = 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                  float(np.log((y.sum() + 1) / ((1 - y).sum() + 1))))
    if not 0 < y.sum() < len(y):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    margin = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            width, first = 2 ** level, 2 ** level - 1
            gain = np.zeros(width)
            for j, bins in enumerate(binned):
                cell = node * BINS + bins
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                score = (g ** 2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing)
                         - all_g ** 2 / (all_h + smoothing))[:, :len(edges[j])]
                if score.shape[1]:
                    best = score.argmax(axis=1)
                    better = score[np.arange(width), best] > gain + 1e-9
                    gain = np.where(better, score[np.arange(width), best], gain)
                    model.feature[t, first:first + width][better] = j
                    model.threshold[t, first:first + width][better] = edges[j][best[better]]
            at = first + node
            node = 2 * node + (x[np.arange(len(y)), model.feature[t, at]] > model.threshold[t, at])
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        model.leaf[t] = rate * g / (h + smoothing)
        margin += model.leaf[t, node]
    return model


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", max_rows: int = MAX_ROWS) -> Trees:
    """Learn from about ``max_rows`` labelled documents, chosen by a hash of their id.

    Labels are 0 or 1; NULL ones are left out. Without labels of both kinds every
    text gets the same score. Only the statistics reach the driver.
    """
    labelled = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"))
    chosen = labelled.where(share_below("id", max_rows / max(1, labelled.count()), "quality"))
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text")) \
               .join(F.broadcast(chosen), "id").select("id", "label", "text")

    def prepare():
        return lambda ids, labels, texts: (ids, labels, [statistics(t) for t in texts])

    schema = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("x", pa.list_(pa.float64()))])
    found = sorted(map(tuple, map_rows(rows, prepare, schema).collect()))
    x = np.array([r[2] for r in found]).reshape(len(found), len(STATISTICS))
    return grow(x, np.array([r[1] for r in found], float))


def score(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row: the chance of label 1. NULL texts count as empty."""

    def prepare():
        return lambda ids, texts: (ids, model.probability(np.array([statistics(t) for t in texts])))

    return map_rows(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), prepare,
                    pa.schema([("id", pa.int64()), ("score", pa.float64())]))
