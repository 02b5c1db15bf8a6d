"""Toxicity as a severity grade, by cumulative-link ordinal regression.

One set of word weights serves all grades: the chance that a text is graded above k is
the logistic function of its weighted words less the k-th threshold. The thresholds
ascend, so the chances of the grades are never negative. The result is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows, share_below, text_bytes

BITS = 18
MAX_ROWS = 12_000
MIN_TEXTS = 5

# ASCII letters in lower case and digits; all other ASCII as a space.
_WORDS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def word_buckets(text: bytes) -> np.ndarray:
    """Hashed different words of a text, each bucket once."""
    words = set(text.translate(_WORDS).split())
    hashed = np.fromiter(map(crc32, words), np.uint32, len(words))
    return np.unique(hashed & np.uint32((1 << BITS) - 1))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray
    cut: float = 0.5   # chance of a grade above 0 from which a text is called toxic

    def above(self, texts: list[np.ndarray]) -> np.ndarray:
        """A row per text: the chance of a grade above 0, above 1, ..."""
        reach = np.array([self.weights[x].sum() for x in texts])
        return 1 / (1 + np.exp(self.thresholds - reach[:, None]))


def grades(texts: list[np.ndarray], flags: np.ndarray) -> np.ndarray:
    """Severity from a yes/no mark: 0 unmarked, 1 or 2 for marked texts.

    Telling words are those far more frequent in marked texts. Marked texts with more of
    them than the median marked text get grade 2.
    """
    odds = _odds(texts, flags)
    telling = np.array([(odds[x] > 1.5).sum() for x in texts])
    middle = np.median(telling[flags > 0]) if flags.any() else 0
    return np.where(flags > 0, 1 + (telling > middle), 0)


def _odds(texts: list[np.ndarray], flags: np.ndarray) -> np.ndarray:
    """Per bucket, how much more often marked texts have it (log ratio); 0 for rare ones."""
    size = 1 << BITS
    marked = np.bincount(np.concatenate([x for x, f in zip(texts, flags) if f] or [[]]).astype(int), minlength=size)
    others = np.bincount(np.concatenate([x for x, f in zip(texts, flags) if not f] or [[]]).astype(int), minlength=size)
    ratio = np.log((marked + 0.5) / (flags.sum() + 1)) - np.log((others + 0.5) / ((flags == 0).sum() + 1))
    return np.where(marked + others >= MIN_TEXTS, ratio, 0.0)


def learn(texts: list[np.ndarray], y: np.ndarray, rounds: int = 150, rate: float = 0.2,
          shrink: float = 2e-3) -> SeverityModel:
    """Fit weights and ascending thresholds to grades 0, 1, 2, ... by adaptive gradient steps.

    Words enter with their log odds, which keeps uninformative ones near weight 0.
    """
    steps = np.arange(max(1, int(y.max(initial=0))))
    odds = _odds(texts, (y > 0).astype(int))
    scale = np.sign(odds) * np.maximum(np.abs(odds) - 0.7, 0)
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    bucket = np.concatenate([*texts, []]).astype(int)
    used = scale[bucket] != 0
    owner, bucket = owner[used], bucket[used]
    names, column = np.unique(bucket, return_inverse=True)
    value = scale[bucket]
    over = (y[:, None] > steps).astype(float)
    weights = np.zeros(len(names))
    thresholds = np.log((len(y) - over.sum(axis=0) + 1) / (over.sum(axis=0) + 1)) + 1e-3 * steps
    past_w, past_t = np.full(len(names), 1e-8), np.full(len(steps), 1e-8)
    for _ in range(rounds):
        reach = np.bincount(owner, value * weights[column], len(texts))
        miss = over - 1 / (1 + np.exp(thresholds - reach[:, None]))
        slope = np.bincount(column, value * miss.sum(axis=1)[owner], len(names)) / len(y) - shrink * weights
        past_w += slope ** 2
        weights += rate * slope / np.sqrt(past_w)
        slope_t = -miss.mean(axis=0)
        past_t += slope_t ** 2
        thresholds = np.maximum.accumulate(thresholds + rate * slope_t / np.sqrt(past_t))
    full = np.zeros(1 << BITS, np.float32)
    full[names] = weights * scale[names]
    return SeverityModel(full, thresholds)


def fit(docs: DataFrame, labels: DataFrame, flag_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = MAX_ROWS) -> SeverityModel:
    """Learn from about ``max_rows`` documents with a 0/1 mark, chosen by a hash of their id.

    NULL marks are left out; without any mark every text gets grade 0.
    """
    marked = labels.where(F.col(flag_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(flag_col).cast("long").alias("flag"))
    chosen = marked.where(share_below("id", max_rows / max(1, marked.count()), "toxicity"))
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text")) \
               .join(F.broadcast(chosen), "id").select("id", "flag", "text")

    def prepare():
        return lambda ids, flags, texts: (ids, flags, [word_buckets(t).astype("<u4").tobytes() for t in texts])

    schema = pa.schema([("id", pa.int64()), ("flag", pa.int64()), ("words", pa.binary())])
    found = sorted((r["id"], r["flag"], bytes(r["words"])) for r in map_rows(rows, prepare, schema).toLocalIterator())
    texts = [np.frombuffer(r[2], "<u4") for r in found]
    flags = np.array([r[1] for r in found], int)
    if not flags.any():
        return SeverityModel(np.zeros(1 << BITS, np.float32), np.array([50.0]))
    model = learn(texts, grades(texts, flags))
    model.cut = best_cut(model.above(texts)[:, 0], flags)
    return model


def best_cut(chances: np.ndarray, flags: np.ndarray) -> float:
    """The chance that parts marked from unmarked texts with the best balance of precision and recall (F1)."""
    order = np.argsort(-chances, kind="stable")
    hits = np.cumsum(flags[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + flags.sum())
    best = int(f1.argmax())
    following = chances[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((chances[order[best]] + following) / 2)


def score(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text",
          threshold: float | None = None) -> DataFrame:
    """(id, severity, p_toxic, toxic) for every row.

    ``severity`` is the expected grade, ``p_toxic`` the chance of a grade above 0, and
    ``toxic`` whether that reaches ``threshold`` (the model's own unless given). NULL texts
    count as empty.
    """
    cut = model.cut if threshold is None else threshold

    def prepare():
        def batch(ids, texts):
            above = model.above([word_buckets(t) for t in texts])
            return ids, above.sum(axis=1), above[:, 0], above[:, 0] >= cut
        return batch

    return map_rows(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), prepare, pa.schema([
        ("id", pa.int64()), ("severity", pa.float64()), ("p_toxic", pa.float64()), ("toxic", pa.bool_())]))
