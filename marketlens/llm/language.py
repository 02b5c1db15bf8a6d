"""Language identification by nearest centroid.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and scaled to length
1. Each language has several centroids, found by clustering its training texts, and a
text gets the language of the most similar one. Texts far from all of them are rejected: those
clearly less similar than held-out texts of that language with as many different trigrams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ROWS_AT_ONCE, map_rows, share_below, text_bytes

BUCKETS = 4096
CLUSTERS = 4
MAX_TEXTS = 1000
MIN_SIMILARITY = 0.05
# A text is rejected below this share of the similarity that 99% of a language's held-out texts reach.
SLACK = 0.7
HOLD_OUT_FROM = 20      # texts a language needs for a fifth of them to be held out

# ASCII letters in lower case, all other ASCII as a space, other bytes as they are.
_LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def trigram_weights(texts: list[bytes]) -> np.ndarray:
    """A row per text: logarithmic counts of its hashed letter trigrams, scaled to length 1."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        padded = b" " + b" ".join(text.translate(_LETTERS).split()) + b" "
        x = np.frombuffer(padded, np.uint8).astype(np.uint32)
        if len(x) > 2:
            h = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA6B)) ^ (x[2:] * np.uint32(0xC2B2AE35))
            row[:] = np.bincount(h >> np.uint32(20), minlength=BUCKETS)
    np.log1p(out, out=out)
    return _unit(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of unit vectors by cosine k-means, started from mutually distant rows."""
    centres = [rows.mean(axis=0)]
    while len(centres) < min(k, len(rows)):
        nearest = (rows @ _unit(np.array(centres)).T).max(axis=1)
        centres.append(rows[nearest.argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        own = (rows @ _unit(centres).T).argmax(axis=1)
        centres = np.array([rows[own == c].mean(axis=0) for c in range(len(centres)) if (own == c).any()])
    return centres


@dataclass
class LanguageModel:
    languages: list[str]      # of each centroid
    centroids: np.ndarray     # TF-IDF, length 1
    idf: np.ndarray
    floors: dict[str, tuple[list[int], list[float]]]  # per language: sizes (see predict) and least similarities

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Nearest language, its cosine similarity and the size (log2 of the different trigrams) per text."""
        weights = trigram_weights(texts)
        likeness = _unit(weights * self.idf) @ self.centroids.T
        best = likeness.argmax(axis=1)
        return [self.languages[b] for b in best], np.clip(likeness.max(axis=1), 0, 1), np.log2(1 + (weights > 0).sum(axis=1))

    def judge(self, texts: list[bytes], min_similarity: float) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, similarity and rejection per text; ``und`` and 0 for texts without a letter, or if no language is known."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        languages, likeness, sizes = self.predict(texts)
        least = np.array([max(min_similarity, np.interp(size, *self.floors[lang]) if lang in self.floors else 0.0)
                          for lang, size in zip(languages, sizes)])
        letters = np.array([any(map(str.isalpha, t.decode())) for t in texts], bool)
        likeness = np.where(letters, likeness, 0.0).astype(float)
        return [lang if has else "und" for lang, has in zip(languages, letters)], likeness, ~letters | (likeness < least)


def fit(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
        max_texts: int = MAX_TEXTS, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn centroids from the rows with a text and a language.

    About ``max_texts`` texts per language are used, chosen by a hash of the id, so each
    language is clustered within one task. A quarter as many are held out to learn how similar
    texts of the language are. Without any such row no language is known, and every text is rejected.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text_bytes(text_col).alias("text"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    nothing = LanguageModel([], np.empty((0, BUCKETS), np.float32), np.ones(BUCKETS, np.float32), {})
    if not counts:
        return nothing
    chosen = None
    for lang, n in counts.items():
        rule = (F.col("lang") == lang) & share_below("id", 1.25 * max_texts / n, "language")
        chosen = rule if chosen is None else chosen | rule

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        rows = trigram_weights(list(frame["text"]))
        centres = cluster(rows, clusters).astype(np.float32)
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "texts": len(rows), "centre": [c.tobytes() for c in centres],
                             "containing": [(rows > 0).sum(axis=0).astype(np.float32).tobytes()] * len(centres)})

    held = F.col("lang").isin([lang for lang, n in counts.items() if n >= HOLD_OUT_FROM]) & share_below("id", 0.2, "held-out language")
    held = F.coalesce(held, F.lit(False))
    learned = known.where(chosen & ~held).groupBy("lang").applyInPandas(
        learn, "lang string, texts long, centre binary, containing binary").collect()
    learned.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    if not learned:
        return nothing
    per_language = {r["lang"]: (r["texts"], np.frombuffer(r["containing"], np.float32)) for r in learned}
    total = sum(n for n, _ in per_language.values())
    idf = np.log((1 + total) / (1 + sum(c for _, c in per_language.values()))).astype(np.float32) + 1
    centroids = _unit(np.array([np.frombuffer(r["centre"], np.float32) for r in learned]) * idf)
    model = LanguageModel([r["lang"] for r in learned], centroids, idf, {})
    model.floors = _floors(known.where(chosen & held), model)
    return model


def _floors(held: DataFrame, model: LanguageModel) -> dict[str, tuple[list[int], list[float]]]:
    """Least similarity by language and size, from held-out texts and their beginnings."""

    def prepare():
        def batch(texts):
            parts = [t[:1 << k] for t in texts for k in range(3, 13) if len(t) > 1 << k] + texts
            return model.predict(parts)
        return batch

    found = map_rows(held.select("text"), prepare, pa.schema([("lang", pa.string()), ("similarity", pa.float64()), ("size", pa.float64())]))
    lowest = found.groupBy("lang", F.round("size").cast("int").alias("size")).agg(
        F.expr("percentile(similarity, 0.01)").alias("least"), F.count(F.lit(1)).alias("n")).where("n >= 5").orderBy("size").collect()
    return {lang: ([r["size"] for r in lowest if r["lang"] == lang], [SLACK * r["least"] for r in lowest if r["lang"] == lang])
            for lang in {r["lang"] for r in lowest}}


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
            min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(id, language, similarity, rejected) for every row.

    ``language`` is the nearest one, also for rejected texts, and ``und`` for texts that
    are NULL or have no letter; those are rejected with similarity 0. Other texts are
    rejected if they are far less similar than the language's own, or below ``min_similarity``. Only the text is looked at; equal texts get equal
    results.
    """

    def prepare():
        def batch(ids, texts):
            return ids, *model.judge(texts, min_similarity)
        return batch

    rows = docs.select(F.col(id_col).cast("long"), text_bytes(text_col))
    return map_rows(rows, prepare, pa.schema([
        ("id", pa.int64()), ("language", pa.string()), ("similarity", pa.float64()),
        ("rejected", pa.bool_())]))


def keep_identified(docs: DataFrame, model: LanguageModel, lang_col: str = "lang", id_col: str = "doc_id",
                    text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Rows of ``docs`` in a known language, with ``lang_col`` set to it; all other columns stay.

    Rejected texts go. The language is looked up within the row, without a join.
    """

    @F.pandas_udf("string")
    def nearest(texts: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            part = [bytes(t) for t in texts.iloc[start:start + ROWS_AT_ONCE]]
            found += [None if rejected else lang for lang, _, rejected in zip(*model.judge(part, min_similarity))]
        return pd.Series(found, dtype=object)

    # Called non-deterministic so that the filter isn't moved below it, which would run it twice.
    once = nearest.asNondeterministic()(text_bytes(text_col))
    found = docs.withColumn("_nearest_language", once).where("_nearest_language IS NOT NULL")
    return found.withColumn(lang_col, F.col("_nearest_language")).select(*(F.col(f"`{c}`") for c in docs.columns))
