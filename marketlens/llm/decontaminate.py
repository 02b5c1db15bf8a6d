"""Benchmark passages inside training documents.

A window is a run of ``WINDOW`` consecutive words of a benchmark item, or the
whole item if it is shorter. A document word is hit if it lies inside any
occurrence of a window. Documents with hits can be dropped, or the hit words cut
out. Everything runs as built-in Spark expressions.

The search has two steps. Any occurrence of a window of n words holds a run of k
words that starts at a multiple of n-k+1, so only those runs of the documents are
hashed and looked up among all runs of the benchmark. Documents with such a run are
then compared window by window, on the words themselves.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import broadcast_up_to, checkpoint

WINDOW = 10
# Rows of a look-up table that may be broadcast (some tens of MB); larger ones are shuffled.
BROADCAST_ROWS = 500_000

_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    plain = F.translate(text, string.ascii_uppercase + _SEPARATORS,
                        string.ascii_lowercase + " " * len(_SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _runs(source: Column, length: int, step: int) -> Column:
    """Hashes of the runs of ``length`` words that start at multiples of ``step``."""
    last = F.size(source) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(source, i + 1, length))),
                      F.array().cast("array<bigint>"))


def _windows(source: Column, length: int) -> Column:
    """All runs of ``length`` words with their first positions."""
    last = F.size(source) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice(source, i + 1, length).alias("window")))


def _seed(length: int) -> tuple[int, int]:
    """Run length and step with which every window of ``length`` words is noticed."""
    step = max(1, length // 2)
    return length - step + 1, step


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """(window, length, items): each window's words, and the ids of the items that have it."""
    items = benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(0), F.size("w") - length)
    return (items.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i + 1, length))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .select("window", F.size("window").alias("length"), "items"))


def find_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: (id, text_key, n_words, hits, items).

    ``hits`` are the positions (from 0) of the hit words, ``items`` the ids of the
    benchmark items with a window in the document. Both are empty for a clean one.
    ``text_key`` tells apart rows that share an id but not their text; rows equal in
    both have one result row. NULL and empty texts have no words. Items without
    words are ignored; an item with a NULL id marks words but isn't listed.
    """
    known = checkpoint(benchmark_windows(benchmark, item_id_col, item_text_col, window))
    lengths = [r[0] for r in known.select("length").distinct().collect()]
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    split = rows.select("id", "text_key", words(F.col("text")).alias("w"))
    if not lengths:
        return split.select("id", "text_key", F.size("w").alias("n_words"), F.array().cast("array<int>").alias("hits"),
                            F.array().cast("array<string>").alias("items")).distinct()
    seeds = known.select(F.explode(F.concat(*(
        F.when(F.col("length") == n, _runs(F.col("window"), _seed(n)[0], 1))
        .otherwise(F.array().cast("array<bigint>")) for n in lengths))).alias("seed")).distinct()
    seeds = broadcast_up_to(checkpoint(seeds), BROADCAST_ROWS)
    noticed = (split.select("id", "text_key", F.size("w").alias("n_words"),
                            F.explode_outer(F.concat(*(_runs(F.col("w"), *_seed(n)) for n in lengths))).alias("seed"))
               .join(seeds.withColumn("found", F.lit(True)), "seed", "left")
               .groupBy("id", "text_key").agg(F.max("n_words").alias("n_words"), F.max("found").alias("found")))
    noticed = checkpoint(noticed)
    suspects = broadcast_up_to(noticed.where("found").select("id", "text_key"), BROADCAST_ROWS)
    same = rows["id"].eqNullSafe(suspects["id"]) & (rows["text_key"] == suspects["text_key"])
    within = rows.join(suspects, same, "left_semi").select("id", "text_key", words(F.col("text")).alias("w"))
    found = None
    table = broadcast_up_to(known, BROADCAST_ROWS)
    for n in lengths:
        part = (within.select("id", "text_key", F.explode(_windows(F.col("w"), n)).alias("x"))
                .select("id", "text_key", "x.at", "x.window").join(table.where(F.col("length") == n), "window")
                .select("id", "text_key", F.sequence("at", F.col("at") + (n - 1)).alias("hits"), "items"))
        found = part if found is None else found.union(part)
    gathered = found.groupBy(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    here = noticed["id"].eqNullSafe(F.col("hit_id")) & (noticed["text_key"] == F.col("hit_key"))
    return noticed.join(gathered, here, "left").select(
        "id", "text_key", "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce(F.array_sort(F.col("items").cast("array<string>")), F.array().cast("array<string>")).alias("items"))


def text_key(text_col: str) -> Column:
    """Number that stands for a text; NULL and empty texts share one."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", **options) -> DataFrame:
    """Rows of ``docs`` without any hit word, with all their columns."""
    hit = find_hits(docs, benchmark, id_col, text_col, **options).where(F.size("hits") > 0) \
        .select(F.col("id").alias("_hit_id"), F.col("text_key").alias("_hit_key"))
    hit = broadcast_up_to(checkpoint(hit), BROADCAST_ROWS)
    same = docs[id_col].eqNullSafe(hit["_hit_id"]) & (text_key(text_col) == hit["_hit_key"])
    return docs.join(hit, same, "left_anti")


def cut_hits(text: Column, hits: Column) -> Column:
    """``text`` without the words at positions ``hits`` and the separators before them."""
    apart = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    pieces = F.regexp_extract_all(text, F.lit(f"{apart}*{word}"), F.lit(0))
    kept = F.filter(F.transform(pieces, lambda piece, i: F.when(~F.array_contains(hits, i), piece)),
                    lambda piece: piece.isNotNull())
    end = F.regexp_extract(text, f"{apart}*$", 0)
    return F.when(F.size(hits) > 0, F.concat(F.array_join(kept, ""), end)).otherwise(text)
