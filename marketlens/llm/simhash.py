"""Near-duplicate documents by SimHash fingerprints and anchor points.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in at most three bits belong together, directly or through others.

Finding such pairs works with anchor points. Of two fingerprints with three
differing bits or fewer, one 32-bit half differs in at most one bit. The anchors
of a half are the words of a covering code: the Hamming code on 31 bits, with the
last bit as it is. Every half lies within one bit of exactly one anchor, its home
(covering radius 1). A half that differs from it in one bit lies within two bits
of that anchor. So each fingerprint is sent to its home and to all anchors within
two bits, at most 17 per half, and is compared there with those at home.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpoint, map_rows, text_bytes
from marketlens.llm.components import connected_components

MAX_BITS = 3
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of UTF-8 text, as an unsigned number; 0 for no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit
    is 1 if more than half of the shingles' XXH64 values have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42, n)), np.uint64, n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) for every row; fingerprints are signed 64-bit numbers."""

    def prepare():
        def batch(ids, texts):
            values = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
            return ids, values.view(np.int64)
        return batch

    rows = docs.select(F.col(id_col).cast("long"), text_bytes(text_col))
    return map_rows(rows, prepare, pa.schema([("id", pa.int64()), ("fingerprint", pa.int64())]))


def _code_errors() -> list[list[int]]:
    """Per syndrome of the 31-bit Hamming code: the flips of up to two bits that reach a code word.

    Bit p-1 stands for position p. Flipping a set of positions reaches a code word
    if their numbers XOR to the syndrome. The first entry is the nearest code word.
    """
    table = []
    for s in range(32):
        one = [1 << (s - 1)] if s else [0]
        two = [(1 << (p - 1)) | (1 << ((p ^ s) - 1)) for p in range(1, 32) if p < p ^ s]
        table.append(one + (two if s else []))
    return table


def _anchors(half: Column) -> tuple[Column, Column]:
    """Home anchor of a 32-bit half, and all anchors within two bits of it."""
    def parity(bit: int) -> Column:
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> bit & 1)
        return F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)), bit)

    syndrome = sum((parity(bit) for bit in range(1, 5)), parity(0))
    flips = F.array(*(F.array(*(F.lit(e).cast("long") for e in row)) for row in _code_errors()))
    near = F.transform(F.get(flips, syndrome), lambda e: half.bitwiseXOR(e))
    home = F.get(near, F.lit(0))
    return home, F.concat(near, F.array(home.bitwiseXOR(F.lit(1 << 31))))


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of the column ``fingerprint`` that differ in up to ``max_bits`` bits.

    ``distinct`` has each fingerprint once. ``max_bits`` may be 0 to 3. A pair may
    appear twice.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    f = F.col("fingerprint")
    homes, visitors = [], []
    for part, half in enumerate((f.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f, 32))):
        home, near = _anchors(F.col("half"))
        rows = distinct.select("fingerprint", half.alias("half"))
        homes.append(rows.select(F.lit(part).alias("part"), home.alias("anchor"), f.alias("a")))
        visitors.append(rows.select(F.lit(part).alias("part"), F.explode(near).alias("anchor"), f.alias("b")))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (homes[0].union(homes[1])
            .join(visitors[0].union(visitors[1]), ["part", "anchor"])
            .where((F.col("a") < F.col("b")) & (differing <= max_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: (id, fingerprint, component_id).

    ``component_id`` is the smallest id that a chain of links reaches, the
    document's own included. Copies share a fingerprint and are linked once, not in
    pairs. NULL texts count as empty; texts without words have fingerprint 0 and
    link like any other. Repeated rows keep one result each. A row with a NULL id
    keeps its fingerprint and joins its group, but never names one (NULL if no
    other row does). Other columns of ``docs`` are ignored.
    """
    marked = checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    groups = checkpoint(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    reach = connected_components(near_fingerprints(groups, max_bits))
    placed = groups.join(reach, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows of ``docs`` that name their near-duplicate group: those with its smallest id.

    Rows that repeat that id are reduced to one. Groups whose rows all have a NULL id are
    kept whole, since nothing tells their rows apart.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    others = checkpoint(groups.where(F.col("id") != F.col("component_id")).select(F.col("id").alias("_other_id")))
    kept = docs.join(others, docs[id_col] == others["_other_id"], "left_anti")
    repeated = groups.where("id = component_id").groupBy("id").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates([id_col]) if repeated else kept
