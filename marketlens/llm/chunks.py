"""Document fingerprints from content-defined chunks.

A text is cut where a gear hash of its last bytes has certain zero bits, so an insertion
moves only the cuts near it. The cutting is normalised: a strict condition before the usual
chunk size, a looser one after it. The fingerprint is the set of chunk digests, each with
its chunk's length. How much of one text stands in another is the share of its
fingerprint, by length, that the other one has too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm.common import map_rows, text_bytes

SHORTEST, USUAL, LONGEST = 12, 32, 128
STRICT, LOOSE = 0xFC00, 0xE000  # bits that must be 0 at a cut

# One pseudo-random 16-bit value per byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 1) & 0xFFFF for b in range(256)], np.uint16)


def cuts(text: bytes) -> list[int]:
    """End positions of the chunks of a text."""
    if not text:
        return []
    h = GEAR[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8):  # the hash covers the last 2, 4, 8, 16 bytes
        h[width:] += h[:-width] << np.uint16(width)
    loose = np.flatnonzero((h & np.uint16(LOOSE)) == 0)
    strict = (loose[(h[loose] & np.uint16(STRICT)) == 0] + 1).tolist()
    loose = (loose + 1).tolist()
    ends, start, size = [], 0, len(text)
    while start < size:
        end = size
        at = bisect_left(strict, start + SHORTEST)
        if at < len(strict) and strict[at] <= start + USUAL:
            end = strict[at]
        else:
            at = bisect_left(loose, start + USUAL)
            end = min(size, start + LONGEST, loose[at] if at < len(loose) else size)
        ends.append(end)
        start = end
    return ends


def fingerprint(text: bytes) -> str:
    """Sorted different chunks, 12 hex digits each: 10 of the digest, 2 of the length."""
    chunks, start = set(), 0
    for end in cuts(text):
        chunk = text[start:end]
        chunks.add(xxhash.xxh64_hexdigest(chunk)[:10] + f"{end - start:02x}")
        start = end
    return "".join(sorted(chunks))


def containment(part: str, whole: str) -> float:
    """Share of ``part``'s length whose chunks ``whole`` has too: 1 for equal prints, 0 if one is empty."""
    if part == whole:
        return 1.0
    own = {part[i:i + 12] for i in range(0, len(part), 12)}
    other = {whole[i:i + 12] for i in range(0, len(whole), 12)}
    total = sum(int(c[10:], 16) for c in own)
    return sum(int(c[10:], 16) for c in own & other) / total if total else 0.0


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) for every row. NULL and empty texts have an empty fingerprint."""

    def prepare():
        return lambda ids, texts: (ids, [fingerprint(t) for t in texts])

    return map_rows(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), prepare,
                    pa.schema([("id", pa.int64()), ("fingerprint", pa.string())]))


def compare_texts(docs: DataFrame, text_col: str, other_cols: list[str], id_col: str = "doc_id",
                  keep: Sequence[Column] = ()) -> DataFrame:
    """Fingerprints of several texts of a row, and how much of the first stands in each other one.

    (id, fingerprint, other_fingerprints, contained, *keep): one row per row, the arrays being in
    the order of ``other_cols``. NULL counts as empty. ``keep`` are further columns to carry along.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"),
                       *(text_bytes(c).alias(f"other_{i}") for i, c in enumerate(other_cols)), *keep)
    kept = rows.select(*rows.columns[2 + len(other_cols):])
    n = len(other_cols)

    def prepare():
        def batch(ids, texts, *columns):
            first = [fingerprint(t) for t in texts]
            rest = [[fingerprint(t) for t in row] for row in zip(*columns[:n])]
            return ids, first, rest, [[containment(a, b) for b in row] for a, row in zip(first, rest)], *columns[n:]
        return batch

    return map_rows(rows, prepare, pa.schema([
        ("id", pa.int64()), ("fingerprint", pa.string()), ("other_fingerprints", pa.list_(pa.string())),
        ("contained", pa.list_(pa.float64())), *to_arrow_schema(kept.schema)]))
