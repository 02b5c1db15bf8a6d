"""Quality rules for texts, with bands for how well they compress.

Repetitive text compresses too well, random characters hardly at all. A text is judged as a whole and
in chunks of fixed size, so that a bad stretch shows in a long text too. Longer texts
compress better, hence the limits depend on the size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows, text_bytes, word_codes

# Bytes, and the least and greatest ratio of size to compressed size allowed there; in between they
# are interpolated by the logarithm of the size. Prose of 2 KB reaches about 2, of 64 KB about 2.7.
BANDS = [(128, 0.85, 2.2), (512, 1.1, 2.6), (2048, 1.35, 3.4), (8192, 1.5, 4.2), (65536, 1.6, 5.0)]
CHUNK = 2048
MAX_ODD_SHARE = 0.25    # of a text's chunks outside their band
LEVEL = 3

MIN_WORDS = 50
MAX_REPEATED = 0.5      # share of words in repeated 3-word windows

SPACES = b" \t\n\r\x0b\x0c"
LATER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a UTF-8 character
SYMBOLS = b"#*$%&|<>"


def repeated_words(texts: list[bytes], window: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Word count of each text, and how many of its words stand in a window found twice or more in it."""
    _, codes, lengths = word_codes(texts)
    owner = np.repeat(np.arange(len(texts)), lengths)
    windows = codes
    for k in range(1, window):
        _, windows = np.unique(windows[:-1] * (len(codes) + 1) + codes[k:], return_inverse=True)
    inside = np.zeros(len(codes), bool)
    if len(windows) and len(codes) >= window:
        # Windows across two texts hold words of both, so they are never repeated.
        again = np.flatnonzero(np.bincount(windows)[windows] > 1)
        for k in range(window):
            inside[again + k] = True
    return lengths, np.bincount(owner[inside], minlength=len(texts))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def ratios(texts: list[bytes], compressor) -> np.ndarray:
    """Size over compressed size of each text."""
    return np.array([len(t) / len(compressor.compress(t)) for t in texts], float)


def inside_band(sizes, found) -> np.ndarray:
    """Whether ratios lie within the limits for their sizes; texts below the first size pass."""
    at = np.log2([b for b, _, _ in BANDS])
    size = np.log2(np.maximum(sizes, 1))
    least, most = (np.interp(size, at, [b[k] for b in BANDS]) for k in (1, 2))
    return (size < at[0]) | ((found >= least) & (found <= most))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its counts, its ratio and whether it is kept.

    (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio, n_chunks, n_odd_chunks,
    base_failed, kept). ``base_failed``: fewer than ``MIN_WORDS`` words, or over half of them in
    repeated 3-word windows. A text is kept unless that is so, its ratio lies outside the band, or
    too many of its chunks do. NULL counts as empty: no words, ratio 0, not kept. Equal texts get
    equal results, repeated rows one each; an empty table gives no rows; other columns are ignored.
    """

    def prepare():
        from zstandard import ZstdCompressor
        compressor = ZstdCompressor(level=LEVEL)

        def batch(ids, texts):
            n_words, n_repeated = repeated_words(texts)
            chars = [len(t.translate(None, SPACES + LATER_BYTES)) for t in texts]
            symbols = [len(t) - len(t.translate(None, SYMBOLS)) for t in texts]
            sizes = np.array([len(t) for t in texts])
            n_chunks = -(-sizes // CHUNK)
            chunks = [t[i:i + CHUNK] for t in texts for i in range(0, len(t), CHUNK)]
            bad = ~inside_band([len(c) for c in chunks], ratios(chunks, compressor))
            odd = np.bincount(np.repeat(np.arange(len(texts)), n_chunks)[bad], minlength=len(texts))
            whole = ratios(texts, compressor)
            failed = (n_words < MIN_WORDS) | (n_repeated > MAX_REPEATED * n_words)
            fine = inside_band(sizes, whole) & (odd <= MAX_ODD_SHARE * n_chunks)
            return (ids, n_words, chars, symbols, [repeated_lines(t) for t in texts], n_repeated, whole, n_chunks, odd,
                    failed, fine & ~failed)
        return batch

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return map_rows(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), prepare, pa.schema([
        ("id", pa.int64()), *((c, pa.int64()) for c in counts), ("ratio", pa.float64()), ("n_chunks", pa.int64()),
        ("n_odd_chunks", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())]))
