"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Rows handed to Python code at once: bounds the objects alive beside an Arrow batch.
ROWS_AT_ONCE = 512


def map_rows(df: DataFrame, prepare: Callable[[], Callable[..., Iterable[list]]],
             schema: pa.Schema) -> DataFrame:
    """Run Python code over Arrow batches of ``df``.

    ``prepare()`` runs once per partition and returns a function that takes one
    list per column of ``df`` and returns one list per field of ``schema``. The
    number of rows may change. Whole partitions are never held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = function(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=field.type) for values, field in zip(columns, schema)],
                    schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def text_bytes(column: str | Column) -> Column:
    """UTF-8 bytes of a text column; NULL counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column, F.lit("")).cast("binary")


def word_codes(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Words between ASCII white space of each text, a number per word, and the word counts.

    Equal words of one text have one number. Different texts share none, so that
    texts laid end to end can be searched for repeats at once.
    """
    split = [text.split() for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    new = count().__next__
    codes = chain.from_iterable(map(defaultdict(new).__getitem__, words) for words in split)
    return split, np.fromiter(codes, np.int64, lengths.sum()), lengths


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared folder for lineage cuts (``spark.checkpoint.dir``).

    Only where a session names none does a folder under its warehouse serve instead.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")
    return context.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the copy."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows, else unchanged.

    Pass a checkpointed table: it is counted here.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def share_below(column: str, share: float, seed: str) -> Column:
    """True for a fixed pseudo-random ``share`` of the values of ``column``."""
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return unit < F.lit(share)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: splits rows into fixed folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
