"""Merge recomputed rows into a keyed table instead of rewriting it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlens.streaming.changelog import DELETED, ChangelogTable


def merge_into(table: ChangelogTable, source: DataFrame) -> dict[str, int]:
    """Make ``table`` hold exactly the rows of ``source``, writing only changes.

    Keys new in ``source`` are inserted, keys whose values differ are updated,
    keys missing from ``source`` are deleted; unchanged rows are not
    rewritten. The change becomes batch ``last + 1`` of the changelog: a run
    stopped before its commit left no visible batch, so rerunning rewrites the
    same batch, and a second run finds nothing to change.
    Returns the numbers of inserted, updated and deleted keys, counted while
    the change is written.
    """
    key = table.key
    values = [f.name for f in table.schema.fields if f.name not in key]
    src = source.select(*[f.name for f in table.schema.fields])
    tgt = table.current()
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in key])
    joined = src.alias("s").join(tgt.alias("t"), cond, "full_outer")
    in_source = reduce(lambda a, b: a | b, [F.col(f"s.{k}").isNotNull() for k in key])
    in_target = reduce(lambda a, b: a | b, [F.col(f"t.{k}").isNotNull() for k in key])
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in values],
                     F.lit(False))
    action = (F.when(in_source & ~in_target, F.lit("insert"))
              .when(in_source & differs, F.lit("update"))
              .when(~in_source & in_target, F.lit("delete")))
    merged = joined.select(
        *[F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
          for c in [f.name for f in table.schema.fields]],
        action.alias("_action")).where(F.col("_action").isNotNull())
    obs = Observation("merge")
    merged = merged.observe(obs, *[F.count(F.when(F.col("_action") == a, 1)).alias(a)
                                   for a in ("insert", "update", "delete")])
    log_rows = (merged.withColumn(DELETED, F.col("_action") == "delete")
                .drop("_action"))
    table.write_log(log_rows, table.last_batch() + 1)
    return {k: int(v) for k, v in obs.get.items()}
