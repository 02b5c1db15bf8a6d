"""Changelog tables: the sink of the incremental jobs.

Each micro-batch (or merge run) writes the rows it changed into its own
``batch_id=<n>`` partition. Rewriting a partition is idempotent (dynamic
partition overwrite replaces just that partition), so a batch replayed after
a failure leaves the table as if it ran once. A write costs the size of the
change, not of the table. Readers see, per key, the row of the latest batch;
rows marked deleted hide their key.

``compact()`` writes the rows as of the last batch to a folder of their own and records that
batch in ``_snapshots`` (Spark's partition discovery skips both); readers then take the
snapshot and the batches after it. A snapshot has no batch id of its own, so it can't
collide with the stream's next batch. Earlier batches are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
DELETED = "_deleted"


class ChangelogTable:
    """A keyed table kept as a log of changed rows per batch."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def _log_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [
            T.StructField(DELETED, T.BooleanType(), True),
            T.StructField(BATCH, T.LongType(), True)])

    def changes(self, rows: DataFrame, deleted_keys: DataFrame | None = None) -> DataFrame:
        """Log rows for upserted ``rows`` (full rows) and ``deleted_keys``."""
        cols = [f.name for f in self.schema.fields]
        out = rows.select(*cols).withColumn(DELETED, F.lit(False))
        if deleted_keys is not None:
            tomb = deleted_keys.select(*[
                F.col(f.name) if f.name in self.key else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.schema.fields]).withColumn(DELETED, F.lit(True))
            out = out.unionByName(tomb)
        return out

    def write_log(self, log_rows: DataFrame, batch_id: int, path: str | None = None) -> None:
        """Write ``log_rows`` (from ``changes``) as batch ``batch_id``, replacing it."""
        (log_rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH).parquet(path or self.path))

    def write_batch(self, rows: DataFrame, batch_id: int, deleted_keys: DataFrame | None = None):
        """Record ``rows`` (full rows, upserted) and ``deleted_keys`` as batch ``batch_id``."""
        self.write_log(self.changes(rows, deleted_keys), batch_id)

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """Every recorded row with its batch id (empty before the first write)."""
        return self._read(self.path, self._log_schema())

    def last_snapshot(self, up_to: int | None = None) -> int:
        """Batch id of the latest snapshot (not later than batch ``up_to``), -1 if none."""
        snaps = self._read(f"{self.path}/_snapshots",
                           T.StructType([T.StructField(BATCH, T.LongType(), True)]))
        if up_to is not None:
            snaps = snaps.where(F.col(BATCH) <= up_to)
        r = snaps.agg(F.max(BATCH)).first()[0]
        return -1 if r is None else int(r)

    def compact(self) -> int:
        """Write a snapshot of the rows up to the last batch; return that batch's id.

        The snapshot is recorded only after its rows are committed, so a stop in
        between leaves readers on the previous one. An empty table has none (-1).
        """
        batch_id = self.last_batch()
        if batch_id < 0 or batch_id == self.last_snapshot():
            return batch_id
        self.write_log(self.changes(self.current(batch_id)), batch_id, f"{self.path}/_snapshot_rows")
        (self.spark.createDataFrame([(batch_id,)], f"{BATCH} long")
         .write.mode("append").parquet(f"{self.path}/_snapshots"))
        return batch_id

    def last_batch(self) -> int:
        """Highest batch id written, -1 if none."""
        r = self.log().agg(F.max(BATCH)).first()[0]
        return -1 if r is None else int(r)

    def current(self, up_to: int | None = None) -> DataFrame:
        """The table now, or after batch ``up_to``: the latest row per key, deleted keys left out."""
        cols = [f.name for f in self.schema.fields]
        value = F.struct(*[F.col(c) for c in cols + [DELETED]])
        since = self.last_snapshot(up_to)
        log = self.log()
        if since >= 0:
            snapshot = self._read(f"{self.path}/_snapshot_rows", self._log_schema())
            log = log.where(F.col(BATCH) > since).unionByName(snapshot.where(F.col(BATCH) == since))
        if up_to is not None:
            log = log.where(F.col(BATCH) <= up_to)
        latest = (log.groupBy(*self.key)
                  .agg(F.max_by(value, F.col(BATCH)).alias("_row")))
        return (latest.where(~F.col("_row." + DELETED))
                .select(*[F.col("_row." + c).alias(c) for c in cols]))
