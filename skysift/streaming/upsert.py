"""An upserting table for micro-batch sinks.

Each micro-batch writes the rows it changed into its own folder named
after the batch id, overwriting that folder if the batch is replayed
after a restart. The current table holds, per key, the row of the
highest batch id. Together with the stream's checkpoint this gives
exactly-once results: a replayed batch rewrites the same folder, and a
committed batch is never read again.

Every `MERGE_EVERY` batches the finished ones are merged into a new
version, one row per key, and readers then take that version and the
batches after it. A version counts only once its entry in the list of
versions is written, so a restart during a merge loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.sources.tables import read_if_stored

MERGE_EVERY = 20


def latest_rows(rows: DataFrame, keys: list[str], order: list[str] = ("batch",)) -> DataFrame:
    """Per key, the row that comes last in the given order, with its batch id."""
    values = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
    return best.select(*keys, "_v.*")


class UpsertTable:
    """A keyed table kept current by micro-batches."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the changed rows of one micro-batch (one row per key)."""
        if batch_id and batch_id % MERGE_EVERY == 0:
            self._merge(batch.sparkSession, batch_id - 1)
        latest = batch.dropDuplicates(self.keys)
        latest.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _version(self, spark: SparkSession) -> tuple[int, str | None]:
        """The last batch of the newest merged version and its folder; (-1, None) before the first."""
        versions = read_if_stored(spark, f"{self.path}-versions")
        newest = None if versions is None else versions.orderBy(F.desc("last_batch"), "folder").first()
        return (newest["last_batch"], newest["folder"]) if newest else (-1, None)

    def _merge(self, spark: SparkSession, last_batch: int) -> None:
        if self._version(spark)[0] >= last_batch:
            return
        import uuid
        folder = f"{self.path}-merged/{uuid.uuid4().hex}"
        latest_rows(self.rows(spark).where(F.col("batch") <= last_batch), self.keys).write.parquet(folder)
        # One row in one file: it appears whole or not at all.
        spark.createDataFrame([(last_batch, folder)], "last_batch long, folder string").coalesce(1).write.mode(
            "append").parquet(f"{self.path}-versions")

    def rows(self, spark: SparkSession) -> DataFrame | None:
        """The newest version and all later batches, with batch ids; None before the first batch."""
        batches = read_if_stored(spark, self.path)
        last_batch, folder = self._version(spark)
        if batches is None or folder is None:
            return batches
        return spark.read.parquet(folder).unionByName(batches.where(F.col("batch") > last_batch))

    def current(self, spark: SparkSession, schema=None) -> DataFrame:
        """Per key, the row written by the latest micro-batch."""
        rows = self.rows(spark)
        if rows is None:
            if schema is None:
                raise ValueError(f"no batch written to {self.path}")
            return spark.createDataFrame([], schema)
        return latest_rows(rows, self.keys).drop("batch")
