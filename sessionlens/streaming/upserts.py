"""Tables kept current by a stream: each micro-batch adds the new versions of the rows it changed.

A batch has its own folder, so replaying it replaces what it wrote. Every so
many batches the current rows are also written as one table. Readers take the
newest such table and the few batches after it, so reading doesn't slow down
with the number of batches.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.sources.files import complete_partitions, partition_path, write_replacing


def latest_versions(log: DataFrame, key: list[str]) -> DataFrame:
    """The row with the highest ``batch_id`` for every key of an upsert log."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", "batch_id")


@dataclass(frozen=True)
class UpsertLog:
    """Versions of the rows of a table with the columns ``key``, in ``folder``."""

    spark: SparkSession
    folder: str
    key: list[str]
    compact_every: int = 16

    @property
    def _compacted(self) -> str:
        return os.path.join(self.folder, "compacted")

    def _sources(self, before: int | None) -> tuple[int | None, list[int]]:
        """The newest compacted table and the batches after it, of those earlier than ``before``."""
        def earlier(folder: str) -> list[int]:
            found = complete_partitions(self.spark, folder, "batch_id")
            return sorted(i for i in map(int, found) if before is None or i < before)

        table = max(earlier(self._compacted), default=None)
        return table, [i for i in earlier(self.folder) if table is None or i > table]

    def versions(self, before: int | None = None) -> DataFrame | None:
        """The rows to choose the latest versions from, with their ``batch_id``; None if there are none."""
        table, batches = self._sources(before)
        paths = [(table, self._compacted)] * (table is not None) + [(i, self.folder) for i in batches]
        log = None
        for batch_id, base in paths:
            part = self.spark.read.parquet(partition_path(base, "batch_id", batch_id)).withColumn(
                "batch_id", F.lit(batch_id).cast("long"))
            log = part if log is None else log.unionByName(part)
        return log

    def current(self) -> DataFrame:
        """The latest version of every row."""
        return latest_versions(self.versions(), self.key)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new versions of one batch; replaying a batch replaces them."""
        write_replacing(rows, partition_path(self.folder, "batch_id", batch_id))
        if len(self._sources(batch_id)[1]) + 1 >= self.compact_every:
            log = self.versions(batch_id).unionByName(
                self.spark.read.parquet(partition_path(self.folder, "batch_id", batch_id))
                .withColumn("batch_id", F.lit(batch_id).cast("long")))
            write_replacing(latest_versions(log, self.key), partition_path(self._compacted, "batch_id", batch_id))
