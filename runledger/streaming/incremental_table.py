"""A merge-on-read Parquet table that supports streaming upserts without full rewrites."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from runledger import filesystem
from runledger.schemas import LONG, build_schema
from runledger.sources.tables import create_local_df

_BATCH_DIR_PREFIX = "batch="


@dataclass(frozen=True)
class IncrementalTable:
    """A table that writes each micro-batch's changes to a separate directory and merges them by key on read.

    Write cost is proportional to the changes, and a replayed batch is detected by its directory. Compaction is
    tiered: every ``compact_every``-th directory includes the batches since the previous one of that tier, as does
    every ``compact_every ** 2``-th, and so on. Each change is rewritten once per tier, not once per compaction.
    ``merge`` takes rows of ``schema`` plus a ``batch`` column and returns rows of ``schema``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 20

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError("A compaction needs at least two batches.")

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently. Can be passed to ``foreachBatch``."""
        if self.has_batch(batch_id):
            # A replayed batch must still be evaluated, or the stream's state store would miss its updates.
            changes_df.write.format("noop").mode("overwrite").save()
            return
        df = changes_df.select(*self.schema.names)
        if (num_batches := self._span(batch_id)) > 1:
            previous_df = self._versions(after=batch_id - num_batches)
            df = self.merge(
                previous_df.unionByName(df.withColumn("batch", lit(batch_id)))
            )
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )
        filesystem.touch(self.spark, f"{self._folder(batch_id)}/_COMPLETE")

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.merge(self._versions()).select(*self.schema.names)

    def has_batch(self, batch_id: int) -> bool:
        return filesystem.exists(self.spark, f"{self._folder(batch_id)}/_COMPLETE")

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the directory for ``batch_id``."""
        num_batches = 1
        while batch_id and batch_id % (num_batches * self.compact_every) == 0:
            num_batches *= self.compact_every
        return num_batches

    def _versions(self, after: int = -1) -> DataFrame:
        batch_ids = (
            int(name.removeprefix(_BATCH_DIR_PREFIX))
            for name in filesystem.list_subfolders(self.spark, self.path)
        )
        batch_paths, max_uncovered_id = [], math.inf
        for batch_id in sorted(batch_ids, reverse=True):
            if after < batch_id <= max_uncovered_id and self.has_batch(batch_id):
                batch_paths.append(self._folder(batch_id))
                max_uncovered_id = batch_id - self._span(batch_id)
        schema = build_schema(self.schema, batch=LONG)
        if not batch_paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_DIR_PREFIX}{batch_id}"
