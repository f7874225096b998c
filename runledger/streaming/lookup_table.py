"""Large lookup tables, hash-bucketed so that a micro-batch reads only the row groups that may contain its keys."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from runledger.operators.ordered import sort_globally
from runledger.schemas import INT, TABLES, build_schema
from runledger.scratch import new_scratch_path
from runledger.sources.tables import (
    configure_isolated_append,
    read_with_schema,
    read_table,
)

_NUM_BUCKETS = 2**16
_ROW_GROUP_BYTES = 8 * 2**20


class LookupTable:
    """A table copy in shared scratch storage, sorted by a hash bucket of ``keys`` to enable row group skipping."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._spark = df.sparkSession
        self._schema = build_schema(df.schema, _bucket=INT)
        self._bucket = pmod(F.hash(*keys), lit(_NUM_BUCKETS))
        self._path = new_scratch_path(self._spark, "lookup")
        self.add(df)

    def add(self, df: DataFrame) -> None:
        writer = sort_globally(
            df.withColumn("_bucket", self._bucket), ["_bucket", F.hash(*df.columns)]
        ).write
        configure_isolated_append(writer).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(self._path)

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows in the same hash buckets as ``batch_df``, a superset of those matching its keys."""
        # Collects at most one ID per bucket. A single SQL string sends the whole list to the JVM in one call.
        bucket_ids = ", ".join(
            str(bucket)
            for (bucket,) in batch_df.select(self._bucket).distinct().collect()
        )
        df = read_with_schema(self._spark, self._schema, self._path)
        return df.where(f"_bucket IN ({bucket_ids})" if bucket_ids else "false").drop(
            "_bucket"
        )


class FolderLookup(LookupTable):
    """A ``LookupTable`` over a data folder's table that incrementally loads new files before each lookup."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, keys: Sequence[str]
    ) -> None:
        self._folder, self._name = folder, name
        df = read_table(spark, folder, name)
        self._files = set(df.inputFiles())
        super().__init__(df, keys)

    def near(self, batch_df: DataFrame) -> DataFrame:
        if (
            new_files := set(
                read_table(self._spark, self._folder, self._name).inputFiles()
            )
            - self._files
        ):
            self.add(
                read_with_schema(
                    self._spark, TABLES[self._name], *map(unquote, new_files)
                )
            )
            self._files |= new_files
        return super().near(batch_df)
