"""Parquet tables partitioned by run, model or protocol."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from runledger import filesystem
from runledger.schemas import TEXT, build_schema
from runledger.session import SMALL_SPLIT_BYTES
from runledger.sources.tables import (
    DIGEST_CODEC,
    configure_isolated_append,
    read_with_schema,
    create_local_df,
)

_MAX_SLUG_LENGTH = 48
# Tasks read whole row groups, so cap the row group size at the small split size.
_FILE_OPTIONS = {"compression": DIGEST_CODEC, "parquet.block.size": SMALL_SPLIT_BYTES}


def encode_partition_value(value: Column) -> Column:
    """Encode a string as a path-safe partition value: a readable slug plus a hash to disambiguate equal slugs.

    Without encoding, ``007`` would be read back as a number and the empty string as null, and the handling of long,
    accented or differently cased values would depend on the file system.
    """
    slug = regexp_replace(substring(value, 1, _MAX_SLUG_LENGTH), "[^A-Za-z0-9_-]", "_")
    # Avoid ``lower``: its first call in a JVM takes seconds to load the case mapping tables.
    return concat_ws("-", slug, translate(F.hex(xxhash64(value)), "ABCDEF", "abcdef"))


def encode_partition_literals(spark: SparkSession, values: Sequence[str]) -> list[str]:
    """Apply ``encode_partition_value`` to job arguments, for use as literals in a partition filter."""
    values_df = create_local_df(
        spark, [(value,) for value in values], build_schema(value=TEXT)
    )
    return [
        encoded
        for (encoded,) in values_df.select(
            encode_partition_value(col("value"))
        ).collect()
    ]


def build_partition_columns(split_by: Sequence[str]) -> dict[str, Column]:
    """Build an encoded partition column ``NAME_dir`` for each column in ``split_by``."""
    return {f"{name}_dir": encode_partition_value(col(name)) for name in split_by}


def rebalance_by_partition(rows: DataFrame, split_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by partition key into evenly sized tasks, splitting large partitions across tasks."""
    return rows.hint("rebalance", *split_by)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by encoded string columns, with the original values kept in the data files.

    Writes don't shuffle by default, which suits logs and archives, where each task holds few runs. Pass shuffled
    rows through ``rebalance_by_partition`` first, or every task writes a small file to every partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    split_by: Sequence[str]

    def is_empty(self) -> bool:
        """Return True if no partition has ever been written."""
        return not filesystem.list_subfolders(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._scan(
            [self.path] if filesystem.exists(self.spark, self.path) else []
        )

    def read_parts(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions in ``partitions_df`` without listing or opening any others."""
        return self._scan(self._folders(partitions_df))

    def append(self, rows: DataFrame) -> None:
        configure_isolated_append(self._writer(rows)).parquet(self.path)

    def overwrite(self, rows: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Overwrite the whole table. With ``order_by``, each partition is sorted across files, in file name order."""
        writer = self._writer(rows, order_by).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path)

    def replace(self, rows: DataFrame, partitions_df: DataFrame | None = None) -> None:
        """Overwrite the partitions in ``rows``, truncate those only in ``partitions_df``, and keep the rest."""
        had_partitions = not self.is_empty()
        self._writer(rows).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.path)
        if partitions_df is not None and had_partitions:
            requested_df, written_df = (
                df.select(*self.split_by).distinct() for df in (partitions_df, rows)
            )
            self.clear(requested_df.subtract(written_df))

    def clear(self, partitions_df: DataFrame) -> None:
        """Truncate the partitions in ``partitions_df``."""
        if not self.is_empty():
            for partition_path in self._folders(partitions_df):
                self._no_rows().write.mode("overwrite").parquet(partition_path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return (
            read_with_schema(self.spark, self.schema, *paths)
            if paths
            else self._no_rows()
        )

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _writer(self, rows: DataFrame, order_by: Sequence[str] = ()) -> DataFrameWriter:
        partition_cols = build_partition_columns(self.split_by)
        df = rows.select(*self.schema.names).withColumns(partition_cols)
        if order_by:
            df = df.repartitionByRange(*partition_cols, *order_by).sortWithinPartitions(
                *partition_cols, *order_by
            )
        return df.write.partitionBy(*partition_cols).options(**_FILE_OPTIONS)

    def _folders(self, partitions_df: DataFrame) -> list[str]:
        """Return the existing paths for ``partitions_df``. Collects one name per partition, as a table listing does."""
        segments = (
            concat(lit(f"{name}="), value)
            for name, value in build_partition_columns(self.split_by).items()
        )
        dir_names = (
            partitions_df.select(*self.split_by)
            .distinct()
            .select(concat_ws("/", *segments))
            .collect()
        )
        return [
            path
            for (name,) in dir_names
            if filesystem.exists(self.spark, path := f"{self.path}/{name}")
        ]


def write_split(
    rows: DataFrame, path: str, split_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Write ``rows`` as a sorted, partitioned table, overwriting any existing one, and read it back."""
    table = PartitionedTable(rows.sparkSession, path, rows.schema, split_by)
    table.overwrite(rows, order_by)
    return table.read()
