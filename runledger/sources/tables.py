"""Parquet tables in a *data folder*, where the table ``name`` is the file or directory ``name.parquet``."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.schemas import TABLES, TEXT, build_schema

# Result tables are mostly hex digests, which Snappy doesn't compress and zstd shrinks by about half.
DIGEST_CODEC = "zstd"


class TableSet:
    """Lazily loaded named tables. Tables that a job doesn't read are never listed and need not exist."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = cache(open_table)

    def table(self, name: str) -> DataFrame:
        return self._open_table(name)

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy of this set with the given tables overridden."""
        return type(self)(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from older files are read as null."""
    return read_with_schema(spark, TABLES[name], table_path(folder, name))


def read_with_schema(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read exactly the columns in ``schema``, dropping any added by partition discovery."""
    df = spark.read.schema(schema).parquet(*paths)
    return df if df.columns == schema.names else df.select(*schema.names)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as the table ``name``, overwriting any existing one, and read it back."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def configure_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` for an append that commits only its own files.

    Hadoop stages completed task output under the job's attempt ID, which Spark leaves at 0. With that default, an
    append would also commit any files left behind by a killed job.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Uses Arrow so that the planner has a size estimate."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_models_df(spark: SparkSession, model_names: Iterable[str]) -> DataFrame:
    return create_local_df(
        spark, [(name,) for name in model_names], build_schema(model=TEXT)
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, so that expensive per-row work uses every core."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )
