"""Read the server's four query history tables from a folder, a Spark catalog or a database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    VarcharType,
)

from runledger.schemas import HISTORY_TABLES, TIMESTAMP, TIMESTAMP_NTZ, LONG, TEXT
from runledger.sources.tables import TableSet, read_table, table_path


class SchemaMismatch(ValueError):
    """A required column is missing from a source table or cannot be cast losslessly to the expected type."""


class History(TableSet):
    """Query history tables with ``query_id`` as the join key. Plan and result rows may contain duplicates."""

    @property
    def queries(self) -> DataFrame:
        return self.table("queries")

    @property
    def query_results(self) -> DataFrame:
        return self.table("query_results")

    @property
    def queries_planned(self) -> DataFrame:
        return self.table("queries_planned")

    @property
    def subqueries(self) -> DataFrame:
        return self.table("subqueries")

    def where(self, **conditions: Column) -> History:
        """Filter the named tables before they are joined, so that the predicates are pushed down to the scans."""
        return self.with_tables(
            **{
                name: self.table(name).where(condition)
                for name, condition in conditions.items()
            }
        )


class HistorySource(Protocol):
    def table(self, spark: SparkSession, namespace: str | None, name: str) -> DataFrame:
        """Read a history table with its source schema."""


@dataclass(frozen=True)
class FolderSource:
    """Parquet tables in a data folder. A namespace is a subfolder."""

    folder: str

    def table(self, spark: SparkSession, namespace: str | None, name: str) -> DataFrame:
        return spark.read.parquet(table_path(self.location(namespace), name))

    def location(self, namespace: str | None) -> str:
        return f"{self.folder}/{namespace}" if namespace else str(self.folder)


@dataclass(frozen=True)
class CatalogSource:
    """Tables in a Spark catalog. Defaults to the current catalog."""

    catalog: str | None = None

    def table(self, spark: SparkSession, namespace: str | None, name: str) -> DataFrame:
        return spark.table(
            ".".join(part for part in (self.catalog, namespace, name) if part)
        )


@dataclass(frozen=True)
class DatabaseSource:
    """JDBC tables, each read in parallel as ``connections`` range partitions on ``query_id``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def table(self, spark: SparkSession, namespace: str | None, name: str) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        qualified_name = f"{namespace}.{name}" if namespace else name
        return spark.read.jdbc(
            self.url, qualified_name, predicates=self.id_ranges(), properties=properties
        )

    def id_ranges(self) -> list[str]:
        """Return partition predicates that cover every id exactly once and split the UUID space evenly."""
        bounds = [
            uuid.UUID(int=i * 2**128 // self.connections)
            for i in range(1, self.connections)
        ]
        if not bounds:
            return ["1 = 1"]
        inner_predicates = [
            f"query_id >= '{lower}' AND query_id < '{upper}'"
            for lower, upper in pairwise(bounds)
        ]
        return [
            f"query_id < '{bounds[0]}' OR query_id IS NULL",
            *inner_predicates,
            f"query_id >= '{bounds[-1]}'",
        ]


def read_history(
    spark: SparkSession, source: HistorySource, namespace: str | None = None
) -> History:
    """Read history tables from an external source, validating and casting them to the expected schemas."""
    return History(
        spark,
        lambda name: _conform_to_schema(source.table(spark, namespace, name), name),
    )


def read_stored_history(spark: SparkSession, folder: str) -> History:
    """Read history tables from a data folder, where they already have the expected schemas."""
    return History(spark, partial(read_table, spark, folder))


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    errors, columns = [], []
    for expected in HISTORY_TABLES[name]:
        actual_type = actual_types.get(expected.name)
        expr = col(expected.name)
        if actual_type is None:
            errors.append(f"{expected.name} is missing")
        elif not _is_compatible_type(actual_type, expected.dataType):
            errors.append(
                f"{expected.name} is {actual_type.simpleString()}, not {expected.dataType.simpleString()}"
            )
        elif actual_type == TIMESTAMP_NTZ:
            expr = concat(expr.cast("string"), lit("Z"))
        columns.append(expr.cast(expected.dataType).alias(expected.name))
    if errors:
        raise SchemaMismatch(f"History table {name}: {'; '.join(errors)}.")
    return df.select(*columns)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if expected == TEXT:
        return isinstance(actual, (StringType, VarcharType, CharType))
    if expected == LONG:
        return isinstance(actual, IntegralType) or (
            isinstance(actual, DecimalType) and actual.scale == 0
        )
    if expected == TIMESTAMP:
        return actual in (TIMESTAMP, TIMESTAMP_NTZ)
    return actual == expected
