"""The four tables that describe test runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runledger.schemas import ARCHIVE_TABLES, RUN_TABLES, SQL, SUCCEEDED, XMLA
from runledger.scratch import stage
from runledger.sources.split_table import encode_partition_literals
from runledger.sources.tables import TableSet, create_local_df, table_path

RUN_KEY_COLUMNS = ("protocol", "run_id")
SESSION_KEY_COLUMNS = (*RUN_KEY_COLUMNS, "session_id")
HEADER_TABLE = {SQL: "sql_headers", XMLA: "xmla_headers"}
RESULT_TABLE = {SQL: "sql_details", XMLA: "xmla_responses"}

_RUN_PARTITION_COLUMN = "run_id_dir"


class Runs(TableSet):
    """Run tables, with one header per execution, one detail per SQL result row and one response per XMLA result.

    ``run_key`` identifies an execution within its protocol. The tables may contain exact duplicate rows and follow
    the schemas in ``ARCHIVE_TABLES``.
    """

    @property
    def sql_headers(self) -> DataFrame:
        return self.table("sql_headers")

    @property
    def sql_details(self) -> DataFrame:
        return self.table("sql_details")

    @property
    def xmla_headers(self) -> DataFrame:
        return self.table("xmla_headers")

    @property
    def xmla_responses(self) -> DataFrame:
        return self.table("xmla_responses")

    def of_protocol(self, protocol: str) -> Runs:
        """Return these runs with the other protocol's tables empty, so that query plans skip those scans."""
        other_tables = RUN_TABLES.keys() - {
            HEADER_TABLE[protocol],
            RESULT_TABLE[protocol],
        }
        return self.with_tables(
            **{
                name: create_local_df(self.spark, [], ARCHIVE_TABLES[name])
                for name in other_tables
            }
        )

    def headers(self) -> DataFrame:
        """Union both header tables with a ``protocol`` column, keeping duplicates. SQL-only columns are null for XMLA."""
        sql_df = self.sql_headers.withColumn("protocol", lit(SQL))
        xmla_df = self.xmla_headers.withColumn("protocol", lit(XMLA))
        return sql_df.unionByName(xmla_df, allowMissingColumns=True)

    def executions(self, *columns: str) -> DataFrame:
        """Return deduplicated executions with only ``protocol``, ``run_id``, ``run_key`` and the given columns."""
        return (
            self.headers().select("protocol", "run_id", "run_key", *columns).distinct()
        )

    def timed_successes(self, *columns: str) -> DataFrame:
        """Return successful ``executions`` with a positive ``duration_ms``, whose latency is meaningful."""
        executions = self.executions("status", "duration_ms", *columns)
        return executions.where(
            (col("status") == SUCCEEDED) & (col("duration_ms") > 0)
        ).drop("status")

    def records(self, *columns: str) -> DataFrame:
        """Union the given columns of all four tables, tagging each row with its ``protocol`` and ``table_name``."""
        tagged_dfs = (
            self.table(name).select(
                lit(protocol).alias("protocol"), lit(name).alias("table_name"), *columns
            )
            for protocol, name in (*HEADER_TABLE.items(), *RESULT_TABLE.items())
        )
        return reduce(DataFrame.unionByName, tagged_dfs)


class _StagedExecutions(Runs):
    """Runs that read a materialized ``executions`` table instead of the two header tables."""

    def headers(self) -> DataFrame:
        return self.table("executions")

    def executions(self, *columns: str) -> DataFrame:
        return self.headers().select("protocol", "run_id", "run_key", *columns)


def with_staged_executions(runs: Runs, *columns: str) -> Runs:
    """Return ``runs`` with ``executions`` materialized, for reuse by reports that need only ``columns``."""
    return _StagedExecutions(runs.spark, runs.table).with_tables(
        executions=stage(runs.executions(*columns))
    )


def read_runs(
    spark: SparkSession, folder: str, run_ids: Sequence[str] | None = None
) -> Runs:
    """Read the run tables from a data folder or archive. If ``run_ids`` is given, other runs' partitions are pruned."""

    def load_table(name: str) -> DataFrame:
        df = spark.read.schema(ARCHIVE_TABLES[name]).parquet(table_path(folder, name))
        if run_ids is not None:
            df = df.where(col("run_id").isin(list(run_ids)))
            if _RUN_PARTITION_COLUMN in df.columns:
                # Use literals: scans are planned in parallel threads, which would share a higher-order function's lambda variable.
                df = df.where(
                    col(_RUN_PARTITION_COLUMN).isin(
                        encode_partition_literals(spark, run_ids)
                    )
                )
        return df.drop(_RUN_PARTITION_COLUMN)

    return Runs(spark, load_table)
