"""The run archive: a data folder whose run tables are partitioned by run."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runledger import filesystem
from runledger.schemas import (
    ARCHIVE_TABLES,
    LINE_PROVENANCE_SCHEMA,
    LINE_LOCATION_SCHEMA,
    RUN_TABLES,
    SQL,
    TEXT,
    XMLA,
    build_schema,
)
from runledger.scratch import checkpoint
from runledger.session import run_concurrently, use_small_splits
from runledger.sources.runs import Runs, read_runs
from runledger.sources.split_table import PartitionedTable, rebalance_by_partition
from runledger.sources.tables import create_local_df, table_path

PROTOCOL_TABLES = {
    SQL: ("sql_logs", "sql_headers", "sql_details"),
    XMLA: ("xmla_headers", "xmla_responses"),
}
MALFORMED_LINES_SCHEMA = build_schema(LINE_LOCATION_SCHEMA, protocol=TEXT, line=TEXT)

_RUN_ID_SCHEMA = build_schema(run_id=TEXT)


@dataclass(frozen=True)
class Archive:
    """Archived runs. Rows parsed from a log retain the source line's ``log_file``, ``line_no`` and ``ts``.

    Plain Parquet has no locking, so only one job may write to an archive at a time.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Archive:
        """Open an archive for writing, creating missing tables and recovering interrupted rewrites."""
        archive = cls(spark, str(root).rstrip("/"))
        for name in ARCHIVE_TABLES:
            filesystem.make_folder(spark, archive.table(name).path)
            archive._recover(name)
        return archive

    def table(self, name: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, table_path(self.root, name), ARCHIVE_TABLES[name], ["run_id"]
        )

    def quarantine(self) -> PartitionedTable:
        """Return the table of malformed SQL and XMLA log lines, retained for repair."""
        return PartitionedTable(
            self.spark,
            table_path(self.root, "malformed_lines"),
            MALFORMED_LINES_SCHEMA,
            ["protocol"],
        )

    def runs(self, run_ids: Sequence[str] | None = None) -> Runs:
        return read_runs(self.spark, self.root, run_ids)

    def import_runs(
        self, runs: Runs, table_names: Sequence[str] = tuple(RUN_TABLES)
    ) -> None:
        """Import run tables. In each table, incoming runs overwrite existing runs with the same id."""
        # Each task sorts all its rows by partition directory before writing them.
        with use_small_splits(self.spark):
            run_concurrently(
                self.spark,
                *(
                    partial(self.replace_runs, name, runs.table(name))
                    for name in table_names
                ),
            )
        if sql_run_id_dfs := [
            runs.table(name).select("run_id")
            for name in table_names
            if name in PROTOCOL_TABLES[SQL]
        ]:
            self.rebuild_sql_log(
                checkpoint(reduce(DataFrame.union, sql_run_id_dfs).distinct())
            )

    def rebuild_sql_log(self, run_ids: DataFrame) -> None:
        """Rebuild ``sql_logs`` for the given runs from their stored headers and details."""
        headers, details = (
            self.table(name).read_parts(run_ids)
            for name in ("sql_headers", "sql_details")
        )
        with use_small_splits(self.spark):
            self.replace_runs("sql_logs", build_sql_logs(headers, details), run_ids)

    def replace_runs(
        self, name: str, df: DataFrame, run_ids: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions of the runs in ``df``, and clear any others listed in ``run_ids``."""
        self.table(name).replace(_conform_to_archive_schema(df, name), run_ids)

    def rewrite_runs(self, name: str, df: DataFrame, run_ids: DataFrame) -> None:
        """Overwrite runs like ``replace_runs``, when ``df`` is derived from the partitions being overwritten.

        A failure during the overwrite would destroy the only copy of the input. The new data is therefore
        written to a write-ahead journal first, which the next ``open`` replays to complete the rewrite.
        """
        entry_path = f"{self._journal(name)}/{uuid.uuid4().hex}"
        with filesystem.own_folder(self.spark, entry_path):
            rebalance_by_partition(
                _conform_to_archive_schema(df, name), ["run_id"]
            ).write.parquet(f"{entry_path}/rows")
            run_ids.select("run_id").distinct().write.parquet(f"{entry_path}/run_ids")
            filesystem.touch(self.spark, f"{entry_path}/_READY")
            self._apply(name, entry_path)

    def compact(self, run_ids: Sequence[str]) -> None:
        """Compact finished runs into a few large files. Streaming ingestion leaves small files per micro-batch."""
        run_ids_df = create_local_df(
            self.spark, [(run_id,) for run_id in run_ids], _RUN_ID_SCHEMA
        )
        tables = {
            name: self.table(name).read_parts(run_ids_df) for name in ARCHIVE_TABLES
        }
        run_concurrently(
            self.spark,
            *(
                partial(self.rewrite_runs, name, df, run_ids_df)
                for name, df in tables.items()
            ),
        )

    def _journal(self, name: str) -> str:
        return f"{self.root}/_journal/{name}"

    def _apply(self, name: str, entry_path: str) -> None:
        df = self.spark.read.schema(ARCHIVE_TABLES[name]).parquet(f"{entry_path}/rows")
        self.replace_runs(
            name,
            df,
            self.spark.read.schema(_RUN_ID_SCHEMA).parquet(f"{entry_path}/run_ids"),
        )
        filesystem.touch(self.spark, f"{entry_path}.applied")

    def _recover(self, name: str) -> None:
        for entry_name in filesystem.list_subfolders(self.spark, self._journal(name)):
            entry_path = f"{self._journal(name)}/{entry_name}"
            is_ready = filesystem.exists(self.spark, f"{entry_path}/_READY")
            if is_ready and not filesystem.exists(self.spark, f"{entry_path}.applied"):
                self._apply(name, entry_path)


def build_sql_logs(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Union headers and details into the ``sql_logs`` schema."""
    headers = _conform_to_archive_schema(headers, "sql_headers").withColumn(
        "kind", lit("header")
    )
    details = _conform_to_archive_schema(details, "sql_details").withColumn(
        "kind", lit("detail")
    )
    return headers.unionByName(details, allowMissingColumns=True)


def _conform_to_archive_schema(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto an archive table's schema, filling missing log provenance columns with nulls."""
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in LINE_PROVENANCE_SCHEMA
        if field.name not in df.columns
    }
    return df.withColumns(missing_cols).select(*ARCHIVE_TABLES[name].names)
