"""Jobs that build workload tables from query history and curated query files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runledger import filesystem
from runledger.operators import extraction, query_records, traffic
from runledger.operators.extraction import ReplayRules
from runledger.operators.history import (
    LOOKBACK_DAYS,
    query_catalog,
    get_recent_traffic,
    reconcile,
)
from runledger.schemas import HISTORY_TABLES, SQL, XMLA
from runledger.scratch import stage
from runledger.session import run_concurrently
from runledger.sources.history import (
    CatalogSource,
    FolderSource,
    History,
    HistorySource,
    read_history,
    read_stored_history,
)
from runledger.sources.query_files import read_written_query_files, write_query_files
from runledger.sources.split_table import write_split
from runledger.sources.tables import table_path, write_table


@dataclass(frozen=True)
class IngestionResult:
    workload: DataFrame
    rejected: DataFrame


def import_history(
    spark: SparkSession, source: HistorySource, namespace: str | None, output: str
) -> DataFrame:
    """Copy the four history tables to a data directory and return a per-query reconciliation of the copy.

    All four schemas are validated before any write. Existing tables are overwritten, so the job is idempotent.
    """
    if isinstance(source, FolderSource):
        filesystem.require_different_paths(spark, source.location(namespace), output)
    history = read_history(spark, source, namespace)
    validated_tables = {name: history.table(name) for name in HISTORY_TABLES}
    run_concurrently(
        spark,
        *(
            partial(write_table, df, output, name)
            for name, df in validated_tables.items()
        ),
    )
    return reconcile(read_stored_history(spark, output))


def bucket_history(history: History, namespace: str, num_buckets: int) -> History:
    """Save history as catalog tables bucketed by ``query_id`` so downstream jobs can join them without a shuffle."""
    spark = history.spark

    def write_bucketed_table(name: str) -> None:
        writer = (
            history.table(name)
            .hint("rebalance", num_buckets, "query_id")
            .write.mode("overwrite")
        )
        writer.bucketBy(num_buckets, "query_id").sortBy("query_id").saveAsTable(
            f"{namespace}.{name}", "parquet"
        )

    run_concurrently(
        spark, *(partial(write_bucketed_table, name) for name in HISTORY_TABLES)
    )
    return read_history(spark, CatalogSource(), namespace)


def extract_workload(
    history: History, models: DataFrame, rules: ReplayRules, output: str
) -> DataFrame:
    """Write one extract per model and protocol to ``workload``, sorted by text and overwriting previous extracts."""
    workload = extraction.extract_workload(history, models, rules)
    return write_split(
        workload,
        table_path(output, "workload"),
        ["cube_name", "query_language"],
        ["inbound_text"],
    )


def extract_query_files(
    history: History,
    sql_models: DataFrame,
    xmla_models: DataFrame,
    rules: ReplayRules,
    output: str,
) -> DataFrame:
    """Export queries by model and protocol as editable CSV files under ``extracted_queries``, then read them back."""
    targets = (
        sql_models.select("model", lit(SQL).alias("protocol"))
        .unionByName(xmla_models.select("model", lit(XMLA).alias("protocol")))
        .distinct()
    )
    named_queries = extraction.name_queries(
        extraction.extract_workload(history, targets, rules)
    )
    export_dir = f"{output}/extracted_queries"
    write_query_files(
        named_queries.join(targets, ["model", "protocol"], "left_semi"), export_dir
    )
    files = read_written_query_files(targets.sparkSession, export_dir, targets)
    queries = query_records.accepted_queries(query_records.parse_query_files(files))
    return query_records.with_replay_order(stage(queries))


def ingest_query_files(files: DataFrame, output: str) -> IngestionResult:
    """Parse query files, writing valid records to ``ingested_workload`` and invalid ones to ``rejected_records``."""
    records = stage(query_records.parse_query_files(files))
    accepted = query_records.accepted_queries(records)
    rejected = query_records.rejected_records(records)
    path = table_path(output, "ingested_workload")
    return IngestionResult(
        *run_concurrently(
            files.sparkSession,
            partial(
                write_split,
                accepted,
                path,
                ["model", "protocol"],
                ["file_name", "position"],
            ),
            partial(write_table, rejected, output, "rejected_records"),
        )
    )


def build_query_catalog(history: History, output: str) -> DataFrame:
    """Write the ``query_catalog`` table, which maps each query hash to its text."""
    return write_table(query_catalog(history.queries), output, "query_catalog")


def draw_workload_sample(
    history: History,
    as_of: datetime,
    output: str,
    slots: int = 1_000,
    seed: int = 0,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write sampled query texts and their ``slots`` to ``sampled_workload``; return the allocation for all queries."""
    allocation = stage(
        traffic.sample_workload(
            get_recent_traffic(history, as_of, lookback_days), slots, seed
        )
    )
    sampled = allocation.where(col("slots") > 0)
    write_split(
        sampled,
        table_path(output, "sampled_workload"),
        ["cube_name", "query_language"],
        ["query_text"],
    )
    return allocation.drop("query_text")
