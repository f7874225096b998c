"""Built-in streaming queries. Each processes all available data in a folder, stops, and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runledger.operators.relational import union_all
from runledger.schemas import LINE_LOCATION_SCHEMA, RUN_TABLES
from runledger.scratch import new_scratch_path
from runledger.sources.archive import Archive
from runledger.sources.tables import read_table
from runledger.streaming import live_comparison, live_history, live_runs
from runledger.streaming.log_archive import archive_line_table
from runledger.streaming.runner import await_termination


def stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive incoming logs and return each record with the name of its destination table."""
    archive = Archive.open(spark, new_scratch_path(spark, "archive"))
    await_termination(archive_line_table(archive, folder))
    return union_all(
        archive.table(name).read().withColumn("table_name", lit(name))
        for name in RUN_TABLES
    ).select(
        "table_name",
        *LINE_LOCATION_SCHEMA.names,
        "ts",
        "run_id",
        "run_key",
        "query_hash",
        "status",
        "rownumber",
    )


def stream_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate successes, failures and latency per run in five-second windows."""
    output_path = new_scratch_path(spark, "stream")
    await_termination(live_runs.start_run_summary(spark, folder, output_path))
    return live_runs.read_run_summary(spark, output_path)


def stream_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each simulated user's activity, splitting on gaps longer than 30 seconds."""
    output_path = new_scratch_path(spark, "stream")
    await_termination(live_runs.start_session_activity(spark, folder, output_path))
    return live_runs.read_session_activity(spark, output_path)


def stream_regression_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate executions that failed or were 70% slower than their baseline."""
    output_path = new_scratch_path(spark, "stream")
    await_termination(
        live_comparison.start_regression_alerts(
            spark, folder, read_table(spark, folder, "run_pairs"), output_path
        )
    )
    return live_comparison.read_alerts(spark, output_path)


def stream_result_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per query, the candidate result rows that the baseline run never returned."""
    output_path = new_scratch_path(spark, "stream")
    await_termination(
        live_comparison.start_result_drift(
            spark, folder, read_table(spark, folder, "run_pairs"), output_path
        )
    )
    return live_comparison.read_drift(spark, output_path)


def stream_history_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each planned query, flagging those with no result within the request timeout."""
    output_path = new_scratch_path(spark, "stream")
    await_termination(live_history.start_completions(spark, folder, output_path))
    return live_history.read_completions(spark, output_path).drop("settled")


def stream_workload_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming queries into a workload table and return it."""
    output_path = new_scratch_path(spark, "stream")
    await_termination(live_history.start_workload_upsert(spark, folder, output_path))
    return live_history.read_workload(spark, output_path).drop("query_text")
