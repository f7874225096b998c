"""Streaming jobs that monitor in-progress runs: windowed summaries and session activity of simulated users."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_interval,
    max_by,
    session_window,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from runledger.functions.times import MICROS_PER_SECOND
from runledger.operators.relational import greatest_per_key
from runledger.schemas import FAILED, TIMESTAMP, LONG, SUCCEEDED, TEXT, build_schema
from runledger.sources.runs import RUN_KEY_COLUMNS, SESSION_KEY_COLUMNS
from runledger.streaming.incremental_table import IncrementalTable
from runledger.streaming.runner import StreamOptions, read_execution_stream, start

SUMMARY_WINDOW_DURATION = "5 seconds"
STALL_SECONDS = 30

_RUN_KEY_SCHEMA = build_schema(protocol=TEXT, run_id=TEXT)
_SUMMARY_SCHEMA = build_schema(
    _RUN_KEY_SCHEMA,
    window_start=TIMESTAMP,
    executions=LONG,
    succeeded=LONG,
    failed=LONG,
    total_ms=LONG,
    max_ms=LONG,
)
_SESSION_WINDOW_SCHEMA = build_schema(
    _RUN_KEY_SCHEMA,
    session_id=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    executions=LONG,
    failed=LONG,
    last_query=TEXT,
    last_key=TEXT,
)


def _summary_table(spark: SparkSession, output: str) -> IncrementalTable:
    get_latest_records = partial(
        greatest_per_key, keys=[*RUN_KEY_COLUMNS, "window_start"], order=["batch"]
    )
    return IncrementalTable(
        spark, f"{output}/run_summary", _SUMMARY_SCHEMA, get_latest_records
    )


def read_run_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return the current execution counts, outcomes and durations per run and time window."""
    return _summary_table(spark, output).read()


def start_run_summary(
    spark: SparkSession,
    folder: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
    period: str = SUMMARY_WINDOW_DURATION,
) -> StreamingQuery:
    """Start a stream that upserts each tumbling window into the ``read_run_summary`` table whenever it changes."""
    status = col("status")
    summary_df = (
        read_execution_stream(spark, folder, pace, "status", "duration_ms")
        .groupBy(*RUN_KEY_COLUMNS, window("ts", period))
        .agg(
            count("*").alias("executions"),
            count_if(status == SUCCEEDED).alias("succeeded"),
            count_if(status == FAILED).alias("failed"),
            F.sum("duration_ms").alias("total_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
        .withColumn("window_start", col("window.start"))
    )
    writer = summary_df.writeStream.outputMode("update").foreachBatch(
        _summary_table(spark, output).upsert
    )
    return start(spark, writer, output, "run_summary", pace)


def _activity_table(spark: SparkSession, output: str, stall_s: int) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output}/session_activity",
        _SESSION_WINDOW_SCHEMA,
        partial(merge_stretches, stall_s=stall_s),
    )


def read_session_activity(
    spark: SparkSession, output: str, stall_s: int = STALL_SECONDS
) -> DataFrame:
    """Return each session's activity windows, separated by inactivity gaps of more than ``stall_s`` seconds."""
    return _activity_table(spark, output, stall_s).read().drop("last_key")


def start_session_activity(
    spark: SparkSession,
    folder: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
    stall_s: int = STALL_SECONDS,
) -> StreamingQuery:
    """Start a stream that updates the ``read_session_activity`` table.

    A streaming session window would not be emitted until later rows close it. Instead, each batch writes its
    own windows immediately, and the table merges those that overlap or fall within the inactivity gap.
    """
    executions_df = read_execution_stream(
        spark, folder, pace, "session_id", "status", "query_name"
    )
    events_df = executions_df.where(col("session_id").isNotNull()).select(
        *SESSION_KEY_COLUMNS,
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(1).alias("executions"),
        col("status").eqNullSafe(FAILED).cast("int").alias("failed"),
        col("query_name").alias("last_query"),
        col("run_key").alias("last_key"),
    )
    table = _activity_table(spark, output, stall_s)
    writer = events_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(table.merge(batch_df), batch_id)
    )
    return start(spark, writer, output, "session_activity", pace)


def merge_stretches(stretches: DataFrame, stall_s: int) -> DataFrame:
    """Merge a session's activity windows that overlap or are at most ``stall_s`` seconds apart."""

    def aggregate_by_window(df: DataFrame, window_col: Column) -> DataFrame:
        sort_key = struct("last_ts", "last_key")
        return df.groupBy(*SESSION_KEY_COLUMNS, window_col).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("executions").alias("executions"),
            F.sum("failed").alias("failed"),
            max_by("last_query", sort_key).alias("last_query"),
            max_by("last_key", sort_key).alias("last_key"),
        )

    # Rows that start in the same tumbling window always merge, so pre-aggregate them in parallel to reduce skew.
    preaggregated_df = aggregate_by_window(
        stretches, window("first_ts", f"{stall_s} seconds")
    ).drop("window")
    duration_us = (unix_micros("last_ts") - unix_micros("first_ts")).cast(
        "decimal(18,0)"
    )
    gap_duration = make_interval(secs=duration_us / MICROS_PER_SECOND + stall_s)
    return aggregate_by_window(
        preaggregated_df, session_window("first_ts", gap_duration)
    ).drop("session_window")
