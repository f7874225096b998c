"""Streaming jobs that process the server's query history as it is written."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from runledger.operators.history import filter_successful, user_queries
from runledger.operators.relational import greatest_per_key, union_all
from runledger.schemas import BOOLEAN, TIMESTAMP, LONG, TEXT, build_schema
from runledger.scratch import scratch_scope, stage
from runledger.sources.history import read_stored_history
from runledger.streaming.incremental_table import IncrementalTable
from runledger.streaming.lookup_table import FolderLookup
from runledger.streaming.runner import StreamOptions, start, read_table_stream

# Client-side request timeout.
REQUEST_TIMEOUT_SECONDS = 120

_COMPLETION_SCHEMA = build_schema(
    query_id=TEXT,
    cube_name=TEXT,
    planning_started=TIMESTAMP,
    outcome=TEXT,
    elapsed_us=LONG,
    settled=BOOLEAN,
)
_EXACT_SUM_TYPE = DecimalType(38, 0)
_WORKLOAD_KEY_SCHEMA = build_schema(
    cube_name=TEXT, query_language=TEXT, query_hash=TEXT, query_text=TEXT
)
_WORKLOAD_SCHEMA = build_schema(
    _WORKLOAD_KEY_SCHEMA,
    num_queries=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    source_query_id=TEXT,
    total_size=_EXACT_SUM_TYPE,
    sized_queries=LONG,
)


def _completions_table(spark: SparkSession, output: str) -> IncrementalTable:
    deduplicate = partial(
        greatest_per_key, keys=["query_id"], order=["elapsed_us", "settled"]
    )
    return IncrementalTable(
        spark, f"{output}/completions", _COMPLETION_SCHEMA, deduplicate
    )


def read_completions(spark: SparkSession, output: str) -> DataFrame:
    """Return each planned query with its ``outcome``, based on a result that finished within the timeout."""
    return _completions_table(spark, output).read()


def start_completions(
    spark: SparkSession,
    folder: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
    timeout_s: int = REQUEST_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Start a stream that updates the ``read_completions`` table.

    A plan is emitted as ``unanswered`` as soon as it arrives. It is marked ``settled`` when the stream-stream
    join matches its result, or when the watermark passes its timeout without a match.
    """

    def read_events(table_name: str, event_time_col: str) -> DataFrame:
        events_df = read_table_stream(spark, folder, table_name, pace).where(
            col(event_time_col).isNotNull()
        )
        return pace.watermarked(events_df, event_time_col)

    plans_df = read_events("queries_planned", "planning_started")
    results_df = read_events("query_results", "finished").withColumnRenamed(
        "query_id", "answered_id"
    )
    started = col("planning_started")
    finished = col("finished")
    within_timeout = (finished >= started) & (
        finished <= started + expr(f"INTERVAL {int(timeout_s)} SECONDS")
    )
    joined_df = plans_df.dropDuplicates(["query_id", "planning_started"]).join(
        results_df.dropDuplicates(["answered_id", "finished"]),
        (col("query_id") == col("answered_id")) & within_timeout,
        "left" if pace.lateness else "inner",
    )
    outcome = (
        when(finished.isNull(), "unanswered")
        .when(col("succeeded"), "succeeded")
        .when(~col("succeeded"), "failed")
        .otherwise("unknown")
    )
    changes_df = union_all(
        [
            joined_df.withColumn("settled", lit(True)),
            plans_df.withColumn("settled", lit(False)),
        ]
    )
    changes_df = changes_df.withColumns(
        {"outcome": outcome, "elapsed_us": unix_micros(finished) - unix_micros(started)}
    )
    writer = changes_df.select(*_COMPLETION_SCHEMA.names).writeStream.foreachBatch(
        _completions_table(spark, output).upsert
    )
    return start(spark, writer, output, "completions", pace)


def _workload_table(spark: SparkSession, output: str) -> IncrementalTable:
    def aggregate_workload(workload_df: DataFrame) -> DataFrame:
        return workload_df.groupBy(*_WORKLOAD_KEY_SCHEMA.names).agg(
            F.sum("num_queries").alias("num_queries"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("source_query_id").alias("source_query_id"),
            F.sum("total_size").alias("total_size"),
            F.sum("sized_queries").alias("sized_queries"),
        )

    return IncrementalTable(
        spark, f"{output}/live_workload", _WORKLOAD_SCHEMA, aggregate_workload
    )


def read_workload(spark: SparkSession, output: str) -> DataFrame:
    """Return statistics for each distinct successful query text, per model and language."""
    workload_df = _workload_table(spark, output).read()
    mean_size = try_divide(col("total_size").cast("double"), "sized_queries")
    return workload_df.withColumn("avg_result_size", mean_size).drop(
        "total_size", "sized_queries"
    )


def start_workload_upsert(
    spark: SparkSession, folder: str, output: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that updates the ``read_workload`` table.

    A query's plan and result must be stored before the query arrives. Query IDs are unique and all aggregates are
    mergeable, so the stream is stateless and drops no late rows. Each plan and result file is bucketed by query ID
    once, and a batch reads only the buckets that may contain its queries.
    """
    table = _workload_table(spark, output)
    lookups = {
        name: FolderLookup(spark, folder, name, ["query_id"])
        for name in ("queries_planned", "query_results")
    }

    @scratch_scope(spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df, spark)
        matched_tables = {
            name: lookup.near(staged_df).join(staged_df, "query_id", "left_semi")
            for name, lookup in lookups.items()
        }
        queries_df = user_queries(
            filter_successful(
                read_stored_history(spark, folder).with_tables(
                    queries=staged_df, **matched_tables
                )
            )
        )
        workload_df = queries_df.dropna(
            subset=["cube_name", "query_language"]
        ).withColumns(
            {
                "num_queries": lit(1),
                "first_seen": col("planning_started"),
                "last_seen": col("planning_started"),
                "source_query_id": col("query_id"),
                "total_size": col("result_size").cast(_EXACT_SUM_TYPE),
                "sized_queries": col("result_size").isNotNull().cast("int"),
            }
        )
        table.upsert(table.merge(workload_df), batch_id)

    writer = read_table_stream(spark, folder, "queries", pace).writeStream.foreachBatch(
        process_batch
    )
    return start(spark, writer, output, "live_workload", pace)
