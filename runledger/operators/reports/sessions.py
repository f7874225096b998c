"""Per-session summaries of simulated user activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from runledger.operators.ordered import concat_ordered, with_sorted_blocks
from runledger.schemas import FAILED
from runledger.sources.runs import SESSION_KEY_COLUMNS, Runs

_SEPARATOR = " > "
_UNNAMED = "?"


def summarize_sessions(runs: Runs) -> DataFrame:
    """Summarize each session's steps (ordered by start time), busy and idle time, and first failure.

    Long sessions are pre-aggregated in parallel blocks. Only the block summaries are merged in a single task,
    and together they are barely larger than the session's output row.
    """
    steps = runs.executions(
        "session_id", "query_name", "status", "duration_ms", "start_ms", "end_ms"
    )
    order = (asc_nulls_last("start_ms"), "run_key")
    block_window = Window.partitionBy(*SESSION_KEY_COLUMNS, "block").orderBy(*order)
    is_failed = col("status") == FAILED
    block_summaries = (
        with_sorted_blocks(
            steps.where(col("session_id").isNotNull()), [*SESSION_KEY_COLUMNS, *order]
        )
        .withColumns(
            {
                "step": row_number().over(block_window),
                "pause_ms": _idle_time(block_window),
            }
        )
        .groupBy(*SESSION_KEY_COLUMNS, "block")
        .agg(
            count("*").alias("steps"),
            concat_ordered(
                coalesce("query_name", lit(_UNNAMED)), ["step"], _SEPARATOR
            ).alias("journey"),
            F.sum("duration_ms").alias("busy_ms"),
            F.sum("pause_ms").alias("pause_ms"),
            count_if(is_failed).alias("failures"),
            F.min(when(is_failed, struct("step", "query_name"))).alias("failure"),
            min_by("start_ms", "step").alias("start_ms"),
            max_by("end_ms", "step").alias("end_ms"),
        )
    )
    session_window = Window.partitionBy(*SESSION_KEY_COLUMNS).orderBy("block")
    step_offset = F.sum("steps").over(session_window) - col("steps")
    return (
        block_summaries.withColumns(
            {
                "pause_ms": col("pause_ms") + _idle_time(session_window),
                "failed_step": step_offset + col("failure.step"),
            }
        )
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            F.sum("steps").alias("num_steps"),
            concat_ordered("journey", ["block"], _SEPARATOR).alias("journey"),
            F.sum("busy_ms").alias("busy_ms"),
            F.sum("pause_ms").alias("pause_ms"),
            F.sum("failures").alias("failures"),
            F.min("failed_step").alias("first_failed_step"),
            min_by("failure.query_name", "failed_step").alias("first_failed_query"),
        )
    )


def _idle_time(window: WindowSpec) -> Column:
    """Return the idle time since the previous row ended, or 0 if the rows overlap or either timestamp is null."""
    return greatest(col("start_ms") - lag("end_ms").over(window), lit(0))
