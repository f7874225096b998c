"""Per-run error summaries, grouped by normalized message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
)

from runledger.operators.relational import join_group_summary
from runledger.sources.runs import RUN_KEY_COLUMNS, Runs


def summarize_errors(runs: Runs) -> DataFrame:
    """Aggregate errors by run and ``signature``: the message's first line with each number replaced by ``#``."""
    first_line = regexp_extract("error", r"\A[^\r\n]*+", 0)
    errors = runs.executions("query_hash", "session_id", "ts", "error").where(
        col("error").isNotNull()
    )
    signature_stats = errors.groupBy(
        *RUN_KEY_COLUMNS, regexp_replace(first_line, "[0-9]++", "#").alias("signature")
    ).agg(
        count("*").alias("errors"),
        count_distinct("query_hash").alias("queries_hit"),
        count_distinct("session_id").alias("sessions_hit"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        min_by("error", struct("ts", "run_key")).alias("example"),
    )
    totals = errors.groupBy(*RUN_KEY_COLUMNS).agg(count("*").alias("run_errors"))
    share = (col("errors") / col("run_errors")).alias("share")
    return join_group_summary(signature_stats, totals, RUN_KEY_COLUMNS).select(
        *RUN_KEY_COLUMNS,
        "signature",
        "errors",
        share,
        "queries_hit",
        "sessions_hit",
        "first_ts",
        "last_ts",
        "example",
    )
