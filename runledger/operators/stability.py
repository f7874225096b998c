"""Result, status and latency stability of each query, within a run and across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dense_rank,
    first,
    lag,
    length,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)

from runledger.functions.numbers import is_slower_by, to_wide_decimal
from runledger.functions.sequence_hash import item_summary, combine_summaries
from runledger.operators.compare.latency import DEFAULT_THRESHOLD_PCT
from runledger.operators.ordered import position_to_block
from runledger.operators.percentiles import compute_median_durations
from runledger.operators.relational import (
    join_group_summary,
    greatest_per_key,
    union_all,
)
from runledger.schemas import FAILED, REDACTED, SQL, SUCCEEDED, XMLA
from runledger.sources.runs import RUN_KEY_COLUMNS, Runs

_QUERY_KEYS = ("protocol", "model", "query_hash")
_SHA256_HEX_LENGTH = 64


def find_unstable_results(details: DataFrame) -> DataFrame:
    """Find SQL queries whose results differ in content or row order between executions of the same run.

    Each result is hashed in parallel over blocks of row numbers, so only the block hashes need to be combined.
    Results with a null row hash are excluded.
    """
    query_keys = ("run_id", "model", "query_hash")
    return (
        details.where((col("status") == SUCCEEDED) & col("query_hash").isNotNull())
        .groupBy("run_key", *query_keys, position_to_block("rownumber").alias("block"))
        .agg(
            combine_summaries(item_summary(col("row_hash")), "rownumber").alias("rows"),
            bool_and(col("row_hash").isNotNull()).alias("hashed"),
        )
        .groupBy("run_key", *query_keys)
        .agg(
            combine_summaries(col("rows"), "block").alias("rows"),
            bool_and("hashed").alias("hashed"),
        )
        .where("hashed")
        .groupBy(*query_keys)
        .agg(
            count("*").alias("executions"),
            count_distinct("rows.sequence").alias("ordered_variants"),
            count_distinct("rows.content").alias("content_variants"),
        )
        .where(col("ordered_variants") > 1)
        .withColumn(
            "instability",
            when(col("content_variants") == 1, "order").otherwise("content"),
        )
    )


def _with_run_order(query_runs: DataFrame, runs: Runs) -> DataFrame:
    """Add the ``run_order`` sort key. Expects one row per query and run, which keeps per-query windows small."""
    run_starts = (
        runs.headers()
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(struct(F.min("ts"), "run_id").alias("run_order"))
    )
    return join_group_summary(query_runs, run_starts, RUN_KEY_COLUMNS)


def build_result_history(runs: Runs) -> DataFrame:
    """Label each query's last complete, successful result per run as ``first``, ``same``, ``new`` or ``reverted``.

    XMLA results are compared by body hash, or by full response hash if any result of the query lacks a body hash.
    """
    successes = runs.executions(*_QUERY_KEYS[1:], "status", "rows_returned").where(
        col("status") == SUCCEEDED
    )
    complete = successes.dropna(subset=list(_QUERY_KEYS)).join(
        _hash_execution_results(runs), ["protocol", "run_key"]
    )
    complete = complete.where(
        (col("protocol") == XMLA) | (col("rows") == col("rows_returned"))
    )
    query_run_keys = [*_QUERY_KEYS, "run_id"]
    latest = greatest_per_key(
        complete.select(*query_run_keys, "run_key", "whole", "body"),
        query_run_keys,
        ["run_key"],
    )

    query_window = Window.partitionBy(*_QUERY_KEYS)
    run_number = col("run_number")
    result_hash = col("result")
    use_body_hash = bool_and(col("body").isNotNull()).over(query_window)
    change_type = (
        when(run_number == 1, "first")
        .when(
            result_hash == lag(result_hash).over(query_window.orderBy(run_number)),
            "same",
        )
        .when(run_number == col("first_seen"), "new")
        .otherwise("reverted")
    )
    return (
        _with_run_order(latest, runs)
        .withColumn(
            "run_number",
            row_number().over(query_window.orderBy("run_order")).cast("long"),
        )
        .withColumn("result", when(use_body_hash, col("body")).otherwise(col("whole")))
        .withColumn(
            "first_seen",
            F.min(run_number).over(Window.partitionBy(*_QUERY_KEYS, "result")),
        )
        .withColumn(
            "result_version",
            dense_rank().over(query_window.orderBy("first_seen")).cast("long"),
        )
        .select(
            *_QUERY_KEYS,
            "run_id",
            "run_key",
            "run_number",
            "result_version",
            change_type.alias("change"),
        )
    )


def _hash_execution_results(runs: Runs) -> DataFrame:
    """Hash each execution's full result into ``whole``. SQL results use an order-independent 128-bit sum."""
    row_hash = col("row_hash")
    hash_sums = (
        F.sum(
            when(row_hash.isNotNull(), to_wide_decimal(xxhash64(lit(seed), row_hash)))
        )
        for seed in (1, 2)
    )
    # Add one row per header so that executions with empty results still form a group.
    details = union_all([runs.sql_details, runs.sql_headers.select("run_key")])
    sql_hashes = (
        details.select("run_key", "rownumber", "row_hash")
        .distinct()
        .groupBy("run_key")
        .agg(
            count("rownumber").alias("rows"),
            count_if(length(row_hash) == _SHA256_HEX_LENGTH).alias("hashed"),
            concat_ws(":", *hash_sums).alias("whole"),
        )
        .where(col("hashed") == col("rows"))
    )
    hash_columns = col("response_hash").alias("whole"), nullif(
        "body_hash", lit(REDACTED)
    ).alias("body")
    xmla_hashes = runs.xmla_responses.select("run_key", *hash_columns).dropna(
        subset="whole"
    )
    return union_all(
        [
            sql_hashes.withColumn("protocol", lit(SQL)),
            xmla_hashes.withColumn("protocol", lit(XMLA)),
        ]
    )


def flaky_queries(runs: Runs) -> DataFrame:
    """Classify each query that ever failed as ``broken`` (no success in its last run), ``flaky`` or ``recovered``."""
    status = col("status")
    status_counts = (
        runs.executions("model", "query_hash", "status")
        .where(col("query_hash").isNotNull() & status.isin(SUCCEEDED, FAILED))
        .groupBy(*_QUERY_KEYS, "run_id")
        .agg(
            count_if(status == FAILED).alias("failed"),
            count_if(status == SUCCEEDED).alias("succeeded"),
        )
    )
    has_failure = col("failed") > 0
    has_success = col("succeeded") > 0
    flipped = has_failure != lag(has_failure).over(
        Window.partitionBy(*_QUERY_KEYS).orderBy("run_order")
    )
    state = (
        when(~max_by(has_success, "run_order"), "broken")
        .when(bool_or(has_failure & has_success), "flaky")
        .otherwise("recovered")
    )
    return (
        _with_run_order(status_counts, runs)
        .withColumn("flipped", flipped)
        .groupBy(*_QUERY_KEYS)
        .agg(
            F.sum(col("failed") + col("succeeded")).alias("executions"),
            F.sum("failed").alias("failures"),
            count("*").alias("runs"),
            count_if(has_failure).alias("failing_runs"),
            count_if(has_failure & has_success).alias("mixed_runs"),
            count_if("flipped").alias("flips"),
            F.min(when(has_failure, col("run_order")))["run_id"].alias(
                "first_failing_run"
            ),
            state.alias("state"),
        )
        .where(col("failures") > 0)
    )


def compute_latency_trend(
    runs: Runs, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Compute median latency per query and run, flagging the earliest run ``threshold`` percent slower than the first."""
    medians = compute_median_durations(
        runs.timed_successes("model", "query_hash").dropna(), [*_QUERY_KEYS, "run_id"]
    )
    query_window = Window.partitionBy(*_QUERY_KEYS).orderBy("run_order")
    median_ms = col("median_ms")
    first_ms = col("first_ms")
    regressed = is_slower_by(first_ms, median_ms, threshold)
    return (
        _with_run_order(medians, runs)
        .withColumn("first_ms", first(median_ms).over(query_window))
        .select(
            *_QUERY_KEYS,
            "run_id",
            row_number().over(query_window).cast("long").alias("run_number"),
            "executions",
            "median_ms",
            lag(median_ms).over(query_window).alias("previous_ms"),
            (100.0 * (median_ms - first_ms) / first_ms).alias("pct_vs_first"),
            (regressed & (count_if(regressed).over(query_window) == 1)).alias(
                "first_regression"
            ),
        )
    )
