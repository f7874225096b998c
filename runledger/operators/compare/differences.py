"""Combine the row-level findings of a regression verdict into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    when,
)

from runledger.operators.compare.counts import check_count_parity
from runledger.operators.compare.latency import (
    DEFAULT_THRESHOLD_PCT,
    find_latency_changes,
    find_session_latency_changes,
)
from runledger.operators.compare.results import diff_responses, diff_rows
from runledger.operators.compare.statuses import failed_queries, diff_statuses
from runledger.operators.compare.verdict import COUNT_CHECKS
from runledger.operators.ordered import running_sum_by_group
from runledger.operators.relational import join_group_summary, union_all
from runledger.schemas import DOUBLE, LONG, TEXT, build_schema
from runledger.scratch import stage
from runledger.sources.runs import Runs
from runledger.sources.tables import create_local_df

_CHECK_KEYS = ["pair_id", "check_name"]
_FINDING_SCHEMA = build_schema(
    run_id=TEXT,
    run_key=TEXT,
    model=TEXT,
    query_name=TEXT,
    query_hash=TEXT,
    session_id=LONG,
    rownumber=LONG,
    detail=TEXT,
    value_a=LONG,
    value_b=LONG,
    violations=LONG,
    magnitude=DOUBLE,
)
# Maps each comparison's output columns to the finding schema.
_COLUMN_ALIASES = {
    **dict.fromkeys(
        ("error", "failure_type", "row_hash", "compared_hash", "perf_change"), "detail"
    ),
    "model_name": "model",
    "simulation_user": "session_id",
    "duration_a": "value_a",
    "duration_b": "value_b",
    "pair_count": "violations",
    "pct_diff": "magnitude",
}


def build_findings(
    runs: Runs, pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Return the findings of all checks for both protocols. Each check's ``violations`` sum to its verdict total.

    ``magnitude`` is the absolute percent change for latency checks, the absolute difference for count checks,
    and the number of violations otherwise.
    """
    status_diffs = diff_statuses(runs, pairs).withColumn(
        "query_name", coalesce("query_name_a", "query_name_b")
    )
    check_results = [
        ("failed", failed_queries(runs, pairs)),
        ("status", status_diffs),
        ("results", diff_rows(runs.sql_details, pairs)),
        ("results", diff_responses(runs.xmla_responses, pairs)),
        ("latency", find_latency_changes(runs.sql_headers, pairs, threshold)),
        ("latency", find_session_latency_changes(runs.xmla_headers, pairs, threshold)),
    ]
    finding_dfs = (
        df.withColumnsRenamed(_COLUMN_ALIASES).withColumn("check_name", lit(name))
        for name, df in check_results
    )
    return (
        union_all([*finding_dfs, _find_count_mismatches(runs, pairs)])
        .withColumn("violations", coalesce("violations", lit(1)))
        .withColumn("magnitude", F.abs(coalesce("magnitude", "violations")))
        .select(
            *_CHECK_KEYS,
            *(col(field.name).cast(field.dataType) for field in _FINDING_SCHEMA),
        )
    )


def rank_findings(
    runs: Runs, pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Rank ``build_findings`` rows per check by descending magnitude, then query hash. Ties share a ``position``."""
    findings = stage(build_findings(runs, pairs, threshold))
    rank_keys = [*_CHECK_KEYS, "magnitude", "query_hash"]
    order_by = [desc("magnitude"), asc_nulls_last("query_hash")]
    count = col("count")
    running_counts = running_sum_by_group(
        findings.groupBy(*rank_keys).count(), "through", count, _CHECK_KEYS, order_by
    )
    ranks = running_counts.select(
        *rank_keys, (col("through") - count + 1).alias("position")
    )
    return join_group_summary(findings, ranks, rank_keys).select(
        *_CHECK_KEYS, "position", *_FINDING_SCHEMA.names
    )


def _find_count_mismatches(runs: Runs, pairs: DataFrame) -> DataFrame:
    """Return one finding per failed count check. A check also fails when a run has no records."""
    check_rows = [
        (protocol, *check)
        for protocol, checks in COUNT_CHECKS.items()
        for check in checks.items()
    ]
    checks = create_local_df(
        runs.spark,
        check_rows,
        build_schema(protocol=TEXT, table_name=TEXT, check_name=TEXT),
    )
    totals = (
        F.sum(
            when(col("run_id") == col(f"run_{side}"), col("num_queries")).otherwise(0)
        ).alias(f"value_{side}")
        for side in "ab"
    )
    return (
        pairs.join(checks, "protocol")
        .join(check_count_parity(runs, pairs), ["pair_id", "table_name"], "left")
        .groupBy(*_CHECK_KEYS)
        .agg(*totals, count_if("passed").alias("agreeing"))
        .where(col("agreeing") == 0)
        .withColumn("magnitude", col("value_a") - col("value_b"))
    )
