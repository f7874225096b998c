"""Build the regression verdict: the result of each check for a pair, and whether all of them pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    lit,
    when,
)

from runledger.operators.compare.counts import check_parity_from_counts, record_counts
from runledger.operators.compare.latency import (
    DEFAULT_THRESHOLD_PCT,
    count_latency_changes,
)
from runledger.operators.compare.pairs import of_protocol
from runledger.operators.compare.results import diff_responses, diff_rows
from runledger.operators.compare.statuses import (
    count_failures,
    count_status_differences,
)
from runledger.operators.relational import union_all
from runledger.schemas import SQL, XMLA
from runledger.scratch import stage
from runledger.sources.runs import Runs

# Maps each table to its count check name, per protocol.
COUNT_CHECKS = {
    SQL: {
        "sql_logs": "log_counts",
        "sql_headers": "header_counts",
        "sql_details": "detail_counts",
    },
    XMLA: {"xmla_headers": "header_counts", "xmla_responses": "response_counts"},
}
# Pass and fail messages for each check; %d is the violation count.
_MESSAGES = {
    "failed": (
        "No execution failed in either run.",
        "Failed executions in the two runs: %d.",
    ),
    "status": (
        "Every query has the same status in both runs.",
        "Records with a changed or missing status: %d.",
    ),
    "results": (
        "Both runs returned the same results.",
        "Results that only one run returned: %d.",
    ),
    "latency": (
        "No duration changed by the threshold.",
        "Durations that changed by the threshold or more: %d.",
    ),
    "log_counts": (
        "Both runs have as many log records.",
        "The runs' log record counts don't pair up.",
    ),
    "header_counts": (
        "Both runs have as many executions.",
        "The runs' execution counts don't pair up.",
    ),
    "detail_counts": (
        "Both runs have as many result rows.",
        "The runs' result row counts don't pair up.",
    ),
    "response_counts": (
        "Both runs have as many responses.",
        "The runs' response counts don't pair up.",
    ),
}


def build_regression_verdict(
    runs: Runs,
    pairs: DataFrame,
    protocol: str,
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return one row per ``protocol`` pair and check (seven for SQL, six for XMLA), even if the runs are missing."""
    runs = runs.of_protocol(protocol)
    pairs = of_protocol(pairs, protocol)
    result_diffs = (
        diff_rows(runs.sql_details, pairs)
        if protocol == SQL
        else diff_responses(runs.xmla_responses, pairs)
    )
    # All checks except results and latency share a single scan of each table.
    counts = stage(record_counts(runs, "query_hash", "status"))
    findings = {
        "failed": count_failures(counts, pairs),
        "status": count_status_differences(counts, pairs),
        "results": result_diffs.select("pair_id", lit(1).alias("violations")),
        "latency": count_latency_changes(runs, pairs, protocol, threshold),
    }
    count_checks = COUNT_CHECKS[protocol]
    parity_results = check_parity_from_counts(counts, pairs).select(
        "pair_id",
        col("table_name").alias("check_name"),
        col("passed").alias("counts_agree"),
    )
    all_checks = pairs.select(
        "pair_id", explode(lit([*findings, *count_checks.values()])).alias("check_name")
    )
    check_results = union_all(
        [
            all_checks,
            parity_results.replace(count_checks, subset="check_name"),
            *(df.withColumn("check_name", lit(name)) for name, df in findings.items()),
        ]
    )
    # With no data, count checks fail because they require two groups; all other checks pass.
    violations = when(
        col("check_name").isin(*count_checks.values()),
        (count_if("counts_agree") == 0).cast("long"),
    ).otherwise(coalesce(F.sum("violations"), lit(0)))
    return (
        check_results.groupBy("pair_id", "check_name")
        .agg(violations.alias("violations"))
        .withColumn("passed", col("violations") == 0)
        .withColumn(
            "all_passed", bool_and("passed").over(Window.partitionBy("pair_id"))
        )
    )


def with_messages(verdict: DataFrame) -> DataFrame:
    """Add a human-readable ``message`` for each check."""
    message_exprs = (
        when(
            col("check_name") == name,
            when(col("passed"), pass_message).otherwise(
                format_string(fail_template, "violations")
            ),
        )
        for name, (pass_message, fail_template) in _MESSAGES.items()
    )
    return verdict.withColumn("message", coalesce(*message_exprs))
