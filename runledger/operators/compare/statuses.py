"""Detect failures and status changes between two runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from runledger.operators.compare.pairs import join_pairs, join_pair_side
from runledger.operators.relational import join_group_summary, union_all
from runledger.schemas import FAILED, SQL, XMLA
from runledger.scratch import checkpoint
from runledger.sources.runs import HEADER_TABLE, Runs

# Labels for each type of status difference.
MISSING_FROM_A = "Failed in B only (Query missing from A)"
MISSING_FROM_B = "Failed in A only (Query missing from B)"
FAILED_IN_A = "Failed in A only"
FAILED_IN_B = "Failed in B only"
MISMATCH = "Status Mismatch"

# SQL statuses are compared on result rows, XMLA statuses on executions.
_STATUS_TABLE_BY_PROTOCOL = {SQL: "sql_details", XMLA: "xmla_headers"}
_STATUS_KEYS = ("protocol", "run_id", "query_hash", "status")


def failed_queries(runs: Runs, pairs: DataFrame) -> DataFrame:
    """Return the header rows marked as failed in either run."""
    return join_pairs(runs.headers().where(col("status") == FAILED), pairs).select(
        "pair_id",
        "protocol",
        "run_id",
        "run_key",
        "model",
        "query_name",
        "source_query_id",
        "query_hash",
        "session_id",
        "ts",
        "duration_ms",
        "error",
    )


def diff_statuses(runs: Runs, pairs: DataFrame) -> DataFrame:
    """Return queries whose status differs between runs or that are missing from one run.

    This is a many-to-many join of A and B on query hash, computed on pre-aggregated counts: each output row
    represents ``pair_count`` matches. Query names are joined back only for mismatched statuses.
    """
    name_counts = checkpoint(
        _get_status_records(runs)
        .groupBy(*_STATUS_KEYS, "query_name")
        .agg(count("*").alias("named"))
    )
    mismatches = _find_status_mismatches(
        name_counts.groupBy(*_STATUS_KEYS).agg(F.sum("named").alias("records")), pairs
    )
    for side in "ab":
        names = join_pair_side(
            name_counts.withColumn("found", lit(True)),
            pairs,
            side,
            ("status", "query_name", "named", "found"),
        )
        mismatches = mismatches.withColumn(
            f"found_{side}", col(f"records_{side}").isNotNull()
        )
        mismatches = join_group_summary(
            mismatches,
            names,
            ["pair_id", "query_hash", f"status_{side}", f"found_{side}"],
            "left",
        )
    status_a = col("status_a")
    status_b = col("status_b")
    failure_type = (
        when(~col("found_a"), MISSING_FROM_A)
        .when(~col("found_b"), MISSING_FROM_B)
        .when((status_a == FAILED) & status_b.isNotNull(), FAILED_IN_A)
        .when((status_b == FAILED) & status_a.isNotNull(), FAILED_IN_B)
        .otherwise(MISMATCH)
    )
    return mismatches.select(
        "pair_id",
        "query_hash",
        "query_name_a",
        "status_a",
        "query_name_b",
        "status_b",
        failure_type.alias("failure_type"),
        _joined_row_count("named").alias("pair_count"),
    )


def count_failures(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the rows that ``failed_queries`` would return, as ``violations`` per pair.

    ``counts`` is the output of ``record_counts`` grouped by status. Pairs with no failures are omitted.
    """
    failure_counts = counts.where(
        col("table_name").isin(*HEADER_TABLE.values()) & (col("status") == FAILED)
    )
    return (
        join_pairs(failure_counts, pairs)
        .groupBy("pair_id")
        .agg(F.sum("records").alias("violations"))
    )


def count_status_differences(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the total ``pair_count`` that ``diff_statuses`` would return, as ``violations`` per pair.

    ``counts`` is the output of ``record_counts`` grouped by query and status. Pairs with no differences are omitted.
    """
    status_counts = counts.where(
        col("table_name").isin(*_STATUS_TABLE_BY_PROTOCOL.values())
    )
    status_counts = status_counts.groupBy(*_STATUS_KEYS).agg(
        F.sum("records").alias("records")
    )
    return (
        _find_status_mismatches(status_counts, pairs)
        .groupBy("pair_id")
        .agg(F.sum(_joined_row_count("records")).alias("violations"))
    )


def _get_status_records(runs: Runs) -> DataFrame:
    return union_all(
        runs.table(name).select(
            lit(protocol).alias("protocol"),
            "run_id",
            "query_hash",
            "status",
            "query_name",
        )
        for protocol, name in _STATUS_TABLE_BY_PROTOCOL.items()
    )


def _find_status_mismatches(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    counts_a, counts_b = (
        join_pair_side(counts, pairs, side, ("status", "records")) for side in "ab"
    )
    is_unmatched = col("records_a").isNull() | col("records_b").isNull()
    status_differs = ~col("status_a").eqNullSafe(col("status_b"))
    return counts_a.join(counts_b, ["pair_id", "query_hash"], "full").where(
        is_unmatched | status_differs
    )


def _joined_row_count(column_prefix: str) -> Column:
    return coalesce(f"{column_prefix}_a", lit(1)) * coalesce(
        f"{column_prefix}_b", lit(1)
    )
