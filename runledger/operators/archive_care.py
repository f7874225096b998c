"""Audit and repair archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    when,
)

from runledger.functions.digests import digest, is_legacy_digest, legacy_digest
from runledger.operators.history import query_catalog
from runledger.operators.relational import join_group_summary, union_all
from runledger.schemas import FAILED, SQL, SUCCEEDED, XMLA
from runledger.sources.runs import RESULT_TABLE, SESSION_KEY_COLUMNS, Runs


def build_inventory(runs: Runs) -> DataFrame:
    """Count rows, distinct executions and failed rows per table and run."""
    records = runs.records("run_id", "run_key", "status")
    return records.groupBy("protocol", "table_name", "run_id").agg(
        count("*").alias("row_count"),
        count_distinct("run_key").alias("run_keys"),
        count_if(col("status") == FAILED).alias("failed_rows"),
    )


def audit_integrity(runs: Runs) -> DataFrame:
    """Find data integrity issues that could be mistaken for regressions.

    Returns one row per execution and ``issue``, with its ``amount``.
    """
    join_keys = ["protocol", "run_key"]
    header_stats = (
        runs.headers()
        .groupBy(*join_keys)
        .agg(
            count("*").alias("header_rows"),
            F.max("rows_returned").alias("rows_returned"),
            F.min("duration_ms").alias("duration_ms"),
            bool_or(col("status") == SUCCEEDED).alias("succeeded"),
        )
    )
    has_row_number = col("rownumber") >= 1
    result_stats = (
        union_all(
            runs.table(name).withColumn("protocol", lit(protocol))
            for protocol, name in RESULT_TABLE.items()
        )
        .groupBy(*join_keys, "rownumber")
        .count()
        .groupBy(*join_keys)
        .agg(
            count("*").alias("results"),
            F.sum("count").alias("result_rows"),
            (
                F.max(when(has_row_number, col("rownumber"))) - count_if(has_row_number)
            ).alias("gaps"),
        )
    )
    distinct_results = coalesce("results", lit(0))
    is_missing_response = (
        (col("protocol") == XMLA) & col("succeeded") & (distinct_results == 0)
    )
    issue_amounts = {
        "repeated_header": col("header_rows") - 1,
        "repeated_result": col("result_rows") - distinct_results,
        "no_header": when(col("header_rows").isNull(), distinct_results),
        "row_count": when(
            col("protocol") == SQL, distinct_results - col("rows_returned")
        ),
        "row_gap": col("gaps"),
        "no_response": is_missing_response.cast("long"),
        "negative_duration": when(col("duration_ms") < 0, col("duration_ms")),
    }
    return (
        header_stats.join(result_stats, join_keys, "full")
        .withColumns(issue_amounts)
        .unpivot(join_keys, list(issue_amounts), "issue", "amount")
        .where(col("amount") != 0)
    )


def classify_status(runs: Runs) -> DataFrame:
    """Derive each execution's ``status`` from its error alone, and classify any mismatch with the logged status.

    Older releases logged a failure for empty results and for every query after a session's first error.
    """
    has_error = col("error").isNotNull()
    first_errors = (
        runs.headers()
        .where(has_error & col("session_id").isNotNull())
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(F.min("start_ms").alias("first_error_ms"))
    )
    executions = runs.executions(
        "session_id", "status", "error", "start_ms", "rows_returned"
    )
    logged_status = col("status")
    derived_status = when(has_error, FAILED).otherwise(SUCCEEDED)
    correction = (
        when(logged_status == derived_status, "none")
        .when(
            (logged_status == FAILED) & (col("first_error_ms") < col("start_ms")),
            "after_failure",
        )
        .when((logged_status == FAILED) & (col("rows_returned") == 0), "empty_result")
        .otherwise("other")
    )
    # Only failures with no error of their own need the join to their session's first error.
    is_suspect = logged_status.eqNullSafe(FAILED) & ~has_error
    suspect_failures = join_group_summary(
        executions.where(is_suspect), first_errors, SESSION_KEY_COLUMNS, "left"
    )
    return union_all([suspect_failures, executions.where(~is_suspect)]).select(
        "protocol",
        "run_key",
        "run_id",
        logged_status.alias("logged_status"),
        derived_status.alias("status"),
        correction.alias("correction"),
    )


def build_query_hash_mapping(queries: DataFrame) -> DataFrame:
    """Map each MD5 ``query_hash`` with a known text to its ``new_hash``. Collisions use the text that sorts first."""
    return (
        query_catalog(queries)
        .groupBy("legacy_hash")
        .agg(min_by("query_hash", "query_text").alias("new_hash"))
        .withColumnRenamed("legacy_hash", "query_hash")
    )


def upgrade_query_hashes(df: DataFrame, hash_mapping: DataFrame) -> DataFrame:
    """Replace the MD5 query hashes mapped by ``build_query_hash_mapping``. Only rows with an MD5 hash are joined."""
    is_legacy = is_legacy_digest("query_hash")
    upgraded = join_group_summary(
        df.where(is_legacy), hash_mapping, ["query_hash"], "left"
    )
    upgraded = upgraded.withColumn(
        "query_hash", coalesce("new_hash", "query_hash")
    ).drop("new_hash")
    return df.where(~is_legacy).unionByName(upgraded)


def upgrade_row_hashes(details: DataFrame) -> DataFrame:
    """Replace each MD5 row hash that matches the MD5 of the stored row text."""
    is_verified = is_legacy_digest("row_hash") & (
        col("row_hash") == legacy_digest("row_text")
    )
    return details.withColumn(
        "row_hash", when(is_verified, digest("row_text")).otherwise(col("row_hash"))
    )


def count_legacy_digests(runs: Runs) -> DataFrame:
    """Count the legacy MD5 digests in each SQL run."""
    digests = union_all(
        [
            runs.sql_headers.select(
                "run_id", col("query_hash").alias("header_query_hashes")
            ),
            runs.sql_details.select(
                "run_id",
                col("query_hash").alias("detail_query_hashes"),
                col("row_hash").alias("row_hashes"),
            ),
        ]
    )
    hash_columns = digests.drop("run_id").columns
    return digests.groupBy("run_id").agg(
        *(
            count_if(is_legacy_digest(name)).alias(f"old_{name}")
            for name in hash_columns
        )
    )
