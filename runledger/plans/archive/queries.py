"""Predefined queries that load, copy, validate and repair archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.digests import is_legacy_digest
from runledger.jobs import log_loading
from runledger.jobs.snapshots import NamedQuery, create_sql_session, take_snapshot
from runledger.operators import archive_care, fingerprints
from runledger.operators.log_records import join_headers_and_details
from runledger.operators.relational import join_group_summary, union_all
from runledger.schemas import LINE_LOCATION_SCHEMA, SQL, XMLA
from runledger.scratch import new_scratch_path
from runledger.sources.archive import Archive
from runledger.sources.runs import HEADER_TABLE, read_runs
from runledger.sources.tables import read_table, table_path

_BASE_QUERY = "SELECT l_partkey, l_quantity, l_returnflag FROM lineitem"
# The standard smoke suite: a valid query, an empty result, a syntax error, and a valid query after the error.
SMOKE_SUITE = (
    NamedQuery("base", _BASE_QUERY),
    NamedQuery("zero", f"{_BASE_QUERY} LIMIT 0"),
    NamedQuery("bad", _BASE_QUERY[1:]),
    NamedQuery(
        "good",
        "SELECT o_orderdate, c_name FROM orders JOIN customer ON o_custkey = c_custkey",
    ),
)


def _create_scratch_archive(spark: SparkSession) -> Archive:
    return Archive.open(spark, new_scratch_path(spark, "archive"))


def _move_columns_to_front(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *df.drop(*columns).columns)


def archive_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate or partially loaded executions."""
    return archive_care.audit_integrity(read_runs(spark, folder))


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each execution's status from its error alone and return it with the logged status."""
    return archive_care.classify_status(read_runs(spark, folder))


def sql_joined_view(spark: SparkSession, folder: str) -> DataFrame:
    """Join each SQL execution to its result rows."""
    runs = read_runs(spark, folder)
    return join_headers_and_details(runs.sql_headers, runs.sql_details)


def hash_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number and hash all line items as a single query result, sorted by every column."""
    line_items = spark.read.parquet(table_path(folder, "lineitem"))
    return fingerprints.hash_result_rows(
        line_items, order_by=line_items.columns
    ).select(
        "rownumber",
        "row.l_orderkey",
        "row.l_partkey",
        "row.l_linenumber",
        "row_text",
        "row_hash",
    )


def regression_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Execute the smoke suite on the star schema, archive it as a run and return a summary per query."""
    session = create_sql_session(spark, folder, ["lineitem", "orders", "customer"])
    settings = read_table(spark, folder, "model_settings")
    return take_snapshot(
        _create_scratch_archive(spark),
        SMOKE_SUITE,
        "snapshot 1",
        "star",
        settings,
        session,
    )
