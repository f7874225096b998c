"""Join the query history tables.

Each table is first aggregated to one row per query, with a row count. The joins are then one-to-one and
share a single shuffle on ``query_id``, regardless of duplicate rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, bool_or, col, count, lit, unix_micros, when

from runledger.functions.digests import digest, legacy_digest
from runledger.functions.query_text import AGGREGATE_PATTERN, uses_aggregate
from runledger.functions.times import timestamp_literal
from runledger.operators.relational import union_all
from runledger.schemas import USER_SERVICE
from runledger.sources.history import History

LOOKBACK_DAYS = 60


def _aggregate_by_query(table: DataFrame, count_col: str) -> DataFrame:
    # Rows with the same query_id are exact duplicates, so any_value is safe.
    agg_exprs = (
        any_value(name).alias(name) for name in table.columns if name != "query_id"
    )
    return table.groupBy("query_id").agg(count("*").alias(count_col), *agg_exprs)


def aggregate_plans_by_query(history: History) -> DataFrame:
    return _aggregate_by_query(history.queries_planned, "plan_rows")


def aggregate_results_by_query(history: History) -> DataFrame:
    return _aggregate_by_query(history.query_results, "result_rows")


def aggregate_subqueries_by_query(
    history: History, pattern: str = AGGREGATE_PATTERN
) -> DataFrame:
    """Aggregate subqueries per query: their count, maximum text, and whether any read a pre-aggregated table."""
    text = col("subquery_text")
    return history.subqueries.groupBy("query_id").agg(
        count("*").alias("subquery_rows"),
        F.max(text).alias("outbound_text"),
        bool_or(uses_aggregate(text, pattern)).alias("any_aggregate"),
    )


def user_queries(history: History) -> DataFrame:
    """Return one row per planned and finished user query, with its ``query_hash`` and ``elapsed_us``.

    Query text is hashed before the join, so it can be pruned before the shuffle if the caller doesn't use it.
    """
    return (
        history.queries.where(col("service") == USER_SERVICE)
        .withColumn("query_hash", digest("query_text"))
        .join(aggregate_plans_by_query(history), "query_id")
        .join(aggregate_results_by_query(history), "query_id")
        .withColumn(
            "elapsed_us", unix_micros("finished") - unix_micros("planning_started")
        )
    )


def join_history(history: History, pattern: str = AGGREGATE_PATTERN) -> DataFrame:
    """Join the history tables, returning the user queries that reached the warehouse.

    ``combinations`` is the join fan-out: the query's row count in an inner join of the four unaggregated tables.
    """
    return (
        user_queries(history)
        .join(aggregate_subqueries_by_query(history, pattern), "query_id")
        .withColumn(
            "combinations", col("plan_rows") * col("result_rows") * col("subquery_rows")
        )
    )


def started_within(as_of: datetime, days: int) -> Column:
    """Build a predicate for queries whose planning started strictly after ``as_of`` minus ``days``."""
    return col("planning_started") > timestamp_literal(as_of - timedelta(days=days))


def filter_comparison_periods(history: History, as_of: datetime, days: int) -> History:
    """Filter history to two consecutive periods of ``days`` days each, ending at ``as_of``."""
    started_by_as_of = col("planning_started") <= timestamp_literal(as_of)
    return history.where(
        queries_planned=started_within(as_of, 2 * days) & started_by_as_of
    )


def filter_successful(history: History) -> History:
    """Filter history to successful queries with non-null text."""
    return history.where(
        queries=col("query_text").isNotNull(), query_results=col("succeeded")
    )


def get_recent_traffic(
    history: History, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return recent, successful user queries with non-null text, model and language."""
    recent = filter_successful(history).where(
        queries=col("query_language").isNotNull(),
        queries_planned=col("cube_name").isNotNull() & started_within(as_of, days),
    )
    return user_queries(recent)


def reconcile(history: History) -> DataFrame:
    """Return per-table row counts and the first missing lifecycle stage for every query ID in any history table."""
    count_cols = ("query_rows", "plan_rows", "result_rows", "subquery_rows")
    state = (
        when(col("query_rows") == 0, "orphan")
        .when(col("plan_rows") == 0, "unplanned")
        .when(col("result_rows") == 0, "unfinished")
        .when(col("subquery_rows") == 0, "no_subquery")
        .otherwise("complete")
    )
    # A union and groupBy needs one shuffle, whereas three full outer joins would each need their own.
    tables = (
        history.queries,
        history.queries_planned,
        history.query_results,
        history.subqueries,
    )
    unioned = union_all(
        table.withColumn(count_col, lit(1))
        for table, count_col in zip(tables, count_cols)
    )
    return (
        unioned.groupBy("query_id")
        .agg(
            *(count(count_col).alias(count_col) for count_col in count_cols),
            *(
                F.max(name).alias(name)
                for name in ("cube_name", "planning_started", "finished")
            ),
        )
        .withColumn("state", state)
    )


def query_catalog(queries: DataFrame) -> DataFrame:
    """Build a lookup table of distinct query texts with their current and legacy digests, to resolve logged hashes."""
    distinct_texts = (
        queries.where(col("query_text").isNotNull())
        .groupBy("query_text")
        .agg(count("*").alias("times_seen"), F.max("query_id").alias("source_query_id"))
    )
    return distinct_texts.select(
        digest("query_text").alias("query_hash"),
        legacy_digest("query_text").alias("legacy_hash"),
        "*",
    )
