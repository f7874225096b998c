"""Measure how representative test runs are of production traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from runledger.functions.digests import digest
from runledger.functions.times import MICROS_PER_MILLI
from runledger.operators.extraction import protocol_for_language
from runledger.operators.history import (
    LOOKBACK_DAYS,
    get_recent_traffic,
    filter_successful,
    user_queries,
)
from runledger.operators.relational import join_group_summary, zero_if_null
from runledger.scratch import checkpoint, stage
from runledger.sources.history import History
from runledger.sources.runs import RUN_KEY_COLUMNS, Runs


def _get_production_traffic(history: History, as_of: datetime, days: int) -> DataFrame:
    """Return recent traffic with the ``protocol`` and ``model`` a run would use to replay it."""
    replay_columns = {
        "protocol": protocol_for_language(col("query_language")),
        "model": col("cube_name"),
    }
    return (
        get_recent_traffic(history, as_of, days)
        .withColumns(replay_columns)
        .where(col("protocol").isNotNull())
    )


def compute_replay_coverage(
    history: History, runs: Runs, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count the distinct recent production queries covered per run and model, and compute their traffic share."""
    production = checkpoint(
        _get_production_traffic(history, as_of, days)
        .groupBy("protocol", "model", "query_hash")
        .agg(count("*").alias("queries"))
    )
    totals = production.groupBy("protocol", "model").agg(
        count("*").alias("production_texts"),
        F.sum("queries").alias("production_queries"),
    )
    coverage = (
        runs.headers()
        .where(col("model").isNotNull())
        .select(*RUN_KEY_COLUMNS, "model", "query_hash")
        .distinct()
        .join(production, ["protocol", "model", "query_hash"], "left")
        .groupBy(*RUN_KEY_COLUMNS, "model")
        .agg(
            count("queries").alias("covered_texts"),
            F.sum("queries").alias("covered_queries"),
        )
    )
    count_cols = (
        "production_texts",
        "production_queries",
        "covered_texts",
        "covered_queries",
    )
    return (
        coverage.join(totals, ["protocol", "model"], "left")
        .withColumns(zero_if_null(*count_cols))
        .select(
            *RUN_KEY_COLUMNS,
            "model",
            *count_cols,
            try_divide("covered_queries", "production_queries").alias("traffic_share"),
        )
    )


def find_untested_queries(
    history: History, runs: Runs, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return recent production queries that no run has executed, each with its share of its model's traffic."""
    model_keys = ["protocol", "model"]
    query_counts = stage(
        _get_production_traffic(history, as_of, days)
        .groupBy(*model_keys, "query_text")
        .agg(
            F.max("query_id").alias("source_query_id"), count("*").alias("num_queries")
        )
        .withColumn("query_hash", digest("query_text"))
    )
    totals = query_counts.groupBy(*model_keys).agg(F.sum("num_queries").alias("total"))
    tested = runs.headers().select(*model_keys, "query_hash").distinct()
    share = (col("num_queries") / col("total")).alias("traffic_share")
    return join_group_summary(
        query_counts.join(tested, tested.columns, "left_anti"), totals, model_keys
    ).select(
        *model_keys, "query_text", "query_hash", "source_query_id", "num_queries", share
    )


def compare_replay_to_production(history: History, runs: Runs) -> DataFrame:
    """Compare mean replay latency per run and source query with that of all production queries with the same text."""
    replay_stats = (
        runs.timed_successes("source_query_id")
        .dropna()
        .groupBy(*RUN_KEY_COLUMNS, "source_query_id")
        .agg(count("*").alias("replays"), avg("duration_ms").alias("replay_ms"))
    )
    source_queries = history.queries.select(
        col("query_id").alias("source_query_id"),
        digest("query_text").alias("query_hash"),
    )
    production_stats = (
        user_queries(filter_successful(history))
        .where(col("elapsed_us") > 0)
        .groupBy("query_hash")
        .agg(
            count("*").alias("production_queries"),
            (avg("elapsed_us") / MICROS_PER_MILLI).alias("production_ms"),
        )
    )
    return (
        join_group_summary(
            replay_stats.join(source_queries, "source_query_id", "left"),
            production_stats,
            ["query_hash"],
            "left",
        )
        .withColumns(zero_if_null("production_queries"))
        .select(
            *replay_stats.columns,
            col("query_hash").isNotNull().alias("traced"),
            "production_queries",
            "production_ms",
            (col("replay_ms") / col("production_ms")).alias("ratio"),
        )
    )
