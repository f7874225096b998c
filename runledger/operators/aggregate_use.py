"""Analyze how production queries use the server's pre-aggregated tables."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    row_number,
    when,
)

from runledger.functions.digests import digest
from runledger.functions.numbers import to_wide_decimal
from runledger.functions.query_text import AGGREGATE_PREFIX, extract_aggregate_names
from runledger.functions.times import MICROS_PER_SECOND, utc_date
from runledger.operators.components import connected_components
from runledger.operators.history import (
    filter_comparison_periods,
    join_history,
    started_within,
    filter_successful,
)
from runledger.operators.relational import join_group_summary
from runledger.scratch import checkpoint
from runledger.sources.history import History


def hit_rate(history: History) -> DataFrame:
    """Compute the aggregate hit rate and mean hit and miss durations of successful queries, per model and day."""
    filtered_history = history.where(
        query_results=col("succeeded"),
        queries_planned=col("planning_started").isNotNull(),
    )
    is_hit = col("any_aggregate")
    elapsed_us = col("elapsed_us")
    return (
        join_history(filtered_history)
        .groupBy("cube_name", utc_date("planning_started").alias("day"))
        .agg(
            count("*").alias("num_queries"),
            count_if(is_hit).alias("hits"),
            (count_if(is_hit) / count("*")).alias("hit_rate"),
            (avg(when(is_hit, elapsed_us)) / MICROS_PER_SECOND).alias("hit_seconds"),
            (avg(when(~is_hit, elapsed_us)) / MICROS_PER_SECOND).alias("miss_seconds"),
        )
    )


def find_aggregate_candidates(history: History, top_n: int = 20) -> DataFrame:
    """Return each model's ``top_n`` query texts by total duration, among those that never read an aggregate."""
    query_stats = (
        join_history(
            filter_successful(history).where(
                queries_planned=col("cube_name").isNotNull()
            )
        )
        .where(col("elapsed_us") >= 0)
        .groupBy("cube_name", "query_text")
        .agg(
            F.max("query_id").alias("source_query_id"),
            count("*").alias("num_queries"),
            F.sum(to_wide_decimal("elapsed_us")).alias("total_us"),
            bool_or("any_aggregate").alias("any_aggregate"),
        )
        .where(~col("any_aggregate"))
    )
    # The filter on row number below lets each task keep only its local top N rows before the window shuffle.
    position = row_number().over(
        Window.partitionBy("cube_name").orderBy(desc("total_us"), "query_text")
    )
    return (
        query_stats.withColumn("position", position)
        .where(col("position") <= top_n)
        .withColumn("total_seconds", col("total_us").cast("double") / MICROS_PER_SECOND)
        .select(
            "cube_name",
            "position",
            "query_text",
            "source_query_id",
            "num_queries",
            "total_seconds",
        )
    )


def find_hit_rate_drops(
    history: History, as_of: datetime, days: int = 30, min_drop: float = 0.25
) -> DataFrame:
    """Find queries whose hit rate fell by at least ``min_drop`` between two consecutive periods, and the added time."""
    is_recent = started_within(as_of, days)
    agg_exprs = []
    for period, in_period in (("earlier", ~is_recent), ("recent", is_recent)):
        agg_exprs += [
            count_if(in_period).alias(f"{period}_queries"),
            count_if(in_period & col("any_aggregate")).alias(f"{period}_hits"),
            avg(when(in_period, col("any_aggregate").cast("int"))).alias(
                f"{period}_hit_rate"
            ),
            (avg(when(in_period, col("elapsed_us"))) / MICROS_PER_SECOND).alias(
                f"{period}_seconds"
            ),
        ]
    # Compare the rates over a common denominator to avoid floating-point error: as doubles, 0.35 - 0.1 < 0.25.
    denominator = to_wide_decimal("earlier_queries") * to_wide_decimal("recent_queries")
    drop_numerator = to_wide_decimal("earlier_hits") * to_wide_decimal(
        "recent_queries"
    ) - to_wide_decimal("recent_hits") * to_wide_decimal("earlier_queries")
    threshold = Fraction(str(min_drop))
    return (
        join_history(filter_comparison_periods(filter_successful(history), as_of, days))
        .groupBy("cube_name", "query_hash")
        .agg(*agg_exprs)
        .where(
            (denominator > 0)
            & (
                drop_numerator * threshold.denominator
                >= denominator * threshold.numerator
            )
        )
        .drop("earlier_hits", "recent_hits")
        .withColumn(
            "extra_seconds",
            (col("recent_seconds") - col("earlier_seconds")) * col("recent_queries"),
        )
    )


def find_dependency_groups(history: History) -> DataFrame:
    """Group aggregates that are connected, directly or transitively, by query texts that use more than one."""
    aggregate_refs = history.subqueries.where(
        col("subquery_text").contains(AGGREGATE_PREFIX)
    ).select(
        "query_id",
        explode(extract_aggregate_names(col("subquery_text"))).alias("aggregate_name"),
    )
    queries = history.queries.where(col("query_text").isNotNull())
    usages = aggregate_refs.distinct().join(
        queries.select("query_id", digest("query_text").alias("text")), "query_id"
    )
    usages = usages.select("text", "aggregate_name").distinct()

    # Link each text's aggregates to its anchor (the minimum name), which needs one edge each instead of all pairs.
    anchors = usages.groupBy("text").agg(F.min("aggregate_name").alias("anchor"))
    edges = checkpoint(
        join_group_summary(usages, anchors, ["text"])
        .groupBy("aggregate_name", "anchor")
        .count()
    )
    components = connected_components(
        edges.select(col("aggregate_name").alias("a"), col("anchor").alias("b"))
    )

    # Each text has exactly one anchor, so counting texts only at their anchor gives a group's distinct text count.
    anchored_count = when(
        col("aggregate_name") == col("anchor"), col("count")
    ).otherwise(0)
    members = (
        edges.groupBy("aggregate_name")
        .agg(F.sum("count").alias("num_texts"), F.sum(anchored_count).alias("anchored"))
        .join(components, col("aggregate_name") == col("node"), "left")
        .withColumn("group_id", coalesce("component", "aggregate_name"))
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_aggregates"), F.sum("anchored").alias("group_texts")
    )
    return join_group_summary(members, group_stats, ["group_id"]).select(
        "aggregate_name", "num_texts", "group_id", "group_aggregates", "group_texts"
    )
