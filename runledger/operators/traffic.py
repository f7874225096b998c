"""Profile production traffic and build small, representative test workloads."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from runledger.functions.digests import digest
from runledger.functions.numbers import floor_div
from runledger.functions.query_text import template
from runledger.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from runledger.operators.history import (
    filter_comparison_periods,
    started_within,
    filter_successful,
    user_queries,
)
from runledger.operators.intervals import count_active_intervals
from runledger.operators.ordered import (
    position_to_block,
    running_sum,
    with_sorted_blocks,
)
from runledger.operators.relational import join_group_summary
from runledger.schemas import USER_SERVICE
from runledger.scratch import checkpoint
from runledger.sources.history import History

_WORKLOAD_KEYS = ("cube_name", "query_language")
# Block sizes for ordered scans: 64-bit hashes split into 4,096 ranges, and microsecond timestamps into about four minutes each.
_HASH_BLOCK_BITS = 52
_MICROS_BLOCK_BITS = 28


def extract_query_templates(queries: DataFrame) -> DataFrame:
    """Group user queries into templates, ignoring differences in literals, formatting and case."""
    text_counts = (
        queries.where((col("service") == USER_SERVICE) & col("query_text").isNotNull())
        .groupBy("query_language", "query_text")
        .agg(
            count("*").alias("num_queries"), F.max("query_id").alias("source_query_id")
        )
    )
    query_template = template(col("query_text"), col("query_language")).alias(
        "template"
    )
    return text_counts.groupBy("query_language", query_template).agg(
        F.sum("num_queries").alias("num_queries"),
        count("*").alias("distinct_texts"),
        F.max("source_query_id").alias("source_query_id"),
    )


def compute_workload_drift(
    history: History, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compare each query text's traffic in the ``days`` up to ``as_of`` with the preceding period of equal length."""
    is_recent = started_within(as_of, days)
    counts = checkpoint(
        user_queries(filter_comparison_periods(filter_successful(history), as_of, days))
        .groupBy(*_WORKLOAD_KEYS, "query_hash")
        .agg(
            count_if(~is_recent).alias("earlier_count"),
            count_if(is_recent).alias("recent_count"),
        )
    )
    totals = counts.groupBy(*_WORKLOAD_KEYS).agg(
        F.sum("earlier_count").alias("earlier_total"),
        F.sum("recent_count").alias("recent_total"),
    )
    return join_group_summary(counts, totals, _WORKLOAD_KEYS).select(
        *counts.columns,
        try_divide("earlier_count", "earlier_total").alias("earlier_share"),
        try_divide("recent_count", "recent_total").alias("recent_share"),
        when(col("earlier_count") == 0, "new")
        .when(col("recent_count") == 0, "retired")
        .otherwise("continuing")
        .alias("trend"),
    )


def _count_by_query_text(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy(*_WORKLOAD_KEYS, "query_text").agg(
        count("*").alias("num_queries")
    )


def _sum_by_workload(text_counts: DataFrame) -> DataFrame:
    return text_counts.groupBy(*_WORKLOAD_KEYS).agg(F.sum("num_queries").alias("total"))


def select_core_queries(traffic: DataFrame, share: float = 0.8) -> DataFrame:
    """Select the smallest set of query texts that covers ``share`` of the traffic per model and language."""
    if not 0 < share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, got {share}.")
    numerator, denominator = Decimal(str(share)).as_integer_ratio()
    sort_keys = (desc("num_queries"), "query_text")
    text_counts = checkpoint(
        with_sorted_blocks(_count_by_query_text(traffic), [*_WORKLOAD_KEYS, *sort_keys])
    )
    ranked = running_sum(
        text_counts,
        {"position": lit(1), "covered": col("num_queries")},
        by=_WORKLOAD_KEYS,
        order=sort_keys,
        block=col("block"),
    )
    covered_before = col("covered") - col("num_queries")
    return (
        join_group_summary(ranked, _sum_by_workload(text_counts), _WORKLOAD_KEYS)
        .where(covered_before * denominator < col("total") * numerator)
        .withColumn("covered_share", col("covered") / col("total"))
        .select(
            *_WORKLOAD_KEYS, "position", "query_text", "num_queries", "covered_share"
        )
    )


def sample_workload(traffic: DataFrame, slots: int = 1_000, seed: int = 0) -> DataFrame:
    """Allocate ``slots`` replay steps per model and language to query texts in proportion to their traffic.

    Uses systematic sampling: texts are sorted by a seeded hash, then sampled at equal intervals of their
    cumulative query count, starting from a seeded offset. Every text gets its expected number of
    slots rounded down or up, without bias, and the total is exact.
    """
    if slots < 1:
        raise ValueError(f"At least one slot is needed, got {slots}.")
    salt = lit(seed).cast("long")
    text_counts = checkpoint(
        _count_by_query_text(traffic).withColumn("query_hash", digest("query_text"))
    )
    sort_hash = xxhash64(salt, "query_hash")
    running_totals = running_sum(
        text_counts,
        {"reach": col("num_queries")},
        by=_WORKLOAD_KEYS,
        order=(sort_hash, "query_hash"),
        block=position_to_block(sort_hash, _HASH_BLOCK_BITS),
    )
    total = col("total")
    cum_weight = col("reach")
    weight = col("num_queries")
    offset = pmod(xxhash64(salt, *_WORKLOAD_KEYS), total)
    allocated_slots = floor_div(cum_weight * slots + offset, total) - floor_div(
        (cum_weight - weight) * slots + offset, total
    )
    return join_group_summary(
        running_totals, _sum_by_workload(text_counts), _WORKLOAD_KEYS
    ).select(
        *_WORKLOAD_KEYS,
        "query_hash",
        "query_text",
        "num_queries",
        (weight * slots / total).alias("expected_slots"),
        allocated_slots.alias("slots"),
    )


def compute_hourly_load(history: History) -> DataFrame:
    """Compute total arrivals, peak arrivals per second and peak concurrency for each model and hour with arrivals."""
    intervals = checkpoint(
        user_queries(
            history.where(queries_planned=col("planning_started").isNotNull())
        ).select(
            "cube_name",
            unix_micros("planning_started").alias("start"),
            unix_micros("finished").alias("end"),
        )
    )
    keys = ("cube_name", "hour")
    hourly_arrivals = (
        intervals.groupBy(
            "cube_name",
            floor_div(col("start"), MICROS_PER_HOUR).alias("hour"),
            floor_div(col("start"), MICROS_PER_SECOND),
        )
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("arrivals"), F.max("count").alias("peak_per_second"))
    )
    hour_start = col("hour") * MICROS_PER_HOUR
    # Probe the start of each hour to count queries still running from earlier hours.
    probes = hourly_arrivals.select("cube_name", hour_start.alias("at"))
    peak_concurrency = (
        count_active_intervals(intervals, ["cube_name"], probes, _MICROS_BLOCK_BITS)
        .groupBy("cube_name", floor_div(col("at"), MICROS_PER_HOUR).alias("hour"))
        .agg(F.max("active").alias("peak_running"))
    )
    return join_group_summary(hourly_arrivals, peak_concurrency, keys).select(
        "cube_name",
        timestamp_micros(hour_start).alias("hour_start"),
        "arrivals",
        "peak_per_second",
        "peak_running",
    )
