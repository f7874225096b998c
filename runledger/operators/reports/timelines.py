"""Per-run time series, in fixed-width buckets of whole seconds sized to limit the number of chart points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from runledger.functions.numbers import floor_div
from runledger.functions.times import MILLIS_PER_SECOND
from runledger.operators.intervals import count_active_intervals
from runledger.operators.relational import join_group_summary, zero_if_null
from runledger.schemas import FAILED
from runledger.scratch import checkpoint
from runledger.sources.runs import RUN_KEY_COLUMNS, SESSION_KEY_COLUMNS, Runs

MAX_POINTS = 1_000


def throughput_series(
    runs: Runs, max_points: int = MAX_POINTS, min_bucket_s: int = 1
) -> DataFrame:
    """Compute completions, failures and latency per end-time bucket, including empty buckets."""
    # Pre-aggregate to one row per millisecond so the row count is bounded by run duration, regardless of load.
    per_ms_stats = checkpoint(
        runs.executions("status", "duration_ms", "end_ms")
        .where(col("end_ms").isNotNull())
        .groupBy(*RUN_KEY_COLUMNS, col("end_ms").alias("at"))
        .agg(
            count("*").alias("completions"),
            count_if(col("status") == FAILED).alias("failures"),
            count("duration_ms").alias("timed"),
            F.sum(col("duration_ms").cast("double")).alias("total_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )
    series = aggregate_by_bucket(
        per_ms_stats,
        build_time_axes(per_ms_stats, col("at"), col("at"), max_points, min_bucket_s),
        F.sum("completions").alias("completions"),
        F.sum("failures").alias("failures"),
        try_divide(F.sum("total_ms"), F.sum("timed")).alias("mean_ms"),
        F.max("max_ms").alias("max_ms"),
    ).withColumns(zero_if_null("completions", "failures"))
    rate = (col("completions") / col("bucket_s")).alias("per_second")
    return series.select(
        *RUN_KEY_COLUMNS,
        "bucket_start_ms",
        "bucket_s",
        "completions",
        "failures",
        rate,
        "mean_ms",
        "max_ms",
    )


def concurrency_profile(
    runs: Runs, max_points: int = MAX_POINTS, min_bucket_s: int = 1
) -> DataFrame:
    """Compute peak concurrent sessions per bucket. A session is active from its earliest start to its latest end."""
    sessions = checkpoint(
        _group_by_session(runs)
        .agg(F.min("start_ms").alias("start"), F.max("end_ms").alias("end"))
        .where(col("start") < col("end"))
    )
    axes = build_time_axes(
        sessions, col("start"), col("end") - 1, max_points, min_bucket_s
    )
    # Sample at each bucket's start to count sessions that began earlier and are still active.
    active_counts = count_active_intervals(
        sessions,
        RUN_KEY_COLUMNS,
        probes=_generate_buckets(axes).withColumnRenamed("bucket_start_ms", "at"),
    )
    return aggregate_by_bucket(
        active_counts, axes, F.max("active").alias("peak_sessions")
    )


def build_arrival_profile(
    runs: Runs, max_points: int = MAX_POINTS, min_bucket_s: int = 1
) -> DataFrame:
    """Count session starts per bucket and cumulatively, including empty buckets."""
    arrivals = (
        _group_by_session(runs)
        .agg(F.min("start_ms").alias("at"))
        .where(col("at").isNotNull())
    )
    axes = build_time_axes(arrivals, col("at"), col("at"), max_points, min_bucket_s)
    series = aggregate_by_bucket(
        arrivals, axes, count("*").alias("arrivals")
    ).withColumns(zero_if_null("arrivals"))
    # Each window partition has at most max_points rows.
    cumulative_arrivals = F.sum("arrivals").over(
        Window.partitionBy(*RUN_KEY_COLUMNS).orderBy("bucket_start_ms")
    )
    return series.withColumn("arrived_so_far", cumulative_arrivals)


def _group_by_session(runs: Runs) -> GroupedData:
    return (
        runs.headers()
        .where(col("session_id").isNotNull())
        .groupBy(*SESSION_KEY_COLUMNS)
    )


def build_time_axes(
    df: DataFrame,
    first_ms: Column,
    last_ms: Column,
    max_points: int,
    min_bucket_s: int = 1,
) -> DataFrame:
    """Return each run's time range and the smallest bucket width that covers it in at most ``max_points`` buckets."""
    if max_points < 1 or min_bucket_s < 1:
        raise ValueError(
            "A series needs at least one point, and buckets of at least one second."
        )
    required_bucket_s = (
        floor_div(col("last_ms") - col("first_ms"), max_points * MILLIS_PER_SECOND) + 1
    )
    time_ranges = df.groupBy(*RUN_KEY_COLUMNS).agg(
        F.min(first_ms).alias("first_ms"), F.max(last_ms).alias("last_ms")
    )
    return time_ranges.withColumn(
        "bucket_s", greatest(required_bucket_s, lit(min_bucket_s))
    )


def _generate_buckets(axes: DataFrame) -> DataFrame:
    bucket_starts = sequence("first_ms", "last_ms", col("bucket_s") * MILLIS_PER_SECOND)
    return axes.select(
        *RUN_KEY_COLUMNS, explode(bucket_starts).alias("bucket_start_ms"), "bucket_s"
    )


def aggregate_by_bucket(
    events: DataFrame, axes: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate events into time buckets by their ``at`` timestamp. Empty buckets have null aggregates."""
    offset_in_bucket = (col("at") - col("first_ms")) % (
        col("bucket_s") * MILLIS_PER_SECOND
    )
    bucket_start = (col("at") - offset_in_bucket).alias("bucket_start_ms")
    bucket_stats = (
        join_group_summary(events, axes, RUN_KEY_COLUMNS)
        .groupBy(*RUN_KEY_COLUMNS, bucket_start)
        .agg(*aggregates)
    )
    return _generate_buckets(axes).join(
        bucket_stats, [*RUN_KEY_COLUMNS, "bucket_start_ms"], "left"
    )
