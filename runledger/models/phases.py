"""Split runs into phases using change point detection on latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_millis,
    var_pop,
    when,
)

from runledger.functions.numbers import floor_div
from runledger.functions.times import MILLIS_PER_SECOND
from runledger.operators.relational import join_group_summary, zero_if_null
from runledger.operators.reports.timelines import build_time_axes
from runledger.scratch import checkpoint
from runledger.sources.runs import RUN_KEY_COLUMNS, Runs

# Approximate number of time buckets for a short run.
_SHORT_RUN_BUCKETS = 200
# Minimum phase size. Smaller segments are just outliers or the bucket containing a change point.
_MIN_EXECUTIONS, _MIN_BUCKETS = 10, 3
# Noise floor of a bucket's latency level, regardless of sample size. Prevents spurious splits in very large runs.
_LEVEL_NOISE = 0.05
# A phase with latency within this factor of the run's main phase is also labelled steady.
_STEADY_FACTOR = 1.15


def detect_latency_phases(
    runs: Runs, min_z: float = 4.0, max_bucket_s: int = 20
) -> DataFrame:
    """Split each run into phases by binary segmentation of its latency over time, in buckets of up to ``max_bucket_s``.

    Latency is normalized by each query's baseline, so a change in query mix is not detected as a shift. Segments
    are split at their most significant change point until no split has a z-score of at least ``min_z``. Phases are
    labelled relative to the one with the most executions: ``steady`` if similar, ``light_load`` if faster, and if
    slower, ``warm_up`` at the start of the run or ``saturation`` later.
    """
    buckets = checkpoint(
        _split_segments(_aggregate_time_buckets(runs, max_bucket_s), min_z)
    )
    while not buckets.where("moved").isEmpty():
        buckets = checkpoint(_split_segments(buckets, min_z))
    phases = buckets.groupBy(*RUN_KEY_COLUMNS, "segment").agg(
        F.min("bucket_start_ms").alias("start_ms"),
        F.max(col("bucket_start_ms") + col("bucket_s") * MILLIS_PER_SECOND).alias(
            "end_ms"
        ),
        F.sum("executions").alias("executions"),
        (F.sum("total_ms") / F.sum("executions")).alias("mean_ms"),
        exp(coalesce(try_divide(F.sum("excess"), F.sum("compared")), lit(0))).alias(
            "relative_latency"
        ),
    )
    run_window = Window.partitionBy(*RUN_KEY_COLUMNS)
    latency = col("relative_latency")
    phase = row_number().over(run_window.orderBy("start_ms"))
    ratio_to_main = latency / max_by(latency, struct("executions", "start_ms")).over(
        run_window
    )
    label = (
        when(
            ratio_to_main > _STEADY_FACTOR,
            when(phase == 1, "warm_up").otherwise("saturation"),
        )
        .when(ratio_to_main < 1 / _STEADY_FACTOR, "light_load")
        .otherwise("steady")
    )
    shift_pct = 100 * (latency / lag(latency).over(run_window.orderBy("start_ms")) - 1)
    phases = phases.withColumn(
        "end_ms",
        coalesce(lead("start_ms").over(run_window.orderBy("start_ms")), "end_ms"),
    )
    return phases.select(
        *RUN_KEY_COLUMNS,
        phase.alias("phase"),
        label.alias("label"),
        *phases.drop(*RUN_KEY_COLUMNS, "segment").columns,
        shift_pct.alias("shift_pct"),
    )


def _aggregate_time_buckets(runs: Runs, max_bucket_s: int) -> DataFrame:
    """Sum log-latency residuals and their squares per non-empty time bucket. Each run starts as one ``segment``."""
    query_keys = ["protocol", "query_hash"]
    log_ms = log("duration_ms")
    start_ms = coalesce("start_ms", unix_millis("ts") - col("duration_ms"))
    per_second_stats = checkpoint(
        runs.timed_successes("query_hash", "start_ms", "ts")
        .groupBy(
            *RUN_KEY_COLUMNS,
            "query_hash",
            (floor_div(start_ms, MILLIS_PER_SECOND) * MILLIS_PER_SECOND).alias("at"),
        )
        .agg(
            F.count("*").alias("count"),
            F.sum(col("duration_ms").cast("double")).alias("total_ms"),
            avg(log_ms).alias("log_mean"),
            var_pop(log_ms).alias("log_variance"),
        )
    )
    count, total_count = col("count"), col("seen")
    baselines = per_second_stats.groupBy(*query_keys).agg(
        F.sum(count).alias("seen"),
        (F.sum(count * col("log_mean")) / F.sum(count)).alias("usual"),
    )
    # Leave-one-out residual: comparing an execution with the query's other executions scales its deviation from the
    # overall mean by n / (n - 1). A query with a single execution gives no information about the latency level.
    leave_one_out_scale = try_divide(total_count, total_count - 1)
    residual = (col("log_mean") - col("usual")) * leave_one_out_scale
    sum_terms = {
        "executions": count,
        "total_ms": col("total_ms"),
        "compared": when(total_count > 1, count),
        "excess": count * residual,
        "squares": count * (residual**2 + col("log_variance") * leave_one_out_scale**2),
    }
    time_axes = build_time_axes(
        per_second_stats, col("at"), col("at"), _SHORT_RUN_BUCKETS
    )
    time_axes = time_axes.withColumn("bucket_s", least("bucket_s", lit(max_bucket_s)))
    bucket_start = col("at") - (col("at") - col("first_ms")) % (
        col("bucket_s") * MILLIS_PER_SECOND
    )
    return (
        join_group_summary(
            join_group_summary(per_second_stats, baselines, query_keys),
            time_axes,
            RUN_KEY_COLUMNS,
        )
        .groupBy(
            *RUN_KEY_COLUMNS,
            col("first_ms").alias("segment"),
            "bucket_s",
            bucket_start.alias("bucket_start_ms"),
        )
        .agg(*(F.sum(term).alias(name) for name, term in sum_terms.items()))
        .withColumns(zero_if_null(*sum_terms))
    )


def _split_segments(buckets: DataFrame, min_z: float) -> DataFrame:
    """Split each segment at its most significant change point, if any, flagging the new segment's buckets as ``moved``."""
    segment_window = Window.partitionBy(*RUN_KEY_COLUMNS, "segment").orderBy(
        "bucket_start_ms"
    )
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def segment_mean(sum_column: str) -> Column:
        return try_divide(
            F.sum(sum_column).over(full_window), F.sum("compared").over(full_window)
        )

    def sum_left_right(term: Column) -> tuple[Column, Column]:
        left_sum = F.sum(term).over(
            segment_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return left_sum, F.sum(term).over(full_window) - left_sum

    # Estimate variance per segment so that previously detected shifts don't mask smaller ones.
    variance = greatest(segment_mean("squares") - segment_mean("excess") ** 2, lit(0))
    estimates = {
        "level": try_divide("excess", "compared"),
        "weight": 1 / (try_divide(variance, col("compared")) + _LEVEL_NOISE**2),
    }
    weights = sum_left_right(col("weight"))
    weighted_sums = sum_left_right(col("weight") * col("level"))
    left_mean, right_mean = map(try_divide, weighted_sums, weights)
    z_score = F.abs(right_mean - left_mean) / sqrt(
        sum(try_divide(lit(1), weight) for weight in weights)
    )
    meets_min_size = (least(*sum_left_right(col("compared"))) >= _MIN_EXECUTIONS) & (
        least(*sum_left_right(lit(1))) >= _MIN_BUCKETS
    )
    change_point = F.max(when(col("z") >= min_z, struct("z", "bucket_start_ms"))).over(
        full_window
    )["bucket_start_ms"]
    in_new_segment = (col("bucket_start_ms") >= change_point).eqNullSafe(True)
    return (
        buckets.withColumns(estimates)
        .withColumn("z", when(meets_min_size, z_score))
        .withColumns(
            {
                "moved": in_new_segment,
                "segment": when(in_new_segment, change_point).otherwise(col("segment")),
            }
        )
    )
