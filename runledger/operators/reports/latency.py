"""Latency reports: statistics, bands, outliers and latency by load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)

from runledger.functions.numbers import weighted_mean
from runledger.functions.times import MILLIS_PER_SECOND
from runledger.operators.intervals import count_active_intervals
from runledger.operators.percentiles import (
    REPORT_PERCENTILES,
    build_histogram,
    percentile,
    percentile_name,
    with_ranks,
)
from runledger.operators.relational import join_group_summary
from runledger.schemas import FAILED, SQL, SUCCEEDED
from runledger.scratch import checkpoint
from runledger.sources.runs import RUN_KEY_COLUMNS, Runs

_SPEED_BANDS = ("fast", "medium", "slow")


@dataclass(frozen=True)
class BandThresholds:
    """Minimum durations at which a successful execution is classified as medium or slow."""

    lower_ms: int = 1_000
    upper_ms: int = 6_000

    def __post_init__(self) -> None:
        if self.lower_ms > self.upper_ms:
            raise ValueError(
                f"The lower bound {self.lower_ms} exceeds the upper bound {self.upper_ms}."
            )

    def label(self) -> Column:
        status = col("status")
        duration = col("duration_ms")
        return (
            when(status == FAILED, "failed")
            .when(~status.eqNullSafe(SUCCEEDED) | duration.isNull(), "unknown")
            .when(duration < self.lower_ms, "fast")
            .when(duration < self.upper_ms, "medium")
            .otherwise("slow")
        )


def _sum_counts(count: str, name: str | None = None) -> Column:
    return F.sum(count).alias(name or count)


def _count_failed() -> Column:
    return count_if(col("status") == FAILED).alias("failed")


def _mean_and_percentiles(percentiles: Sequence[float]) -> list[Column]:
    mean = weighted_mean(col("duration_ms"), col("frequency")).alias("mean_ms")
    return [
        mean,
        *(
            percentile("duration_ms", percent).alias(percentile_name(percent))
            for percent in percentiles
        ),
    ]


def run_summary(
    runs: Runs,
    per: Sequence[str] = (),
    bands: BandThresholds = BandThresholds(),
    percentiles: Sequence[float] = REPORT_PERCENTILES,
) -> DataFrame:
    """Compute totals, request rate, percentiles and band counts, grouped by run and any columns in ``per``."""
    keys = [*RUN_KEY_COLUMNS, *per]
    histogram = build_histogram(
        runs.executions(*per, "status", "duration_ms", "start_ms", "end_ms"),
        keys,
        "duration_ms",
        count_if(col("status") == SUCCEEDED).alias("succeeded"),
        _count_failed(),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        *(count_if(bands.label() == band).alias(band) for band in _SPEED_BANDS),
    )
    metrics = (
        with_ranks(histogram, keys, "duration_ms")
        .groupBy(*keys)
        .agg(
            _sum_counts("frequency", "executions"),
            *map(_sum_counts, ("succeeded", "failed", *_SPEED_BANDS)),
            (F.max("end_ms") - F.min("start_ms")).alias("span_ms"),
            *_mean_and_percentiles(percentiles),
        )
    )
    session_counts = (
        runs.headers()
        .groupBy(*keys)
        .agg(count_distinct("session_id").alias("sessions"))
    )
    span = col("span_ms")
    return join_group_summary(metrics, session_counts, keys).select(
        *keys,
        "executions",
        "succeeded",
        "failed",
        "sessions",
        "span_ms",
        when(span > 0, col("executions") * MILLIS_PER_SECOND / span).alias(
            "per_second"
        ),
        "mean_ms",
        *map(percentile_name, percentiles),
        *_SPEED_BANDS,
    )


def latency_stats(
    runs: Runs, percentiles: Sequence[float] = REPORT_PERCENTILES
) -> DataFrame:
    """Compute exact statistics per query name (``scope`` 'query') and per run (``scope`` 'run') in one scan."""
    scopes = array(
        struct(lit("query").alias("scope"), col("query_name")),
        struct(lit("run").alias("scope"), lit(None).cast("string").alias("query_name")),
    )
    keys = [*RUN_KEY_COLUMNS, "scope", "query_name"]
    executions = runs.executions("query_name", "status", "duration_ms")
    scoped = executions.select(
        *RUN_KEY_COLUMNS, "status", "duration_ms", inline(scopes)
    )
    histogram = build_histogram(scoped, keys, "duration_ms", _count_failed())
    return (
        with_ranks(histogram, keys, "duration_ms")
        .groupBy(*keys)
        .agg(
            _sum_counts("frequency", "executions"),
            _sum_counts("failed"),
            F.min("duration_ms").alias("min_ms"),
            F.max("duration_ms").alias("max_ms"),
            *_mean_and_percentiles(percentiles),
        )
    )


def count_by_latency_band(
    runs: Runs, bands: BandThresholds = BandThresholds()
) -> DataFrame:
    """Count executions per query name and band, with the band's ``share`` of the query and of the whole run."""
    counts = (
        runs.executions("query_name", "status", "duration_ms")
        .groupBy(*RUN_KEY_COLUMNS, "query_name", bands.label().alias("band"))
        .agg(F.count("*").alias("executions"))
    )

    def share_within(*keys: str) -> Column:
        # Each window partition has only one row per band.
        return col("executions") / F.sum("executions").over(Window.partitionBy(*keys))

    run_shares = counts.groupBy(*RUN_KEY_COLUMNS, "band").agg(_sum_counts("executions"))
    run_shares = run_shares.select(
        *RUN_KEY_COLUMNS, "band", share_within(*RUN_KEY_COLUMNS).alias("run_share")
    )
    return join_group_summary(
        counts.withColumn("share", share_within(*RUN_KEY_COLUMNS, "query_name")),
        run_shares,
        [*RUN_KEY_COLUMNS, "band"],
    )


def find_latency_outliers(
    runs: Runs, mad_threshold: float = 5, min_executions: int = 5
) -> DataFrame:
    """Return successes more than ``mad_threshold`` median absolute deviations above their query's per-run median."""
    keys = [*RUN_KEY_COLUMNS, "query_hash"]
    successes = (
        runs.executions("query_hash", "status", "duration_ms")
        .where(col("status") == SUCCEEDED)
        .dropna()
    )
    deviations = (
        with_ranks(build_histogram(successes, keys, "duration_ms"), keys, "duration_ms")
        .withColumn(
            "median_ms", percentile("duration_ms", 50).over(Window.partitionBy(*keys))
        )
        .withColumn("distance", F.abs(col("duration_ms") - col("median_ms")))
    )
    baseline = (
        with_ranks(deviations, keys, "distance")
        .groupBy(*keys, "median_ms")
        .agg(_sum_counts("frequency"), percentile("distance", 50).alias("deviation_ms"))
        .where(col("frequency") >= min_executions)
    )
    # Deduplicate only the few outliers to avoid deduplicating all executions a second time.
    return (
        join_group_summary(
            runs.headers().where(col("status") == SUCCEEDED), baseline, keys
        )
        .where(
            col("duration_ms") - col("median_ms")
            > mad_threshold * greatest("deviation_ms", lit(1))
        )
        .select(
            "protocol",
            "run_key",
            "run_id",
            "query_hash",
            "duration_ms",
            "median_ms",
            "deviation_ms",
        )
        .distinct()
    )


def evaluate_load_capacity(
    runs: Runs,
    p95_below_ms: int = BandThresholds.upper_ms,
    max_failure_rate: float = 0.05,
) -> DataFrame:
    """Check each configured load level of an SQL test against a latency and failure budget.

    ``sustained_users`` is the highest level that passed along with all lower levels, or null if the lowest failed.
    """
    test_keys = ["run_id", "test_name", "model"]
    level_keys = [*test_keys, "concurrent_users"]
    executions = runs.of_protocol(SQL).executions(
        *level_keys[1:], "status", "duration_ms"
    )
    histogram = build_histogram(
        executions.where(col("concurrent_users").isNotNull()),
        level_keys,
        "duration_ms",
        _count_failed(),
    )
    within_budget = (col("p95_ms") < p95_below_ms) & (
        col("failure_share") <= max_failure_rate
    )
    # Each window partition has only one row per load level.
    test_window = Window.partitionBy(*test_keys)
    return (
        with_ranks(histogram, level_keys, "duration_ms")
        .groupBy(*level_keys)
        .agg(
            _sum_counts("frequency", "executions"),
            (F.sum("failed") / F.sum("frequency")).alias("failure_share"),
            percentile("duration_ms", 95).alias("p95_ms"),
        )
        .withColumn("within_budget", within_budget.eqNullSafe(True))
        .withColumn(
            "held",
            bool_and("within_budget").over(test_window.orderBy("concurrent_users")),
        )
        .withColumn(
            "sustained_users",
            F.max(when(col("held"), col("concurrent_users"))).over(test_window),
        )
        .drop("held")
    )


def summarize_latency_by_load(runs: Runs) -> DataFrame:
    """Summarize latency and failures by ``load_level``: concurrency at start time, rounded down to a power of two.

    All runs and both protocols share the server, so they all count as load.
    """
    intervals = checkpoint(
        runs.executions("model", "status", "start_ms", "end_ms")
        .where(col("start_ms") < col("end_ms"))
        .select(
            "protocol",
            "model",
            "status",
            col("start_ms").alias("start"),
            col("end_ms").alias("end"),
        )
    )
    highest_bit = F.pow(2, length(F.bin("active")) - 1).cast("long")
    load_levels = count_active_intervals(intervals, by=[]).select(
        col("at").alias("start"), highest_bit.alias("load_level")
    )
    executions = intervals.join(load_levels, "start").withColumn(
        "duration_ms", col("end") - col("start")
    )
    keys = ["protocol", "model", "load_level"]
    return (
        with_ranks(
            build_histogram(executions, keys, "duration_ms", _count_failed()),
            keys,
            "duration_ms",
        )
        .groupBy(*keys)
        .agg(
            _sum_counts("frequency", "executions"),
            _sum_counts("failed"),
            *_mean_and_percentiles([95]),
        )
    )
