"""Detect latency changes between two runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from runledger.functions.numbers import (
    percent_change,
    min_change_for_threshold,
    to_wide_decimal,
)
from runledger.operators.compare.pairs import join_pairs, of_protocol, join_pair_side
from runledger.operators.percentiles import build_histogram, compute_median_durations
from runledger.operators.relational import greatest_per_key, repeat_rows, union_all
from runledger.schemas import LINE_LOCATION_SCHEMA, SQL, SUCCEEDED, XMLA
from runledger.scratch import checkpoint
from runledger.sources.runs import Runs

# Minimum percent change in duration, in either direction, for a query to be reported.
DEFAULT_THRESHOLD_PCT = 70
# Critical z-score for a two-tailed test at the 5% significance level.
CRITICAL_Z = 1.96

# Join keys for matching executions across runs, per protocol.
_JOIN_KEYS = {SQL: ("model", "query_hash"), XMLA: ("model", "query_hash", "session_id")}
_LOAD_KEYS = ("test_name", "model", "query_hash", "concurrent_users")
_DESCRIPTIVE_COLUMNS = ("query_name", "source_query_id", "status")
_BANDS_PER_DOUBLING = 16


def get_latest_executions(sql_headers: DataFrame) -> DataFrame:
    """Return the latest header per run, test, model, query and concurrency level, regardless of status.

    Ties are broken by the highest run key and then, for headers parsed from a log, by the last line.
    """
    order_by = ["ts", "run_key", *LINE_LOCATION_SCHEMA.names]
    keys = ["run_id", *_LOAD_KEYS]
    return greatest_per_key(
        sql_headers.select(*keys, *order_by, *_DESCRIPTIVE_COLUMNS, "duration_ms"),
        keys,
        order_by,
    )


def find_latency_changes(
    sql_headers: DataFrame, pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Find SQL queries whose latest duration changed by at least ``threshold`` percent.

    A query's latest executions are matched across tests and concurrency levels. Use
    ``compare_latency_at_matched_load`` to compare within the same test and concurrency level.
    """
    extra_columns = (*_DESCRIPTIVE_COLUMNS, "concurrent_users")
    changes = _list_changes(
        get_latest_executions(sql_headers), pairs, SQL, extra_columns, threshold
    )
    return changes.select(
        "pair_id",
        col("model").alias("model_name"),
        "query_name",
        col("source_query_id").alias("query_id"),
        "query_hash",
        "status",
        "concurrent_users",
        *_change_columns(),
    )


def find_session_latency_changes(
    xmla_headers: DataFrame, pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Find XMLA executions whose duration changed by at least ``threshold`` percent for the same simulated user."""
    return _list_changes(
        xmla_headers, pairs, XMLA, _DESCRIPTIVE_COLUMNS, threshold
    ).select(
        "pair_id",
        col("model").alias("model_name"),
        "query_name",
        "source_query_id",
        "query_hash",
        col("session_id").alias("simulation_user"),
        "status",
        *_change_columns(),
    )


def sort_by_change_magnitude(changes: DataFrame) -> DataFrame:
    """Sort each pair's changes by absolute percent change, largest first."""
    return changes.orderBy("pair_id", F.abs("pct_diff").desc(), "query_hash")


def _change_columns() -> list[Column | str]:
    pct_diff = col("pct_diff")
    direction = (
        when(pct_diff > 0, "SLOWER").when(pct_diff < 0, "FASTER").otherwise("SAME")
    )
    return ["duration_a", "duration_b", "pct_diff", direction.alias("perf_change")]


def _build_duration_histogram(
    headers: DataFrame, protocol: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Count executions per distinct ``duration``, excluding those with a null join key or duration."""
    executions = headers.withColumnRenamed("duration_ms", "duration").dropna(
        subset=[*_JOIN_KEYS[protocol], "duration"]
    )
    return build_histogram(
        executions, ["run_id", *_JOIN_KEYS[protocol], *extra_columns], "duration"
    )


def _build_baseline_ranges(
    histogram: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return A's durations, each with a tolerance range from ``steady_from`` to ``steady_to``.

    Durations in B that fall within this range are not reported.
    """
    duration_a = col("duration_a")
    margin = min_change_for_threshold(duration_a, threshold)
    bounds = {
        "steady_from": to_wide_decimal(duration_a) - margin + 1,
        "steady_to": to_wide_decimal(duration_a) + greatest(margin - 1, lit(0)),
    }
    return (
        join_pair_side(histogram, pairs, "a", ("duration", "frequency"))
        .where(duration_a != 0)
        .withColumns(bounds)
    )


def _list_changes(
    headers: DataFrame,
    pairs: DataFrame,
    protocol: str,
    extra_columns: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return one row per match between executions in A and B whose duration change reaches the threshold.

    B's durations are binned into narrow bands, and each duration in A is joined only to bands that extend outside
    its tolerance range. The cost therefore scales with the output size, and skewed query keys are split by band.
    """
    pairs = of_protocol(pairs, protocol)
    join_keys = ["pair_id", *_JOIN_KEYS[protocol]]
    histogram = checkpoint(_build_duration_histogram(headers, protocol, extra_columns))
    duration_b = col("duration_b")
    band = floor(
        signum(duration_b)
        * log2(F.abs(duration_b.cast("double")) + 1)
        * _BANDS_PER_DOUBLING
    )
    candidates = join_pair_side(
        histogram.drop(*extra_columns), pairs, "b", ("duration", "frequency")
    ).withColumn("band", band)
    band_bounds = candidates.groupBy(*join_keys, "band").agg(
        F.min(duration_b).alias("least"), F.max(duration_b).alias("greatest")
    )
    matches = (
        _build_baseline_ranges(histogram, pairs, threshold)
        .join(band_bounds, join_keys)
        .where(
            (col("least") < col("steady_from")) | (col("greatest") > col("steady_to"))
        )
        .join(candidates, [*join_keys, "band"])
        .where(~duration_b.between(col("steady_from"), col("steady_to")))
        .select(
            *join_keys,
            *extra_columns,
            "duration_a",
            "duration_b",
            percent_change(col("duration_a"), duration_b).alias("pct_diff"),
            (col("frequency_a") * col("frequency_b")).alias("copies"),
        )
    )
    return repeat_rows(matches, "copies")


def count_latency_changes(
    runs: Runs,
    pairs: DataFrame,
    protocol: str,
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Count the rows that the protocol's latency comparison would return, as ``violations`` per pair.

    Matches are never materialized. B's duration histogram is sorted together with the bounds of A's tolerance
    ranges, and a running count gives the number of B's executions outside each bound.
    """
    pairs = of_protocol(pairs, protocol)
    keys = ["pair_id", *_JOIN_KEYS[protocol]]
    histogram = _build_duration_histogram(
        (
            get_latest_executions(runs.sql_headers)
            if protocol == SQL
            else runs.xmla_headers
        ),
        protocol,
    )
    bounds = array(
        struct((col("steady_from") - 1).alias("duration"), lit(True).alias("is_lower")),
        struct(col("steady_to").alias("duration"), lit(False).alias("is_lower")),
    )
    points = union_all(
        [
            _build_baseline_ranges(histogram, pairs, threshold).select(
                *keys, "frequency_a", inline(bounds)
            ),
            join_pair_side(histogram, pairs, "b", ["frequency"]),
        ]
    )
    window = Window.partitionBy(*keys).orderBy("duration")
    execution_count = F.sum(coalesce("frequency_b", lit(0)))
    running_count = execution_count.over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = execution_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        points.withColumn(
            "beyond",
            when(col("is_lower"), running_count).otherwise(total - running_count),
        )
        .groupBy("pair_id")
        .agg(F.sum(col("frequency_a") * col("beyond")).alias("violations"))
    )


def compute_baseline_medians(runs: Runs, pairs: DataFrame) -> DataFrame:
    """Compute ``baseline_ms``, the median duration of successful baseline executions, per pair, model and query."""
    executions = join_pair_side(
        runs.timed_successes("model", "query_hash").dropna(), pairs, "a"
    )
    medians = compute_median_durations(executions, ["pair_id", "model", "query_hash"])
    return medians.withColumnRenamed("median_ms", "baseline_ms").drop("executions")


def compare_latency_at_matched_load(
    runs: Runs, pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Compare each SQL query's median latency between runs at the same test and concurrency level."""
    executions = (
        runs.of_protocol(SQL)
        .timed_successes(*_LOAD_KEYS)
        .dropna(subset=list(_LOAD_KEYS))
    )
    medians = compute_median_durations(executions, ["run_id", *_LOAD_KEYS])
    medians = medians.withColumnsRenamed({"executions": "count", "median_ms": "median"})
    medians_a, medians_b = (
        join_pair_side(medians, of_protocol(pairs, SQL), side, ("count", "median"))
        for side in "ab"
    )
    pct_diff = col("pct_diff")
    return (
        medians_a.join(medians_b, ["pair_id", *_LOAD_KEYS])
        .select("pair_id", *_LOAD_KEYS, "count_a", "count_b", "median_a", "median_b")
        .withColumn("pct_diff", percent_change(col("median_a"), col("median_b")))
        .withColumn(
            "perf_change",
            when(pct_diff >= threshold, "SLOWER")
            .when(pct_diff <= -threshold, "FASTER")
            .otherwise("SAME"),
        )
    )


def latency_shift_test(
    runs: Runs, pairs: DataFrame, min_executions: int = 3
) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test per query, using the two runs' duration histograms."""
    keys = ["pair_id", "model", "query_hash"]
    executions = (
        runs.executions("model", "query_hash", "status", "duration_ms")
        .where(col("status") == SUCCEEDED)
        .dropna()
    )
    histogram = (
        join_pairs(executions, pairs)
        .groupBy(*keys, "duration_ms")
        .agg(count_if("is_a").alias("a"), count_if("is_b").alias("b"))
    )
    frequency_a, frequency_b = col("a"), col("b")
    faster_in_a = (
        F.sum(frequency_a).over(Window.partitionBy(*keys).orderBy("duration_ms"))
        - frequency_a
    )
    rank_stats = (
        histogram.withColumn("wins", frequency_b * (faster_in_a + frequency_a / 2))
        .groupBy(*keys)
        .agg(
            F.sum(frequency_a).alias("count_a"),
            F.sum(frequency_b).alias("count_b"),
            F.sum("wins").alias("wins"),
            F.sum(_cubed(frequency_a + frequency_b)).alias("tied"),
        )
        .where(least("count_a", "count_b") >= min_executions)
    )
    total = col("count_a") + col("count_b")
    num_comparisons = col("count_a").cast("double") * col("count_b")
    variance = (
        num_comparisons
        / 12
        * (_cubed(total) - col("tied")).cast("double")
        / total
        / (total - 1)
    )
    z_score = try_divide(col("wins") - num_comparisons / 2, sqrt(variance))
    return rank_stats.select(
        *keys,
        "count_a",
        "count_b",
        (col("wins") / num_comparisons).alias("prob_slower"),
        z_score.alias("z"),
        (F.abs(z_score) >= CRITICAL_Z).eqNullSafe(True).alias("significant"),
    )


def _cubed(count: Column) -> Column:
    return to_wide_decimal(count) * to_wide_decimal(count) * to_wide_decimal(count)
