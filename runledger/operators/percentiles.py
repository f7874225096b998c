"""Exact nearest-rank percentiles of integer millisecond durations, computed from histograms.

Executions are counted per distinct duration before the shuffle, and only those counts are ranked. A group's
histogram size depends on distinct durations, not execution count: with a two-minute timeout it has at most
120,001 rows, and ten million distinct durations would take over a thousand years of query time.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

# Percentiles shown in a load-test report.
REPORT_PERCENTILES = (50, 75, 95, 99)


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its ``frequency`` and any extra aggregates."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"), *extra_aggs)


def with_ranks(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the cumulative and total counts that ``percentile`` needs. Null values are kept but not counted."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("frequency")))
    return histogram.withColumns(
        {
            "_rank": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_ranks": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile(value_col: str, percent: float) -> Column:
    """Aggregate ``with_ranks`` output to the ``ceil(percent * n / 100)``-th smallest of a group's n values."""
    if not 0 < percent <= 100:
        raise ValueError(
            f"A percentile must be above 0 and at most 100, got {percent}."
        )
    numerator, denominator = (Decimal(str(percent)) / 100).as_integer_ratio()
    return F.min(
        when(col("_rank") * denominator >= col("_ranks") * numerator, col(value_col))
    )


def percentile_name(percent: float) -> str:
    """Return the report column name for a percentile, such as ``p95_ms`` or ``p99_9_ms``."""
    return f"p{percent:g}_ms".replace(".", "_")


def compute_median_durations(executions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``executions`` and ``median_ms`` per group, using the lower median for even counts."""
    ranked = with_ranks(
        build_histogram(executions, keys, "duration_ms"), keys, "duration_ms"
    )
    return ranked.groupBy(*keys).agg(
        F.sum("frequency").alias("executions"),
        percentile("duration_ms", 50).alias("median_ms"),
    )
