"""Mergeable quantile sketches of non-negative values, stored as rows of bucket counts (DDSketch; Masson et al., 2019).

Values are counted in geometrically growing buckets, so estimates are within 1% of the true quantile and each group
needs a few hundred rows regardless of its size. Merging sums the counts, so results do not depend on row order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Return each group's ``count`` per ``bucket``. Zeros go in the null bucket, and null values are skipped."""
    bucket = ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.where(value.isNotNull()).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups, or from a union of batches, into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value ``count`` and one nearest-rank quantile column per entry in ``probabilities``."""
    window = Window.partitionBy(*group_cols)
    cumulative_share = F.sum("count").over(
        window.orderBy(col("bucket").asc_nulls_first())
    ) / F.sum("count").over(window)
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    quantile_cols = (
        F.min(when(col("share") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return (
        sketches.withColumn("share", cumulative_share)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
