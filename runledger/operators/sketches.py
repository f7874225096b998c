"""Approximate metrics from mergeable sketches, for archives and histories too large to aggregate exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from runledger.functions.digests import digest
from runledger.functions.times import epoch_day
from runledger.operators.history import LOOKBACK_DAYS, filter_successful, user_queries
from runledger.operators.ordered import number_rows
from runledger.operators.percentiles import REPORT_PERCENTILES, percentile_name
from runledger.schemas import USER_SERVICE
from runledger.scratch import checkpoint, stage
from runledger.sources.history import History
from runledger.sources.runs import Runs

# 2 ** 14 entries give the distinct-count sketches a standard error of about 0.8%.
_SKETCH_BITS = 14
# The error of a frequent-items sketch that tracks k items is at most this factor times total / k.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_latency_percentiles(
    runs: Runs,
    percentiles: Sequence[float] = REPORT_PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate latency percentiles per model and run, and per model across all runs (with a null ``run_id``)."""
    model_keys = ["protocol", "model"]
    estimates = percentile_approx(
        "duration_ms",
        [percent / 100 for percent in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        runs.executions("model", "duration_ms")
        .where(col("duration_ms").isNotNull())
        .groupingSets([[*model_keys, "run_id"], model_keys], *model_keys, "run_id")
        .agg(count("*").alias("executions"), estimates.alias("estimates"))
        .withColumns(
            {
                percentile_name(percent): col("estimates")[index]
                for index, percent in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def approx_distinct_queries(history: History, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Estimate distinct query counts per model, daily and over a trailing window of ``days`` ending on each day."""
    daily_sketches = (
        user_queries(
            filter_successful(history).where(
                queries_planned=col("planning_started").isNotNull()
            )
        )
        .groupBy("cube_name", epoch_day("planning_started").alias("day_number"))
        .agg(
            count("*").alias("num_queries"),
            hll_sketch_agg("query_hash", _SKETCH_BITS).alias("texts"),
        )
    )
    trailing_window = (
        Window.partitionBy("cube_name").orderBy("day_number").rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "cube_name",
        date_from_unix_date("day_number").alias("day"),
        "num_queries",
        hll_sketch_estimate("texts").alias("texts_today"),
        hll_sketch_estimate(hll_union_agg("texts").over(trailing_window)).alias(
            f"texts_{days}_days"
        ),
    )


def approx_frequent_queries(queries: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all query texts with at least ``min_share`` of their language's user queries, and none below half that.

    The count error is at most a fifth of ``min_share``, so a threshold at three quarters of it meets both guarantees.
    The sketches store hashes, and a second pass looks up the text of each frequent query.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, got {min_share}.")
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 5))
    k = math.ceil(2 / min_share)
    query_texts = queries.where(col("service") == USER_SERVICE).dropna(
        subset=["query_language", "query_text"]
    )
    query_texts = query_texts.select(
        "query_language", "query_text", digest("query_text").alias("query_hash")
    )
    top_k = call_function(
        "approx_top_k", col("query_hash"), lit(k), lit(max_items_tracked)
    )
    # Stage this small result so the planner knows its size and avoids shuffling the query texts for the join.
    frequent_hashes = stage(
        query_texts.groupBy("query_language")
        .agg(top_k.alias("top"), count("*").alias("language_total"))
        .select(
            "query_language",
            inline("top").alias("query_hash", "estimated_count"),
            "language_total",
        )
        .where(col("estimated_count") >= col("language_total") * (min_share * 3 / 4))
    )
    frequent_queries = query_texts.join(
        frequent_hashes, ["query_language", "query_hash"]
    )
    return frequent_queries.select(
        "query_language", "query_text", "estimated_count", "language_total"
    ).distinct()


def approx_result_overlap(details: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the row hash sets for every pair of SQL runs.

    A single scan builds one theta sketch per run. Only the sketches are joined, with one pair per output row.
    """
    sketches = checkpoint(
        details.where(col("row_hash").isNotNull())
        .groupBy("run_id")
        .agg(theta_sketch_agg(xxhash64("row_hash"), _SKETCH_BITS).alias("sketch"))
    )
    numbered = number_rows(sketches, "number", ["run_id"])
    sketches_a, sketches_b = (
        numbered.toDF(f"run_{side}", f"sketch_{side}", f"number_{side}")
        for side in "ab"
    )
    preceding_numbers = explode(sequence(lit(1), col("number_b") - 1))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_BITS)
    )
    return (
        sketches_b.where(col("number_b") > 1)
        .withColumn("number_a", preceding_numbers)
        .join(sketches_a, "number_a")
        .select(
            "run_a",
            "run_b",
            theta_sketch_estimate("sketch_a").alias("hashes_a"),
            theta_sketch_estimate("sketch_b").alias("hashes_b"),
            least(intersection_size / union_size, lit(1.0)).alias("overlap"),
        )
    )
