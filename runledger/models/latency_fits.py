"""Least-squares fits of run speed and concurrency scaling over archived executions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
)

from runledger.schemas import SQL, SUCCEEDED
from runledger.scratch import stage
from runledger.sources.runs import RUN_KEY_COLUMNS, Runs


def fit_run_speed_effects(runs: Runs, iterations: int = 10) -> DataFrame:
    """Estimate each run's ``speed_factor``, controlling for query mix.

    A factor above 1 means slower than other runs of the same queries. Log duration is modelled as a query effect
    plus a run effect and fitted by alternating least squares on one row per query and run. Each iteration fits the
    query effects given the run effects, then the reverse.
    """
    query_run_stats = stage(
        runs.timed_successes("query_hash")
        .dropna()
        .groupBy(*RUN_KEY_COLUMNS, "query_hash")
        .agg(F.count("*").alias("count"), F.sum(log("duration_ms")).alias("log_total"))
    )
    count = col("count")
    log_total = col("log_total")
    executions = F.sum(count).alias("executions")
    query_window = Window.partitionBy("protocol", "query_hash")
    query_effect = F.sum(log_total - count * col("run_effect")).over(
        query_window
    ) / F.sum(count).over(query_window)
    run_effect = F.sum(log_total - count * col("query_effect")) / F.sum(count)

    effects = query_run_stats.groupBy(*RUN_KEY_COLUMNS).agg(
        executions, lit(0.0).alias("run_effect")
    )
    for _ in range(iterations):
        fitted = query_run_stats.join(stage(effects), list(RUN_KEY_COLUMNS)).withColumn(
            "query_effect", query_effect
        )
        effects = fitted.groupBy(*RUN_KEY_COLUMNS).agg(
            executions, run_effect.alias("run_effect")
        )
    return effects.select(
        *RUN_KEY_COLUMNS, "executions", exp("run_effect").alias("speed_factor")
    )


def fit_load_scaling(runs: Runs, projected_users: int = 500) -> DataFrame:
    """Fit a linear regression of duration on concurrent users for each SQL query observed at multiple load levels."""
    regression_columns = (col("duration_ms"), col("concurrent_users"))
    return (
        runs.of_protocol(SQL)
        .executions("model", "query_hash", "status", "concurrent_users", "duration_ms")
        .where(col("status") == SUCCEEDED)
        .dropna()
        .groupBy("model", "query_hash")
        .agg(
            F.count("*").alias("executions"),
            count_distinct("concurrent_users").alias("load_levels"),
            regr_intercept(*regression_columns).alias("intercept_ms"),
            regr_slope(*regression_columns).alias("ms_per_user"),
        )
        .where(col("load_levels") > 1)
        .withColumn(
            "projected_ms", col("intercept_ms") + col("ms_per_user") * projected_users
        )
    )
