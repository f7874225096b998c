"""Predefined estimates from data sketches, statistical fits and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.models import elapsed_time, failure_risk, latency_fits
from runledger.models.load_forecast import forecast_load
from runledger.models.workload_clusters import cluster_workload, write_representatives
from runledger.operators import sketches
from runledger.plans.periods import FORECAST_START, TRAINING_CUTOFF
from runledger.scratch import new_scratch_path
from runledger.sources.history import read_stored_history
from runledger.sources.runs import read_runs
from runledger.sources.tables import read_table


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the report's latency percentiles per model, for each run and across all runs."""
    return sketches.approx_latency_percentiles(read_runs(spark, folder))


def approx_distinct_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and rolling 60-day counts of distinct query texts per model."""
    return sketches.approx_distinct_queries(read_stored_history(spark, folder))


def approx_frequent_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Find query texts that account for about 0.5% or more of their language's traffic."""
    return sketches.approx_frequent_queries(read_table(spark, folder, "queries"))


def approx_result_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pairwise result similarity between SQL runs to help choose a baseline."""
    return sketches.approx_result_overlap(read_table(spark, folder, "sql_details"))


def run_speed_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each run's overall effect on latency, controlling for its query mix."""
    return latency_fits.fit_run_speed_effects(read_runs(spark, folder))


def load_scaling_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each SQL query's latency against concurrent users and extrapolate to 500 users."""
    return latency_fits.fit_load_scaling(read_runs(spark, folder))


def workload_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group production query texts into eight clusters and write their representatives as a small workload."""
    history = read_stored_history(spark, folder)
    clustered = cluster_workload(history)
    write_representatives(history, clustered, new_scratch_path(spark, "clusters"))
    return clustered


def elapsed_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted elapsed times for the last two weeks' queries, training on earlier history."""
    history = read_stored_history(spark, folder)
    return elapsed_time.train_and_evaluate(
        history, TRAINING_CUTOFF, new_scratch_path(spark, "model")
    ).predictions


def failure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return outcomes and predicted failure risk for the last two weeks' queries, training on earlier history."""
    history = read_stored_history(spark, folder)
    return failure_risk.train_and_evaluate(
        history, TRAINING_CUTOFF, new_scratch_path(spark, "model")
    ).predictions


def load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast hourly arrivals per model for the last week, training on earlier history."""
    return forecast_load(
        read_stored_history(spark, folder),
        FORECAST_START,
        new_scratch_path(spark, "forecast"),
    ).predictions
