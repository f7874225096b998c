"""Predefined report metrics for every archived run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.reports import write_run_reports
from runledger.models.phases import detect_latency_phases
from runledger.operators.reports import errors, latency, sessions, timelines
from runledger.scratch import new_scratch_path
from runledger.sources.runs import read_runs


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's report and return its totals, request rate, percentiles and latency bands."""
    return write_run_reports(spark, folder, new_scratch_path(spark, "report"))


def latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact response-time statistics per query name and per run."""
    return latency.latency_stats(read_runs(spark, folder))


def latency_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count each query's fast, medium, slow and failed executions."""
    return latency.count_by_latency_band(read_runs(spark, folder))


def latency_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find executions that far exceed their query's typical latency in the same run."""
    return latency.find_latency_outliers(read_runs(spark, folder))


def latency_under_load(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize latency and failures by the number of in-flight queries on the server."""
    return latency.summarize_latency_by_load(read_runs(spark, folder))


def load_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Determine how many concurrent users each SQL test sustained with p95 latency under 6 s and a low failure rate."""
    return latency.evaluate_load_capacity(read_runs(spark, folder))


def latency_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each run's latency phases, such as warm-up, steady state and saturation."""
    return detect_latency_phases(read_runs(spark, folder))


def throughput_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a time series of completions, failures and latency for each run."""
    return timelines.throughput_series(read_runs(spark, folder))


def concurrency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build a time series of peak active simulated users for each run."""
    return timelines.concurrency_profile(read_runs(spark, folder))


def arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build a time series of simulated user arrivals for each run."""
    return timelines.build_arrival_profile(read_runs(spark, folder))


def session_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each simulated user's steps, busy time, pauses and first failure."""
    return sessions.summarize_sessions(read_runs(spark, folder))


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's errors by message pattern, with their impact and an example."""
    return errors.summarize_errors(read_runs(spark, folder))
