"""Built-in queries over query history and query files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs import suites, workloads
from runledger.operators import aggregate_use, extraction, traffic
from runledger.operators.extraction import INSTALLER, ReplayRules
from runledger.operators.history import get_recent_traffic
from runledger.plans.periods import AS_OF
from runledger.scratch import new_scratch_path
from runledger.sources.history import FolderSource, read_history, read_stored_history
from runledger.sources.tables import create_models_df, read_table, spread

CUSTOM_XMLA_MODELS = ("retail_orders",)
SUITE_RULES = ReplayRules(
    AS_OF,
    excluded_prefixes=("/* virtual query", " --"),
    condition="result_size > 0 AND elapsed_us <= 120 * 1000000",
)


def import_history(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the history tables and report which of them contain each query id."""
    return workloads.import_history(
        spark, FolderSource(folder), None, new_scratch_path(spark, "history")
    )


def extract_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the distinct replayable queries from the last 60 days for every configured model."""
    history = read_stored_history(spark, folder)
    models = read_table(spark, folder, "model_settings")
    return workloads.extract_workload(
        history, models, ReplayRules(AS_OF), new_scratch_path(spark, "extract")
    )


def extract_workload_installer(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the workload using the installer edition's rules, treating the folder as its namespace."""
    parent_dir, namespace = posixpath.split(str(folder).rstrip("/"))
    history = read_history(spark, FolderSource(parent_dir or "."), namespace)
    models = read_table(spark, folder, "model_settings")
    return workloads.extract_workload(
        history,
        models,
        ReplayRules(AS_OF, INSTALLER),
        new_scratch_path(spark, "extract"),
    )


def extract_workload_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Export all models' SQL queries and one model's XMLA queries to editable files, then read them back."""
    return workloads.extract_query_files(
        read_stored_history(spark, folder),
        read_table(spark, folder, "model_settings"),
        create_models_df(spark, CUSTOM_XMLA_MODELS),
        ReplayRules(AS_OF),
        new_scratch_path(spark, "extract"),
    )


def ingest_query_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the manually maintained query files and return the valid records, numbered and hashed."""
    files = spread(read_table(spark, folder, "query_files"))
    return workloads.ingest_query_files(
        files, new_scratch_path(spark, "ingest")
    ).workload


def assemble_replay_suite(spark: SparkSession, folder: str) -> DataFrame:
    """List manual queries, then extracted ones that returned rows within two minutes, deduplicated by text."""
    history = read_stored_history(spark, folder)
    models = read_table(spark, folder, "model_settings")
    files = spread(read_table(spark, folder, "query_files"))
    return suites.write_replay_suite(
        history, files, models, SUITE_RULES, new_scratch_path(spark, "suite")
    )


def hash_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog that maps SHA-256 and MD5 query hashes to query text."""
    return workloads.build_query_catalog(
        read_stored_history(spark, folder), new_scratch_path(spark, "catalog")
    )


def replayable_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual replayable history queries, for tracing a workload row back to its executions."""
    history = read_stored_history(spark, folder)
    models = read_table(spark, folder, "model_settings")
    return extraction.filter_replayable(history, models, ReplayRules(AS_OF)).select(
        "query_id",
        "cube_name",
        "project_id",
        "query_language",
        "query_hash",
        "planning_started",
        "elapsed_us",
        "result_size",
        "subquery_rows",
        "combinations",
        "any_aggregate",
    )


def replay_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Count history queries by the first rule that excludes them from the extracted workload."""
    history = read_stored_history(spark, folder)
    models = read_table(spark, folder, "model_settings")
    return extraction.explain_exclusions(history, models, ReplayRules(AS_OF))


def workload_per_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute workload metrics with every execution weighted equally, regardless of its subquery count."""
    history = read_stored_history(spark, folder)
    models = read_table(spark, folder, "model_settings")
    return extraction.summarize_per_execution(history, models, ReplayRules(AS_OF))


def aggregate_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the aggregate table hit rate and the resulting savings per model and day."""
    return aggregate_use.hit_rate(read_stored_history(spark, folder))


def aggregate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each model's 20 most expensive query texts that have never hit an aggregate table."""
    return aggregate_use.find_aggregate_candidates(read_stored_history(spark, folder))


def lost_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Find query texts whose aggregate table hit rate dropped sharply in the last 30 days."""
    return aggregate_use.find_hit_rate_drops(read_stored_history(spark, folder), AS_OF)


def aggregate_dependency_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group aggregate tables that share queries and should be retested together."""
    return aggregate_use.find_dependency_groups(read_stored_history(spark, folder))


def query_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Group user queries into templates by normalizing literals, whitespace and case."""
    return traffic.extract_query_templates(read_table(spark, folder, "queries"))


def workload_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Classify query texts as new, retired or continuing by comparing the last 30 days with the previous 30."""
    return traffic.compute_workload_drift(read_stored_history(spark, folder), AS_OF)


def workload_core_set(spark: SparkSession, folder: str) -> DataFrame:
    """Select the smallest set of query texts that covers 80% of each model's recent traffic."""
    return traffic.select_core_queries(
        get_recent_traffic(read_stored_history(spark, folder), AS_OF)
    )


def workload_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample 1,000 replay steps per model and language, weighted by production frequency."""
    return workloads.draw_workload_sample(
        read_stored_history(spark, folder),
        AS_OF,
        new_scratch_path(spark, "sample"),
        seed=seed,
    )


def production_load_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly arrivals, bursts and peak concurrency per model."""
    return traffic.compute_hourly_load(read_stored_history(spark, folder))
