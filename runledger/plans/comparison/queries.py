"""Predefined comparisons for the pairs in ``run_pairs``, across all runs, and against production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs import release_gate, suites
from runledger.models.explanations import explain_regressions
from runledger.operators import replay_fidelity, stability
from runledger.operators.compare import counts, latency, results, statuses
from runledger.operators.compare.latency import DEFAULT_THRESHOLD_PCT
from runledger.operators.compare.pairs import collect_compared_run_ids
from runledger.operators.compare.verdict import build_regression_verdict
from runledger.plans.periods import AS_OF
from runledger.schemas import SQL, XMLA
from runledger.scratch import new_scratch_path
from runledger.sources.history import read_stored_history
from runledger.sources.runs import Runs, read_runs
from runledger.sources.tables import read_table, spread


def _load_runs_and_pairs(spark: SparkSession, folder: str) -> tuple[Runs, DataFrame]:
    """Load the runs referenced by ``run_pairs`` and return them with the pairs."""
    pairs = read_table(spark, folder, "run_pairs")
    return read_runs(spark, folder, collect_compared_run_ids(pairs)), pairs


def sql_regression_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Run seven checks per SQL pair: failures, statuses, three record counts, result rows and latency."""
    return build_regression_verdict(*_load_runs_and_pairs(spark, folder), SQL)


def xmla_regression_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Run six checks per XMLA pair: failures, statuses, two record counts, responses and latency."""
    return build_regression_verdict(*_load_runs_and_pairs(spark, folder), XMLA)


def run_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences that caused each pair's failed checks, largest first."""
    return release_gate.write_differences(
        folder,
        read_table(spark, folder, "run_pairs"),
        new_scratch_path(spark, "compare"),
    )


def retest_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queries that caused each pair to fail, with their texts, for replay after a fix."""
    queries = read_stored_history(spark, folder).queries
    query_files = spread(read_table(spark, folder, "query_files"))
    return suites.write_retests(
        *_load_runs_and_pairs(spark, folder),
        queries,
        query_files,
        new_scratch_path(spark, "retest"),
    )


def result_history(spark: SparkSession, folder: str) -> DataFrame:
    """Track where each query's result changed or reverted across runs."""
    return stability.build_result_history(read_runs(spark, folder))


def failed_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed executions from both runs of each pair."""
    return statuses.failed_queries(*_load_runs_and_pairs(spark, folder))


def status_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find queries that changed status or are missing from one run."""
    return statuses.diff_statuses(*_load_runs_and_pairs(spark, folder))


def count_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per table, run and model, and check whether the two runs match."""
    return counts.check_count_parity(*_load_runs_and_pairs(spark, folder))


def row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find SQL result rows returned by only one run of a pair."""
    runs, pairs = _load_runs_and_pairs(spark, folder)
    return results.diff_rows(runs.sql_details, pairs)


def row_diff_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query's SQL result rows whose occurrence counts differ between the two runs."""
    runs, pairs = _load_runs_and_pairs(spark, folder)
    return results.diff_rows_strict(runs.sql_details, pairs)


def detect_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Identify XMLA runs that lack usable body hashes."""
    return results.detect_redaction(
        read_table(spark, folder, "xmla_responses"),
        read_table(spark, folder, "run_pairs"),
    )


def response_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find XMLA responses present in only one run of a pair."""
    runs, pairs = _load_runs_and_pairs(spark, folder)
    return results.diff_responses(runs.xmla_responses, pairs)


def response_cell_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find changed cells in unredacted XMLA responses."""
    runs, pairs = _load_runs_and_pairs(spark, folder)
    return results.diff_response_cells(runs.xmla_responses, pairs)


def latest_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest SQL execution per run, test, model, query and concurrency level."""
    latest = latency.get_latest_executions(read_runs(spark, folder).sql_headers)
    return latest.withColumnsRenamed(
        {"model": "model_name", "source_query_id": "query_id"}
    ).select(
        "run_key",
        "run_id",
        "test_name",
        "model_name",
        "query_hash",
        "concurrent_users",
        "query_name",
        "query_id",
        "status",
        "duration_ms",
    )


def latency_regression(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Find SQL queries whose latest duration changed by the threshold, largest change first."""
    runs, pairs = _load_runs_and_pairs(spark, folder)
    return latency.sort_by_change_magnitude(
        latency.find_latency_changes(runs.sql_headers, pairs, threshold)
    )


def session_latency_regression(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Find XMLA queries whose duration changed by the threshold for a simulated user, largest change first."""
    runs, pairs = _load_runs_and_pairs(spark, folder)
    return latency.sort_by_change_magnitude(
        latency.find_session_latency_changes(runs.xmla_headers, pairs, threshold)
    )


def matched_load_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the median SQL latency of both runs for the same test and concurrency level."""
    return latency.compare_latency_at_matched_load(*_load_runs_and_pairs(spark, folder))


def latency_shift_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test each query for a statistically significant latency shift."""
    return latency.latency_shift_test(*_load_runs_and_pairs(spark, folder))


def regression_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the models, tests, load levels and warehouse tables where a candidate's regressions are concentrated."""
    runs, pairs = _load_runs_and_pairs(spark, folder)
    return explain_regressions(runs, read_table(spark, folder, "subqueries"), pairs)


def unstable_results(spark: SparkSession, folder: str) -> DataFrame:
    """Find SQL queries whose results vary within a single run."""
    return stability.find_unstable_results(read_table(spark, folder, "sql_details"))


def flaky_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each query that ever failed as broken, flaky or recovered."""
    return stability.flaky_queries(read_runs(spark, folder))


def latency_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each query's median latency per run and flag its first regression."""
    return stability.compute_latency_trend(read_runs(spark, folder))


def replay_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of recent production traffic covered by each run."""
    return replay_fidelity.compute_replay_coverage(
        read_stored_history(spark, folder), read_runs(spark, folder), AS_OF
    )


def untested_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Find recent production queries that no run has replayed, so they can be added to the workload."""
    return replay_fidelity.find_untested_queries(
        read_stored_history(spark, folder), read_runs(spark, folder), AS_OF
    )


def replay_vs_production(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each replayed query's test latency with its production latency."""
    return replay_fidelity.compare_replay_to_production(
        read_stored_history(spark, folder), read_runs(spark, folder)
    )
