"""Release gate jobs that compare runs and produce a pass/fail verdict."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runledger.jobs.log_loading import overwrite_runs, parse_for_loading
from runledger.operators.compare import counts, latency, results, statuses
from runledger.operators.compare.differences import rank_findings
from runledger.operators.compare.latency import DEFAULT_THRESHOLD_PCT
from runledger.operators.compare.pairs import (
    collect_compared_run_ids,
    create_single_pair_df,
)
from runledger.operators.compare.verdict import build_regression_verdict, with_messages
from runledger.operators.ordered import sort_globally
from runledger.operators.relational import union_all
from runledger.schemas import PROTOCOLS, SQL
from runledger.scratch import stage
from runledger.sources.archive import Archive
from runledger.sources.runs import read_runs
from runledger.sources.tables import write_table


def compare_runs(
    spark: SparkSession,
    archive_dir: str,
    protocol: str,
    run_a: str,
    run_b: str,
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the regression verdict for two archived runs, with a message per check. Only those runs are read."""
    runs = read_runs(spark, archive_dir, [run_a, run_b])
    return with_messages(
        build_regression_verdict(
            runs,
            create_single_pair_df(spark, protocol, run_a, run_b),
            protocol,
            threshold,
        )
    )


def list_differences(
    spark: SparkSession,
    archive_dir: str,
    protocol: str,
    run_a: str,
    run_b: str,
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> dict[str, DataFrame]:
    """Return the detail rows for the checks in ``compare_runs``, keyed by table name."""
    runs = read_runs(spark, archive_dir, [run_a, run_b])
    pair = create_single_pair_df(spark, protocol, run_a, run_b)
    if protocol == SQL:
        result_changes = results.diff_rows(runs.sql_details, pair)
        latency_changes = latency.find_latency_changes(
            runs.sql_headers, pair, threshold
        )
    else:
        result_changes = results.diff_responses(runs.xmla_responses, pair)
        latency_changes = latency.find_session_latency_changes(
            runs.xmla_headers, pair, threshold
        )
    return {
        "failed_queries": statuses.failed_queries(runs, pair),
        "status_changes": statuses.diff_statuses(runs, pair),
        "record_counts": counts.check_count_parity(runs, pair),
        "result_changes": result_changes,
        "latency_changes": latency.sort_by_change_magnitude(latency_changes),
    }


def write_differences(
    archive_dir: str,
    pairs: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Write the detail rows for failed checks on archived runs to ``differences``, sorted by pair, check and position."""
    differences = rank_findings(
        read_runs(pairs.sparkSession, archive_dir, collect_compared_run_ids(pairs)),
        pairs,
        threshold,
    )
    return write_table(
        sort_globally(differences, ["pair_id", "check_name", "position", "detail"]),
        output_dir,
        "differences",
    )


def archive_and_compare_runs(
    lines: DataFrame,
    pairs: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD_PCT,
    keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Archive logs of both protocols in ``output_dir``, and write the ``verdict`` for each pair found in the logs.

    A pair is compared only if both of its runs have a record. The logged runs overwrite any with the same ids in
    ``output_dir``, so only the given logs are evaluated and the job is idempotent.
    """
    archive = Archive.open(lines.sparkSession, output_dir)
    logged_runs = overwrite_runs(archive, parse_for_loading(lines, keys=keys))
    for side in ("run_a", "run_b"):
        pairs = pairs.join(
            logged_runs.withColumnRenamed("run_id", side),
            ["protocol", side],
            "left_semi",
        )
    pairs = stage(pairs)
    runs = archive.runs(collect_compared_run_ids(pairs))
    verdicts = union_all(
        build_regression_verdict(runs, pairs, protocol, threshold).withColumn(
            "protocol", lit(protocol)
        )
        for protocol in PROTOCOLS
    )
    return write_table(with_messages(verdicts), output_dir, "verdict")
