"""The job that writes load-test reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.reports.latency import BandThresholds, run_summary
from runledger.operators.reports.timelines import concurrency_profile, throughput_series
from runledger.scratch import checkpoint
from runledger.session import run_concurrently
from runledger.sources.runs import RUN_KEY_COLUMNS, read_runs, with_staged_executions
from runledger.sources.split_table import PartitionedTable, rebalance_by_partition
from runledger.sources.tables import table_path

_REPORTED_COLUMNS = (
    "session_id",
    "query_name",
    "status",
    "duration_ms",
    "start_ms",
    "end_ms",
)


def write_run_reports(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    run_ids: Sequence[str] | None = None,
    bands: BandThresholds = BandThresholds(),
) -> DataFrame:
    """Write reports for the given archived runs (all by default), and return their summaries.

    The tables ``summary``, ``per_query``, ``throughput`` and ``active_sessions`` are partitioned by run.
    Only the partitions of the reported runs are overwritten.
    """
    runs = with_staged_executions(
        read_runs(spark, archive_dir, run_ids), *_REPORTED_COLUMNS
    )
    reported_runs = runs.headers().select(*RUN_KEY_COLUMNS)

    def write_report(
        name: str, build_report: Callable[[], DataFrame]
    ) -> PartitionedTable:
        report = checkpoint(rebalance_by_partition(build_report(), RUN_KEY_COLUMNS))
        table = PartitionedTable(
            spark, table_path(output_dir, name), report.schema, RUN_KEY_COLUMNS
        )
        table.replace(report, reported_runs)
        return table

    summary_table, *_ = run_concurrently(
        spark,
        partial(write_report, "summary", partial(run_summary, runs, bands=bands)),
        partial(
            write_report,
            "per_query",
            partial(run_summary, runs, per=["query_name"], bands=bands),
        ),
        partial(write_report, "throughput", partial(throughput_series, runs)),
        partial(write_report, "active_sessions", partial(concurrency_profile, runs)),
    )
    return summary_table.read_parts(reported_runs)
