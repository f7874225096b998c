"""Commands that start a streaming job, or resume it from its checkpoint."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from runledger.cli import options
from runledger.sources.archive import Archive
from runledger.streaming import live_comparison, live_history, live_runs
from runledger.streaming.log_archive import (
    archive_log_files,
    follow_log_files,
    read_progress,
)
from runledger.streaming.runner import StreamOptions, await_termination


def register(subparsers) -> None:
    logs_parser = options.add_command(subparsers, "watch-logs", _watch_logs)
    logs_parser.add_argument("logs", help="the folder of the log files")
    logs_parser.add_argument(
        "--closed-files",
        action="store_true",
        help="files arrive complete, perhaps compressed",
    )
    options.add_archive_option(logs_parser)
    options.add_log_key_option(logs_parser)
    _add_trigger_options(logs_parser)

    def add_table_command(name: str, handler) -> ArgumentParser:
        parser = options.add_command(subparsers, name, handler)
        parser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="the data folder or archive to follow",
        )
        options.add_output_option(parser)
        _add_trigger_options(parser)
        return parser

    for name, handler in (
        ("watch-runs", _stream_run_summaries),
        ("watch-sessions", _stream_sessions),
        ("watch-completions", _stream_completions),
    ):
        add_table_command(name, handler).add_argument(
            "--lateness",
            help="expire state, and drop rows that are later than this, e.g. '1 day'",
        )
    alerts_parser = add_table_command("watch-regressions", _stream_regression_alerts)
    options.add_run_pair_options(alerts_parser)
    options.add_threshold_option(alerts_parser)
    options.add_run_pair_options(
        add_table_command("watch-results", _stream_result_mismatches)
    )
    add_table_command("watch-workload", _stream_workload)


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 seconds'; else catch up and stop",
    )
    parser.add_argument("--max-files", type=int, help="the most files per trigger")


def _get_stream_settings(arguments: Namespace) -> StreamOptions:
    return StreamOptions(
        arguments.every, arguments.max_files, getattr(arguments, "lateness", None)
    )


def _watch_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Archive log files as they arrive and grow."""
    archive = Archive.open(spark, arguments.archive)
    start_stream = archive_log_files if arguments.closed_files else follow_log_files
    await_termination(
        start_stream(
            archive,
            arguments.logs,
            _get_stream_settings(arguments),
            dict(arguments.key),
        )
    )
    if not arguments.closed_files:
        options.save_and_show(read_progress(archive), "log_progress")


def _stream_run_summaries(spark: SparkSession, arguments: Namespace) -> None:
    """Summarize each run in five-second windows."""
    await_termination(
        live_runs.start_run_summary(
            spark, arguments.data, arguments.output, _get_stream_settings(arguments)
        )
    )
    options.save_and_show(
        live_runs.read_run_summary(spark, arguments.output), "run_summary"
    )


def _stream_sessions(spark: SparkSession, arguments: Namespace) -> None:
    """Track simulated user sessions and detect stalls."""
    await_termination(
        live_runs.start_session_activity(
            spark, arguments.data, arguments.output, _get_stream_settings(arguments)
        )
    )
    options.save_and_show(
        live_runs.read_session_activity(spark, arguments.output), "session_activity"
    )


def _stream_completions(spark: SparkSession, arguments: Namespace) -> None:
    """Match query plans to results and flag plans with no result."""
    await_termination(
        live_history.start_completions(
            spark, arguments.data, arguments.output, _get_stream_settings(arguments)
        )
    )
    options.save_and_show(
        live_history.read_completions(spark, arguments.output), "completions"
    )


def _stream_regression_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Raise alerts on a candidate run's failed and slow executions."""
    pairs_df = options.pairs(spark, arguments)
    output_dir = arguments.output
    await_termination(
        live_comparison.start_regression_alerts(
            spark,
            arguments.data,
            pairs_df,
            output_dir,
            _get_stream_settings(arguments),
            arguments.threshold,
        )
    )
    options.save_and_show(live_comparison.read_alerts(spark, output_dir), "alerts")


def _stream_result_mismatches(spark: SparkSession, arguments: Namespace) -> None:
    """Count a candidate run's result rows that are absent from its baseline."""
    pairs_df = options.pairs(spark, arguments)
    await_termination(
        live_comparison.start_result_drift(
            spark,
            arguments.data,
            pairs_df,
            arguments.output,
            _get_stream_settings(arguments),
        )
    )
    options.save_and_show(
        live_comparison.read_drift(spark, arguments.output), "result_drift"
    )


def _stream_workload(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert incoming queries into a workload table."""
    await_termination(
        live_history.start_workload_upsert(
            spark, arguments.data, arguments.output, _get_stream_settings(arguments)
        )
    )
    options.save_and_show(
        live_history.read_workload(spark, arguments.output), "live_workload"
    )
