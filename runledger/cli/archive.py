"""Commands that populate or copy a run archive."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from runledger import filesystem
from runledger.cli import options
from runledger.functions.csv_format import BACKSLASH, DOUBLE_QUOTE
from runledger.jobs import archive_copies, log_loading, snapshots
from runledger.schemas import PROTOCOLS, SQL
from runledger.sources.archive import Archive
from runledger.sources.query_files import read_query_file
from runledger.sources.run_logs import read_log_lines
from runledger.sources.runs import Runs, read_runs


def register(subparsers) -> None:
    load_parser = options.add_command(subparsers, "archive-logs", _archive_logs)
    load_parser.add_argument("logs", nargs="+", help="log files or folders")
    options.add_archive_option(load_parser)
    load_parser.add_argument(
        "--protocols", nargs="+", choices=PROTOCOLS, default=PROTOCOLS
    )
    load_parser.add_argument(
        "--mode",
        choices=("add", "replace", "upsert"),
        default="add",
        help="add missing records, replace whole runs, or merge headers by key (%(default)s)",
    )
    options.add_log_key_option(load_parser)

    compact_parser = options.add_command(subparsers, "compact", _compact)
    compact_parser.add_argument("runs", nargs="+", metavar="RUN_ID")
    options.add_archive_option(compact_parser)

    snapshot_parser = options.add_command(subparsers, "snapshot", _take_snapshot)
    suite_group = snapshot_parser.add_mutually_exclusive_group(required=True)
    suite_group.add_argument(
        "--query-file", metavar="FILE", help="a CSV file of named queries"
    )
    suite_group.add_argument(
        "--query", nargs=2, action="append", metavar=("NAME", "SQL")
    )
    snapshot_parser.add_argument(
        "--header", action="store_true", help="the query file starts with a header"
    )
    snapshot_parser.add_argument(
        "--escape", choices=(DOUBLE_QUOTE, BACKSLASH), default=DOUBLE_QUOTE
    )
    snapshot_parser.add_argument(
        "--data",
        default=".",
        metavar="FOLDER",
        help="the data folder that holds --tables",
    )
    snapshot_parser.add_argument(
        "--tables",
        nargs="+",
        default=[],
        help="Parquet tables to offer beside the catalog's",
    )
    snapshot_parser.add_argument("--run-id", required=True)
    snapshot_parser.add_argument("--model", required=True)
    options.add_archive_option(snapshot_parser)
    options.add_redaction_options(snapshot_parser)

    upgrade_parser = options.add_command(subparsers, "upgrade-hashes", _upgrade_hashes)
    options.add_history_options(upgrade_parser)
    redact_parser = options.add_command(subparsers, "redact", _redact)
    options.add_redaction_options(redact_parser)
    export_parser = options.add_command(subparsers, "export-logs", _export_logs)
    options.add_redaction_options(export_parser)
    export_parser.add_argument(
        "--append", action="store_true", help="keep the lines of earlier exports"
    )
    for parser in (upgrade_parser, redact_parser, export_parser):
        options.add_archive_option(parser)
        parser.add_argument(
            "--runs", nargs="+", metavar="RUN_ID", help="only these runs"
        )
        options.add_output_option(parser)


def _archive_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Load run logs into an archive."""
    archive = Archive.open(spark, arguments.archive)
    lines_df = read_log_lines(spark, arguments.logs)
    parsed_logs = log_loading.parse_for_loading(
        lines_df, arguments.protocols, dict(arguments.key)
    )
    if arguments.mode == "replace":
        options.save_and_show(
            log_loading.replace_runs(archive, parsed_logs).where("origin <> 'kept'"),
            "loaded_runs",
        )
    elif arguments.mode == "upsert":
        options.save_and_show(
            log_loading.upsert_executions(archive, parsed_logs)
            .groupBy("action")
            .count(),
            "executions",
        )
    else:
        log_loading.insert_new_records(archive, parsed_logs, arguments.protocols)
    options.save_and_show(
        log_loading.runs_per_file(parsed_logs).orderBy("log_file", "first_line_no"),
        "runs_per_file",
    )


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact archived runs into fewer, larger files."""
    Archive.open(spark, arguments.archive).compact(arguments.runs)


def _take_snapshot(spark: SparkSession, arguments: Namespace) -> None:
    """Execute named SQL queries once and archive their hashed results as a run."""
    if arguments.query_file:
        query_file_df = read_query_file(
            spark,
            arguments.query_file,
            arguments.model,
            SQL,
            arguments.header,
            arguments.escape,
        )
        suite = list(snapshots.iter_named_queries(query_file_df))
    else:
        suite = [
            snapshots.NamedQuery(name, query_text)
            for name, query_text in arguments.query
        ]
    summary_df = snapshots.take_snapshot(
        Archive.open(spark, arguments.archive),
        suite,
        arguments.run_id,
        arguments.model,
        options.model_settings(spark, arguments),
        snapshots.create_sql_session(spark, arguments.data, arguments.tables),
    )
    options.save_and_show(summary_df.orderBy("position"), "snapshot")


def _read_runs_to_copy(spark: SparkSession, arguments: Namespace) -> Runs:
    filesystem.require_different_paths(spark, arguments.archive, arguments.output)
    return read_runs(spark, arguments.archive, arguments.runs)


def _upgrade_hashes(spark: SparkSession, arguments: Namespace) -> None:
    """Copy SQL runs into another archive with MD5 digests upgraded to SHA-256."""
    runs = _read_runs_to_copy(spark, arguments)
    queries_df = options.history(spark, arguments).queries
    options.save_and_show(
        archive_copies.upgrade_hashes(
            runs, queries_df, Archive.open(spark, arguments.output)
        ),
        "still_old",
    )


def _redact(spark: SparkSession, arguments: Namespace) -> None:
    """Write a redacted copy of the archived results for sharing."""
    runs = _read_runs_to_copy(spark, arguments)
    archive_copies.redact_results(
        runs, options.model_settings(spark, arguments), arguments.output
    )


def _export_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Export archived runs as log files."""
    runs = read_runs(spark, arguments.archive, arguments.runs)
    archive_copies.export_run_logs(
        runs,
        options.model_settings(spark, arguments),
        arguments.output,
        arguments.append,
    )
