"""Commands that compare, report on and query runs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from runledger.cli import options
from runledger.jobs import release_gate, suites
from runledger.jobs.log_loading import register_views
from runledger.jobs.reports import write_run_reports
from runledger.operators import log_inspection
from runledger.operators.compare.pairs import collect_compared_run_ids
from runledger.operators.log_records import parse_lines
from runledger.operators.reports.latency import BandThresholds
from runledger.plans.catalog import discover_queries
from runledger.schemas import PROTOCOLS
from runledger.sources.archive import Archive
from runledger.sources.run_logs import read_log_lines
from runledger.sources.runs import read_runs

EXIT_CHECKS_FAILED = 3

_LOG_VIEWS = {
    "health": log_inspection.file_health,
    "keys": log_inspection.key_usage,
    "runs": lambda lines_df, log_keys: log_inspection.list_run_ids(
        lines_df, log_keys.get("run_id", "run_id")
    ),
    "errors": log_inspection.error_traces,
    "messages": lambda lines_df, _: log_inspection.truncate_payloads(lines_df),
    "lines": parse_lines,
}


def register(subparsers) -> None:
    compare_parser = options.add_command(subparsers, "compare", _compare)
    compare_parser.add_argument("protocol", choices=PROTOCOLS)
    compare_parser.add_argument("baseline")
    compare_parser.add_argument("candidate")
    options.add_archive_option(compare_parser)
    options.add_threshold_option(compare_parser)
    compare_parser.add_argument(
        "--differences",
        metavar="FOLDER",
        help="also store and show the rows behind the checks",
    )

    gate_parser = options.add_command(subparsers, "gate", _run_release_gate)
    gate_parser.add_argument("logs", nargs="+", help="log files or folders")
    options.add_run_pair_options(gate_parser)
    options.add_threshold_option(gate_parser)
    options.add_log_key_option(gate_parser)
    options.add_output_option(gate_parser)

    report_parser = options.add_command(subparsers, "report", _write_report)
    options.add_archive_option(report_parser)
    report_parser.add_argument(
        "--runs", nargs="+", metavar="RUN_ID", help="only these runs"
    )
    report_parser.add_argument(
        "--bands",
        nargs=2,
        type=int,
        default=[],
        metavar="MS",
        help="the bounds of the medium band",
    )
    options.add_output_option(report_parser)

    inspect_parser = options.add_command(subparsers, "inspect-logs", _inspect_logs)
    inspect_parser.add_argument("view", choices=_LOG_VIEWS)
    inspect_parser.add_argument("logs", nargs="+", help="log files or folders")
    options.add_log_key_option(inspect_parser)
    options.add_output_option(inspect_parser, required=False)

    differences_parser = options.add_command(
        subparsers, "differences", _write_differences
    )
    retest_parser = options.add_command(
        subparsers, "retest-workload", _write_retest_workload
    )
    options.add_history_options(retest_parser)
    options.add_query_file_options(retest_parser)
    for parser in (differences_parser, retest_parser):
        options.add_archive_option(parser)
        options.add_run_pair_options(parser)
        options.add_threshold_option(parser)
        options.add_output_option(parser)

    query_parser = options.add_command(subparsers, "query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="a data folder or an archive"
    )
    options.add_output_option(query_parser, required=False)

    sql_parser = options.add_command(subparsers, "sql", _run_sql)
    sql_parser.add_argument("statement")
    options.add_archive_option(sql_parser)
    options.add_output_option(sql_parser, required=False)


def _print_verdict(verdict_df: DataFrame, expected_pair_count: int) -> int:
    """Print every check and return the exit code. A pair with no check results counts as a failure."""
    checks = verdict_df.orderBy("pair_id", "check_name").collect()
    for check in checks:
        print(
            f"pair {check.pair_id}  {'pass' if check.passed else 'FAIL'}  {check.check_name}: {check.message}"
        )
    missing_pair_count = expected_pair_count - len({check.pair_id for check in checks})
    if missing_pair_count:
        print(
            f"FAIL  {missing_pair_count} of {expected_pair_count} pairs name a run that has no records."
        )
    return (
        0
        if checks and not missing_pair_count and all(check.passed for check in checks)
        else EXIT_CHECKS_FAILED
    )


def _compare(spark: SparkSession, arguments: Namespace) -> int:
    """Check an archived candidate run against its baseline."""
    pair = (arguments.protocol, arguments.baseline, arguments.candidate)
    if arguments.differences:
        for name, diff_df in release_gate.list_differences(
            spark, arguments.archive, *pair, arguments.threshold
        ).items():
            options.save_and_show(diff_df, name, arguments.differences)
    return _print_verdict(
        release_gate.compare_runs(spark, arguments.archive, *pair, arguments.threshold),
        1,
    )


def _write_differences(spark: SparkSession, arguments: Namespace) -> None:
    """Write the differences that caused checks on archived runs to fail, largest first."""
    pairs_df = options.pairs(spark, arguments)
    diff_df = release_gate.write_differences(
        arguments.archive, pairs_df, arguments.output, arguments.threshold
    )
    options.save_and_show(
        diff_df.orderBy("pair_id", "check_name", "position"), "differences"
    )


def _write_retest_workload(spark: SparkSession, arguments: Namespace) -> None:
    """Export the queries that failed comparison to query files."""
    pairs_df = options.pairs(spark, arguments)
    query_files_df = options.query_files(spark, arguments)
    runs = read_runs(spark, arguments.archive, collect_compared_run_ids(pairs_df))
    queries_df = options.history(spark, arguments).queries
    retests_df = suites.write_retests(
        runs,
        pairs_df,
        queries_df,
        query_files_df,
        arguments.output,
        arguments.threshold,
    )
    options.save_and_show(
        retests_df.where("query_text IS NULL"), "queries_without_text"
    )


def _run_release_gate(spark: SparkSession, arguments: Namespace) -> int:
    """Archive logs and run regression checks on the given run pairs."""
    lines_df = read_log_lines(spark, arguments.logs)
    pairs_df = options.pairs(spark, arguments)
    verdict_df = release_gate.archive_and_compare_runs(
        lines_df, pairs_df, arguments.output, arguments.threshold, dict(arguments.key)
    )
    return _print_verdict(verdict_df, pairs_df.count())


def _write_report(spark: SparkSession, arguments: Namespace) -> None:
    """Write the load-test report for archived runs."""
    summary_df = write_run_reports(
        spark,
        arguments.archive,
        arguments.output,
        arguments.runs,
        BandThresholds(*arguments.bands),
    )
    options.save_and_show(summary_df, "summary")


def _inspect_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Inspect log files without archiving them."""
    view_df = _LOG_VIEWS[arguments.view](
        read_log_lines(spark, arguments.logs), dict(arguments.key)
    )
    options.save_and_show(view_df, f"log_{arguments.view}", arguments.output)


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query."""
    options.save_and_show(
        discover_queries()[arguments.name](spark, arguments.data),
        arguments.name,
        arguments.output,
    )


def _run_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run Spark SQL on an archive's tables and its sql_joined view."""
    register_views(Archive(spark, arguments.archive))
    options.save_and_show(spark.sql(arguments.statement), "result", arguments.output)
