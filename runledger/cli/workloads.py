"""Commands that process query history and query files."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from runledger.cli import options
from runledger.jobs import suites, workloads
from runledger.models import elapsed_time, failure_risk
from runledger.models.load_forecast import forecast_load
from runledger.models.workload_clusters import cluster_workload, write_representatives
from runledger.operators.extraction import EDITIONS, ReplayRules
from runledger.operators.history import LOOKBACK_DAYS
from runledger.sources.run_logs import read_log_lines
from runledger.sources.tables import create_models_df


def register(subparsers) -> None:
    def add_history_command(name: str, handler) -> ArgumentParser:
        parser = options.add_command(subparsers, name, handler)
        options.add_history_options(parser)
        options.add_output_option(parser)
        return parser

    add_history_command("import-history", _import_history)

    bucket_parser = options.add_command(subparsers, "bucket-history", _bucket_history)
    options.add_history_options(bucket_parser)
    bucket_parser.add_argument(
        "--into",
        required=True,
        metavar="NAMESPACE",
        help="an existing namespace of the catalog",
    )
    bucket_parser.add_argument(
        "--buckets",
        type=int,
        required=True,
        help="about one per 256 MB of the queries table",
    )

    extract_parser = add_history_command("extract-workload", _extract_workload)
    extract_parser.add_argument("--models", nargs="+", required=True, metavar="MODEL")
    _add_replay_rule_options(extract_parser)

    export_parser = add_history_command("extract-query-files", _extract_query_files)
    export_parser.add_argument(
        "--sql-models", nargs="*", required=True, metavar="MODEL"
    )
    export_parser.add_argument(
        "--xmla-models", nargs="*", required=True, metavar="MODEL"
    )
    _add_replay_rule_options(export_parser)

    ingest_parser = options.add_command(
        subparsers, "ingest-query-files", _ingest_query_files
    )
    options.add_query_file_options(ingest_parser)
    options.add_output_option(ingest_parser)

    assemble_parser = add_history_command("assemble-suite", _assemble_suite)
    options.add_query_file_options(assemble_parser)
    assemble_parser.add_argument("--models", nargs="+", required=True, metavar="MODEL")
    _add_replay_rule_options(assemble_parser)

    recover_parser = options.add_command(
        subparsers, "workload-from-logs", _workload_from_logs
    )
    recover_parser.add_argument("logs", nargs="+", help="log files or folders")
    options.add_log_key_option(recover_parser)
    options.add_output_option(recover_parser)

    add_history_command("hash-queries", _hash_queries)

    sample_parser = add_history_command("sample-workload", _sample_workload)
    _add_lookback_options(sample_parser)
    sample_parser.add_argument(
        "--slots",
        type=int,
        default=1_000,
        help="steps per model and language (%(default)s)",
    )
    sample_parser.add_argument("--seed", type=int, default=0)

    cluster_parser = add_history_command("cluster-workload", _cluster_workload)
    cluster_parser.add_argument("--clusters", type=int, default=8)

    for name, handler in (
        ("train-elapsed-time", _train_elapsed_time_model),
        ("train-failure-risk", _train_failure_risk_model),
        ("forecast-load", _forecast),
    ):
        options.add_time_option(
            add_history_command(name, handler),
            "--cutoff",
            "the end of the training period",
            required=True,
        )


def _add_lookback_options(parser: ArgumentParser) -> None:
    options.add_time_option(parser, "--as-of", "the time to look back from (now)")
    parser.add_argument(
        "--days",
        type=int,
        default=LOOKBACK_DAYS,
        help="how far to look back (%(default)s)",
    )


def _add_replay_rule_options(parser: ArgumentParser) -> None:
    _add_lookback_options(parser)
    parser.add_argument(
        "--edition",
        choices=EDITIONS,
        default="standard",
        help="the server's edition (%(default)s)",
    )
    parser.add_argument(
        "--min-count",
        type=int,
        default=1,
        help="the least num_times to extract (%(default)s)",
    )
    parser.add_argument(
        "--exclude-prefix",
        action="append",
        default=[],
        help="leave out texts that start like this",
    )
    parser.add_argument(
        "--where",
        default="true",
        metavar="SQL",
        help="a further condition on the history's columns",
    )


def _build_replay_rules(arguments: Namespace) -> ReplayRules:
    custom_filters = {
        "excluded_prefixes": tuple(arguments.exclude_prefix),
        "condition": arguments.where,
    }
    return ReplayRules(
        arguments.as_of,
        EDITIONS[arguments.edition],
        arguments.days,
        arguments.min_count,
        **custom_filters,
    )


def _import_history(spark: SparkSession, arguments: Namespace) -> None:
    """Copy the server's history tables into a data folder."""
    source = options.get_history_source(arguments)
    reconciled_df = workloads.import_history(
        spark, source, arguments.namespace, arguments.output
    )
    options.save_and_show(reconciled_df.groupBy("state").count(), "queries_by_state")


def _bucket_history(spark: SparkSession, arguments: Namespace) -> None:
    """Copy the history tables into the Spark catalog, bucketed for shuffle-free joins."""
    workloads.bucket_history(
        options.history(spark, arguments), arguments.into, arguments.buckets
    )


def _extract_workload(spark: SparkSession, arguments: Namespace) -> None:
    """Extract one workload per model and protocol from recent query history."""
    history = options.history(spark, arguments)
    models_df = create_models_df(spark, arguments.models)
    workload_df = workloads.extract_workload(
        history, models_df, _build_replay_rules(arguments), arguments.output
    )
    options.save_and_show(
        workload_df.groupBy("cube_name", "query_language").count(), "extracted_queries"
    )


def _extract_query_files(spark: SparkSession, arguments: Namespace) -> None:
    """Extract queries from recent history into editable CSV query files."""
    model_dfs = create_models_df(spark, arguments.sql_models), create_models_df(
        spark, arguments.xmla_models
    )
    history = options.history(spark, arguments)
    exported_df = workloads.extract_query_files(
        history, *model_dfs, _build_replay_rules(arguments), arguments.output
    )
    options.save_and_show(
        exported_df.groupBy("model", "protocol").count(), "written_queries"
    )


def _ingest_query_files(spark: SparkSession, arguments: Namespace) -> None:
    """Validate manually maintained query files and save them as a workload."""
    query_files_df = options.query_files(spark, arguments)
    ingest_result = workloads.ingest_query_files(query_files_df, arguments.output)
    options.save_and_show(
        ingest_result.workload.groupBy("model", "protocol").count(), "accepted_queries"
    )
    options.save_and_show(ingest_result.rejected, "rejected_records")


def _assemble_suite(spark: SparkSession, arguments: Namespace) -> None:
    """Merge manually maintained query files and queries from history into one replay suite per model and protocol."""
    history = options.history(spark, arguments)
    query_files_df = options.query_files(spark, arguments)
    models_df = create_models_df(spark, arguments.models)
    suite_df = suites.write_replay_suite(
        history,
        query_files_df,
        models_df,
        _build_replay_rules(arguments),
        arguments.output,
    )
    options.save_and_show(
        suite_df.groupBy("model", "protocol", "origin").count(), "suite_queries"
    )


def _workload_from_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Reconstruct each run's query files from the query text in its logs."""
    lines_df = read_log_lines(spark, arguments.logs)
    queries_df = suites.write_logged_workloads(
        lines_df, arguments.output, dict(arguments.key)
    )
    options.save_and_show(
        queries_df.where("query_text IS NULL").orderBy("protocol", "run_id"),
        "queries_without_text",
    )


def _hash_queries(spark: SparkSession, arguments: Namespace) -> None:
    """Build the catalog that maps query hashes to query text."""
    options.save_and_show(
        workloads.build_query_catalog(
            options.history(spark, arguments), arguments.output
        ),
        "query_catalog",
    )


def _sample_workload(spark: SparkSession, arguments: Namespace) -> None:
    """Sample a replay workload weighted by production query frequency."""
    history = options.history(spark, arguments)
    sample_df = workloads.draw_workload_sample(
        history,
        arguments.as_of,
        arguments.output,
        arguments.slots,
        arguments.seed,
        arguments.days,
    )
    options.save_and_show(sample_df.orderBy("slots", ascending=False), "most_drawn")


def _cluster_workload(spark: SparkSession, arguments: Namespace) -> None:
    """Cluster similar queries and select one representative per cluster."""
    history = options.history(spark, arguments)
    representatives_df = write_representatives(
        history, cluster_workload(history, arguments.clusters), arguments.output
    )
    options.save_and_show(representatives_df, "representative_workload")


def _train_elapsed_time_model(spark: SparkSession, arguments: Namespace) -> None:
    """Train an elapsed-time model and evaluate it on queries after the cutoff."""
    training_result = elapsed_time.train_and_evaluate(
        options.history(spark, arguments), arguments.cutoff, arguments.output
    )
    options.save_and_show(training_result.quality, "elapsed_time_quality")


def _train_failure_risk_model(spark: SparkSession, arguments: Namespace) -> None:
    """Train a failure-risk model and evaluate it on queries after the cutoff."""
    training_result = failure_risk.train_and_evaluate(
        options.history(spark, arguments), arguments.cutoff, arguments.output
    )
    options.save_and_show(training_result.quality, "failure_risk_quality")


def _forecast(spark: SparkSession, arguments: Namespace) -> None:
    """Forecast hourly query volume for the week after the cutoff."""
    forecast = forecast_load(
        options.history(spark, arguments), arguments.cutoff, arguments.output
    )
    options.save_and_show(forecast.quality, "load_forecast_quality")
