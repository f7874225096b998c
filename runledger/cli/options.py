"""Shared CLI options and output helpers."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.compare.latency import DEFAULT_THRESHOLD_PCT
from runledger.operators.compare.pairs import create_pairs_df
from runledger.schemas import TABLES
from runledger.sources.history import (
    CatalogSource,
    DatabaseSource,
    FolderSource,
    History,
    HistorySource,
    read_history,
)
from runledger.sources.query_files import read_file_settings, read_query_files
from runledger.sources.tables import read_table, create_local_df, write_table

# Read database credentials from the environment because command-line arguments are visible to other users.
_JDBC_CREDENTIAL_ENV_VARS = {
    "user": "RUNLEDGER_JDBC_USER",
    "password": "RUNLEDGER_JDBC_PASSWORD",
}
_MAX_DISPLAY_ROWS = 50


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], int | None]
) -> ArgumentParser:
    """Register a subcommand that calls ``handler``, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_output_option(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--output",
        required=required,
        metavar="FOLDER",
        help="where to store the result",
    )


def add_archive_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", required=True, metavar="FOLDER", help="the run archive"
    )


def add_threshold_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD_PCT,
        help="latency change in percent (%(default)s)",
    )


def add_time_option(
    parser: ArgumentParser, flag: str, description: str, required: bool = False
) -> None:
    parser.add_argument(
        flag,
        type=datetime.fromisoformat,
        required=required,
        default=datetime.now(timezone.utc),
        metavar="TIME",
        help=f"{description}, in ISO format and in UTC unless it has a zone",
    )


def add_log_key_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--key",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "KEY"),
        help="a column logged under another key",
    )


def add_history_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--history", metavar="FOLDER", help="read query history from a data folder"
    )
    source_group.add_argument("--catalog", help="read it from a Spark catalog")
    source_group.add_argument(
        "--jdbc-url",
        help=f"read it from a database, as {' with '.join(_JDBC_CREDENTIAL_ENV_VARS.values())}",
    )
    parser.add_argument(
        "--namespace", help="the subfolder or schema that holds the history tables"
    )


def get_history_source(arguments: Namespace) -> HistorySource:
    if arguments.jdbc_url:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _JDBC_CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return DatabaseSource(arguments.jdbc_url, credentials)
    return (
        CatalogSource(arguments.catalog)
        if arguments.catalog
        else FolderSource(arguments.history)
    )


def history(spark: SparkSession, arguments: Namespace) -> History:
    return read_history(spark, get_history_source(arguments), arguments.namespace)


def add_query_file_options(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="a folder of hand-kept .csv query files")
    parser.add_argument(
        "--file-settings",
        required=True,
        metavar="FILE",
        help="JSON lines, one for each file",
    )


def query_files(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return read_query_files(
        spark, arguments.folder, read_file_settings(spark, arguments.file_settings)
    )


def add_redaction_options(parser: ArgumentParser) -> None:
    policy_group = parser.add_mutually_exclusive_group()
    policy_group.add_argument(
        "--settings",
        metavar="FOLDER",
        help="a data folder whose model_settings say what to redact",
    )
    policy_group.add_argument(
        "--unredacted",
        nargs="+",
        default=[],
        metavar="MODEL",
        help="models whose values may be shown",
    )


def model_settings(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.settings:
        return read_table(spark, arguments.settings, "model_settings")
    return create_local_df(
        spark,
        [(model, False) for model in arguments.unredacted],
        TABLES["model_settings"],
    )


def add_run_pair_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--pair",
        nargs=3,
        action="append",
        metavar=("PROTOCOL", "BASELINE", "CANDIDATE"),
        help="two runs to compare",
    )
    source_group.add_argument(
        "--pairs-from",
        metavar="FOLDER",
        help="a data folder whose run_pairs are to be compared",
    )


def pairs(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return (
        create_pairs_df(spark, arguments.pair)
        if arguments.pair
        else read_table(spark, arguments.pairs_from, "run_pairs")
    )


def save_and_show(df: DataFrame, name: str, output_dir: str | None = None) -> None:
    """Show the first rows of ``df``. If ``output_dir`` is set, first write the full result there as table ``name``."""
    print(name)
    (write_table(df, output_dir, name) if output_dir else df).show(
        _MAX_DISPLAY_ROWS, truncate=100
    )
