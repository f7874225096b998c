"""The ``runledger`` command-line interface."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import runledger
from runledger.cli import analysis, archive, streams, workloads
from runledger.scratch import scratch_scope
from runledger.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="runledger", description=runledger.__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command_module in (workloads, archive, analysis, streams):
        command_module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 0 on success, 2 for invalid arguments and 3 if a regression check fails."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    session = spark or build_session(f"runledger {arguments.command}", arguments.master)
    with scratch_scope(session):
        return arguments.run(session, arguments) or 0
