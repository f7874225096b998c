"""Predefined queries on log lines that are not yet archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.log_format import RECORD_FIELDS
from runledger.operators import log_inspection
from runledger.operators.log_records import parse_lines
from runledger.sources.tables import read_table


def list_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List the run IDs in each file, in order of first occurrence."""
    return log_inspection.list_run_ids(read_table(spark, folder, "run_log_lines"))


def truncate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate messages of 2,000 characters or more for file and console output."""
    return log_inspection.truncate_payloads(read_table(spark, folder, "run_log_lines"))
