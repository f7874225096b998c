"""Check whether two runs logged the same number of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, when

from runledger.operators.compare.pairs import join_pairs
from runledger.schemas import SQL
from runledger.sources.runs import Runs


def record_counts(runs: Runs, *keys: str) -> DataFrame:
    """Count all ``records`` and those with a query name (``named``) per table, run, model and any extra ``keys``."""
    return (
        runs.records("run_id", "model", "query_name", *keys)
        .groupBy("protocol", "table_name", "run_id", "model", *keys)
        .agg(F.count("*").alias("records"), F.count("query_name").alias("named"))
    )


def check_count_parity(runs: Runs, pairs: DataFrame) -> DataFrame:
    """Count records that have a query name per pair, table, run and model, and add two parity flags.

    ``passed`` is strict: the table must have exactly two such groups with equal counts, so runs with multiple
    models never pass. ``model_matches`` compares only the counts for the row's model.
    """
    return check_parity_from_counts(record_counts(runs), pairs)


def check_parity_from_counts(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the result of ``check_count_parity`` from ``record_counts`` output at any grain."""
    # The SQL log is the union of its headers and details, so summing their counts avoids another scan.
    table_names = array_compact(
        array("table_name", when(col("protocol") == SQL, "sql_logs"))
    )
    model_counts = (
        counts.withColumn("table_name", explode(table_names))
        .groupBy("protocol", "table_name", "run_id", "model")
        .agg(F.sum("named").alias("num_queries"))
    )
    table_window = Window.partitionBy("pair_id", "table_name")
    model_window = Window.partitionBy("pair_id", "table_name", "model")
    count = col("num_queries")
    signed_count = count * (col("is_a").cast("int") - col("is_b").cast("int"))
    return join_pairs(model_counts, pairs).select(
        "pair_id",
        "table_name",
        "run_id",
        "model",
        "num_queries",
        (
            (F.count("*").over(table_window) == 2)
            & (F.min(count).over(table_window) == F.max(count).over(table_window))
        ).alias("passed"),
        (F.sum(signed_count).over(model_window) == 0).alias("model_matches"),
    )
