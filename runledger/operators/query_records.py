"""Parse CSV query files into an ordered workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, lit, posexplode, when

from runledger.functions import csv_format
from runledger.functions.digests import digest
from runledger.operators.ordered import running_sum
from runledger.operators.relational import with_columns_once


def parse_query_files(files: DataFrame) -> DataFrame:
    """Parse each file's non-header records, numbering them from 1 and setting a ``reason`` on invalid ones.

    A valid record is (name, text) or (name, id, text) with non-empty text.
    """
    escape = col("escape_char")
    fields = col("fields")
    header_count = col("has_header").eqNullSafe(True).cast("long")
    records = (
        files.select(
            "*",
            posexplode(csv_format.records(col("content"), escape)).alias(
                "index", "record"
            ),
        )
        .withColumn("position", col("index") + 1 - header_count)
        .where(col("position") >= 1)
        .drop("content")
    )
    tokenized = with_columns_once(
        records, fields=csv_format.split_raw_fields(col("record"), escape)
    )
    field_count = array_size(fields)
    parsed = with_columns_once(
        tokenized,
        query_name=csv_format.unquote(get(fields, 0), escape),
        source_query_id=when(
            field_count == 3, csv_format.unquote(get(fields, 1), escape)
        ),
        query_text=csv_format.unquote(get(fields, field_count - 1), escape),
    )
    reason = (
        when(col("model").isNull() | col("protocol").isNull(), "no_file_settings")
        .when(fields.isNull(), "misplaced_quote")
        .when(field_count < 2, "too_few_fields")
        .when(field_count > 3, "too_many_fields")
        .when(col("query_text").isNull(), "empty_text")
    )
    return parsed.withColumn("reason", reason).drop(
        "has_header", "escape_char", "index", "fields"
    )


def accepted_queries(records: DataFrame) -> DataFrame:
    return records.where(col("reason").isNull()).select(
        "file_name",
        "position",
        "model",
        "protocol",
        "query_name",
        "source_query_id",
        "query_text",
        digest("query_text").alias("query_hash"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    return records.where(col("reason").isNotNull()).select(
        "file_name", "position", "reason", "record"
    )


def with_replay_order(queries: DataFrame) -> DataFrame:
    """Number accepted queries per model and protocol, ordered by file name and position within the file."""
    numbered = running_sum(
        queries,
        {"step": lit(1)},
        by=("model", "protocol"),
        order=["position"],
        block=col("file_name"),
    )
    return numbered.select(
        "model",
        "protocol",
        col("step").alias("position"),
        "query_name",
        "source_query_id",
        "query_text",
    )
