"""Build ordered replay suites from query files and history, from regression findings, or from logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from runledger.functions.digests import digest, legacy_digest
from runledger.functions.log_format import parse_message_fields
from runledger.operators.compare.pairs import join_pairs
from runledger.operators.log_records import RECORD, parse_lines
from runledger.operators.ordered import running_sum_by_group
from runledger.operators.relational import join_group_summary, union_all
from runledger.schemas import LINE_LOCATION_SCHEMA, SQL, XMLA
from runledger.scratch import stage
from runledger.sources.runs import RUN_KEY_COLUMNS, Runs

_QUERY_COLUMNS = ("query_name", "source_query_id", "query_text")


def merge_suite(replayable: DataFrame, file_queries: DataFrame) -> DataFrame:
    """Merge ``filter_replayable`` output with accepted query file records, deduplicating by model, protocol and text.

    Queries from files come first, using the order and name of their first record. Mined queries follow, sorted by text.
    """
    protocol = (
        when(col("query_language") == XMLA, XMLA).otherwise(SQL).alias("protocol")
    )
    mined = replayable.select(
        col("cube_name").alias("model"),
        protocol,
        "query_text",
        "query_id",
        "combinations",
    )
    record = struct("file_name", "position", "query_name", "source_query_id").alias(
        "record"
    )
    first_record = col("first")
    num_times = col("num_times")
    query_hash = digest("query_text")
    distinct_texts = (
        union_all(
            [mined, file_queries.select("model", "protocol", "query_text", record)]
        )
        .groupBy("model", "protocol", "query_text")
        .agg(
            F.min("record").alias("first"),
            F.max("query_id").alias("query_id"),
            F.sum("combinations").alias("num_times"),
        )
    )
    sort_keys = [
        first_record["file_name"].asc_nulls_last(),
        first_record["position"],
        "query_text",
    ]
    derived_columns = {
        "query_name": coalesce(first_record["query_name"], query_hash),
        "source_query_id": coalesce("query_id", first_record["source_query_id"]),
        "query_hash": query_hash,
        "origin": when(first_record.isNull(), "mined")
        .when(num_times.isNull(), "file")
        .otherwise("both"),
        "num_times": coalesce(num_times, lit(0)),
    }
    suite = running_sum_by_group(
        distinct_texts, "position", lit(1), ["model", "protocol"], sort_keys
    ).withColumns(derived_columns)
    return suite.select(
        "model",
        "protocol",
        "position",
        *_QUERY_COLUMNS,
        "query_hash",
        "origin",
        "num_times",
    )


def select_retest_queries(
    runs: Runs, pairs: DataFrame, findings: DataFrame, texts: DataFrame
) -> DataFrame:
    """Select the executed queries with ``findings`` per pair and model, looking up ``query_text`` by hash.

    Queries are numbered in descending order of violations. Those missing from ``texts`` get a null position.
    """
    violations_by_query = findings.groupBy("pair_id", "query_hash").agg(
        array_join(sort_array(collect_set("check_name")), ",").alias("checks"),
        F.sum("violations").alias("violations"),
    )
    executed = join_pairs(runs.headers(), pairs).groupBy(
        "pair_id", "protocol", "model", "query_hash"
    )
    executed = executed.agg(
        *(F.max(name).alias(name) for name in ("query_name", "source_query_id"))
    )
    queries = stage(executed.join(violations_by_query, ["pair_id", "query_hash"]))

    text = col("query_text")
    digests = array(digest(text), legacy_digest(text))
    hashed_texts = texts.where(text != "").select(
        text, explode(digests).alias("query_hash")
    )
    text_lookup = (
        hashed_texts.join(queries, "query_hash", "left_semi")
        .groupBy("query_hash")
        .agg(F.min(text).alias("query_text"))
    )
    queries = queries.join(text_lookup, "query_hash", "left")
    has_text = text.isNotNull()
    sort_keys = [desc("violations"), "query_hash"]
    return (
        running_sum_by_group(
            queries, "position", has_text.cast("int"), ["pair_id", "model"], sort_keys
        )
        .withColumn("position", when(has_text, col("position")))
        .select(
            "pair_id",
            "protocol",
            "model",
            "query_hash",
            "position",
            *_QUERY_COLUMNS,
            "checks",
            "violations",
        )
    )


def extract_logged_queries(
    lines: DataFrame, keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract the distinct queries per run and model from logged headers, numbered by earliest start time.

    A query's text comes from any logged ``query_text`` field, in any run, that hashes to its record's ``query_hash``.
    """
    is_header = (col("kind") == RECORD) & (
        (col("protocol") == XMLA) | col("rownumber").isNull()
    )
    message = col("message")
    text = col("query_text")
    start_ms = col("start_ms")
    fields = when(message.contains("query_text="), parse_message_fields(message))
    logged_text = get(F.filter(fields, lambda field: field["key"] == "query_text"), 0)[
        "value"
    ]
    record = struct(
        start_ms.isNull().alias("untimed"),
        start_ms,
        *LINE_LOCATION_SCHEMA.names,
        "query_name",
        "source_query_id",
    )
    headers = stage(
        parse_lines(lines, keys)
        .where(is_header & col("query_hash").isNotNull())
        .select(
            *RUN_KEY_COLUMNS,
            "model",
            "query_hash",
            "run_key",
            record.alias("record"),
            logged_text.alias("query_text"),
        )
    )
    text_lookup = (
        headers.where(digest(text) == col("query_hash"))
        .select("query_hash", text)
        .distinct()
    )
    queries = headers.groupBy(*RUN_KEY_COLUMNS, "model", "query_hash").agg(
        F.min("record").alias("first"), count_distinct("run_key").alias("executions")
    )
    numbered = running_sum_by_group(
        queries, "position", lit(1), [*RUN_KEY_COLUMNS, "model"], ["first"]
    )
    return join_group_summary(numbered, text_lookup, ["query_hash"], "left").select(
        *RUN_KEY_COLUMNS,
        "model",
        "query_hash",
        "position",
        "first.query_name",
        "first.source_query_id",
        text,
        "executions",
    )
