"""Inspect raw log files for run IDs, errors and data quality issues."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    struct,
    substring,
    unhex,
    unix_seconds,
    when,
)

from runledger.functions.digests import digest
from runledger.functions.log_format import (
    RECORD_FIELDS,
    TRUNCATION_MARKER,
    is_number,
    resolve_log_keys,
    parse_message_fields,
)
from runledger.operators.log_records import (
    MALFORMED,
    OTHER,
    RECORD,
    UNFRAMED,
    parse_lines,
    parse_log_frames,
)
from runledger.operators.ordered import (
    position_to_block,
    concat_ordered,
    running_max,
    running_sum,
)
from runledger.operators.relational import zero_if_null
from runledger.schemas import LONG
from runledger.scratch import checkpoint

PAYLOAD_LIMIT = 2_000
LATE_AFTER_SECONDS = 120


def list_run_ids(lines: DataFrame, key: str = "run_id") -> DataFrame:
    """List the IDs that appear as ``key='...'`` on any line of each file, numbered by first occurrence."""
    prefix = f"{key}='"
    matches = regexp_extract_all("line", lit(rf"\Q{prefix}\E([^']++)'"), 1)
    runs = (
        lines.where(col("line").contains(prefix))
        .select("log_file", "line_no", posexplode(matches).alias("place", "run_id"))
        .groupBy("log_file", "run_id")
        .agg(
            F.min(struct("line_no", "place")).alias("first"),
            count("*").alias("mentions"),
        )
        .withColumn("first_line_no", col("first.line_no"))
    )
    numbered = running_sum(
        checkpoint(runs),
        {"position": lit(1)},
        by=["log_file"],
        order=["first"],
        block=position_to_block("first_line_no"),
    )
    return numbered.select(
        "log_file", "run_id", "position", "first_line_no", "mentions"
    )


def truncate_payloads(lines: DataFrame, limit: int = PAYLOAD_LIMIT) -> DataFrame:
    """Return the messages of framed lines, truncating those of ``limit`` or more characters.

    A truncated ``file_message`` keeps the first ``limit`` characters plus a marker, while ``console_message`` is
    just the marker. This is for display only; hashes are always computed over the full message.
    """
    message = col("message")
    is_truncated = length("message") >= limit
    truncated_message = concat(
        substring(message, 1, limit), lit(f" {TRUNCATION_MARKER}")
    )
    return (
        parse_log_frames(lines)
        .where(col("ts").isNotNull())
        .select(
            "log_file",
            "line_no",
            length(message).cast("long").alias("message_length"),
            is_truncated.alias("truncated"),
            when(is_truncated, truncated_message)
            .otherwise(message)
            .alias("file_message"),
            when(is_truncated, TRUNCATION_MARKER)
            .otherwise(message)
            .alias("console_message"),
        )
    )


def error_traces(lines: DataFrame, keys: Mapping[str, str] | None = None) -> DataFrame:
    """Return each ERROR line with its stack ``trace``: the non-empty unframed lines up to the next framed line."""
    is_framed = col("ts").isNotNull()
    is_error = col("level") == "ERROR"
    # Framed lines only mark the start of a log event, so their text is dropped.
    tagged_lines = checkpoint(
        parse_log_frames(lines.where(col("line") != "")).select(
            "log_file",
            "line_no",
            when(is_framed, struct("line_no", is_error.alias("is_error"))).alias(
                "begins"
            ),
            when(~is_framed, col("line")).alias("text"),
        )
    )
    block = position_to_block("line_no")
    traces = (
        running_max(
            tagged_lines,
            {"event": col("begins")},
            by=["log_file"],
            order=["line_no"],
            block=block,
        )
        .where(col("event.is_error") & col("text").isNotNull())
        .groupBy(
            "log_file", col("event.line_no").alias("event_line"), block.alias("block")
        )
        .agg(
            count("*").alias("lines"),
            concat_ordered("text", ["line_no"], "\n").alias("text"),
        )
        .groupBy("log_file", col("event_line").alias("line_no"))
        .agg(
            F.sum("lines").alias("trace_lines"),
            concat_ordered("text", ["block"], "\n").alias("trace"),
        )
    )
    return (
        parse_lines(lines.where(col("line").contains(" ERROR ")), keys)
        .where(is_error)
        .select("log_file", "line_no", "ts", "run_id", "run_key", "error")
        .join(traces, ["log_file", "line_no"], "left")
        .withColumns(zero_if_null("trace_lines"))
    )


def file_health(
    lines: DataFrame,
    keys: Mapping[str, str] | None = None,
    late_after_s: int = LATE_AFTER_SECONDS,
) -> DataFrame:
    """Compute data quality metrics per file: line counts by kind, duplicate records and late records.

    A record's lag is how far its timestamp trails the maximum timestamp seen so far in the same file and run.
    """
    is_record = col("kind") == RECORD
    parsed = checkpoint(
        parse_lines(lines, keys).select(
            "log_file",
            "line_no",
            "kind",
            "run_id",
            unix_seconds("ts").alias("second"),
            when(is_record, unhex(digest("line"))).alias("text"),
        )
    )
    line_counts = parsed.groupBy("log_file").agg(
        count("*").alias("lines"),
        count_if(is_record).alias("records"),
        *(
            count_if(col("kind") == kind).alias(kind)
            for kind in (MALFORMED, OTHER, UNFRAMED)
        ),
    )
    records = parsed.where(is_record)
    # Attribute each distinct record to the first file that contains it; all other occurrences are duplicates.
    distinct_counts = (
        records.groupBy("text")
        .agg(F.min("log_file").alias("log_file"))
        .groupBy("log_file")
        .agg(count("*").alias("originals"))
    )
    lag = col("latest") - col("second")
    lag_stats = (
        running_max(
            records,
            {"latest": col("second")},
            by=["log_file", "run_id"],
            order=["line_no"],
            block=position_to_block("line_no"),
        )
        .groupBy("log_file")
        .agg(count_if(lag > late_after_s).alias("late"), F.max(lag).alias("max_lag_s"))
    )
    return (
        line_counts.join(distinct_counts, "log_file", "left")
        .join(lag_stats, "log_file", "left")
        .withColumns(zero_if_null("originals", "late"))
        .select(
            *line_counts.columns,
            (col("records") - col("originals")).alias("repeated"),
            "late",
            "max_lag_s",
        )
    )


def key_usage(lines: DataFrame, keys: Mapping[str, str] | None = None) -> DataFrame:
    """Profile each raw log key per file and logger, reporting its target column under ``keys`` and parse statistics."""
    column_by_key = {key: name for name, key in resolve_log_keys(keys).items()}
    key = col("key")
    value = col("value")
    column_name = map_from_arrays(
        lit(list(column_by_key)), lit(list(column_by_key.values()))
    )[key]
    is_numeric_field = key.isin(
        [
            log_key
            for log_key, name in column_by_key.items()
            if RECORD_FIELDS[name] == LONG
        ]
    )
    return (
        parse_lines(lines, keys)
        .where(col("protocol").isNotNull())
        .select(
            "log_file", "logger", "kind", inline(parse_message_fields(col("message")))
        )
        .groupBy(
            "log_file", "logger", key.alias("log_key"), column_name.alias("column_name")
        )
        .agg(
            count("*").alias("lines"),
            count_if(col("kind") == RECORD).alias("records"),
            count_if("repeated").alias("repeated_key"),
            count_if(value == "").alias("empty_values"),
            count_if(is_numeric_field & ~is_number(value)).alias("bad_numbers"),
        )
    )
