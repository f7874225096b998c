"""Convert between log lines and run tables. Lines are parsed independently, so parsing needs no shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, nullif, split, struct, when

from runledger.functions import log_format, xmla
from runledger.functions.digests import digest, pack_digest, unpack_digest
from runledger.functions.log_format import RECORD_FIELDS
from runledger.operators.ordered import position_to_block
from runledger.operators.redaction import with_redaction_flag
from runledger.operators.relational import (
    join_group_summary,
    estimate_partition_count,
    union_all,
    with_columns_once,
)
from runledger.schemas import ARCHIVE_TABLES, REDACTED, RUN_TABLES, SQL, XMLA
from runledger.sources.runs import Runs

RECORD = "record"
MALFORMED = "malformed"
OTHER = "other"
UNFRAMED = "unframed"

# Source line numbers used when exporting header and detail records.
_HEADER_LINE, _DETAIL_LINE = 1, 2
_HASH_COLUMNS = ("query_hash", "row_hash", "response_hash", "body_hash")


def parse_log_frames(lines: DataFrame) -> DataFrame:
    """Add ``ts``, ``level``, ``logger``, ``source_line`` and ``message`` columns parsed from each line.

    All are null for unframed lines, i.e. those without a valid log prefix.
    """
    line, prefix = col("line"), col("_frame")
    framed = with_columns_once(
        lines, _frame=log_format.extract_log_prefix(line)
    ).withColumn("ts", log_format.parse_prefix_timestamp(prefix))
    parts = log_format.parse_line_parts(line, prefix)
    return framed.withColumns(
        {name: when(col("ts").isNotNull(), part) for name, part in parts.items()}
    ).drop("_frame")


def parse_lines(lines: DataFrame, keys: Mapping[str, str] | None = None) -> DataFrame:
    """Parse each line, adding the log frame columns, ``protocol``, ``kind`` and a typed column per record field.

    Lines from the SQL or XMLA logger are classified as either records or malformed. ``keys`` maps column names
    to log keys where the two differ.
    """
    framed = parse_log_frames(lines).withColumn(
        "protocol", log_format.logger_protocol(col("logger"))
    )
    has_protocol = col("protocol").isNotNull()
    values = col("_values")
    kind = (
        when(col("ts").isNull(), UNFRAMED)
        .when(~has_protocol, OTHER)
        .when(values.isNull(), MALFORMED)
        .otherwise(RECORD)
    )
    fields = (
        get(values, index).cast(RECORD_FIELDS[name]).alias(name)
        for index, name in enumerate(RECORD_FIELDS)
    )
    parsed = with_columns_once(
        framed,
        _values=when(
            has_protocol, log_format.parse_record_values(col("message"), keys)
        ),
    )
    return parsed.select(*framed.columns, kind.alias("kind"), *fields)


def split_by_archive_table(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split parsed records into one DataFrame per archive table."""
    records = parsed.where(col("kind") == RECORD)
    is_detail = col("rownumber").isNotNull()
    sql_records = records.where(col("protocol") == SQL)
    xmla_records = records.where(col("protocol") == XMLA)
    response = col("response")
    hashes = {
        "response_hash": coalesce(
            "response_hash", digest(nullif(response, lit(REDACTED)))
        ),
        "body_hash": xmla.body_hash(response),
    }
    has_response = response.isNotNull() | col("response_hash").isNotNull()
    tables = {
        "sql_logs": sql_records.withColumn(
            "kind", when(is_detail, "detail").otherwise("header")
        ),
        "sql_headers": sql_records.where(~is_detail),
        "sql_details": sql_records.where(is_detail),
        "xmla_headers": xmla_records,
        "xmla_responses": xmla_records.where(has_response).withColumns(hashes),
    }
    return {name: df.select(*ARCHIVE_TABLES[name].names) for name, df in tables.items()}


def join_headers_and_details(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Left join SQL executions to their result rows, yielding nulls for executions that have none.

    Implemented as an inner join plus an anti join, because only an inner join can split a skewed result across tasks.
    """
    matched = headers.join(
        details.select("run_key", "rownumber", "row_hash"), "run_key"
    )
    unmatched = headers.join(
        details.select("run_key").distinct(), "run_key", "left_anti"
    )
    return union_all([matched, unmatched]).select(
        "run_key",
        "run_id",
        "model",
        "query_name",
        "source_query_id",
        "query_hash",
        "status",
        "session_id",
        "test_name",
        "concurrent_users",
        col("ts").alias("header_ts"),
        col("duration_ms").alias("header_duration_ms"),
        "rownumber",
        "row_hash",
    )


def format_run_logs(runs: Runs, model_settings: DataFrame) -> DataFrame:
    """Format each distinct header and detail as a log ``line``, masking raw values for redacted models.

    Details use their header's timestamp and responses are written on their header's line; both are dropped if
    they have no header. Each table is shuffled once, on a key used for both deduplication and the join.
    """

    def get_run_table(name: str) -> DataFrame:
        return runs.table(name).select(*RUN_TABLES[name].names)

    def deduplicate_and_redact(
        df: DataFrame, payload_col: str, partition_key: str, num_partitions: int
    ) -> DataFrame:
        redacted_payload = when(
            col("redacted") & col(payload_col).isNotNull(), REDACTED
        ).otherwise(col(payload_col))
        return _repartition_and_deduplicate(
            with_redaction_flag(df, model_settings), partition_key, num_partitions
        ).withColumn(payload_col, redacted_payload)

    def format_lines(
        df: DataFrame, protocol: str, source_line: int, columns: list[str]
    ) -> DataFrame:
        line = log_format.format_log_line(protocol, source_line, columns)
        return df.withColumns({"protocol": lit(protocol), "line": line})

    headers = _repartition_and_deduplicate(
        get_run_table("sql_headers"),
        "run_key",
        estimate_partition_count(get_run_table("sql_headers")),
    )

    # Split large results into row blocks to avoid skew, and replicate the header timestamp to each block.
    details = get_run_table("sql_details").withColumn(
        "_block", struct("run_key", position_to_block("rownumber").alias("number"))
    )
    num_partitions = estimate_partition_count(details)
    header_timestamps = runs.sql_headers.select("run_key", "ts")
    blocks = join_group_summary(
        details.select("run_key", "_block").distinct(), header_timestamps, ["run_key"]
    )
    block_timestamps = (
        blocks.repartition(num_partitions, "_block")
        .groupBy("_block")
        .agg(F.max("ts").alias("ts"))
    )
    details_with_ts = deduplicate_and_redact(
        details, "row_text", "_block", num_partitions
    ).join(block_timestamps.hint("shuffle_hash"), "_block")

    num_partitions = estimate_partition_count(
        get_run_table("xmla_headers"), get_run_table("xmla_responses")
    )
    response_columns = ["response_hash", "response"]
    responses = deduplicate_and_redact(
        get_run_table("xmla_responses"), "response", "run_key", num_partitions
    ).select("run_key", *response_columns)
    requests = _repartition_and_deduplicate(
        get_run_table("xmla_headers"), "run_key", num_partitions
    )
    requests_with_responses = requests.join(responses.hint("merge"), "run_key", "left")
    return union_all(
        [
            format_lines(headers, SQL, _HEADER_LINE, RUN_TABLES["sql_headers"].names),
            format_lines(
                details_with_ts, SQL, _DETAIL_LINE, RUN_TABLES["sql_details"].names
            ),
            format_lines(
                requests_with_responses,
                XMLA,
                _HEADER_LINE,
                RUN_TABLES["xmla_headers"].names + response_columns,
            ),
        ]
    ).select("protocol", "ts", "run_key", "rownumber", "line")


def parse_formatted_lines(formatted_lines: DataFrame) -> DataFrame:
    """Reconstruct the output columns of ``format_run_logs`` from ``protocol`` and ``line``."""
    line = col("line")
    message = get(split(line, " - ", 2), 1)
    return formatted_lines.withColumn("message", message).select(
        "protocol",
        log_format.parse_prefix_timestamp(line).alias("ts"),
        log_format.extract_field_value(col("message"), "run_key").alias("run_key"),
        log_format.extract_field_value(col("message"), "rownumber")
        .cast("long")
        .alias("rownumber"),
        "line",
    )


def _repartition_and_deduplicate(
    df: DataFrame, partition_key: str, num_partitions: int
) -> DataFrame:
    """Repartition a run table by ``partition_key`` and drop duplicate rows."""
    hash_columns = [name for name in _HASH_COLUMNS if name in df.columns]
    packed = df.withColumns({name: pack_digest(col(name)) for name in hash_columns})
    deduplicated = packed.repartition(num_partitions, partition_key).distinct()
    return deduplicated.withColumns(
        {name: unpack_digest(col(name)) for name in hash_columns}
    )
