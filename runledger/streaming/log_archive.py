"""Streaming ingestion of run logs into the archive. New batches are append-only and read no archived files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from runledger import filesystem
from runledger.jobs.log_loading import append_records, parse_for_loading
from runledger.operators.log_records import parse_log_frames
from runledger.operators.ordered import number_staged_rows
from runledger.operators.relational import greatest_per_key, union_all, zero_if_null
from runledger.schemas import FAILED, LONG, RUN_TABLES, TEXT, build_schema
from runledger.scratch import scratch_scope, stage
from runledger.sources.archive import Archive
from runledger.sources.growing_files import SPLIT_BYTES, stream_appended_lines
from runledger.sources.run_logs import number_lines, with_split
from runledger.sources.tables import spread
from runledger.streaming.incremental_table import IncrementalTable
from runledger.streaming.runner import StreamOptions, start, read_table_stream

_LOG = logging.getLogger(__name__)

_PROGRESS_SCHEMA = build_schema(log_file=TEXT, lines=LONG, rewrites=LONG)


def follow_log_files(
    archive: Archive,
    log_folder: str,
    pace: StreamOptions = StreamOptions(),
    keys: Mapping[str, str] | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> StreamingQuery:
    """Tail a directory of text logs that are still being written, and archive each line once it is complete.

    An overwritten or truncated file is reported in a warning and in ``read_progress``, then reprocessed from its
    first line. Previously archived rows are retained, and unchanged lines are not duplicated.
    """
    progress_table = _progress_table(archive)

    @scratch_scope(archive.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if progress_table.has_batch(batch_id):
            return
        staged_df = stage(
            batch_df.withColumn("id", monotonically_increasing_id()), archive.spark
        )
        progress_df = stage(_compute_updated_progress(progress_table.read(), staged_df))
        num_rewritten, example_file = (
            progress_df.where("rewritten").agg(count("*"), F.min("log_file")).first()
        )
        if num_rewritten:
            _LOG.warning(
                "%d files were overwritten or shortened and are read again, such as %s.",
                num_rewritten,
                example_file,
            )
        lines_df = (
            number_staged_rows(
                staged_df.dropna(), "line_no", by="log_file", block="split"
            )
            .join(progress_df, "log_file")
            .select(
                "log_file",
                (col("line_no") + col("lines_before")).alias("line_no"),
                make_valid_utf8(col("line").cast("string")).alias("line"),
            )
        )
        maybe_stored = (
            _register_batch_attempt(archive, "growing_logs", batch_id)
            or num_rewritten > 0
        )
        append_records(
            archive, parse_for_loading(lines_df, keys=keys), maybe_stored=maybe_stored
        )
        progress_table.upsert(progress_df, batch_id)

    writer = stream_appended_lines(
        archive.spark, log_folder, split_bytes
    ).writeStream.foreachBatch(process_batch)
    return start(archive.spark, writer, archive.root, "growing_logs", pace)


def read_progress(archive: Archive) -> DataFrame:
    """Return, per tailed file, the number of ``lines`` read from its current version and its count of ``rewrites``."""
    return _progress_table(archive).read()


def summarize_ingestion(archive: Archive) -> DataFrame:
    """Summarize the rows ingested into each run table and the quarantine, per log file and run."""
    tables = {name: archive.table(name).read() for name in RUN_TABLES}
    tables["quarantine"] = parse_log_frames(archive.quarantine().read())
    return (
        union_all(df.withColumn("table_name", lit(name)) for name, df in tables.items())
        .groupBy("log_file", "table_name", "run_id")
        .agg(
            count("*").alias("row_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.max("ts").alias("last_ts"),
            count_distinct("run_key").alias("run_keys"),
            count_if(col("status") == FAILED).alias("failed_rows"),
        )
    )


def archive_log_files(
    archive: Archive,
    log_folder: str,
    pace: StreamOptions = StreamOptions(),
    keys: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Archive complete text logs, compressed or not, as they are moved into ``log_folder``. Each file is read once."""
    return _start_archive_stream(
        archive,
        with_split(pace.reader(archive.spark).text(log_folder)),
        number_lines,
        pace,
        keys,
    )


def archive_line_table(
    archive: Archive,
    folder: str,
    pace: StreamOptions = StreamOptions(),
    keys: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Archive the ``run_log_lines`` Parquet table as a stream. A log shipper must deliver each numbered line once."""
    return _start_archive_stream(
        archive,
        read_table_stream(archive.spark, folder, "run_log_lines", pace),
        spread,
        pace,
        keys,
    )


def _start_archive_stream(
    archive: Archive,
    stream_df: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    pace: StreamOptions,
    keys: Mapping[str, str] | None,
) -> StreamingQuery:
    @scratch_scope(archive.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_for_loading(to_lines(batch_df), keys=keys)
        append_records(
            archive,
            parsed,
            maybe_stored=_register_batch_attempt(archive, "log_archive", batch_id),
        )

    return start(
        archive.spark,
        stream_df.writeStream.foreachBatch(process_batch),
        archive.root,
        "log_archive",
        pace,
    )


def _register_batch_attempt(archive: Archive, stream_name: str, batch_id: int) -> bool:
    """Mark a batch as started. Return True for a replay, or for the first batch, which another job may have loaded."""
    marker_path = f"{archive.root}/_checkpoints/{stream_name}/begun/{batch_id}"
    is_replay = filesystem.exists(archive.spark, marker_path)
    filesystem.touch(archive.spark, marker_path)
    return is_replay or batch_id == 0


def _progress_table(archive: Archive) -> IncrementalTable:
    get_latest_records = partial(greatest_per_key, keys=["log_file"], order=["batch"])
    return IncrementalTable(
        archive.spark,
        f"{archive.root}/log_progress",
        _PROGRESS_SCHEMA,
        get_latest_records,
    )


def _compute_updated_progress(progress_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return updated progress for each file in the batch, with its ``lines_before`` offset and ``rewritten`` flag."""
    is_rewritten = (col("first_split") == 0) & (col("lines") > 0)
    line_offset = when(is_rewritten, 0).otherwise(col("lines"))
    return (
        batch_df.groupBy("log_file")
        .agg(F.min("split").alias("first_split"), count("line").alias("arrived"))
        .join(progress_df, "log_file", "left")
        .withColumns(zero_if_null("lines", "rewrites"))
        .select(
            "log_file",
            (line_offset + col("arrived")).alias("lines"),
            (col("rewrites") + is_rewritten.cast("long")).alias("rewrites"),
            line_offset.alias("lines_before"),
            is_rewritten.alias("rewritten"),
        )
    )
