"""Shared sources, trigger options and startup helpers for streaming jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from runledger.schemas import TABLES
from runledger.session import is_local_mode, session_settings
from runledger.sources.runs import HEADER_TABLE, RUN_KEY_COLUMNS
from runledger.sources.tables import table_path

_LOG = logging.getLogger(__name__)

# Applied unless already set in the session. RocksDB keeps state on disk instead of on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PROGRESS_POLL_SECONDS = 10


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, rate limit and watermark options for a stream.

    ``interval`` is the trigger interval; if unset, the stream processes the available data and stops.
    ``max_files`` limits the files per trigger. By default no late rows are dropped and on-disk state never expires.
    ``lateness`` sets a watermark delay, enabling state eviction in event-time jobs: a row that arrives in a later
    trigger and lags all of the job's input tables by more than this delay is dropped with a warning.
    """

    interval: str | None = None
    max_files: int | None = None
    lateness: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark skips new files last modified more than a week before the newest file it has seen.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def watermarked(self, df: DataFrame, event_time_col: str) -> DataFrame:
        return df.withWatermark(event_time_col, self.lateness) if self.lateness else df


def read_table_stream(
    spark: SparkSession, folder: str, name: str, options: StreamOptions
) -> DataFrame:
    """Read a data folder's table as a file stream, using its declared schema."""
    return options.reader(spark).schema(TABLES[name]).parquet(table_path(folder, name))


def read_header_stream(
    spark: SparkSession, folder: str, options: StreamOptions, *columns: str
) -> DataFrame:
    """Union both header tables into one stream with ``protocol``, ``run_id``, ``run_key``, ``ts`` and ``columns``.

    Watermarks, if enabled, are set per table, so the faster source never causes the slower one's rows to be dropped.
    """
    sql_df, xmla_df = (
        options.watermarked(
            read_table_stream(spark, folder, name, options), "ts"
        ).withColumn("protocol", lit(protocol))
        for protocol, name in HEADER_TABLE.items()
    )
    return sql_df.unionByName(xmla_df, allowMissingColumns=True).select(
        *RUN_KEY_COLUMNS, "run_key", "ts", *columns
    )


def read_execution_stream(
    spark: SparkSession, folder: str, options: StreamOptions, *columns: str
) -> DataFrame:
    """Deduplicate ``read_header_stream`` by execution. Duplicates share ``ts``, so a watermark can evict the state."""
    return read_header_stream(spark, folder, options, *columns).dropDuplicates(
        ["protocol", "run_key", "ts"]
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start or resume a stream. The checkpoint is stored with the output, since neither is valid without the other."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with session_settings(spark, _get_stream_settings(spark)):
        return (
            writer.option("checkpointLocation", f"{output}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    if is_local_mode(spark):
        # Each partition's state store commits on every batch, so having more partitions than cores only adds overhead.
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
            spark.sparkContext.defaultParallelism,
        )
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(num_partitions)
    return settings


def await_termination(query: StreamingQuery) -> int:
    """Block until the query terminates, warning about rows dropped by the watermark, and return their total count."""
    total_dropped = 0
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
        for progress in query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId > last_batch_id:
                _LOG.warning(
                    "Batch %d dropped %d rows that exceeded the allowed lateness.",
                    progress.batchId,
                    num_dropped,
                )
                total_dropped = total_dropped + num_dropped
                last_batch_id = progress.batchId
    return total_dropped
