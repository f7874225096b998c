"""Read and write CSV query files, the workloads that testers maintain manually."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from runledger import filesystem
from runledger.functions.csv_format import DOUBLE_QUOTE
from runledger.functions.text import decode_path
from runledger.operators.ordered import global_running_sum
from runledger.schemas import QUERY_FILE_SETTINGS_SCHEMA, TABLES
from runledger.sources.split_table import (
    build_partition_columns,
    encode_partition_literals,
)
from runledger.sources.tables import configure_isolated_append, create_local_df

# Multiline CSV files are not splittable, so a large workload is written as many files.
BYTES_PER_FILE = 16 * 2**20

_TARGET_COLUMNS = ("model", "protocol")
_FIELDS = ("query_name", "source_query_id", "query_text")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_file_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read per-file settings from JSON Lines: file_name, model, protocol, has_header and escape_char."""
    return (
        spark.read.schema(QUERY_FILE_SETTINGS_SCHEMA)
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_query_files(
    spark: SparkSession, folder: str, settings_df: DataFrame, pattern: str = "*.csv"
) -> DataFrame:
    """Read each matching file in a folder as one row, joined to its settings on file name.

    Files without settings are kept with null settings, so that validation reports their records.
    """
    files_df = _read_whole_files(spark, folder, pathGlobFilter=pattern).withColumn(
        "file_name", substring_index("path", "/", -1)
    )
    return files_df.join(settings_df, "file_name", "left").select(
        *TABLES["query_files"].names
    )


def read_query_file(
    spark: SparkSession,
    path: str,
    model: str,
    protocol: str,
    has_header: bool = False,
    escape: str = DOUBLE_QUOTE,
) -> DataFrame:
    """Read a single query file as one row, regardless of its name."""
    settings_df = create_local_df(
        spark,
        [(posixpath.basename(path), model, protocol, has_header, escape)],
        QUERY_FILE_SETTINGS_SCHEMA,
    )
    return read_query_files(spark, path, settings_df, pattern="*")


def write_query_files(
    workload: DataFrame,
    folder: str,
    partition_by: Sequence[str] = _TARGET_COLUMNS,
    order_by: Sequence[str] = ("query_text", "source_query_id"),
    bytes_per_file: int = BYTES_PER_FILE,
    replacing: Sequence[str] | None = None,
) -> None:
    """Write (name, id, text) records as CSV with a header, partitioned by the string columns in ``partition_by``.

    A partition's files, read in name order, are sorted by ``order_by``. Each file holds about ``bytes_per_file``, or
    one oversized record. Any previous export is overwritten: entirely by default, or only for the values of the first
    ``partition_by`` column listed in ``replacing``.
    """
    spark = workload.sparkSession
    partition_cols = build_partition_columns(partition_by)
    sort_cols = [*partition_cols, *order_by]
    record_bytes = octet_length(concat_ws('","', *_FIELDS)) + len('""\n')
    records_df = workload.withColumns(partition_cols).select(
        *dict.fromkeys([*sort_cols, *_FIELDS])
    )
    file_index = floor((col("_through") - record_bytes) / bytes_per_file).cast("int")
    cumulative_df = global_running_sum(records_df, "_through", record_bytes, sort_cols)
    num_files = (
        1 + (cumulative_df.agg(F.sum(record_bytes)).first()[0] or 0) // bytes_per_file
    )
    output_df = (
        cumulative_df.repartitionById(num_files, file_index)
        .sortWithinPartitions(*sort_cols)
        .select(*partition_cols, *_FIELDS)
    )

    def build_writer(df: DataFrame) -> DataFrameWriter:
        verbatim_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "escape": DOUBLE_QUOTE,
        }
        layout_options = {
            "header": True,
            "quoteAll": True,
            "lineSep": "\n",
            "partitionOverwriteMode": "static",
        }
        return (
            df.write.format("csv")
            .partitionBy(*partition_cols)
            .options(**verbatim_options, **layout_options)
            .mode("overwrite")
        )

    if replacing is None:
        build_writer(output_df).save(folder)
        return
    for partition_value in encode_partition_literals(spark, replacing):
        if filesystem.exists(
            spark, partition_path := f"{folder}/{sort_cols[0]}={partition_value}"
        ):
            build_writer(output_df.limit(0)).save(partition_path)
    configure_isolated_append(build_writer(output_df)).save(folder)


def read_written_query_files(
    spark: SparkSession, folder: str, targets: DataFrame
) -> DataFrame:
    """Read the output of ``write_query_files`` for each distinct (model, protocol) in ``targets``."""
    partition_cols = build_partition_columns(_TARGET_COLUMNS)
    partition_values = {
        name: regexp_extract("path", f".*/{name}=([^/]+)/", 1)
        for name in partition_cols
    }
    files_df = _read_whole_files(
        spark, folder, pathGlobFilter="*.csv", recursiveFileLookup=True
    ).withColumns(partition_values)
    return files_df.join(
        targets.withColumns(partition_cols), list(partition_cols)
    ).select(
        substring_index("path", "/", -len(partition_cols) - 1).alias("file_name"),
        *_TARGET_COLUMNS,
        lit(True).alias("has_header"),
        lit(DOUBLE_QUOTE).alias("escape_char"),
        "content",
    )


def _read_whole_files(
    spark: SparkSession, folder: str, **options: str | bool
) -> DataFrame:
    files_df = spark.read.text(folder, wholetext=True, **options)
    return files_df.select(
        decode_path(col("_metadata.file_path")).alias("path"),
        regexp_replace("value", rf"\A{_BYTE_ORDER_MARK}", "").alias("content"),
    )
