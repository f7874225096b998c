"""A content-addressed archive of WARC records, with import and export of standard WARC files.

The archive is a directory of two Parquet tables: ``payloads`` stores each distinct payload once, keyed by its SHA-256
``address``, and ``headers`` stores each record's remaining bytes (``head`` and ``tail``) and its payload address, or
null if it has no payload. The headers are written last and mark the archive as complete.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    raise_error,
    substring,
    when,
)

from runledger.llm.batches import SLICE_BYTES
from runledger.llm.steps import store
from runledger.llm.warc_records import BLANK_LINE, split_records, strong_digest

_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"


def write_archive(records: DataFrame, path: str) -> None:
    """Write every ``record``, including duplicates, to a new archive directory at ``path``.

    Only byte-identical payloads are deduplicated. A hash collision fails the job.
    """
    payload = col("payload")
    parts = split_records(records).withColumn(
        "address", when(octet_length(payload) > 0, strong_digest(payload))
    )
    payloads = store(parts.select("address", "payload").distinct(), f"{path}/payloads")
    if (
        payloads.groupBy("address")
        .agg(count("*").alias("payloads"))
        .where(col("payloads") > 1)
        .count()
    ):
        raise ValueError("Different payloads have the same SHA-256 digest.")
    store(parts.drop("payload"), f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every ``record`` byte for byte. A missing payload or a digest mismatch fails the job."""
    address = col("address")
    payload = col("payload")
    headers = spark.read.schema("head binary, tail binary, address binary").parquet(
        f"{path}/headers"
    )
    payloads = spark.read.schema("address binary, payload binary").parquet(
        f"{path}/payloads"
    )
    # Verify before the join so each payload is hashed once, even if many records share it.
    verified_df = payloads.where(strong_digest(payload) == address)
    joined_df = headers.where(address.isNotNull()).join(verified_df, "address", "left")
    payload_error = raise_error(
        concat(lit("Missing or damaged payload "), F.hex(address))
    )
    reassembled_df = joined_df.select(
        concat("head", coalesce(payload, payload_error), "tail").alias("record")
    )
    return reassembled_df.union(
        headers.where(address.isNull()).select(concat("head", "tail"))
    )


def write_warc_files(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 10_000,
) -> None:
    """Write well-formed records as WARC files to a new directory. ``compression`` is per file; ``none`` disables it."""
    record = col("record")
    body = substring(record, lit(1), octet_length(record) - len(BLANK_LINE)).cast(
        "string"
    )
    writer = (
        records.where(record.isNotNull())
        .select(body)
        .write.option("maxRecordsPerFile", records_per_file)
    )
    writer.text(path, compression=compression, lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from plain or gzipped WARC files up to 2 GB each. Fails on corrupt or truncated records."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                records, buffered_bytes = [], 0
                for record in _iter_records(
                    (
                        gzip.open(stream)
                        if stream.peek().startswith(_GZIP_MAGIC)
                        else stream
                    ),
                    name,
                ):
                    records.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.record_batch({"record": records})
                        records, buffered_bytes = [], 0
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, "record binary")
    )


def _iter_records(stream: BinaryIO, name: object) -> Iterator[bytes]:
    terminator = BLANK_LINE.encode()
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(terminator)
            and (line := stream.readline())
        ):
            header += line
        length_match = (
            _CONTENT_LENGTH.search(header) if header.endswith(terminator) else None
        )
        body = (
            stream.read(int(length_match[1]) + len(terminator)) if length_match else b""
        )
        if not length_match or body[int(length_match[1]) :] != terminator:
            raise ValueError(f"Damaged WARC record in {name}: {header[:80]!r}")
        yield header + body
