"""Read and write a tokenized corpus as a single stream of token ids in patched frame-of-reference blocks.

The directory holds two Parquet tables, so Spark's commit protocol handles executor loss on any file system:

- ``segments``: one file per *shard*, a contiguous range of the stream. Each row holds whole documents, with its shard
  ``offset``, ``n_tokens``, ``doc_ids``, ``doc_tokens``, the encoded ``blocks`` and their ``block_starts``.
- ``shards``: the ``shard_start`` and ``shard_tokens`` of each shard. Written last, it marks the output as complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from runledger.llm.batches import (
    to_binary_array,
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
)
from runledger.llm.frame_of_reference import BLOCK_SIZE, decode, encode
from runledger.llm.steps import lookup, store
from runledger.llm.text import utf8
from runledger.llm.tokenization import MemoizingTokenizer
from runledger.operators.ordered import sort_globally

_SEGMENT_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_starts binary, blocks binary"
)
_SHARD_SCHEMA = "shard int, shard_tokens long, shard_start long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    percentile: float = 90,
    order: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write the token ids to a new directory at ``path``.

    Rows are sorted by ``order`` (nulls first), then by id and text hash. Duplicates and rows with null ids are kept,
    because a training mix repeats documents intentionally. Null or empty text produces only ``end_id``, and an empty
    table produces an empty stream. ``percentile`` determines the bit width of each block.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, which preserves the tokenizer's cache.
        worker_state = tokenizer_broadcast.value
        offset = 0
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = MemoizingTokenizer(worker_state["definition"])
        for batch, texts in slice_batches(batches):
            ids, offsets = worker_state["tokenizer"].encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            blocks, block_starts = encode(ids, percentile)
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(batch["doc_id"], [0, batch.num_rows]),
                    "doc_tokens": to_list_array(
                        np.diff(offsets) + 1, [0, batch.num_rows]
                    ),
                    "block_starts": [block_starts.astype("<u4").tobytes()],
                    "blocks": [blocks.tobytes()],
                }
            )
            offset += len(ids)

    sort_cols = [f"place_{i}" for i in range(len(order))]
    input_df = documents.select(*order, col("doc_id").cast("long"), utf8()).toDF(
        *sort_cols, "doc_id", "text"
    )
    # Break ties on a hash so the range partitioner does not have to sample full texts.
    sorted_df = sort_globally(
        limit_arrow_batch_size(input_df), [*sort_cols, "doc_id", xxhash64("text")]
    ).select("doc_id", "text")
    segments = store(
        sorted_df.mapInArrow(encode_segments, _SEGMENT_SCHEMA),
        f"{path}/segments",
        {"compression": "uncompressed"},
    )
    tokenizer_broadcast.unpersist()
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    store(shards.withColumn("shard_start", shard_start), f"{path}/shards")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, start, blocks, block_starts in _iter_segments(batches):
            lengths = segment["doc_tokens"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        decode(blocks, block_starts).astype("<u4", copy=False),
                        4 * offsets,
                    ),
                }
            )

    return _read_segments(spark, path, lit(True)).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(
    spark: SparkSession, path: str, range_start: int, range_end: int
) -> DataFrame:
    """Read the token ids at stream positions ``[range_start, range_end)`` as rows of ``start`` and an ``ids`` array.

    Only blocks that overlap the range are decoded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, start, blocks, block_starts in _iter_segments(batches):
            low = max(range_start - start, 0)
            high = min(range_end - start, segment["n_tokens"].as_py())
            ids = decode(
                blocks, block_starts[low // BLOCK_SIZE : (high - 1) // BLOCK_SIZE + 2]
            )[low % BLOCK_SIZE :][: high - low]
            yield pa.record_batch(
                {
                    "start": [start + low],
                    "ids": to_list_array(ids.astype(np.int64), [0, len(ids)]),
                }
            )

    def overlaps_range(start_col: str, length_col: str) -> Column:
        return greatest(start_col, lit(range_start)) < least(
            col(start_col) + col(length_col), lit(range_end)
        )

    segments = _read_segments(
        spark, path, overlaps_range("shard_start", "shard_tokens")
    ).where(overlaps_range("start", "n_tokens"))
    return segments.drop("doc_ids", "doc_tokens").mapInArrow(
        decode_range, "start long, ids array<long>"
    )


def _read_segments(spark: SparkSession, path: str, shard_filter: Column) -> DataFrame:
    """Read the segments of matching shards and add their stream offset ``start``. Other shards' files are skipped."""
    shards = (
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").where(shard_filter)
    )
    min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    segments = (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(f"{path}/segments")
        .where(col("shard").between(min_shard, max_shard))
    )
    return lookup(segments, shards, "shard").withColumn(
        "start", col("shard_start") + col("offset")
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for segment in batch.to_struct_array():
            blocks = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
            block_starts = np.frombuffer(
                segment["block_starts"].as_buffer(), "<u4"
            ).astype(np.int64)
            yield segment, segment["start"].as_py(), blocks, block_starts
