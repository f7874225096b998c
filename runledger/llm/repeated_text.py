"""Exact substring deduplication: remove text that occurs in an earlier document, using sharded suffix arrays.

Suffixes with a common prefix are assigned to the same shard (``suffix_shards``), whose suffix array is built one bucket
at a time (``suffix_sorting``). Shards have a fixed size, so task memory does not depend on the corpus size. They are
shuffled in several passes, so only a fraction of them is on disk at once.

A hot anchor that would overflow its shard is salted across several shards. Each of those forwards only its first
occurrence of each window, and a final round, partitioned by the full window, deduplicates those candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, struct

from runledger.llm.batches import (
    TextBuffer,
    to_binary_array,
    changes,
    limit_arrow_batch_size,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
)
from runledger.llm.steps import deduplicate_by_id, store
from runledger.llm.suffix_shards import ByteWindows, bundle_by_shard
from runledger.llm.text import utf8

_BUNDLE_SCHEMA = "shard int, pieces binary"
_FINDINGS_SCHEMA = f"doc_id long, start long, end long, {_BUNDLE_SCHEMA}"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
_SAMPLES_PER_SHARD = 512
_MAX_HOT_ANCHORS = 1 << 19


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the work is partitioned. They do not affect the result."""

    shard_pieces: int = 1 << 17
    bucket_suffixes: int = 1 << 16
    passes: int = 4

    def __post_init__(self) -> None:
        if min(self.shard_pieces, self.bucket_suffixes, self.passes) < 1:
            raise ValueError(f"All sizes must be positive: {self}.")


@dataclass(frozen=True)
class _ShardPlan:
    """Shard counts for each pass and the final round, and the number of salt values (``spreads``) per hot anchor."""

    windows: ByteWindows
    layout: ShardingConfig
    shards: int
    last_shards: int
    hot_anchors: np.ndarray
    spreads: np.ndarray


def remove_repeats(
    documents: DataFrame,
    length: int = 50,
    layout: ShardingConfig = ShardingConfig(),
    *,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (``start`` and ``end`` in UTF-8 bytes)
    and the ``kept`` bytes, which may contain partial characters. Substrings are matched against the original input and
    never cross document boundaries. Repeats within a document and texts shorter than ``length`` are kept. Null is
    treated as empty text.

    With ``whole_characters``, a character is removed only if all of its bytes are covered, so ``kept`` is valid UTF-8
    that can be cast to a string and used for training.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text")).select(
        col("doc_id").cast("long"), utf8()
    )
    plan = _plan_shards(limit_arrow_batch_size(texts), ByteWindows(length), layout)
    pass_results = [
        store(_find_repeated_ranges(_shard_pieces(texts, plan, pass_idx), plan))
        for pass_idx in range(layout.passes)
    ]
    if len(plan.hot_anchors):
        candidates = (
            reduce(DataFrame.union, pass_results)
            .where(col("pieces").isNotNull())
            .select("shard", "pieces")
        )
        pass_results.append(store(_find_repeated_ranges(candidates, plan)))
    removals = reduce(DataFrame.union, pass_results).where(col("doc_id").isNotNull())
    removals_by_doc = removals.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("cuts")
    )
    return texts.join(removals_by_doc, "doc_id", "left").mapInArrow(
        partial(_apply_cuts, whole_characters), _RESULT_SCHEMA
    )


def _plan_shards(
    texts: DataFrame, windows: ByteWindows, layout: ShardingConfig
) -> _ShardPlan:
    """Size the shards from an evenly spaced sample of pieces across the corpus, as a range partitioner would."""
    stride = max(layout.shard_pieces // _SAMPLES_PER_SHARD, 1)

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text_buffer in slice_batches(batches):
            for _, _, anchors in windows.runs(text_buffer):
                yield pa.record_batch({"anchor": anchors[::stride].astype(np.int64)})

    anchor_counts = (
        texts.select("text").mapInArrow(sample_anchors, "anchor long").groupBy("anchor")
    )
    anchor_counts = store(anchor_counts.agg((count("*") * stride).alias("pieces")))
    required_shards = (
        (anchor_counts.agg(F.sum("pieces")).first()[0] or 0)
        / layout.shard_pieces
        / layout.passes
    )
    skew_threshold = layout.shard_pieces / 4
    hot_anchors = (
        anchor_counts.where(col("pieces") > skew_threshold)
        .orderBy(desc("pieces"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    anchors, piece_counts = np.array(hot_anchors.collect(), np.int64).reshape(-1, 2).T
    order = np.argsort(anchors.astype(np.uint64))
    return _ShardPlan(
        windows,
        layout,
        shards=max(
            math.ceil(required_shards),
            2 * texts.sparkSession.sparkContext.defaultParallelism,
        ),
        last_shards=int(piece_counts.sum()) * windows.per_piece // layout.shard_pieces
        + 1,
        hot_anchors=anchors.astype(np.uint64)[order],
        spreads=np.ceil(piece_counts / skew_threshold).astype(np.uint64)[order],
    )


def _shard_pieces(texts: DataFrame, plan: _ShardPlan, pass_idx: int) -> DataFrame:
    """Extract the pieces for one pass and bundle them by shard."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_buffer in slice_batches(batches):
            for starts, counts, anchors in plan.windows.runs(text_buffer):
                in_pass = anchors % plan.layout.passes == pass_idx
                pieces = plan.windows.pieces(
                    text_buffer,
                    batch["doc_id"].to_numpy(),
                    starts[in_pass],
                    counts[in_pass],
                )
                pieces["anchor"] = anchors = anchors[in_pass]
                shard_keys = anchors // plan.layout.passes
                if len(plan.hot_anchors):
                    hot_idx = np.searchsorted(plan.hot_anchors, anchors).clip(
                        max=len(plan.hot_anchors) - 1
                    )
                    pieces["scattered"] = is_hot = plan.hot_anchors[hot_idx] == anchors
                    # Derive the salt from the document id so that a retried task sends each window to the same shard.
                    shard_keys[is_hot] += (
                        mix64(pieces["doc_id"][is_hot]) % plan.spreads[hot_idx[is_hot]]
                    )
                yield pa.record_batch(bundle_by_shard(pieces, shard_keys % plan.shards))

    return texts.mapInArrow(assign_shards, _BUNDLE_SCHEMA)


def _find_repeated_ranges(shards: DataFrame, plan: _ShardPlan) -> DataFrame:
    """For each shard, return rows of byte ranges to remove and rows of bundled salted windows for the final round."""
    windows = plan.windows

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        pieces = TextBuffer.of(shard["pieces"].combine_chunks()).data.view(
            windows.piece
        )
        is_duplicate = windows.seen_earlier(pieces, plan.layout.bucket_suffixes)
        duplicate_idx = np.flatnonzero(is_duplicate.any(axis=1))
        row_idx, boundaries = np.nonzero(
            np.diff(is_duplicate[duplicate_idx], prepend=False, append=False)
        )
        piece_idx = duplicate_idx[row_idx[::2]]
        removals = {
            "doc_id": pieces["doc_id"][piece_idx],
            "start": pieces["start"][piece_idx] + boundaries[::2],
            "end": pieces["start"][piece_idx] + boundaries[1::2] + windows.length - 1,
        }
        candidates = windows.singly(
            pieces[pieces["scattered"]], ~is_duplicate[pieces["scattered"]]
        )
        candidate_bundles = bundle_by_shard(
            candidates, candidates["anchor"] % plan.last_shards
        )
        return pa.concat_tables(
            [pa.table(removals), pa.table(candidate_bundles)], promote_options="default"
        )

    # Assign shards round-robin rather than by hash, so every task gets the same number of shards.
    n_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        shards.repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_repeats, _FINDINGS_SCHEMA)
    )


def _apply_cuts(
    whole_characters: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping byte ranges into spans and remove them from the text."""
    for batch, texts in slice_batches(batches):
        ranges = batch["cuts"].flatten()
        doc_idx = parent_indices(batch["cuts"].value_lengths().fill_null(0).to_numpy())
        # Sorting starts and ends independently preserves the gaps: each lies between one end and the next start.
        starts, ends = (
            np.sort(ranges.field(name).to_numpy() + texts.offsets[doc_idx])
            for name in ("start", "end")
        )
        is_span_start = changes(doc_idx) | (starts > np.roll(ends, 1))
        starts, ends, doc_idx = (
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
            doc_idx[is_span_start],
        )
        if whole_characters:
            starts, ends = _snap_to_character_boundaries(
                texts, starts, 1
            ), _snap_to_character_boundaries(texts, ends, -1)
            starts, ends, doc_idx = np.array([starts, ends, doc_idx])[:, starts < ends]
        span_offsets = np.searchsorted(doc_idx, np.arange(batch.num_rows + 1))
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
        )
        retained_bytes = texts.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        spans = [
            pa.array(boundaries - texts.offsets[doc_idx])
            for boundaries in (starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "n_removed": np.diff(cumulative_removed),
                "spans": to_list_array(
                    pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
                ),
                "kept": to_binary_array(
                    retained_bytes, texts.offsets - cumulative_removed
                ),
            }
        )


def _snap_to_character_boundaries(
    texts: TextBuffer, positions: np.ndarray, direction: int
) -> np.ndarray:
    """Move each byte position inside a UTF-8 character to the character's end (``direction`` 1) or start (-1)."""
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    while is_continuation[positions].any():
        positions = positions + direction * is_continuation[positions]
    return positions
