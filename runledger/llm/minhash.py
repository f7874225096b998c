"""Shingle sets and their one-permutation MinHash signatures.

Each shingle is hashed once, and the hash range is split into bins that each keep their minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the value of the first non-empty bin in its own random probe sequence, following the
optimal densification of Shrivastava (2017).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runledger.llm.batches import (
    TextBuffer,
    extend_hashes,
    changes,
    limit_arrow_batch_size,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from runledger.llm.text import utf8


def compute_sketches(
    documents: DataFrame, shingle_size: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Return each document's ``n_shingles``, ``set_digest`` (shared by equal sets) and per-band LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches):
            shingles, offsets = hash_shingles(texts, shingle_size)
            bucket_keys = mix64(np.arange(1, bands + 1))
            for band_row in (
                compute_signatures(shingles, offsets, bands * rows_per_band)
                .reshape(-1, rows_per_band, bands)
                .swapaxes(0, 1)
            ):
                bucket_keys = extend_hashes(bucket_keys, band_row)
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "set_digest": digests,
                    "buckets": to_list_array(
                        bucket_keys.ravel().view(np.int64),
                        bands * np.arange(batch.num_rows + 1),
                    ),
                }
            )

    return _prepare_texts(documents).mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, set_digest binary, buckets array<long>",
    )


def compute_shingle_sets(documents: DataFrame, shingle_size: int) -> DataFrame:
    """Return each document's full set of ``shingles`` as 64-bit hashes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches):
            shingles, offsets = hash_shingles(texts, shingle_size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": to_list_array(shingles.view(np.int64), offsets),
                }
            )

    return _prepare_texts(documents).mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )


def hash_shingles(
    texts: TextBuffer, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the texts.

    A text with at least one word but fewer than ``shingle_size`` yields a single shingle.
    """
    lowercased = TextBuffer(
        np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.offsets
    )
    words, word_offsets = lowercased.words()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]

    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = concat_ranges(word_offsets[:-1], n_shingles)
    ends = np.repeat(word_offsets[1:], n_shingles)
    shingles = hashes[starts]
    for step in range(1, shingle_size):
        shingles = np.where(
            starts + step < ends,
            extend_hashes(shingles, hashes.take(starts + step, mode="clip")),
            shingles,
        )
    shingles = mix64(shingles)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_distinct = changes(shingles) | changes(ends)
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a densified signature of ``n_bins`` minimum hashes for each sorted set. Empty sets get zeros."""
    sizes = np.diff(offsets)
    flat_idx = parent_indices(sizes) * n_bins + _assign_bins(shingles, n_bins)
    is_bin_min = changes(flat_idx)
    signatures = np.zeros(len(sizes) * n_bins, np.uint64)
    is_filled = np.zeros(len(sizes) * n_bins, bool)
    signatures[flat_idx[is_bin_min]], is_filled[flat_idx[is_bin_min]] = (
        shingles[is_bin_min],
        True,
    )

    empty_idx = np.flatnonzero(~is_filled & np.repeat(sizes > 0, n_bins))
    attempts = count(1)
    while len(empty_idx):
        bin_idx = empty_idx % n_bins
        probe_idx = (
            empty_idx
            - bin_idx
            + _assign_bins(mix64(next(attempts) * n_bins + np.arange(n_bins)), n_bins)[
                bin_idx
            ]
        )
        is_hit = is_filled[probe_idx]
        signatures[empty_idx[is_hit]] = signatures[probe_idx[is_hit]]
        empty_idx = empty_idx[~is_hit]
    return signatures.reshape(-1, n_bins)


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign hashes to equal-width bins, so that sorted hashes are also sorted by bin."""
    return (hashes >> np.uint64(32)).astype(np.int64) * n_bins >> 32


def _prepare_texts(documents: DataFrame) -> DataFrame:
    return limit_arrow_batch_size(documents).select(col("doc_id").cast("long"), utf8())
