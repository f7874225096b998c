"""Partition corpus suffixes so that those with the same first ``length`` bytes land in the same shard.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* is the minimum hash of its fixed-size substrings
(a minimizer; Roberts et al., 2004). Equal windows share an anchor, as do most adjacent windows. Adjacent windows with
the same anchor are shuffled as one *piece* of text, which costs about 7 bytes per suffix instead of a full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from runledger.llm.batches import (
    SLICE_BYTES,
    TextBuffer,
    to_binary_array,
    extend_hashes,
    changes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from runledger.llm.suffix_sorting import SuffixSorter

# Hash windows in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes, where ``length`` is between 8 and 255."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 255:
            raise ValueError("The length must be between 8 and 255 bytes.")

    @property
    def anchor_bytes(self) -> int:
        return max(self.length // 16, 1) * 8

    @property
    def per_piece(self) -> int:
        return self.length - self.anchor_bytes + 1

    @property
    def piece(self) -> np.dtype:
        """Dtype for ``count`` windows from document offset ``start``. ``scattered`` marks a multi-shard anchor."""
        content_fields = [
            ("count", "u1"),
            ("text", "u1", (self.per_piece + self.length - 1,)),
        ]
        return np.dtype(
            [
                ("doc_id", "<i8"),
                ("start", "<u4"),
                ("anchor", "<u8"),
                ("scattered", "?"),
                *content_fields,
            ]
        )

    def runs(
        self, texts: TextBuffer
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(starts, counts, anchors)`` for the pieces covering all windows, a few megabytes at a time."""
        start_limits = np.maximum(
            texts.offsets[1:] - self.length + 1, texts.offsets[:-1]
        )
        boundaries = np.column_stack([texts.offsets[:-1], start_limits]).ravel()
        end = len(texts.data) - self.length + 1
        for low in range(0, end, 2 * SLICE_BYTES):
            high = min(low + 2 * SLICE_BYTES, end)
            chunks = (
                texts.data[pos : pos + _CHUNK_SIZE + self.length - 1]
                for pos in range(low, high, _CHUNK_SIZE)
            )
            minimizers = np.concatenate([self._least_hashes(chunk) for chunk in chunks])
            is_run_start = changes(minimizers)
            is_run_start[
                boundaries[(boundaries >= low) & (boundaries < high)] - low
            ] = True
            starts = np.flatnonzero(is_run_start) + low
            counts = np.diff(starts, append=high)
            is_within_text = np.searchsorted(boundaries, starts, "right") % 2 == 1
            starts, counts = self._at_most_a_piece(
                starts[is_within_text], counts[is_within_text]
            )
            yield starts, counts, mix64(minimizers[starts - low])

    def pieces(
        self,
        texts: TextBuffer,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Build pieces from runs sorted by start offset, leaving their anchors unset."""
        pieces = np.zeros(len(starts), self.piece)
        if len(starts):
            width = pieces["text"].shape[1]
            doc_idx = np.searchsorted(texts.offsets, starts, "right") - 1
            pieces["doc_id"], pieces["start"], pieces["count"] = (
                doc_ids[doc_idx],
                starts - texts.offsets[doc_idx],
                counts,
            )
            data = np.concatenate(
                [texts.data[starts[0] : starts[-1] + width], np.zeros(width, np.uint8)]
            )
            byte_mask = np.tri(width, dtype=np.uint8).take(
                counts + self.length - 2, axis=0
            )
            pieces["text"] = (
                sliding_window_view(data, width)[starts - starts[0]] * byte_mask
            )
        return pieces

    def singly(self, pieces: np.ndarray, window_mask: np.ndarray) -> np.ndarray:
        """Explode the selected windows into single-window pieces, each anchored by a hash of all its bytes."""
        piece_idx, window_idx = np.nonzero(
            window_mask & (np.arange(self.per_piece) < pieces["count"][:, None])
        )
        exploded = np.zeros(len(piece_idx), self.piece)
        exploded["doc_id"], exploded["start"], exploded["count"] = (
            pieces["doc_id"][piece_idx],
            pieces["start"][piece_idx] + window_idx,
            1,
        )
        exploded["text"][:, : self.length] = sliding_window_view(
            pieces["text"], self.length, axis=1
        )[piece_idx, window_idx]
        for word in (
            np.pad(exploded["text"][:, : self.length], ((0, 0), (0, -self.length % 8)))
            .view("<u8")
            .T
        ):
            exploded["anchor"] = mix64(exploded["anchor"] ^ word)
        return exploded

    def seen_earlier(self, pieces: np.ndarray, bucket_size: int) -> np.ndarray:
        """Return a (piece, window) mask of windows that also occur in ``pieces`` under a smaller document id."""
        is_duplicate = np.zeros((len(pieces), self.per_piece), bool)
        candidates = _find_shared_anchor_pieces(pieces)
        if len(candidates):
            # Deduplicate pieces before building the suffix array, keeping the minimum document id of each.
            doc_ids = pieces["doc_id"][candidates]
            contents = np.column_stack(
                [pieces["count"][candidates], pieces["text"][candidates]]
            )
            encoded = to_binary_array(
                contents.ravel(), contents.shape[1] * np.arange(len(contents) + 1)
            ).dictionary_encode()
            content_ids = encoded.indices.to_numpy()
            piece_min_ids = _min_by_group(doc_ids, content_ids)
            contents = TextBuffer.of(encoded.dictionary).data.reshape(
                -1, contents.shape[1]
            )
            window_min_ids = self._first_documents(
                contents[:, 0].astype(np.int64),
                contents[:, 1:],
                piece_min_ids,
                bucket_size,
            )
            is_duplicate[candidates] = window_min_ids[content_ids] < doc_ids[:, None]
        return is_duplicate

    def _first_documents(
        self,
        counts: np.ndarray,
        texts: np.ndarray,
        doc_ids: np.ndarray,
        bucket_size: int,
    ) -> np.ndarray:
        """Return the minimum document id per (piece, window), using a suffix array to group equal windows."""
        lengths = counts + self.length - 1
        sorter = SuffixSorter(texts[np.arange(texts.shape[1]) < lengths[:, None]])
        positions = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        position_to_group = np.zeros(lengths.sum(), np.int32)
        last_suffix = None
        for bucket in sorter.sorted_buckets(positions, bucket_size):
            previous = np.append(
                bucket[0] if last_suffix is None else last_suffix, bucket[:-1]
            )
            position_to_group[bucket] = position_to_group[previous[0]] + np.cumsum(
                ~sorter.agree(previous, bucket, self.length)
            )
            last_suffix = bucket[-1]
        group_ids = position_to_group[positions]
        window_min_ids = np.full((len(counts), self.per_piece), np.iinfo(np.int64).max)
        group_min_ids = _min_by_group(np.repeat(doc_ids, counts), group_ids)
        window_min_ids[np.arange(self.per_piece) < counts[:, None]] = group_min_ids[
            group_ids
        ]
        return window_min_ids

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        word_hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(
            0xBF58476D1CE4E5B9
        )
        word_hashes ^= word_hashes >> np.uint64(29)
        hashes = word_hashes
        for depth in range(8, self.anchor_bytes, 8):
            hashes = extend_hashes(hashes[:-8], word_hashes[depth:])
        width = 1
        while width < self.per_piece:
            step = min(width, self.per_piece - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes

    def _at_most_a_piece(
        self, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split runs of more than ``per_piece`` windows, which occur when periodic text repeats an anchor."""
        piece_counts = -(-counts // self.per_piece)
        run_idx = parent_indices(piece_counts)
        offsets = self.per_piece * concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        return starts[run_idx] + offsets, np.minimum(
            counts[run_idx] - offsets, self.per_piece
        )


def bundle_by_shard(pieces: np.ndarray, shards: np.ndarray) -> dict[str, pa.Array]:
    """Pack pieces into one row per ``shard`` to reduce per-row shuffle overhead."""
    order = np.argsort(shards)
    shard_starts = np.flatnonzero(changes(shards[order]))
    data = (
        pieces.view(np.uint8).reshape(-1, pieces.itemsize).take(order, axis=0).ravel()
    )
    return {
        "shard": pa.array(shards[order[shard_starts]].astype(np.int32)),
        "pieces": to_binary_array(
            data, pieces.itemsize * np.append(shard_starts, len(pieces))
        ),
    }


def _find_shared_anchor_pieces(pieces: np.ndarray) -> np.ndarray:
    """Return the indices of pieces whose anchor occurs in multiple documents. Only these can contain duplicates."""
    order = np.argsort(pieces["anchor"])
    doc_ids = pieces["doc_id"][order]
    group_starts = np.flatnonzero(changes(pieces["anchor"][order]))
    is_shared = np.minimum.reduceat(doc_ids, group_starts) != np.maximum.reduceat(
        doc_ids, group_starts
    )
    return order[np.repeat(is_shared, np.diff(group_starts, append=len(order)))]


def _min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values
