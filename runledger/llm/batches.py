"""Flat NumPy views of Arrow batches, sliced to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Added to each row's text size so the row count per slice stays bounded even for very short texts.
_ROW_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class TextBuffer:
    """Texts in a contiguous byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> TextBuffer:
        """Create a buffer from a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return TextBuffer(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def cut(self, split_after: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split between texts and after bytes flagged in ``split_after``; return the segments and their starts."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1 : len(split_after) + 1] = split_after
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(self.data, boundaries), boundaries[:-1]

    def words(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Tokenize on ASCII whitespace; return the dictionary-encoded words and each text's offset into them."""
        is_non_space = ~is_space(self.data)
        segments, starts = self.cut(is_non_space[1:] != is_non_space[:-1])
        is_word = is_non_space[starts]
        return segments.filter(pa.array(is_word)).dictionary_encode(), np.searchsorted(
            starts[is_word], self.offsets
        )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at two slices, unless a limit is already configured.

    Spark's default 64 MB batches are buffered several times off-heap, and workers retain that memory between jobs.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, 2 * SLICE_BYTES)
    return df


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield row slices with about ``target_bytes`` of ``text``. An oversized text is never split and ends its slice."""
    for batch in batches:
        cumulative_bytes = TextBuffer.of(batch["text"]).offsets[
            :-1
        ] + _ROW_OVERHEAD_BYTES * np.arange(batch.num_rows)
        for start, end in pairwise(
            [*np.flatnonzero(changes(cumulative_bytes // target_bytes)), batch.num_rows]
        ):
            rows = batch.slice(start, end - start)
            yield rows, TextBuffer.of(rows["text"])


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's parent list index after flattening lists of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions inside at least one half-open range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's polynomial hash with one well-mixed value."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + values


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array backed by ``data``."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
