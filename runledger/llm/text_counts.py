"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runledger.llm.batches import (
    to_binary_array,
    extend_hashes,
    changes,
    covered,
    limit_arrow_batch_size,
    is_space,
    mix64,
    parent_indices,
    slice_batches,
)
from runledger.llm.text import WORD_PATTERN, utf8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def compute_text_counts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over the full text. All counts are 0 for null text.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs at least twice in the text.
    """

    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches):
            words, offsets = texts.words()
            is_space_or_continuation = is_space(texts.data) | (
                texts.data & 0xC0 == 0x80
            )
            counts = (
                np.diff(offsets),
                texts.lengths
                - _count_per_text(is_space_or_continuation, texts.offsets),
                _count_per_text(_IS_SYMBOL.take(texts.data), texts.offsets),
                *_count_lines(batch["text"]),
                _count_per_text(
                    _in_repeated_window(words.indices.to_numpy(), offsets), offsets
                ),
            )
            metadata = {name: batch[name] for name in ("doc_id", "lang", "source")}
            yield pa.record_batch(metadata | dict(zip(COUNT_COLUMNS, counts)))

    metadata_cols = (
        col("doc_id").cast("long"),
        col("lang").cast("string"),
        col("source").cast("string"),
    )
    schema = "doc_id long, lang string, source string, " + ", ".join(
        f"{name} long" for name in COUNT_COLUMNS
    )
    return (
        limit_arrow_batch_size(documents)
        .select(*metadata_cols, utf8())
        .mapInArrow(compute_batch_counts, schema)
    )


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_doc = pc.split_pattern(texts, b"\n")
    lines = lines_per_doc.flatten()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN.removesuffix("+")).to_numpy(
        zero_copy_only=False
    )
    doc_idx = parent_indices(lines_per_doc.value_lengths().to_numpy())[has_word]
    distinct_line_doc_idx = (
        np.unique(
            doc_idx << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
        )
        >> 32
    )
    n_lines = np.bincount(doc_idx, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct_line_doc_idx, minlength=len(texts))


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of words in repeated n-grams. Candidates are found by hash and verified by exact comparison."""
    doc_idx = parent_indices(np.diff(offsets))
    n_windows = max(len(word_ids) - REPEAT_WORDS + 1, 0)
    word_hashes = mix64(word_ids + 1)
    window_hashes = mix64(~doc_idx[:n_windows])
    for step in range(REPEAT_WORDS):
        window_hashes = extend_hashes(
            window_hashes, word_hashes[step : step + n_windows]
        )
    starts = np.flatnonzero(doc_idx[:n_windows] == doc_idx[REPEAT_WORDS - 1 :])
    starts = starts[np.argsort(window_hashes[starts])]
    is_group_start = changes(window_hashes[starts])
    starts = starts[~(is_group_start & np.roll(is_group_start, -1))]

    windows = np.column_stack(
        [
            doc_idx[starts].astype(word_ids.dtype),
            *(word_ids[starts + i] for i in range(REPEAT_WORDS)),
        ]
    )
    width = windows.itemsize * windows.shape[1]
    window_ids = (
        to_binary_array(windows.ravel(), width * np.arange(len(starts) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return covered(starts, starts + REPEAT_WORDS, len(word_ids))
