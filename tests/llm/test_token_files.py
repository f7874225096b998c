from __future__ import annotations

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runledger.llm.batches import TextBuffer
from runledger.llm.frame_of_reference import BLOCK_SIZE, decode, encode
from runledger.llm.queries import default_tokenizer, packed_tokens
from runledger.llm.token_files import read_documents, read_range, write_token_files
from runledger.llm.tokenization import MemoizingTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    read_input_rows,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\r",
    "\x1f",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "'s",
    "'",
    "a",
    "The",
    "é",
]
FRAGMENTS += ["12", ".", "<", "<|endoftext|>", "😀", "\x7f", "\0", "w" * 22]


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, MemoizingTokenizer]:
    tokenizer_json = (
        Path(default_tokenizer()).with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), MemoizingTokenizer(
        tokenizer_json, slots=64
    )


def encode_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8
    )
)
def test_memoizing_tokenizer_matches_reference_tokenizer(name, texts):
    ids, offsets = tokenizers_of(name)[1].encode(
        TextBuffer.of(pa.array(texts, pa.string()))
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == [
        encode_token_ids(text, name) for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    runs=st.lists(
        st.tuples(st.integers(0, 32), st.integers(1, 200)), min_size=1, max_size=6
    ),
    percentile=st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_decode_in_bulk_and_independently(runs, percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(2**bits, size=count) for bits, count in runs]
    ).astype(np.uint32)
    data, offsets = encode(values, percentile)
    assert np.array_equal(decode(data, offsets)[: len(values)], values)
    last_block = values[(len(offsets) - 2) * BLOCK_SIZE :]
    assert np.array_equal(decode(data, offsets[-2:])[: len(last_block)], last_block)


def test_outlier_is_encoded_as_exception_without_increasing_bit_width():
    values = np.arange(BLOCK_SIZE) % 4 + 1_000
    values[5] = 1_000 + (200 << 2)
    data, offsets = encode(values)
    assert data[:7].tolist() == [232, 3, 0, 0, 2, 1, 1] and data[-2:].tolist() == [
        5,
        200,
    ]
    assert offsets.tolist() == [0, 7 + 2 * 16 + 2]


def test_packed_tokens_match_reference_on_sample_corpus(spark, folders):
    expected, start = {}, 0
    for row in sorted(
        read_input_rows(folders["sf0.01"]), key=lambda row: row["doc_id"]
    ):
        ids = [*encode_token_ids(row["text"]), 0]
        expected[row["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    assert (
        collect_by_id(
            packed_tokens(spark, folders["sf0.01"]), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_edge_case_and_duplicate_rows_round_trip_and_support_range_reads(
    spark, tmp_path
):
    rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate([generate_text(0, 350_000), *EDGE_CASE_TEXTS]),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(corpus(spark, rows), path, default_tokenizer(), end_id=7)
    expected = [(doc_id, [*encode_token_ids(text), 7]) for doc_id, text in rows]
    actual_rows = read_documents(spark, path).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual_rows
    ] == expected
    stream = [token for _, ids in expected for token in ids]
    for start, end in ((127, 257), (len(stream) - 3_000, len(stream) + 5), (9, 9)):
        chunks = sorted(read_range(spark, path, start, end).collect())
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:end]
