from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm.queries import repeated_text
from runledger.llm.repeated_text import ShardingConfig, remove_repeats
from runledger.llm.suffix_sorting import COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    read_input_rows,
    create_dirty_corpus,
)


def expected_span_deduplication(texts: dict, length: int) -> dict:
    """Compute each document's size, removed byte count, spans and kept bytes using a set of all earlier windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows, removed = [
            data[pos : pos + length] for pos in range(len(data) - length + 1)
        ], [False] * len(data)
        for pos, window in enumerate(windows):
            if window in seen:
                removed[pos : pos + length] = [True] * length
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removed),
            [{"start": run[0], "end": run[-1] + 1} for run in runs],
            kept_bytes,
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    runs=st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xffb", b"abracadabra" * 4]),
            st.integers(1, 70),
        )
    ),
    bucket_size=st.sampled_from([50, 400, 10**6]),
)
def test_sorted_buckets_concatenate_to_suffix_array(runs, bucket_size):
    text = b"".join(fragment * count for fragment, count in runs)[:3_000]
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )
    assert all(len(bucket) <= 3 * bucket_size for bucket in buckets)


def test_repeated_text_matches_reference_on_sample_corpus(spark, folders):
    reference = expected_span_deduplication(
        {row["doc_id"]: row["text"] for row in read_input_rows(folders["sf0.01"])}, 50
    )
    expected = {
        doc_id: (size, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (size, n_removed, spans, kept_bytes) in reference.items()
    }
    assert (
        collect_by_id(
            repeated_text(spark, folders["sf0.01"]),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


@pytest.mark.parametrize("length", [50, 11])
def test_handles_skew_boundaries_and_dirty_rows_with_small_shards(spark, length):
    rng = random.Random(0)
    hot_passage = generate_text(0, 20)
    base_text = generate_text(1, 40, "abcdef")
    texts = [
        f"{generate_text(seed, rng.randint(0, 4))}{hot_passage}{generate_text(-seed, rng.randint(0, 9))}"
        for seed in range(1, 120)
    ]
    texts += [
        base_text,
        f"<{base_text[3:53]}>",
        f"<{base_text[60:109]}>",
        base_text[:30],
        base_text[30:70],
        base_text[:50] + base_text[70:120],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\0" * 49,
        "\0" * 50,
        "\0" * 200,
        "ab" * 900,
        "ba" * 40,
        generate_text(2, 30) * 3,
    ]
    result_df = remove_repeats(
        create_dirty_corpus(spark, texts),
        length,
        ShardingConfig(shard_pieces=64, bucket_suffixes=100, passes=2),
    )
    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "spans", "kept"
    ) == expected_span_deduplication(dict(enumerate(texts)), length)


def test_finds_duplicate_spans_throughout_long_document(spark):
    long_text = random.Random(0).randbytes(2_500_000).hex()
    spans = [
        {"start": start, "end": start + 100}
        for start in (0, 2**15 - 70, 2**22 - 70, len(long_text) - 100)
    ]
    texts = [
        "|".join(long_text[span["start"] : span["end"]] for span in spans),
        long_text,
    ]
    assert collect_by_id(
        remove_repeats(
            corpus(spark, enumerate(texts)), layout=ShardingConfig(passes=1)
        ),
        "spans",
    ) == {0: [], 1: spans}


def test_empty_table(spark):
    assert (
        remove_repeats(corpus(spark, []), layout=ShardingConfig(passes=1)).count() == 0
    )


def test_whole_characters_aligns_spans_to_utf8_boundaries(spark):
    # In UTF-8, é and © share their last byte, é and è share their first, and the emoji differ only in their fourth.
    texts = [
        "éabcdefghé",
        "©abcdefghè",
        "1234😀",
        "1234😁",
        "x1234😀y",
        "éabcdefghé",
        "x1234😂",
        None,
    ]
    documents_df = corpus(spark, enumerate(texts))
    assert (
        collect_by_id(remove_repeats(documents_df, length=8), "kept")[1] == b"\xc2\xa8"
    )
    aligned_df = remove_repeats(documents_df, length=8, whole_characters=True)
    actual = collect_by_id(
        aligned_df.selectExpr("*", "string(kept) AS text", "size(spans) AS cuts"),
        "text",
        "n_removed",
        "cuts",
    )
    unchanged = {doc_id: (texts[doc_id] or "", 0, 0) for doc_id in (0, 2, 3, 7)}
    assert actual == unchanged | {
        1: ("©è", 8, 1),
        4: ("xy", 8, 1),
        5: ("", 12, 1),
        6: ("😂", 5, 1),
    }
