from __future__ import annotations

import re

import pytest

from runledger.llm.decontamination import drop_contaminated, find_contamination
from runledger.llm.inverted_index import build_index, find_phrases
from runledger.llm.queries import benchmark_contamination
from runledger.schemas import LONG, TEXT, build_schema
from runledger.session import session_settings
from runledger.sources.tables import create_local_df
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    corpus,
    generate_text,
    read_input_rows,
    create_dirty_corpus,
    with_conflicting_columns,
)
from tests.support import sha256, values

ITEM_SCHEMA = build_schema(item_id=LONG, text=TEXT)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def scan(texts: dict, items: list[tuple]) -> dict:
    """Return (n_words, n_hit, item_ids, contaminated) for each document using brute-force n-gram matching."""
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    results = {}
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts.items():
        words = terms(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        results[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(item_ids),
            bool(hit_positions),
        )
    return results


def test_sample_corpus_matches_brute_force(spark, folders):
    data_dir = folders["sf0.01"]
    texts = {row["doc_id"]: row["text"] for row in read_input_rows(data_dir)}
    scan_results = scan(
        texts,
        [
            (row["item_id"], row["text"])
            for row in read_input_rows(data_dir, "benchmark")
        ],
    )
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, contaminated) in scan_results.items()
    }
    result_df = benchmark_contamination(spark, data_dir)
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected and any(
        row[-1] for row in expected.values()
    )


def test_edge_cases_match_brute_force_with_broadcast_disabled(spark):
    item_text = generate_text(1, 25)
    null_id_text = generate_text(2, 12)
    items = [
        (2, item_text),
        (10, item_text),
        (10, "x"),
        (None, null_id_text),
        (4, None),
        (5, "?!"),
    ]
    items += [(6, "É é"), (7, "go " * 11), (7, "x")]
    words = item_text.split()
    texts = [
        *EDGE_CASE_TEXTS,
        "é É".upper(),
        " ".join(words[:9]),
        "_".join(words[3:13]).encode().upper().decode(),
        f"{generate_text(3, 30_000)} {item_text}, {item_text} gap {null_id_text}",
        "go " * 9,
        *[" ".join(words[:12])] * 40,
        "go " * 50,
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = find_contamination(
            create_dirty_corpus(spark, texts),
            with_conflicting_columns(create_local_df(spark, items, ITEM_SCHEMA)),
        )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == scan(dict(enumerate(texts)), items)
    spans = collect_by_id(result_df, "spans")[len(EDGE_CASE_TEXTS) + 3]
    assert spans == [
        {"first": 30_000, "last": 30_049},
        {"first": 30_051, "last": 30_062},
    ]


@pytest.mark.parametrize(
    ("slop", "matches"), [(0, [(0, 1, 3)]), (1, [(0, 1, 3), (1, 0, 3), (2, 0, 2)])]
)
def test_phrase_slop_allows_inserted_and_transposed_words(spark, slop, matches):
    texts = [
        "a red fox runs",
        "red fox never runs",
        "fox red runs",
        "red fox now and then runs",
        "red fox red fox",
    ]
    phrases_df = spark.sql(
        "VALUES ('p', array('red', 'fox', 'runs')), ('none', array()) AS phrases(phrase_id, terms)"
    )
    result_df = find_phrases(
        build_index(corpus(spark, enumerate(texts))), phrases_df, slop
    )
    assert values(result_df, "doc_id", "first", "last") == matches


def test_empty_benchmark_drops_nothing(spark):
    documents_df = corpus(spark, enumerate(EDGE_CASE_TEXTS))
    assert collect_by_id(
        drop_contaminated(documents_df, create_local_df(spark, [], ITEM_SCHEMA)), "text"
    ) == dict(enumerate(EDGE_CASE_TEXTS))
