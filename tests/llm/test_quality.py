from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from runledger.llm.quality import drop_low_quality, judge_quality
from runledger.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    sketch,
)
from runledger.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    read_input_rows,
    create_dirty_corpus,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_corpus_metrics_match_reference_and_clean_documents_are_kept(
    spark, folders
):
    expected = {
        row["doc_id"]: counted(row["text"])
        for row in read_input_rows(folders["sf0.01"])
    }
    result_df = document_quality(spark, folders["sf0.01"])
    assert collect_by_id(result_df, *METRIC_COLUMNS) == expected
    kept_by_id = collect_by_id(result_df, "kept")
    assert not any(
        kept_by_id[doc_id] for doc_id, metrics in expected.items() if metrics[-1]
    )
    clean_kept_flags = [
        kept_by_id[doc_id]
        for doc_id, metrics in expected.items()
        if not any(metrics[2:])
    ]
    assert sum(clean_kept_flags) >= 0.99 * len(clean_kept_flags)


def test_edge_case_metrics_match_reference(spark):
    ngram = generate_text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        "a " * 9,
        "a\na\r\n \n \na",
        f"{ngram} {generate_text(2, 400_000)} {ngram}",
        "#<é>&" * 9,
    ]
    assert collect_by_id(
        judge_quality(create_dirty_corpus(spark, texts)), *METRIC_COLUMNS
    ) == dict(enumerate(map(counted, texts)))


def test_uses_per_group_thresholds_with_fallback_for_small_groups(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 40).replace(" ", "| ")

    rows = [(doc_id, generate_text(doc_id, 40), "en", None) for doc_id in range(160)]
    rows += [
        (doc_id, generate_table_text(doc_id), "de", "tables")
        for doc_id in range(200, 240)
    ]
    group_by_doc_id = {
        300: ("en", None),
        301: ("en", "tiny"),
        302: ("de", "tiny"),
        303: (None, None),
    }
    rows += [
        (doc_id, generate_table_text(doc_id), *group)
        for doc_id, group in group_by_doc_id.items()
    ]
    actual = collect_by_id(drop_low_quality(corpus(spark, rows)), "kept")
    assert {row[0] for row in rows} - actual.keys() == {300, 301, 303}
    assert set(actual.values()) == {"own kept"}


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    df = spark.range(1_000).selectExpr(
        "0 AS all", "id % 7 AS part", "pow(id, 2) AS value"
    )
    probabilities = {"least": 0.001, "median": 0.5, "top": 0.99}
    estimates = estimate_quantiles(
        merge(sketch(df, ["all", "part"], col("value")), ["all"]),
        ["all"],
        probabilities,
    ).first()
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            (math.ceil(1_000 * probability) - 1) ** 2, rel=RELATIVE_ERROR
        )


def test_empty_table(spark):
    assert judge_quality(corpus(spark, [])).count() == 0
