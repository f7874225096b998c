from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from runledger.llm.minhash import compute_signatures
from runledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from runledger.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    corpus,
    generate_text,
    read_input_rows,
    create_dirty_corpus,
    split_words,
)

COMPONENT_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force_components(texts: dict, shingle_size: int, threshold_pct: int) -> dict:
    """Compute connected components from the all-pairs Jaccard similarity of shingle sets."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1) if words else 0)
        }
    components = {doc_id: doc_id for doc_id in texts}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            set_a
            and 100 * min(len(set_a), len(set_b))
            >= threshold_pct * max(len(set_a), len(set_b))
            and components[id_a] != components[id_b]
        ):
            intersection_size = len(set_a & set_b)
            if 100 * intersection_size >= threshold_pct * (
                len(set_a) + len(set_b) - intersection_size
            ):
                min_id, max_id = sorted((components[id_a], components[id_b]))
                components = {
                    doc_id: min_id if component_id == max_id else component_id
                    for doc_id, component_id in components.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    }


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = rng.choices(
            ["new", "other"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, folders):
    texts = {row["doc_id"]: row["text"] for row in read_input_rows(folders["sf0.01"])}
    assert collect_by_id(
        near_duplicate_groups(spark, folders["sf0.01"]), *COMPONENT_COLUMNS
    ) == brute_force_components(texts, 3, 85)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=3, percent=85)]
)
def test_skewed_buckets_chains_and_edge_cases_match_brute_force(spark, similarity):
    rng = random.Random(0)
    base_text = generate_text(0, 120)
    chain = [generate_text(1, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(300)]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, rng.randint(1, 25))}"
        for seed in range(100, 250)
    ]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "b a",
        "É x",
        "é x",
        generate_text(3, 50_000),
        generate_text(3, 49_000),
    ]
    rng.shuffle(texts)
    texts.append(base_text)
    actual = collect_by_id(
        group_near_duplicates(create_dirty_corpus(spark, texts), similarity),
        *COMPONENT_COLUMNS,
    )
    assert actual == brute_force_components(
        dict(enumerate(texts)), similarity.words, similarity.percent
    )


def test_links_similar_members_when_bucket_representative_is_dissimilar(spark):
    def make_text(n_words: int) -> str:
        return " ".join(f"w{i}" for i in range(n_words))

    # The last two texts are exactly 99% similar; the first, the bucket representative, is below that threshold for both.
    documents_df = corpus(
        spark, enumerate([make_text(980), make_text(990), make_text(1_000)])
    )
    result_df = group_near_duplicates(
        documents_df, SimilarityConfig(words=1, percent=99, bands=1, band_rows=1)
    )
    assert collect_by_id(result_df, "component_id") == {0: 0, 1: 1, 2: 1}


@pytest.mark.parametrize("size", [6, 60, 6_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng, match_rates = np.random.default_rng(0), []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size * 4 // 3, dtype=np.uint64)
        flattened_sets = np.concatenate(
            [np.sort(hashes[:size]), np.sort(hashes[-size:])]
        )
        signature_a, signature_b = compute_signatures(
            flattened_sets, np.array([0, size, 2 * size]), 192
        )
        assert np.isin(signature_a, hashes[:size]).all()
        match_rates.append((signature_a == signature_b).mean())
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)
