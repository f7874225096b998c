from __future__ import annotations

import zlib

import numpy as np
import pytest

from runledger.llm.byte_network import ByteNetwork, extract_windows, init_network
from runledger.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from runledger.llm.queries import document_languages
from tests.llm.support import (
    collect_by_id,
    corpus,
    generate_text,
    read_input_rows,
    create_dirty_corpus,
)

# Two of the synthetic languages share an alphabet, so only filters wider than one byte can distinguish them.
SYLLABLES = {
    "ab": ("ka", "lo", "mi"),
    "ba": ("ki", "la", "mo"),
    "ru": ("да", "но", "ми"),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (None, generate_text(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    return corpus(
        spark,
        [
            *rows,
            (None, None, "no text"),
            (None, "12 34", "no letter"),
            (None, "kalo", None),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_rows=30, steps=100)


def test_held_out_accuracy_on_sample_corpus(spark, folders):
    labels = {row["doc_id"]: row["lang"] for row in read_input_rows(folders["sf0.01"])}
    predictions = collect_by_id(
        document_languages(spark, folders["sf0.01"]), "held_out", "lang_pred", "score"
    )
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sorted(doc_id for doc_id, row in predictions.items() if row[0]) == sorted(
        held_out_ids
    )
    assert sum(
        predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)
    assert predictions.keys() == labels.keys() and all(
        0 <= row[2] <= 1 for row in predictions.values()
    )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mixed_language_text = f"{generate_text(90, 40_000, SYLLABLES['ab'])} {generate_text(91, 120_000, SYLLABLES['ba'])}"
    texts = [
        None,
        "",
        "12 + 3 😀",
        mixed_language_text,
        *(generate_text(92, 12, syllables) for syllables in SYLLABLES.values()),
    ]
    predictions = collect_by_id(
        identify_languages(create_dirty_corpus(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert [predictions[doc_id][0] for doc_id in range(len(texts))] == [
        "und",
        "und",
        "und",
        "ba",
        *SYLLABLES,
    ]
    assert predictions[0][1] == 0 and predictions[3][1] == pytest.approx(0.75, abs=0.05)
    assert collect_by_id(
        drop_unidentified(corpus(spark, enumerate(texts)), model, 0.9), "score"
    ).keys() == {4, 5, 6}


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(5), max_rows=30, steps=100)
    assert retrained.languages == tuple(SYLLABLES) and np.array_equal(
        retrained.network.filters, model.network.filters
    )


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    documents_df = corpus(spark, [(1, "kalo"), (2, "12")])
    untrained_model = train_language_model(documents_df)
    assert collect_by_id(
        identify_languages(documents_df, untrained_model), "lang_pred"
    ) == {1: "und", 2: "und"}
    assert collect_by_id(drop_unidentified(documents_df, untrained_model), "text") == {
        1: "kalo"
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(array.astype(np.float64) for array in vars(init_network(3, rng)).values())
    )
    windows = extract_windows(
        rng.integers(256, size=300).astype(np.uint8),
        np.array([0, 150]),
        np.array([150, 190]),
    )
    labels = np.array([2, 0])
    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        max_idx = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            weights[max_idx] += step
            losses.append(
                -np.log(network.probabilities(windows)[[0, 1], labels]).mean()
            )
        assert gradient[max_idx] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, rel=1e-4
        )
