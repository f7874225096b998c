"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from runledger.llm.batches import (
    TextBuffer,
    limit_arrow_batch_size,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from runledger.llm.byte_network import WINDOW, ByteNetwork, extract_windows, train
from runledger.llm.steps import lookup, deduplicate_by_id, store
from runledger.llm.text import utf8

UNDETERMINED = "und"

_EXCERPT_BYTES = 1024
_WINDOWS_PER_BATCH = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their network, a few kilobytes in total. ``network`` is None without training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def votes(self, texts: TextBuffer) -> np.ndarray:
        """Sum window probabilities per text and language, weighting each window by its number of letter bytes."""
        window_counts = -(-texts.lengths // WINDOW)
        text_idx = parent_indices(window_counts)
        starts = texts.offsets[text_idx] + WINDOW * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        votes = np.zeros((len(window_counts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            low = starts[batch_start]
            high = starts[batch][-1] + 2 * WINDOW
            windows = extract_windows(
                texts.data[low:high],
                starts[batch] - low,
                texts.offsets[text_idx[batch] + 1] - low,
            )
            lowercased = windows[:, :WINDOW] | 0x20
            is_letter = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (
                (lowercased >= 0x80) & (lowercased <= 0xFF)
            )
            np.add.at(
                votes,
                text_idx[batch],
                self.network.probabilities(windows)
                * is_letter.sum(axis=1, keepdims=True),
            )
        return votes


def train_language_model(
    labelled: DataFrame, max_rows: int = 10_000, steps: int = 500, seed: int = 0
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows that have no label or no letters.

    The network is fitted on a stratified sample of at most ``max_rows`` distinct texts, balanced across languages,
    using a 1 KiB excerpt at a random offset in each. The sample depends only on the texts, not on their order or
    partitioning.
    """
    df = labelled.select("lang", "text").where(col("lang").isNotNull())
    lang_counts = store(df.groupBy("lang").agg(count("*").alias("rows")))
    text_hash = xxhash64("text", lit(seed))
    start = (
        pmod(
            text_hash, greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1))
        ).cast("int")
        + 1
    )
    # Approximate each row's rank in a random ordering of its language, without collecting the language in one task.
    approx_rank = (text_hash / 2.0**64 + 0.5) * col("rows")
    sample = (
        lookup(df, lang_counts, "lang")
        .where((approx_rank < max_rows / max(lang_counts.count(), 1)) & _has_letter())
        .select(
            approx_rank.alias("place"),
            "lang",
            substring(utf8(), start, lit(_EXCERPT_BYTES)).alias("excerpt"),
        )
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(max_rows)
    )
    examples = sorted(store(sample).collect())
    if not examples:
        return LanguageModel()
    languages, labels = np.unique(
        np.array([row.lang for row in examples], object), return_inverse=True
    )
    return LanguageModel(
        tuple(languages), train([row.excerpt for row in examples], labels, steps, seed)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1, using all windows of the text as the only input.

    The score is the language's mean probability over the text, so mixed text scores roughly its main language's share.
    Null text, text without letters, and any text scored by a model without languages get ``und`` with score 0.
    """
    documents = limit_arrow_batch_size(
        deduplicate_by_id(documents.select("doc_id", "text"))
    )
    return documents.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that score at least ``min_score`` for one of the model's languages, preserving all columns.

    If the model has no languages, only texts without letters are filtered out.
    """
    with_letters = limit_arrow_batch_size(deduplicate_by_id(documents)).where(
        _has_letter()
    )
    return (
        with_letters.where(_predict_language(model)["score"] >= min_score)
        if model.languages
        else with_letters
    )


def _predict_language(model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` for the ``text`` column."""
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    @arrow_udf("lang_pred string, score double")
    def predict(text: pa.Array, has_letter: pa.Array) -> pa.Array:
        votes = np.concatenate(
            [
                model.votes(texts)
                for _, texts in slice_batches([pa.record_batch({"text": text})])
            ]
        )
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        label_idx = np.where(is_scorable, votes.argmax(axis=1), len(model.languages))
        scores = np.divide(
            votes.max(axis=1),
            votes.sum(axis=1),
            out=np.zeros(len(votes)),
            where=is_scorable,
        )
        labels = pa.array([*model.languages, UNDETERMINED]).take(label_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    return predict(utf8(), _has_letter())


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))
