"""Quality filtering with thresholds derived from the documents of each language and source.

Signal distributions vary by group: some languages have longer words, and tabular sources have more symbols than prose.
Each signal's thresholds are therefore interquartile range (IQR) fences for its group, estimated from mergeable sketches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    nullif,
    size,
    struct,
    when,
)

from runledger.llm.quantile_sketch import merge, estimate_quantiles, sketch
from runledger.llm.steps import (
    keeps_only_result,
    lookup,
    deduplicate_by_id,
    store,
    drop_rejected,
)
from runledger.llm.text_counts import COUNT_COLUMNS, compute_text_counts


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two count columns, ``part`` over ``whole``.

    ``least_spread`` is a floor on the IQR, which is often zero for clean text. ``smoothing`` is added to the
    denominator so that a single occurrence in a short text doesn't inflate the ratio.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    low_is_bad: bool = False
    smoothing: int = 0

    @property
    def value(self) -> Column:
        return col(self.part) / (nullif(self.whole, lit(0)) + self.smoothing)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, low_is_bad=True),
    Signal("symbols", "n_symbols", "n_words", 0.025),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.075, smoothing=4),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.06, smoothing=32),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the outlier thresholds and the two base rules.

    A document fails if a signal is more than ``fence`` IQRs outside its group's quartiles or if it violates a base
    rule. Groups with fewer than ``min_group`` documents fall back to their language's thresholds, and small languages
    to those of the corpus. The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in repeated windows.
    """

    signals: tuple[Signal, ...] = SIGNALS
    fence: float = 4.0
    min_group: int = 30
    min_words: int = 20
    max_repeat_percent: int = 30


@keeps_only_result
def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the rules and return each document's counts, ``base_failed``, ``failed_signals`` and ``kept`` flag.

    A null language or source is treated as a regular group. A text that is null or has no words fails the base rules
    and has no signals. A value exactly on a threshold passes.
    """
    counts = store(
        compute_text_counts(
            deduplicate_by_id(documents.select("doc_id", "text", "lang", "source"))
        )
    )
    limits = map_from_entries(
        collect_list(struct("signal", struct("lower", "upper")))
    ).alias("limits")
    # A struct join key makes the join null-safe.
    group_key = struct("lang", "source").alias("group")
    thresholds = store(
        compute_thresholds(store(build_signal_sketches(counts, rules)), rules)
        .groupBy(group_key)
        .agg(limits)
    )

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("limits")[signal.name]
        return when(
            ~signal.value.between(bounds["lower"], bounds["upper"]), lit(signal.name)
        )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed_signals = array_compact(array(*map(flag_outlier, rules.signals)))
    return (
        lookup(
            counts.select("doc_id", *COUNT_COLUMNS, group_key),
            thresholds,
            "group",
            "left",
        )
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            failed_signals.alias("failed_signals"),
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_signals") == 0))
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep the documents that pass ``judge_quality``, preserving all columns."""
    return drop_rejected(documents, judge_quality(documents, rules).where(~col("kept")))


def build_signal_sketches(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from the output of ``compute_text_counts``."""
    values = array(
        *(
            struct(lit(signal.name).alias("signal"), signal.value.alias("value"))
            for signal in rules.signals
        )
    )
    return sketch(
        counts.select("lang", "source", inline(values)),
        ["lang", "source", "signal"],
        col("value"),
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``lower`` and ``upper`` thresholds per ``lang``, ``source`` and ``signal`` from any union of sketches."""

    def estimate_quartiles(level: str, *group_cols: str) -> DataFrame:
        key_cols = [*group_cols, "signal"]
        estimates = estimate_quantiles(
            merge(sketches, key_cols), key_cols, {"first": 0.25, "third": 0.75}
        )
        eligible = (
            estimates.where(col("count") >= rules.min_group)
            if group_cols
            else estimates
        )
        return eligible.select(
            struct(*key_cols).alias("key"), struct("first", "third").alias(level)
        )

    df = sketches.select("lang", "source", "signal").distinct()
    levels = {"of_group": ("lang", "source"), "of_language": ("lang",), "of_corpus": ()}
    for level, group_cols in levels.items():
        df = df.withColumn("key", struct(*group_cols, "signal")).join(
            estimate_quartiles(level, *group_cols), "key", "left"
        )

    quartiles = coalesce(*levels)
    signal_name = col("signal")
    min_iqr = coalesce(
        *(
            when(signal_name == signal.name, signal.least_spread)
            for signal in rules.signals
        )
    )
    margin = rules.fence * greatest(quartiles["third"] - quartiles["first"], min_iqr)
    has_lower_bound = signal_name.isin(
        [signal.name for signal in rules.signals if signal.low_is_bad]
    )
    lower = when(has_lower_bound, quartiles["first"] - margin).otherwise(0.0)
    return df.select(
        "lang",
        "source",
        "signal",
        lower.alias("lower"),
        (quartiles["third"] + margin).alias("upper"),
    )
