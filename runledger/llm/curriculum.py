"""Mix data sources using weights that change during training. Uses only DataFrame functions.

A source's *schedule* lists its weight at evenly spaced points from the start of training (position 0) to the end
(position 1), with linear interpolation in between. Its integral is the source's overall weight, which determines how
many words the source contributes. The integral up to a position is the cumulative demand, and each document is
scheduled where that demand reaches the midpoint of the document's word range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from runledger.llm.steps import keeps_only_result, lookup, deduplicate_by_id, store
from runledger.llm.text import word_count
from runledger.operators.ordered import sort_globally, running_sum, with_sorted_blocks

# Running sums over a source's randomly ordered documents use 2 ** 12 blocks so no task processes an entire source.
_BLOCK_BITS = 12


@dataclass(frozen=True)
class Budget:
    """Word budget for the mix: ``share`` times the corpus word count, using each document at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                f"The share must not be negative and there must be an epoch: {self}."
            )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, with sources sorted by code point and nulls last."""
    order = [col("source").asc_nulls_last()]
    sources = store(with_sorted_blocks(documents.select("source").distinct(), order))
    numbered = running_sum(
        sources, {"number": lit(1)}, by=[], order=order, block=col("block")
    )
    schedule_array = array(
        *(array(*(lit(float(weight)) for weight in schedule)) for schedule in schedules)
    )
    schedule_index = ((col("number") - 1) % len(schedules)).cast("int")
    return numbered.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


@keeps_only_result
def plan_curriculum(
    documents: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Compute each document's training ``positions`` and the total words it contributes (``taken``).

    Also returns its ``source`` and ``size`` in words, and the source's ``source_size`` and ``target``. Targets are
    proportional to the overall weights and capped at ``max_epochs`` times the source size; the excess is redistributed
    by weight. Whole documents are sampled in a seeded random order, so a source deviates from its target by at most
    half a document, usually a short one.

    A null source is treated as its own group. Empty documents and sources with no schedule or zero weight contribute
    nothing. Null and negative weights are treated as 0. If a source has multiple schedules, the maximum is used.
    """
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    documents = deduplicate_by_id(documents.select("doc_id", "source", "text"))
    random_sort_key = xxhash64("doc_id", lit(budget.seed)).alias("draw")
    doc_sizes = store(
        documents.select(
            "doc_id", join_key, random_sort_key, word_count().alias("size")
        )
    )
    source_schedules = schedules.groupBy(join_key).agg(
        F.max("schedule").alias("schedule")
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_schedules, "key", "left")
    )
    sources = _with_targets(store(_with_cumulative_demand(sources)), budget)

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    full_epochs = floor(try_divide(target, source_size))
    doc_offsets = store(
        lookup(_with_cumulative_words(doc_sizes, "through", lit(0)), sources, "key")
    )
    # The final partial epoch uses the same order until a document would exceed the target, then fills shortest-first.
    within_target = full_epochs * source_size + col("through") <= target
    doc_offsets = _with_cumulative_words(
        doc_offsets, "through_last", when(within_target, 0).otherwise(size)
    )

    def get_midpoint(epoch: Column) -> Column:
        cumulative_words = when(epoch < full_epochs, col("through")).otherwise(
            col("through_last")
        )
        return epoch * source_size + cumulative_words - size / 2

    midpoints = transform(sequence(lit(0), lit(budget.max_epochs - 1)), get_midpoint)
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < target) & (size > 0)
    )
    positions = transform(
        selected_midpoints, lambda midpoint: _position_at_share(midpoint / target)
    ).alias("positions")
    plan = doc_offsets.select(
        "doc_id", "key.source", "size", "source_size", "target", positions
    )
    return plan.withColumn("taken", size * F.size("positions"))


def mix_sources(
    documents: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return one row per ``plan_curriculum`` position, with the document's original columns, globally sorted by position."""
    plan = (
        plan_curriculum(documents, schedules, budget)
        .where(col("taken") > 0)
        .select("doc_id", "positions")
    )
    doc_structs = deduplicate_by_id(documents).select(
        "doc_id", struct("*").alias("document")
    )
    occurrences = lookup(doc_structs, plan, "doc_id").select(
        "doc_id", "document", explode("positions").alias("position")
    )
    return sort_globally(occurrences, ["position", "doc_id"]).select("document.*")


def _with_cumulative_words(
    doc_sizes: DataFrame, output_col: str, priority: Column
) -> DataFrame:
    """Add an inclusive running word count per source, ordered by ``priority`` and then by the random sort key."""
    block = struct(
        priority.alias("priority"), shiftright("draw", 64 - _BLOCK_BITS).alias("draws")
    )
    return running_sum(
        doc_sizes,
        {output_col: col("size")},
        by=["key"],
        order=["draw", "doc_id"],
        block=block,
    )


def _with_cumulative_demand(sources: DataFrame) -> DataFrame:
    """Add the cumulative ``demand`` at each schedule point (trapezoidal rule, unit steps) and the overall ``weight``."""
    raw_weights = when(F.size("schedule") > 0, col("schedule")).otherwise(
        array(lit(0.0))
    )
    clean_weights = transform(
        raw_weights,
        lambda weight: greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0)),
    )
    schedule = col("schedule")
    steps = F.size("schedule") - 1
    areas = zip_with(
        F.slice(schedule, 1, steps),
        F.slice(schedule, 2, steps),
        lambda left, right: (left + right) / 2,
    )
    demand = aggregate(
        areas,
        array(lit(0.0)).cast("array<double>"),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )
    return (
        sources.withColumn(
            "schedule",
            when(
                F.size(clean_weights) == 1, concat(clean_weights, clean_weights)
            ).otherwise(clean_weights),
        )
        .withColumn("demand", demand)
        .withColumn("weight", element_at("demand", -1) / steps)
    )


def _with_targets(sources: DataFrame, budget: Budget) -> DataFrame:
    """Allocate the word budget across sources by weighted water-filling. Each iteration collects one aggregate row."""
    weight = col("weight")
    max_words = col("source_size") * budget.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= words_per_weight * weight)
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget.share * corpus_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words.cast("double"), words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _position_at_share(share: Column) -> Column:
    """Return the position where a source's cumulative demand reaches ``share`` of its target, for ``0 < share < 1``."""
    schedule = col("schedule")
    demand = col("demand")
    target_demand = share * element_at(demand, -1)
    step = F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1
    remaining = target_demand - get(demand, step)
    weight = get(schedule, step)
    slope = get(schedule, step + 1) - weight
    # Solve weight * x + slope * x ** 2 / 2 = remaining, in a form that is also valid when the slope is zero.
    step_fraction = (
        2
        * remaining
        / (weight + sqrt(greatest(weight * weight + 2 * slope * remaining, lit(0.0))))
    )
    return (step + step_fraction) / (F.size(schedule) - 1)
