from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.types import ArrayType

from runledger.llm.curriculum import (
    Budget,
    mix_sources,
    plan_curriculum,
    assign_schedules_round_robin,
)
from runledger.llm.queries import BUDGET, SCHEDULES, source_curriculum
from runledger.schemas import DOUBLE, TEXT, build_schema
from runledger.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    read_input_rows,
    split_words,
)


def create_schedules_df(spark, **schedules):
    return create_local_df(
        spark, schedules.items(), build_schema(source=TEXT, schedule=ArrayType(DOUBLE))
    )


def assert_plan_meets_targets(plan_df, rows: list[tuple]) -> None:
    """Check the plan for (id, text, source) rows against targets computed by iteratively redistributing excess budget."""
    doc_sizes = {doc_id: len(split_words(text)) for doc_id, text, _ in rows}
    source_sizes = Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)
    }, {}
    while True:
        budget_per_weight = (
            Fraction(3, 2) * source_sizes.total() - sum(targets.values())
        ) / sum(weights.values())
        if not (
            capped_sources := [
                name
                for name in weights
                if budget_per_weight * weights[name] > 2 * source_sizes[name]
            ]
        ):
            break
        targets |= {name: 2 * source_sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }
    targets |= {name: budget_per_weight * weight for name, weight in weights.items()}

    actual = collect_by_id(plan_df, "size", "source_size", "target", "taken")
    assert actual.keys() == doc_sizes.keys()
    for name in source_names:
        doc_ids = [doc_id for doc_id, _, source in rows if source == name]
        for doc_id in doc_ids:
            assert actual[doc_id][:3] == (
                doc_sizes[doc_id],
                source_sizes[name],
                pytest.approx(float(targets[name])),
            )
            assert actual[doc_id][3] in (0, doc_sizes[doc_id], 2 * doc_sizes[doc_id])
        assert (
            abs(sum(actual[doc_id][3] for doc_id in doc_ids) - targets[name])
            <= max(map(doc_sizes.get, doc_ids)) / 2
        )


def test_sample_corpus_meets_targets(spark, folders):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(folders["sf0.01"])
    ]
    assert_plan_meets_targets(source_curriculum(spark, folders["sf0.01"]), rows)


def test_edge_cases_meet_targets_and_mix_matches_plan_after_repartition(spark):
    sources = [None, "Z", "a", "a", "a", "", "😀", "\uffee"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(80)),
        generate_text(0, 5_000),
    ]
    rows = [
        (doc_id, text, sources[doc_id % 8]) for doc_id, text in enumerate(texts)
    ] + [(-1, None, "wordless")]
    documents_df = corpus(
        spark,
        [(doc_id, text, None, source) for doc_id, text, source in [*rows, rows[20]]],
    )
    schedules_df = assign_schedules_round_robin(documents_df, SCHEDULES)
    plan_df = plan_curriculum(documents_df, schedules_df, BUDGET)
    assert_plan_meets_targets(plan_df, rows)
    planned_order = sorted(
        (position, doc_id)
        for doc_id, positions in collect_by_id(plan_df, "positions").items()
        for position in positions
    )
    mixed_df = mix_sources(documents_df.repartition(7), schedules_df, BUDGET)
    assert mixed_df.columns == documents_df.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in planned_order
    ]


def test_positions_follow_inverse_cdf_of_schedule(spark):
    inverse_cdfs = {
        "flat": lambda p: p,
        "rising": lambda p: p**0.5,
        "falling": lambda p: 1 - (1 - p) ** 0.5,
        "late": lambda p: (1 + p**0.5) / 2,
    }
    schedules_df = create_schedules_df(
        spark,
        flat=[3],
        rising=[0, 2],
        falling=[4, 2, 0],
        late=[None, -1, 1],
        off=[0, 0],
        blank=[],
    )
    source_names = [*inverse_cdfs, "off", "blank", "unlisted"]
    documents_df = corpus(
        spark,
        [
            (doc_id, "two words", None, source_names[doc_id // 10])
            for doc_id in range(70)
        ],
    )
    actual = collect_by_id(
        plan_curriculum(documents_df, schedules_df, Budget(share=9)), "positions"
    )
    for source_idx, name in enumerate(source_names):
        positions = sorted(
            position
            for doc_id in range(10 * source_idx, 10 * source_idx + 10)
            for position in actual[doc_id]
        )
        expected = (
            [inverse_cdfs[name]((i + 0.5) / 10) for i in range(10)]
            if name in inverse_cdfs
            else []
        )
        assert positions == pytest.approx(expected)
