"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random

from runledger.llm.chat import ChatTemplate, format_chats
from runledger.llm.queries import formatted_chats
from runledger.schemas import LONG, TEXT, build_schema
from runledger.sources.tables import create_local_df
from tests.llm.support import collect_by_id, read_input_rows, with_conflicting_columns
from tests.support import values

TURN_SCHEMA = build_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)


def conversations(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA).repartition(3)
    )


def expected_maximal_conversations(rows: list[tuple]) -> dict:
    """Drop duplicate and prefix conversations by brute force, returning (rendered text, n_turns, n_copies) by id."""
    turns_by_id: dict[int, list] = {}
    for conv_id, _, role, text in sorted(rows):
        turns_by_id.setdefault(conv_id, []).append(
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    expected = {}
    for conv_id, turns in turns_by_id.items():
        matching_ids = [
            other_id
            for other_id, other_turns in turns_by_id.items()
            if other_turns[: len(turns)] == turns
        ]
        if all(
            turns_by_id[other_id] == turns and other_id >= conv_id
            for other_id in matching_ids
        ):
            expected[conv_id] = ("".join(turns), len(turns), len(matching_ids))
    return expected


def test_sample_conversations_match_brute_force(spark, folders):
    rows = [
        tuple(row.values())
        for row in read_input_rows(folders["sf0.01"], "conversations")
    ]
    chats_df = formatted_chats(spark, folders["sf0.01"])
    assert collect_by_id(
        chats_df, "text", "n_turns", "n_copies", key="conv_id"
    ) == expected_maximal_conversations(rows)


def test_removes_prefixes_and_duplicates_but_keeps_branches(spark):
    rng, rows = random.Random(0), []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(-10_000, 10_000), rng.randint(1, 7)))
        rows += [
            (conv_id, turn, ("user", "assistant")[i % 2], rng.choice("aab"))
            for i, turn in enumerate(turn_numbers)
        ]
    actual = collect_by_id(
        format_chats(conversations(spark, rows + rows[::3])),
        "text",
        "n_turns",
        "n_copies",
        key="conv_id",
    )
    assert actual == expected_maximal_conversations(rows) and 20 < len(actual) < 100


def test_nulls_ties_spans_and_long_conversations(spark):
    long_text = "é" * 100_000
    rows = [
        (1, None, "assistant", "😀]"),
        (1, 0, None, None),
        (2, 5, None, ""),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
        (4, 9, "user", "b"),
        (4, 9, "user", "a"),
    ]
    rows += [(5, turn, "assistant", long_text) for turn in range(5)]
    chats_df = format_chats(
        conversations(spark, rows), ChatTemplate("[", ":", "]", turns_per_part=2)
    )
    assert values(chats_df, "conv_id", "part", "n_copies") == [
        (1, 0, 1),
        (3, 0, 2),
        (5, 0, 1),
        (5, 1, 1),
        (5, 2, 1),
    ]
    parts = chats_df.orderBy("conv_id", "part").collect()
    assert parts[0].text == "[unknown:][assistant:😀]]"
    trained_texts = [
        part.text[span.start : span.end]
        for part in parts
        for span in part.trained_spans
    ]
    assert trained_texts == ["😀]]", *[f"{long_text}]"] * 5]


def test_empty_table(spark):
    assert format_chats(conversations(spark, [])).count() == 0
