"""Build training text from chat logs that snapshot a conversation after every turn. Uses only DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    length,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from runledger.llm.steps import keeps_only_result, lookup, store
from runledger.operators.ordered import running_sum, with_sorted_blocks

_LAST_TURN = 2**63 - 1
_HASH_LANES = ("lane_0", "lane_1")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role + role + after_role + text + after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    turns_per_part: int = 1024


def drop_prefix_conversations(conversations: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one and return the remaining turns.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``n_turns``, ``n_copies``, and each turn's
    1-based ``number``, ``role`` and ``text``. Identical conversations are deduplicated, keeping the lowest id. ``turn``
    is only a sort key: nulls sort last and ties are broken by digest. Duplicate rows and rows with a null ``conv_id``
    are dropped. A null role defaults to ``unknown`` and null text to an empty string.
    """
    turns = _normalize_turns(conversations)
    prefixes = _with_prefix_hashes(turns.select("conv_id", "turn", "digest").distinct())
    conversation_hashes = prefixes.groupBy("conv_id").agg(
        F.max("number").alias("n_turns"), max_by("through", "number").alias("hash")
    )
    deduplicated = conversation_hashes.groupBy("hash", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefix_hashes = (
        prefixes.where(col("number") > 1).select(col("before").alias("hash")).distinct()
    )
    full_conversations = store(
        deduplicated.join(proper_prefix_hashes, "hash", "left_anti").drop("hash")
    )
    turn_numbers = lookup(
        prefixes.drop("before", "through"), full_conversations, "conv_id"
    )
    retained_turns = turns.join(
        turn_numbers, ["conv_id", "turn", "digest"]
    ).dropDuplicates(["conv_id", "turn", "digest"])
    return retained_turns.select(
        "conv_id", "n_turns", "n_copies", "number", "role", "text"
    )


@keeps_only_result
def format_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to the output of ``drop_prefix_conversations``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``. Each conversation is split
    into rows of at most ``turns_per_part`` turns, starting at ``part`` 0, so no task collects an unbounded list.
    The spans (``start`` and ``end``, in code points of the row's text) cover the trained role's messages, including
    the end-of-turn marker. They are computed from lengths, so markers quoted inside a message don't affect them.
    """
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    turn = struct(
        "number",
        concat(header, "text", lit(template.after_text)).alias("rendered"),
        when(col("role") == template.trained_role, length(header)).alias(
            "trained_from"
        ),
    )
    part = floor((col("number") - 1) / template.turns_per_part).alias("part")
    parts = drop_prefix_conversations(conversations).groupBy(
        "conv_id", part, "n_turns", "n_copies"
    )
    return (
        parts.agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumns(
            {
                "text": array_join("turns.rendered", ""),
                "trained_spans": _loss_spans(col("turns")),
            }
        )
        .drop("turns")
    )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    return conversations.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``number`` and its exclusive (``before``) and inclusive (``through``) conversation prefix hashes.

    The rolling hash is a sum of 128-bit terms, each derived from a turn's digest and position. Sums can be computed
    block by block, so a long conversation is distributed across tasks.
    """
    window_kwargs = {
        "by": ["conv_id"],
        "order": ["turn", "digest"],
        "block": col("block"),
    }
    turns = store(with_sorted_blocks(turns, ["conv_id", "turn", "digest"]))
    numbered = store(running_sum(turns, {"number": lit(1)}, **window_kwargs))
    positional_hash = sha2(
        concat("digest", col("number").cast("string").cast("binary")), 256
    )
    terms = {
        lane: conv(substring(positional_hash, 1 + 16 * index, 16), 16, 10).cast(
            "decimal(20, 0)"
        )
        for index, lane in enumerate(_HASH_LANES)
    }
    exclusive_sums = (col(lane) - term for lane, term in terms.items())
    hashes = {
        "through": concat_ws(":", *_HASH_LANES),
        "before": concat_ws(":", *exclusive_sums),
    }
    return store(
        running_sum(numbered, terms, **window_kwargs)
        .withColumns(hashes)
        .drop("block", *_HASH_LANES)
    )


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + length(turn["rendered"])
        span = struct(
            (acc["end"] + turn["trained_from"]).alias("start"), end.alias("end")
        )
        spans = when(turn["trained_from"].isNull(), acc["spans"]).otherwise(
            array_append(acc["spans"], span)
        )
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns, struct(lit(0).alias("end"), empty_spans.alias("spans")), accumulate_spans
    )["spans"]
