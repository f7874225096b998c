"""A polynomial sequence hash that can be computed in chunks.

A *summary* holds a chunk's polynomial hash (``sequence``), the multiplier applied to the preceding chunk's hash
(``shift``) and an order-independent hash (``content``). Merging summaries is associative, so the result doesn't
depend on chunk boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from runledger.functions.numbers import to_wide_decimal

_PRIME = 2**61 - 1
_RADIX = 1_425_089_352_415_399_811


def item_summary(item: Column) -> Column:
    item_hash = pmod(xxhash64(item), lit(_PRIME))
    return _build_summary(item_hash, lit(_RADIX), item_hash)


def combine_summaries(summary: Column, order_column: str) -> Column:
    """Aggregate a group's chunk summaries in ``order_column`` order. Duplicates at the same position count once."""

    def merge(acc: Column, chunk: Column) -> Column:
        return _build_summary(
            (to_wide_decimal(acc.sequence) * chunk.shift + chunk.sequence) % _PRIME,
            to_wide_decimal(acc.shift) * chunk.shift % _PRIME,
            (acc.content + chunk.content) % _PRIME,
        )

    chunks = sort_array(collect_set(struct(order_column, summary.alias("summary"))))[
        "summary"
    ]
    return aggregate(chunks, _build_summary(lit(0), lit(1), lit(0)), merge)


def _build_summary(sequence: Column, shift: Column, content: Column) -> Column:
    fields = {"sequence": sequence, "shift": shift, "content": content}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))
