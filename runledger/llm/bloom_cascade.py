"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first level contains the member keys. The second contains the first level's false positives from the universe,
the third contains the members that are false positives in the second, and so on until a level has none. Size is
linear in the number of members and only logarithmic in the size of the universe. Uses only DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    xxhash64,
)

from runledger.llm.steps import store
from runledger.scratch import scratch_scope

MAX_LEVEL_BITS = 1 << 27

_MIN_BITS_PER_KEY = 2


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``hashes`` hash functions and a bit array packed into 64-bit ``words``."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def might_contain(self, key: Column) -> Column:
        # A single string literal reaches the JVM in one call, and the optimizer constant-folds it into an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            word, bit = _bit_position(key, self.seed, hash_index, len(self.words))
            return bit_get(get(words, word), bit) == 1

        return forall(sequence(lit(1), lit(self.hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. Only exact for member keys and keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, error_rate: float = 1 / 256
) -> BloomCascade:
    """Build a cascade separating ``members`` from the rest of the ``universe``. Both need a string column ``key``.

    Null keys are ignored and duplicates are allowed. The universe is scanned, but only its false positives are shuffled.
    Each level is capped at ``MAX_LEVEL_BITS`` to bound the data collected and sent to tasks. Larger member sets use more
    levels instead, up to a limit of 67 million keys, beyond which the levels would stop shrinking.
    """

    def select_non_null_keys(df: DataFrame) -> DataFrame:
        return df.select("key").where(col("key").isNotNull())

    levels: list[BloomFilter] = []
    with scratch_scope(members.sparkSession):
        included, excluded = store(
            select_non_null_keys(members).distinct()
        ), select_non_null_keys(universe)
        num_excluded = excluded.count()
        while num_included := included.count():
            # Target fewer false positives than inserted keys so the next level is smaller.
            level = _build_bloom_filter(
                included,
                num_included,
                min(error_rate, num_included / (math.sqrt(2) * max(num_excluded, 1))),
                len(levels),
            )
            false_positives = excluded.where(level.might_contain(col("key")))
            if not levels:
                false_positives = false_positives.distinct().join(
                    included, "key", "left_anti"
                )
            levels.append(level)
            included, excluded, num_excluded = (
                store(false_positives),
                included,
                num_included,
            )
    return BloomCascade(tuple(levels))


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, error_rate: float, seed: int
) -> BloomFilter:
    if num_keys * _MIN_BITS_PER_KEY > MAX_LEVEL_BITS:
        raise ValueError(
            f"{num_keys} keys are too many for a cascade; join them instead."
        )
    num_bits = num_keys * max(
        -math.log(error_rate) / math.log(2) ** 2, _MIN_BITS_PER_KEY
    )
    num_words = math.ceil(min(num_bits, MAX_LEVEL_BITS) / 64)
    num_hashes = max(round(min(num_bits, MAX_LEVEL_BITS) / num_keys * math.log(2)), 1)
    hash_inputs = keys.select(
        "key", explode(sequence(lit(1), lit(num_hashes))).alias("number")
    )
    word, bit = _bit_position(col("key"), seed, col("number"), num_words)
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    nonzero_words = dict(hash_inputs.groupBy(word).agg(bit_or(mask)).collect())
    return BloomFilter(
        tuple(nonzero_words.get(index, 0) for index in range(num_words)),
        num_hashes,
        seed,
    )


def _bit_position(
    key: Column, seed: int, hash_index: Column, num_words: int
) -> tuple[Column, Column]:
    """Return the word index and bit offset for ``key`` under hash function ``hash_index``."""
    bit = pmod(xxhash64(lit(seed), hash_index, key), lit(64 * num_words)).cast("int")
    return shiftright(bit, 6), bit.bitwiseAND(63)
