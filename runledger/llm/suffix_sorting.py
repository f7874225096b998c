"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, some shift smaller than the period maps both onto the cover. The sampled suffixes are ranked
once. Two suffixes that share their first ``PERIOD`` bytes can then be compared with two rank lookups, regardless of
their common prefix length, so the suffix array can be built one bucket at a time without holding it all in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from runledger.llm.batches import changes

PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

_RESIDUES = np.arange(PERIOD)
_ON_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, COVER)
_SHIFT = (_ON_COVER[:, None, :] & _ON_COVER[None, :, :]).argmax(axis=2)
_SLOT = np.searchsorted(COVER, _RESIDUES)
# Sort key width, leaving the rest of a 64-bit word for the tie group id.
_KEY_BITS = 40
_CANDIDATES_PER_SPLITTER = 64


class SuffixSorter:
    """Sorts the suffixes of a byte string, identified by their start positions."""

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        padded = np.concatenate([text, np.zeros(2 * PERIOD, np.uint8)])
        self._words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,)).astype(
            np.uint64
        )
        self._rank_cover()

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of about ``bucket_size`` entries."""
        rng = np.random.default_rng(0)
        n_splitters = len(positions) // bucket_size
        candidates = self._sorted(
            np.unique(rng.choice(positions, _CANDIDATES_PER_SPLITTER * n_splitters)),
            rng,
        )
        splitters = candidates[
            len(candidates) * np.arange(1, n_splitters + 1) // (n_splitters + 1)
        ]
        buckets = np.empty(len(positions), np.min_scalar_type(n_splitters))
        for start in range(0, len(positions), bucket_size):
            buckets[start : start + bucket_size] = self._bucket_of(
                positions[start : start + bucket_size], splitters
            )
        for bucket in np.flatnonzero(np.bincount(buckets)):
            yield self._sorted(positions[buckets == bucket], rng)

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares its first ``length`` bytes. Both must be at least that long."""
        matching = np.arange(len(left))
        for depth in range(0, length, 8):
            excess_bits = np.uint64(8 * max(depth + 8 - length, 0))
            matching = matching[
                (
                    self._words[left[matching] + depth]
                    ^ self._words[right[matching] + depth]
                )
                >> excess_bits
                == 0
            ]
        is_match = np.zeros(len(left), bool)
        is_match[matching] = True
        return is_match

    def _rank_cover(self) -> None:
        """Rank the sampled suffixes by prefix doubling. Shifts by multiples of the period stay on the cover."""
        sample = (np.arange(0, self._size + 1, PERIOD)[:, None] + COVER).ravel()
        self._ranks = np.zeros(len(sample), np.int64)
        order, is_group_start = self._by_period(sample[sample < self._size])
        tied, depth = np.arange(len(order)), PERIOD
        while len(tied):
            self._ranks[_sample_index(order[tied])] = np.maximum.accumulate(
                np.where(is_group_start[tied], tied, 0)
            )
            tied = _find_remaining_ties(tied, is_group_start)
            _refine_ties(
                order,
                is_group_start,
                tied,
                self._rank(order[tied] + depth) + (1 << _KEY_BITS - 1),
            )
            depth *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of cover positions. Ranks decrease past the end, so shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by their first ``PERIOD`` bytes, and a mask of tie group starts."""
        words = self._words[positions]
        sort_idx = np.argsort(words)
        order = positions[sort_idx]
        is_group_start = changes(words[sort_idx])
        tied = np.arange(len(positions))
        for depth in range(8, PERIOD, _KEY_BITS // 8):
            tied = _find_remaining_ties(tied, is_group_start)
            _refine_ties(
                order,
                is_group_start,
                tied,
                self._words[order[tied] + depth] >> np.uint64(64 - _KEY_BITS),
            )
        return order, is_group_start

    def _sorted(self, positions: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sort a bucket by the first ``PERIOD`` bytes, then break ties with a vectorized quicksort on cover ranks."""
        order, is_group_start = self._by_period(positions)
        tied = np.arange(len(order))
        while len(tied := _find_remaining_ties(tied, is_group_start)):
            group_starts = np.flatnonzero(is_group_start[tied])
            group_sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(
                order[tied[group_starts + rng.integers(group_sizes)]], group_sizes
            )
            _refine_ties(
                order, is_group_start, tied, self._by_cover(order[tied], pivots) + 1
            )
        return order

    def _by_cover(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``PERIOD`` bytes: -1 if less, 0 if equal, 1 if greater."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _bucket_of(self, positions: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Count the splitters before each suffix. An 8-byte prefix resolves most; the rest use a full binary search."""
        words = self._words[positions]
        splitter_words = self._words[splitters]
        low = np.searchsorted(splitter_words, words, "left")
        high = np.searchsorted(splitter_words, words, "right")
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            left = positions[pending]
            right = splitters[middle]
            is_greater = self._by_cover(left, right) > 0
            for depth in reversed(range(0, PERIOD, 8)):
                left_word = self._words[left + depth]
                right_word = self._words[right + depth]
                is_greater = np.where(
                    left_word == right_word, is_greater, left_word > right_word
                )
            low[pending[is_greater]], high[pending[~is_greater]] = (
                middle[is_greater] + 1,
                middle[~is_greater],
            )
        return low


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _SLOT[positions % PERIOD]


def _find_remaining_ties(indices: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices whose tie group has multiple members. ``indices`` must cover whole groups, in order."""
    is_singleton = is_group_start[indices]
    is_singleton[:-1] &= is_singleton[1:]
    return indices[~is_singleton]


def _refine_ties(
    order: np.ndarray, is_group_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each tie group in place by a secondary key."""
    group_ids = np.cumsum(is_group_start[tied], dtype=np.uint64)
    keys = keys.astype(np.uint64)
    fits_uint64 = len(tied) < 1 << 64 - _KEY_BITS
    sort_idx = (
        np.argsort(group_ids << np.uint64(_KEY_BITS) | keys)
        if fits_uint64
        else np.lexsort((keys, group_ids))
    )
    order[tied] = order[tied[sort_idx]]
    is_group_start[tied] |= changes(keys[sort_idx])
