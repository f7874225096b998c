"""Token ids of many texts at once, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import json
import os
from array import array
from string import ascii_letters, digits, punctuation

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from runledger.llm.batches import (
    TextBuffer,
    extend_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# The first bytes in UTF-8 of the white space beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# The roles that a byte can have at a cut.
_GAP = 1
_WORD_START = 2
_WORD_END = 4
_PUNCTUATION = 8
_PIECES_PER_CALL = 256
# A memo key is a piece itself, padded with zeros, with its length in the last byte.
_KEY_BYTES = 24
_IDS_PER_SLOT = 8


class MemoizingTokenizer:
    """Gives exactly the tokenizer's ids, but asks it only once for each distinct word.

    A byte-level tokenizer never merges across the point just before the last white space ahead of a word, nor from a
    letter into punctuation. Texts are cut there, and the ids of short pieces are remembered in a hash table of
    ``slots`` entries (about 60 bytes each) that starts afresh when it is full. Any other kind of tokenizer is given
    whole texts. Padding and truncation are always off.
    """

    def __init__(self, definition: str, slots: int = 1 << 21) -> None:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._roles = _byte_roles(json.loads(definition))
        self._slots = slots
        self._forget(slots)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of each text's share of them."""
        roles = np.frombuffer(
            texts.data.tobytes().translate(self._roles) + bytes(2), np.uint8
        )
        before = roles[:-2]
        after = roles[1:-1]
        following = roles[2:]
        ahead_of_word = (after & _GAP | following & _WORD_START) == _GAP | _WORD_START
        behind_word = (
            before & _WORD_END | after & _PUNCTUATION
        ) == _WORD_END | _PUNCTUATION
        pieces, starts = texts.cut(ahead_of_word | behind_word)
        pieces = pieces.dictionary_encode()
        firsts, lengths = (
            self._places(TextBuffer.of(pieces.dictionary))
            .take(pieces.indices.to_numpy(), axis=0)
            .T
        )
        ids = np.frombuffer(self._ids, np.uint32).take(concat_ranges(firsts, lengths))
        return ids, lengths_to_offsets(lengths)[np.searchsorted(starts, texts.offsets)]

    def _places(self, pieces: TextBuffer) -> np.ndarray:
        """Where the ids of each distinct piece start in the memo and how many they are. Missing ones are learned."""
        count = len(pieces.lengths)
        size = len(self._table)
        if 4 * (self._used + count) > 3 * size or len(self._ids) > _IDS_PER_SLOT * size:
            self._forget(max(self._slots, 2 * count))
        slots = self._slots_of(self._keys(pieces))
        places = self._table.view(np.int32)[:, -2:]
        unknown = np.flatnonzero(places[slots, 1] == 0)
        self._used += len(unknown)
        data = pieces.data.tobytes()
        for part in np.split(
            unknown, range(_PIECES_PER_CALL, len(unknown), _PIECES_PER_CALL)
        ):
            bounds = zip(
                pieces.offsets[part].tolist(), pieces.offsets[part + 1].tolist()
            )
            words = [data[start:end].decode(errors="replace") for start, end in bounds]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    words, add_special_tokens=False
                )
            ]
            lengths = np.fromiter(map(len, ids), np.int64)
            places[slots[part]] = np.column_stack(
                [len(self._ids) + lengths_to_offsets(lengths)[:-1], lengths]
            )
            self._ids.extend(itertools.chain.from_iterable(ids))
        return places[slots]

    def _keys(self, pieces: TextBuffer) -> np.ndarray:
        """Three words per piece. One that is too long gets a number that was never used, and so is never found."""
        lengths = np.minimum(pieces.lengths, _KEY_BYTES)
        padded = np.concatenate([pieces.data, np.zeros(_KEY_BYTES, np.uint8)])
        keys = sliding_window_view(padded, _KEY_BYTES)[pieces.offsets[:-1]]
        keys *= np.tri(_KEY_BYTES, dtype=np.uint8).take(lengths - 1, axis=0)
        keys[:, -1] = lengths
        too_long = np.flatnonzero(lengths == _KEY_BYTES)
        keys = keys.view(np.uint64)
        keys[too_long, 0] = self._used + np.arange(len(too_long))
        return keys

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Find or claim a slot for each key, by linear probing of all keys at once."""
        hashes = mix64(
            extend_hashes(
                mix64(extend_hashes(mix64(keys[:, 0]), keys[:, 1])), keys[:, 2]
            )
        )
        slots = (hashes % len(self._table)).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            claims = pending[self._table[slots[pending], 2] == 0]
            self._table[slots[claims], :3] = keys[claims]
            differences = self._table.take(slots[pending], axis=0)[:, :3] ^ keys.take(
                pending, axis=0
            )
            pending = pending[
                (differences[:, 0] | differences[:, 1] | differences[:, 2]) != 0
            ]
            slots[pending] = (slots[pending] + 1) % len(self._table)
        return slots

    def _forget(self, slots: int) -> None:
        self._table, self._ids, self._used = (
            np.zeros((slots, 4), np.uint64),
            array("I"),
            0,
        )


def _byte_roles(definition: dict) -> bytes:
    """The roles of each byte under a tokenizer: none if its texts can't be cut, and none that cuts an added token."""
    splitter = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens") or []
    roles = np.zeros(256, np.uint8)
    if (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["content"].split() == [token["content"]] for token in added)
        and not any(token.get("rstrip") or token.get("single_word") for token in added)
    ):
        contents = [token["content"].encode() for token in added]
        roles[list(b" \n")] |= _GAP
        roles[
            list(
                set(range(0x21, 256))
                - {*_UNICODE_SPACE_LEAD_BYTES, *(content[0] for content in contents)}
            )
        ] |= _WORD_START
        roles[list((ascii_letters + digits).encode())] |= _WORD_END
        roles[list(set(punctuation.encode()) - set(b"".join(contents)))] |= _PUNCTUATION
    return roles.tobytes()
