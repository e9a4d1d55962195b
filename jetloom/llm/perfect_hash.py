"""Minimal perfect hash for one shard's 128-bit keys, using about 3.5 bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys move to
the next, smaller level. A key's slot is its rank: the number of set bits before its own (Limasset
et al. 2017, "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets").
"""

from __future__ import annotations

import numpy as np

from jetloom.llm.tasks import lengths_to_offsets

_BITS_PER_KEY = 2
# The multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two 64-bit integers, onto 0 to ``n - 1``."""

    def __init__(self, words: np.ndarray, level_words: np.ndarray):
        self.words, self.level_words = words, level_words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(np.concatenate([np.empty(0, "<u8"), *levels]), sizes)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            word_index, bit = np.divmod(
                _bit_positions(keys[pending], level, 64 * n_words) + 64 * level_offset,
                64,
            )
            shifted = self.words[word_index] >> bit.astype(np.uint64)
            is_set = shifted & 1 == 1
            slots[pending[is_set]] = (
                self._set_before[word_index + 1] - np.bitwise_count(shifted)
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    high, low = keys.astype(np.uint64).T
    mixed = (high + np.uint64((level + 1) * _STEP % 2**64)) * np.uint64(_FIRST_MIX)
    mixed = (mixed ^ (mixed >> 30) ^ low) * np.uint64(_SECOND_MIX)
    return ((mixed ^ (mixed >> 31)) % np.uint64(n_bits)).astype(np.int64)
