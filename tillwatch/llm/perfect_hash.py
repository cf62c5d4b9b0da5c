"""A minimal perfect hash: n known keys map one to one onto 0 .. n - 1, in about 3.3 bits per key.

Implements the cascading bit arrays (BBHash) of Limasset et al., "Fast and Scalable Minimal Perfect
Hashing for Massive Key Sets" (2017). A key with no collision sets its bit, and colliding keys fall
through to the next, smaller array. A key's slot is its rank: the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm import arrays

# Bits allocated per key that reaches a level. At this size, a lookup probes 1.6 levels on average.
_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """A minimal perfect hash. Each key is a well-distributed 128-bit hash as two uint64 values."""

    def __init__(self, level_bits: np.ndarray, words: np.ndarray):
        self.level_bits, self.words = level_bits, words
        self._ranks = arrays.lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_positions(keys, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        packed = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], "<u8"), packed.view("<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key returns either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        bit_offset = 0
        for level, num_bits in enumerate(self.level_bits.tolist()):
            word, bit = np.divmod(
                bit_offset + _hash_to_positions(keys[pending], level, num_bits), 64
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            bit_offset = bit_offset + num_bits
            if not len(pending):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, the bits per level and the bit arrays as little-endian words."""
        header = np.array([len(self.level_bits), *self.level_bits], "<u8")
        return header.tobytes() + self.words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))


def _hash_to_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = arrays.splitmix64(
        arrays.splitmix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]
    )
    return (hashes % np.uint64(num_bits)).astype(np.int64)
