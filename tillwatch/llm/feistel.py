"""A keyed permutation of the integers below any bound, for format-preserving pseudonymisation.

Uses a Feistel network with two moduli near the bound's square root and cycle walking, following
Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). It is not a certified cipher.
"""

from __future__ import annotations

import hashlib
import hmac
import math

_ROUNDS = 10


class Feistel:
    """A keyed permutation. Each tweak and size gives an independent one under the same key."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        left_modulus = math.isqrt(size - 1) + 1
        self._sides = left_modulus, (size + left_modulus - 1) // left_modulus
        self._keyed = hashlib.shake_256(
            hmac.digest(key, f"{tweak}:{size:x}".encode(), "sha256")
        )
        # The extra bytes make modulo bias negligible.
        self._bytes = left_modulus.bit_length() // 8 + 16

    def forward(self, value: int) -> int:
        return self._walk(value, range(_ROUNDS), 1)

    def backward(self, value: int) -> int:
        return self._walk(value, range(_ROUNDS)[::-1], -1)

    def _walk(self, value: int, rounds: range, sign: int) -> int:
        while True:
            halves = list(divmod(value, self._sides[1]))
            for round_index in rounds:
                side, hasher = round_index % 2, self._keyed.copy()
                hasher.update(b"%d:%x" % (round_index, halves[1 - side]))
                shift = int.from_bytes(hasher.digest(self._bytes), "big")
                halves[side] = (halves[side] + sign * shift) % self._sides[side]
            value = halves[0] * self._sides[1] + halves[1]
            if value < self.size:
                return value
