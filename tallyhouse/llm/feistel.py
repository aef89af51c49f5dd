"""Keyed permutations of integer ranges, and format-preserving permutations of strings."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

Symbol = TypeVar("Symbol")

_ROUNDS = 10


class FeistelPermutation:
    """A family of keyed permutations without fixed points, one per tweak and domain size.

    A balanced Feistel network with cycle walking (Black and Rogaway, 2002) defines a secret
    ordering of the domain. Each value maps to its successor in that ordering, so unlike with a
    plain Feistel network, no value is its own pseudonym. ``inverse`` reverses the mapping.
    """

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.blake2b(key).digest()
        self._step = -1 if inverse else 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within the range ``0 .. size - 1``."""
        position = self._walk(value, size, tweak, sign=1)
        return self._walk((position + self._step) % size, size, tweak, sign=-1)

    def symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Map a sequence to another in which each symbol comes from its position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, sign: int) -> int:
        half_size = math.isqrt(size - 1) + 1
        # Sixteen extra bytes make the modulo bias of a round's output negligible.
        output_bytes = half_size.bit_length() // 8 + 16
        prefix = self._key + f"{tweak}/{size}/".encode()
        while True:
            halves = list(divmod(value, half_size))
            for round_index in range(_ROUNDS)[::sign]:
                target = round_index % 2
                source = 1 - round_index % 2
                digest = hashlib.shake_256(
                    prefix + b"%d/%d" % (round_index, halves[source])
                )
                shift = int.from_bytes(digest.digest(output_bytes), "big")
                halves[target] = (halves[target] + sign * shift) % half_size
            value = halves[0] * half_size + halves[1]
            if value < size:
                return value
