"""Keyed permutations of any finite set, using a Feistel network with cycle walking.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
import hmac
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

_NUM_ROUNDS = 10


class FeistelCycle:
    """A keyed cyclic permutation of ``range(size)``. Each ``tweak`` selects a different one."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self.side = math.isqrt(size - 1) + 1
        self.width = self.side.bit_length() // 8 + 1
        self.secret = hmac.digest(key, f"{size:x} {tweak}".encode(), "sha256")

    def after(self, value: int) -> int:
        """Return the next value in the cycle. Unlike plain encryption, this has no fixed points."""
        position = self._walk(self._encrypt, value)
        return self._walk(self._decrypt, (position + 1) % self.size)

    def _walk(self, permute: Callable[[int], int], value: int) -> int:
        """Cycle-walk until the value is in range, as the network permutes ``side**2`` values."""
        while True:
            value = permute(value)
            if value < self.size:
                return value

    def _encrypt(self, value: int) -> int:
        left, right = divmod(value, self.side)
        for round_index in range(_NUM_ROUNDS):
            left, right = right, (left + self._scramble(round_index, right)) % self.side
        return left * self.side + right

    def _decrypt(self, value: int) -> int:
        left, right = divmod(value, self.side)
        for round_index in reversed(range(_NUM_ROUNDS)):
            left, right = (right - self._scramble(round_index, left)) % self.side, left
        return left * self.side + right

    def _scramble(self, round_index: int, half: int) -> int:
        message = self.secret + bytes([round_index]) + half.to_bytes(self.width)
        return int.from_bytes(hashlib.shake_256(message).digest(self.width + 8))


@dataclass(frozen=True)
class FormatCipher:
    """Format-preserving cipher that maps values one-to-one to other values of the same format."""

    key: bytes = field(repr=False)

    def substitute(
        self,
        tweak: str,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        is_valid: Callable[[list], bool] = lambda symbols: True,
    ) -> list:
        """Encrypt ``symbols`` to another valid sequence over the same per-position alphabets."""
        index, domain_size = 0, 1
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            index += domain_size * alphabet.index(symbol)
            domain_size *= len(alphabet)
        cycle = FeistelCycle(self.key, tweak, domain_size)
        while True:
            index = cycle.after(index)
            quotient, candidate = index, []
            for alphabet in alphabets:
                quotient, digit = divmod(quotient, len(alphabet))
                candidate.append(alphabet[digit])
            if is_valid(candidate):
                return candidate
