"""A keyed pseudorandom permutation of ``range(size)`` that each task can evaluate without a lookup table."""

from __future__ import annotations

import hashlib

import numpy as np

from tallybook.llm.arrays import splitmix64

_NUM_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network over the smallest even number of bits that can represent ``size`` values.

    Uses cycle walking: out-of-range results are re-encrypted until they are in range (Black and Rogaway, "Ciphers
    with Arbitrary Finite Domains", 2002). The network's domain is less than four times ``size``, so few iterations
    are needed. Intended for shuffling; it is not cryptographically secure.
    """

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keys = np.frombuffer(
            hashlib.blake2b(key.encode(), digest_size=8 * _NUM_ROUNDS).digest(), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The output halves are swapped, so reversing the round keys gives the inverse."""
        mask = np.uint64((1 << self._half_bits) - 1)
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right + key) & mask)
        return right << self._half_bits | left
