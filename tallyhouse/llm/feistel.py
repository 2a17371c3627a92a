"""A keyed permutation of ``range(size)`` that any task can evaluate without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

from tallyhouse.llm.hashing import mix64

ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network with cycle-walking, based on Black and Rogaway (2002).

    The network's domain is the smallest power of four that covers ``size``. Out-of-range results
    are permuted again until they are in range, which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._shift = np.uint64(half_bits)
        self._mask = np.uint64((1 << half_bits) - 1)
        self._round_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def slots(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys)
        )

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position. Inverse of ``slots``."""
        return self._walk(
            positions, lambda values: self._network(values, self._round_keys[::-1])
        )

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        values = permute(values.astype(np.uint64))
        while (out_of_range := np.flatnonzero(values >= self.size)).size:
            values[out_of_range] = permute(values[out_of_range])
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._shift
        right = values & self._mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & self._mask)
        return (right << self._shift) | left
