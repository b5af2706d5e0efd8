"""A keyed permutation of 0 to size - 1 that needs no lookup table (Black and Rogaway, CT-RSA 2002).

A balanced Feistel network permutes a domain whose size is the smallest power of four covering the range. Out-of-range
values are re-encrypted until they are in range (cycle walking), which takes fewer than four steps on average.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha512

import numpy as np


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of ``size`` items, determined by ``key``."""

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map item indices to their permuted slots."""
        return self._walk(indices, self._network(1))

    def backward(self, slots: np.ndarray) -> np.ndarray:
        """Map permuted slots back to their item indices."""
        return self._walk(slots, self._network(-1))

    def _network(self, direction: int) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        subkeys = np.frombuffer(sha512(self.key.encode()).digest(), "<u8")[::direction]

        def apply_rounds(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for subkey in subkeys:
                left, right = right, left ^ _splitmix64_finalise(right + subkey) & mask
            return right << half_bits | left

        return apply_rounds

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} can be permuted")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = cipher(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)
