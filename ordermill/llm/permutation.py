"""A keyed pseudorandom permutation of any size, computed per index and never materialized."""

from dataclasses import dataclass
from hashlib import shake_128

import numpy as np

from ordermill.llm.arrays import mix

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next power of four, with cycle-walking back into `range(size)`.

    See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). Cycle-walking takes fewer than four
    iterations on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._step_keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            shake_128(self.key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, inputs: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = inputs.astype(np.uint64)
        pending = np.arange(len(inputs))
        if (values >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
