"""Vectorized word and line tokenization for batches of texts, using ranges of their UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import (
    GOLDEN,
    binary_array,
    mix,
    lengths_to_offsets,
    range_hashes,
    concat_ranges,
    text_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
LINE_ENDS = b"\n\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Tokens:
    """Separator-delimited byte ranges. The tokens of text `i` are at indices `offsets[i]` up to `offsets[i + 1]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes, fold_case: bool = False
    ) -> "Tokens":
        """Tokenize on the given ASCII separators. `fold_case` lowercases A-Z only. Null texts yield no tokens."""
        data, text_offsets = text_bytes(texts)
        raw = data.tobytes().lower() if fold_case else data.tobytes()
        in_token = np.frombuffer(
            raw.translate(bytes(code not in separators for code in range(256))), bool
        )
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = in_token[1:] & in_token[:-1]
        continues[text_offsets] = False
        starts = np.flatnonzero(in_token & ~continues[:-1])
        ends = np.flatnonzero(in_token & ~continues[1:]) + 1
        return cls(
            np.frombuffer(raw, np.uint8),
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.lengths)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the tokens as positive IDs. Two tokens share an ID if and only if their bytes match."""
        tokens = binary_array(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )
        return tokens.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


@dataclass(frozen=True)
class Shingles:
    """Sliding windows of `width` tokens (n-grams). A text with 1 to `width` tokens yields a single shingle."""

    tokens: Tokens
    width: int

    @property
    def counts(self) -> np.ndarray:
        return np.maximum(self.tokens.counts - self.width + 1, self.tokens.counts > 0)

    @property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    def hashes(self, token_hashes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(self.offsets[-1], np.uint64)
        for column in self._columns(token_hashes):
            hashes = hashes * GOLDEN + column
        return mix(hashes)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the shingles as IDs. Two shingles share an ID if and only if their tokens match."""
        ids = np.zeros(self.offsets[-1], np.int64)
        for column in self._columns(self.tokens.numbers()):
            ids = (
                pa.array(ids << 32 | column)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return ids

    def _columns(self, token_values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per token position with each shingle's value there, padding short shingles with 0."""
        first_tokens = concat_ranges(self.tokens.offsets[:-1], self.counts)
        first_shingles = self.offsets[:-1]
        for position in range(self.width):
            column = token_values.take(first_tokens + position, mode="clip")
            column[
                first_shingles[
                    (self.tokens.counts > 0) & (self.tokens.counts <= position)
                ]
            ] = 0
            yield column


def count_distinct_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct hashes in each range delimited by `offsets`."""
    sorted_hashes = hashes.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_hashes[start:stop].sort()
    is_new = np.ones(len(sorted_hashes) + 1, bool)
    is_new[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_new[offsets] = True
    return np.diff(lengths_to_offsets(is_new)[offsets])
