"""b-bit MinHash signatures of word shingles (Li and König, 2010), with exact verification of candidate pairs."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import (
    GOLDEN,
    mix,
    offsets_to_parent_indices,
    run_starts,
    sorted_distinct,
)
from ordermill.llm.words import WHITE_SPACE, Shingles, Tokens

# Shingles that occur in more texts than this are counted by matrix multiplication; rarer ones are counted pairwise.
FREQUENT_SHINGLE_THRESHOLD = 32
COLUMN_BLOCK_SIZE = 2048
ROW_BLOCK_SIZE = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Two texts are near duplicates if the Jaccard
    similarity of their sets of `shingle_words`-word shingles is at least `similarity`.

    A signature has `symbols` min-hashes of `bits` bits each. A pair exactly at the similarity threshold exceeds the
    Hamming distance `radius` with probability below `miss_rate`; more similar pairs are missed far less often.
    Increasing `chunk_errors` produces longer, more selective index keys, but more of them.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    symbols: int = 128
    bits: int = 8
    chunk_errors: int = 1
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not (
            self.shingle_words > 0 and 0 < self.similarity <= 1 and 0 < self.bits <= 32
        ):
            raise ValueError(
                "shingles need a word, the similarity lies in (0, 1], and a symbol has 1 to 32 bits"
            )
        if self.symbols // self.chunk_count <= self.chunk_errors:
            raise ValueError(
                "at this similarity, the signature needs more symbols or bits"
            )

    @cached_property
    def radius(self) -> int:
        """Maximum Hamming distance, in symbols, between the signatures of a candidate pair."""
        p_mismatch = (1 - self.similarity) * (1 - 0.5**self.bits)
        n = self.symbols
        binomial_pmf = (
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k) for k in range(n)
        )
        return sum(cdf < 1 - self.miss_rate for cdf in accumulate(binomial_pmf))

    @property
    def chunk_count(self) -> int:
        """Number of chunks needed so that `radius` mismatches leave at least one with at most `chunk_errors`."""
        return self.radius // (self.chunk_errors + 1) + 1

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1)

    def error_patterns(self) -> list[tuple[range, tuple[int, ...]]]:
        """Pair each signature chunk with every combination of positions in it that may mismatch."""
        boundaries = [
            self.symbols * chunk // self.chunk_count
            for chunk in range(self.chunk_count + 1)
        ]
        chunks = map(range, boundaries, boundaries[1:])
        return [
            (chunk, positions)
            for chunk in chunks
            for positions in combinations(range(len(chunk)), self.chunk_errors)
        ]

    def shingles(self, texts: pa.Array) -> Shingles:
        return Shingles(
            Tokens.split(texts, WHITE_SPACE, fold_case=True), self.shingle_words
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per range of shingle hashes. Rows for empty ranges are not meaningful."""
        values = hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        multipliers = (
            mix(np.arange(1, self.symbols + 1, dtype=np.uint64) * GOLDEN).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((len(offsets) - 1, self.symbols), np.uint64)
        starts = offsets[non_empty]
        block_size = max(1, (1 << 18) // max(len(values), 1))
        for block_start in range(0, self.symbols, block_size):
            permuted = (
                multipliers[block_start : block_start + block_size, None] * values
            )
            min_hashes[non_empty, block_start : block_start + block_size] = (
                np.minimum.reduceat(permuted, starts, axis=1).T
            )
        return (mix(min_hashes) >> (64 - self.bits)).astype(self.symbol_type)

    def are_close(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking the pairs of signatures within Hamming distance `radius`."""
        left = signatures.T.copy()
        right = other_signatures.T.copy()
        distances = np.empty(
            (len(signatures), len(other_signatures)), np.min_scalar_type(self.symbols)
        )
        for block_start in range(0, len(signatures), ROW_BLOCK_SIZE):
            rows = slice(block_start, block_start + ROW_BLOCK_SIZE)
            distances[rows] = (
                (left[:, rows, None] != right[:, None])
                .view(np.uint8)
                .sum(0, dtype=distances.dtype)
            )
        return distances <= self.radius

    def links(
        self, texts: pa.Array, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of texts whose signatures are close and whose exact Jaccard similarity is high enough."""
        is_match = np.triu(self.are_close(signatures, signatures), 1)
        if is_match.any():
            sizes, intersections = _compute_intersection_sizes(self.shingles(texts))
            threshold = Fraction(self.similarity).limit_denominator(1_000_000)
            for block_start in range(0, len(texts), ROW_BLOCK_SIZE):
                rows = slice(block_start, block_start + ROW_BLOCK_SIZE)
                overlap = intersections[rows].astype(np.int64)
                is_match[
                    rows
                ] &= threshold.denominator * overlap >= threshold.numerator * (
                    sizes[rows, None] + sizes - overlap
                )
        left, right = np.nonzero(is_match)
        return left.astype(np.int32), right.astype(np.int32)


def _compute_intersection_sizes(shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle set sizes and pairwise intersection sizes (upper triangle), unaffected by hash collisions."""
    n_texts = len(shingles.counts)
    shingle_ids, text_ids = np.divmod(
        sorted_distinct(
            shingles.numbers() * n_texts + offsets_to_parent_indices(shingles.offsets)
        ),
        n_texts,
    )
    sizes = np.bincount(text_ids, minlength=n_texts)
    doc_freq = np.bincount(shingle_ids)[shingle_ids]
    intersections = np.zeros((n_texts, n_texts), np.int32)

    rare = np.flatnonzero((doc_freq > 1) & (doc_freq <= FREQUENT_SHINGLE_THRESHOLD))
    padded_ids = np.append(shingle_ids, -1)
    for lag in range(1, min(n_texts, FREQUENT_SHINGLE_THRESHOLD)):
        rare = rare[padded_ids[rare + lag] == shingle_ids[rare]]
        np.add.at(
            intersections.ravel(),
            text_ids[rare] * n_texts + text_ids[rare + lag],
            np.int32(1),
        )

    shingle_ids = shingle_ids[doc_freq > FREQUENT_SHINGLE_THRESHOLD]
    text_ids = text_ids[doc_freq > FREQUENT_SHINGLE_THRESHOLD]
    boundaries = np.append(run_starts(shingle_ids), len(shingle_ids))
    for block_start in range(0, len(boundaries) - 1, COLUMN_BLOCK_SIZE):
        offsets = boundaries[block_start : block_start + COLUMN_BLOCK_SIZE + 1]
        incidence = np.zeros((n_texts, len(offsets) - 1), np.float32)
        incidence[
            text_ids[offsets[0] : offsets[-1]], offsets_to_parent_indices(offsets)
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return sizes, intersections
