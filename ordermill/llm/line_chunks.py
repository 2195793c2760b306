"""Content-defined chunking of lines, and the probes used to find duplicate passages across texts.

A rolling hash over the most recent line hashes determines chunk boundaries. Identical lines therefore produce identical
chunks regardless of position, except at the edges of a shared passage, where a chunk also contains unrelated lines.
"""

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import (
    GOLDEN,
    binary_array,
    mix,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
)
from ordermill.llm.words import LINE_ENDS, WHITE_SPACE, Tokens

INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN), -1, 1 << 64))


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters and length thresholds for removing duplicate passages.

    The rolling hash covers `window` lines and ends a chunk every `mean_lines` lines on average. A duplicate multi-line
    chunk is removed if it has at least `least_words` words, including adjacent duplicate lines. Duplicate runs of more
    than `passage_words` words are always removed, regardless of chunk boundaries. Empty lines are not counted.
    """

    window: int = 2
    mean_lines: int = 3
    least_words: int = 10
    passage_words: int = 50


class ProbeKind(IntEnum):
    """Probe type: a multi-line chunk, a line that may extend such a chunk, or a long run that contains no chunk."""

    CHUNK, LINE_BEFORE, LINE_AFTER, RUN = range(4)


class Chunks:
    """The lines of a batch of texts, with the chunk boundaries stored as line indices in `borders`."""

    def __init__(self, texts: pa.Array, chunking: ChunkingConfig):
        lines = Tokens.split(texts, LINE_ENDS)
        word_starts = Tokens.split(texts, WHITE_SPACE).starts
        self.lines = lines
        self.line_hashes = lines.hashes()
        self.line_words = np.searchsorted(word_starts, lines.ends) - np.searchsorted(
            word_starts, lines.starts
        )

        hashes = self.line_hashes
        line_no = concat_ranges(0, lines.counts)
        rolling_hash = np.zeros_like(hashes)
        for lag in reversed(range(chunking.window)):
            rolling_hash = rolling_hash * GOLDEN + np.roll(hashes, lag) * (
                line_no >= lag
            )
        is_boundary = np.append(True, mix(rolling_hash) % chunking.mean_lines == 0)
        # The rolling hash is constant over a run of identical lines, so it might never produce a boundary there.
        is_boundary[1:-1] |= hashes[1:] == hashes[:-1]
        is_boundary[lines.offsets] = True
        self.borders = np.flatnonzero(is_boundary)


class Probes(Chunks):
    """The probes for a batch of texts, sorted by start line. Each tests the half-open line range [`firsts`, `stops`).

    A chunk is extended line by line, up to and including the next multi-line chunk on either side. An extension's
    fingerprint covers the chunk and all lines up to the tested one, so it only matches extensions of the same match.
    """

    def __init__(self, texts: pa.Array, chunking: ChunkingConfig):
        super().__init__(texts, chunking)
        multiline = np.flatnonzero(np.diff(self.borders) > 1)
        starts = self.borders[multiline]
        ends = self.borders[multiline + 1]
        text_indices = offsets_to_parent_indices(self.lines.offsets)
        # A passage's first lines can form separate chunks, because their rolling hash also covers the preceding lines.
        lower_bounds = np.maximum(
            np.append(0, starts)[:-1] - (chunking.window - 1),
            self.lines.offsets[text_indices[starts]],
        )
        upper_bounds = np.minimum(
            np.append(ends, len(text_indices))[1:],
            self.lines.offsets[text_indices[starts] + 1],
        )
        before = concat_ranges(lower_bounds, starts - lower_bounds)
        after = concat_ranges(ends, upper_bounds - ends)
        run_starts, run_ends = self._runs_without_chunk(
            chunking, starts, ends, text_indices
        )

        # One entry per ProbeKind: the tested line range, followed by the fingerprinted line range.
        ranges_by_kind = [
            (starts, ends, starts, ends),
            (before, before + 1, before, np.repeat(ends, starts - lower_bounds)),
            (after, after + 1, np.repeat(starts, upper_bounds - ends), after + 1),
            (run_starts, run_ends, run_starts, run_ends),
        ]
        columns = np.vstack(
            [
                np.hstack(ranges_by_kind),
                np.repeat(
                    list(ProbeKind), [len(ranges[0]) for ranges in ranges_by_kind]
                ),
            ]
        )
        self.firsts, self.stops, *hashed_ranges, self.kinds = columns[
            :, np.argsort(columns[0], kind="stable")
        ]
        self.fingerprints = mix(
            self._hashes_of_lines(*hashed_ranges) + self.kinds.astype(np.uint64)
        ).view(np.int64)
        self.offsets = np.searchsorted(self.firsts, self.lines.offsets)

    def contents(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes tested by the given probes, excluding leading and trailing line endings."""
        starts = self.lines.starts[self.firsts[indices]]
        lengths = self.lines.ends[self.stops[indices] - 1] - starts
        data = self.lines.data.data
        joined = b"".join(
            data[start : start + length]
            for start, length in zip(starts.tolist(), lengths.tolist())
        )
        return binary_array(
            np.frombuffer(joined, np.uint8), lengths_to_offsets(lengths)
        ).cast(pa.binary())

    def fewest_of(self, indices: np.ndarray) -> np.ndarray:
        """Reduce the given probes to all chunk probes plus a minimal set of others that covers the remaining lines."""
        chunks = indices[self.kinds[indices] == ProbeKind.CHUNK]
        others = indices[self.kinds[indices] != ProbeKind.CHUNK]
        furthest = np.zeros(len(self.line_words), np.int64)
        np.maximum.at(furthest, self.firsts[others], self.stops[others] << 32 | others)
        furthest = np.maximum.accumulate(furthest)
        needs_cover = furthest >> 32 > np.arange(len(furthest))
        needs_cover[
            concat_ranges(self.firsts[chunks], (self.stops - self.firsts)[chunks])
        ] = False
        selected, covered_until = chunks.tolist(), 0
        for line, best in zip(
            np.flatnonzero(needs_cover).tolist(), furthest[needs_cover].tolist()
        ):
            if line >= covered_until:
                covered_until, probe = divmod(best, 1 << 32)
                selected.append(probe)
        return np.array(selected, np.int64)

    def _runs_without_chunk(
        self,
        chunking: ChunkingConfig,
        chunk_starts: np.ndarray,
        chunk_ends: np.ndarray,
        text_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest runs of more than `passage_words` words that start or end at each line.

        Runs that a chunk probe is guaranteed to detect are skipped.
        """
        nonblank_lines = np.flatnonzero(self.line_words)
        word_offsets = lengths_to_offsets(self.line_words)
        stops = np.searchsorted(
            word_offsets, word_offsets[nonblank_lines] + chunking.passage_words, "right"
        )
        starts = (
            np.searchsorted(
                word_offsets, word_offsets[nonblank_lines + 1] - chunking.passage_words
            )
            - 1
        )
        starts = np.append(nonblank_lines, starts)
        stops = np.append(stops, nonblank_lines + 1)
        text_indices = np.append(text_indices, -1)
        in_same_text = text_indices[starts] == text_indices[stops - 1]
        # A chunk is independent of the run's position if the lines that determine both its boundaries are in the run.
        inner_chunk_ends = np.append(chunk_ends, len(text_indices))[
            np.searchsorted(chunk_starts, starts + chunking.window)
        ]
        return np.divmod(
            sorted_distinct(
                (starts << 32 | stops)[in_same_text & (inner_chunk_ends >= stops)]
            ),
            1 << 32,
        )

    def _hashes_of_lines(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash of each line range, in constant time per range using prefix sums."""
        num_lines = len(self.line_hashes)
        prefix_sums = np.cumulative_sum(
            self.line_hashes * np.full(num_lines, GOLDEN).cumprod(),
            include_initial=True,
        )
        return (prefix_sums[stops] - prefix_sums[starts]) * np.full(
            num_lines, INVERSE_GOLDEN
        ).cumprod()[starts]
