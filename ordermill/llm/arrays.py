"""Arrow and numpy helpers for work inside tasks, on many rows at once."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays are a multiple of the text they describe, so a batch is worked off in slices of about this size.
SLICE_BYTES = 1 << 19
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that calls `compute` on slices of its arguments, the first of which is a text."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    return arrow_udf(in_slices, result_type)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Consecutive ranges of rows that each hold less than `slice_bytes` plus one text. No text is cut."""
    _, offsets = text_bytes(texts)
    borders = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *borders.tolist(), len(texts)])
    ]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between which each lies. Null counts as empty."""
    binary = texts.cast(pa.large_binary())
    if binary.null_count:
        binary = binary.fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mask_nulls(values: pa.Array, is_null: np.ndarray) -> pa.Array:
    """The values, some of them replaced by null. Arrow's `if_else` corrupts the offsets of a slice of texts."""
    return values.take(pa.array(np.arange(len(values)), mask=is_null))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """0, followed by the running sum of the lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the range between `offsets` that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges in a row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values, or of the rows of a matrix, in each range between `offsets`; 0 for an empty one."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def range_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of the bytes in each range, none of which is empty. Eight bytes are read at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data), "<u8", padded, strides=(1,))
    counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(counts)
    place = concat_ranges(0, counts)
    blocks = eight_from[np.repeat(starts, counts) + 8 * place]
    blocks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    sums = np.add.reduceat(mix(blocks + place.astype(np.uint64) * GOLDEN), offsets[:-1])
    return mix(sums + lengths.astype(np.uint64))


def connected_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `count` nodes, the lowest node that the edges `left` - `right` connect it with."""
    lowest = np.arange(count, dtype=np.int32)
    while len(left):
        np.minimum.at(
            lowest, np.maximum(left, right), np.minimum(left, right).astype(np.int32)
        )
        while not np.array_equal(further := lowest[lowest], lowest):
            lowest = further
        left, right = lowest[left], lowest[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return lowest


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
