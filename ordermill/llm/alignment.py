"""Token alignment between two tokenizers, A and B, as needed for cross-tokenizer model distillation.

Both tokenizers encode the text with a leading space. A *cut* is a byte offset at which a token ends in both encodings.
Cuts split the tokens into groups that decode to the same bytes, and the two tokens ending at a cut form a *link*. Cuts
are found with a two-pointer merge of the token end offsets, vectorized across all documents in a slice.

Null and empty texts produce no tokens, nor do texts that fail to round-trip byte for byte through either tokenizer,
such as invalid UTF-8. Texts are never truncated, and duplicate rows are counted each time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    range_sums,
    run_starts,
    sorted_distinct,
    text_bytes,
    text_slices,
)
from ordermill.llm.spelling import Tokenizer

# Larger slices contain more repeated words, which only need to be encoded once.
SLICE_BYTES = 3 << 20
DIGEST_BATCH_TOKENS = 1 << 18
ENTRY_TOKENS = 256
ALIGNED_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>, "
    "link_counts array<long>, link_is_best array<boolean>"
)
DIGEST_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

Batches = Iterator[pa.RecordBatch]


def count_links(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Return the corpus-wide `count` of each linked (`a_id`, `b_id`) pair, with `is_best` marking the max per `b_id`.

    One of two linked tokens is always a suffix of the other, so the row count is roughly bounded by the total size of
    both vocabularies in bytes, regardless of the corpus. Empty input returns no rows.
    """

    def count_pairs(batches: Batches) -> Batches:
        for _, alignment in Alignment.of_slices(batches, a, b):
            pairs, counts = (
                column.to_numpy()
                for column in pc.value_counts(alignment.id_pairs).flatten()
            )
            yield pa.record_batch(
                [pairs >> 32, pairs & 0xFFFFFFFF, counts], ["a_id", "b_id", "count"]
            )

    return (
        _prepare_texts(docs)
        .mapInArrow(count_pairs, "a_id long, b_id long, count long")
        .groupBy("a_id", "b_id")
        .agg(F.sum("count").alias("count"))
        .selectExpr("*", "count = max(count) OVER (PARTITION BY b_id) AS is_best")
    )


def align_tokens(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, links: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id`, its token IDs `a_ids` and `b_ids`, and four arrays with one element per cut.

    `a_cuts` and `b_cuts` hold the number of tokens before the cut; the last such A and B tokens are linked.
    `link_counts` and `link_is_best` are looked up for that link in `links`, an output of `count_links` that is computed
    from `docs` by default. Rows without tokens get empty arrays. Texts are never shuffled.
    """
    return _prepare_texts(docs).mapInArrow(
        _make_aligner(docs, a, b, links), ALIGNED_SCHEMA
    )


def compute_alignment_digests(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, links: DataFrame | None = None
) -> DataFrame:
    """Summarize each row of `align_tokens` as a `DIGEST_SCHEMA` row, so that two runs can be compared.

    `groups_sha256` is the hash of the groups serialized as `a1,a2|b1;a3|b2,b3`, or empty for a row without tokens. The
    arrays are several times larger than their text, so they are summarized on the worker that produced them.
    """
    align = _make_aligner(docs, a, b, links)

    def compute_digests(batches: Batches) -> Batches:
        get_id_strings = cache(_build_id_strings)
        for batch in align(batches):
            token_offsets = lengths_to_offsets(
                batch["a_ids"].value_lengths().to_numpy()
            )[:-1]
            for start, stop in pairwise(
                [*run_starts(token_offsets // DIGEST_BATCH_TOKENS).tolist(), len(batch)]
            ):
                yield _digest_batch(batch[start:stop], get_id_strings)

    return _prepare_texts(docs).mapInArrow(compute_digests, DIGEST_SCHEMA)


def _make_aligner(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, links: DataFrame | None
) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function that converts texts into `align_tokens` rows."""
    link_table = (count_links(docs, a, b) if links is None else links).toArrow()
    link_keys = pa.array(
        link_table["a_id"].to_numpy() << 32 | link_table["b_id"].to_numpy()
    )
    # Append a default value for pairs that are missing from `links`.
    counts = np.append(link_table["count"].to_numpy(), 0)
    is_best = np.append(link_table["is_best"].to_numpy(), False)

    def align(batches: Batches) -> Batches:
        for doc_ids, aligned in Alignment.of_slices(batches, a, b):
            offsets = np.searchsorted(aligned.a_links, aligned.a.offsets)
            link_indices = (
                pc.index_in(aligned.id_pairs, link_keys)
                .fill_null(len(link_keys))
                .to_numpy()
            )
            per_cut = {
                "a_cuts": (
                    aligned.a_links
                    + 1
                    - np.repeat(aligned.a.offsets[:-1], np.diff(offsets))
                ).astype(np.int32),
                "b_cuts": (
                    aligned.b_links
                    + 1
                    - np.repeat(aligned.b.offsets[:-1], np.diff(offsets))
                ).astype(np.int32),
                "link_counts": counts[link_indices],
                "link_is_best": is_best[link_indices],
            }
            columns = {
                "doc_id": doc_ids,
                "a_ids": aligned.a.lists,
                "b_ids": aligned.b.lists,
            }
            yield pa.record_batch(
                columns
                | {
                    name: list_array(values, offsets)
                    for name, values in per_cut.items()
                }
            )

    return align


@dataclass(frozen=True)
class Encoding:
    """Concatenated token IDs of several texts. `offsets` delimits the texts; `ends` holds token end offsets in bytes."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    @property
    def lists(self) -> pa.Array:
        return list_array(self.ids, self.offsets)

    def only(self, text_mask: np.ndarray) -> "Encoding":
        """Return an encoding in which the texts not selected by `text_mask` have no tokens."""
        if text_mask.all():
            return self
        counts = np.diff(self.offsets)
        token_mask = np.repeat(text_mask, counts)
        return Encoding(
            self.ids[token_mask],
            lengths_to_offsets(counts * text_mask),
            np.cumsum(np.diff(self.ends, prepend=0)[token_mask]),
        )


@dataclass(frozen=True)
class Alignment:
    """Two encodings of the same bytes, with the indices of the linked tokens in each."""

    a: Encoding
    b: Encoding
    a_links: np.ndarray
    b_links: np.ndarray

    @classmethod
    def of_slices(
        cls, batches: Batches, *tokenizers: Tokenizer
    ) -> Iterator[tuple[pa.Array, "Alignment"]]:
        """Yield the document IDs and the alignment for each slice of rows."""
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                (a, a_valid), (b, b_valid) = (
                    _encode_texts(batch["text"][row_slice], tokenizer)
                    for tokenizer in tokenizers
                )
                a = a.only(a_valid & b_valid)
                b = b.only(a_valid & b_valid)
                yield batch["doc_id"][row_slice], cls(
                    a, b, *find_shared_boundaries(a, b)
                )

    @property
    def id_pairs(self) -> np.ndarray:
        """Each link packed into an int64, with the A ID in the high 32 bits and the B ID in the low 32 bits."""
        return (
            self.a.ids[self.a_links].astype(np.int64) << 32 | self.b.ids[self.b_links]
        )


def find_shared_boundaries(
    a: Encoding, b: Encoding, probe_interval: int = ENTRY_TOKENS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the tokens in `a` and `b` that end at the same byte offset, in ascending order.

    The merge state has one column per document: its pointers into both token lists and its stop index. Each iteration
    records a link and a cut wherever both tokens end together, advances the pointers whose token ends first, and drops
    finished columns. To keep a long document from becoming a straggler, the merge also starts from shared boundaries
    found by probing every `probe_interval` tokens.
    """
    a_probes = np.arange(probe_interval, len(a.ends), probe_interval)
    b_probes = np.searchsorted(b.ends, a.ends[a_probes])
    is_shared = b.ends[b_probes] == a.ends[a_probes]
    a_starts = sorted_distinct(np.append(a.offsets, a_probes[is_shared] + 1))
    b_starts = sorted_distinct(np.append(b.offsets, b_probes[is_shared] + 1))

    state = np.stack([a_starts[:-1], b_starts[:-1], a_starts[1:]])
    b_matches = np.empty(len(a.ends), np.int32)
    while state.size:
        a_pos, b_pos, stop = state
        end_diff = a.ends[a_pos] - b.ends[b_pos]
        b_matches[a_pos] = np.where(end_diff == 0, b_pos, -1)
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
        state = state.compress(a_pos < stop, axis=1)
    a_links = np.flatnonzero(b_matches >= 0)
    return a_links, b_matches[a_links]


def _prepare_texts(docs: DataFrame) -> DataFrame:
    prefixed_text = "if(text != '' AND is_valid_utf8(text), concat(' ', text), '')"
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{prefixed_text} AS text")


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> tuple[Encoding, np.ndarray]:
    """Return the encoding and a mask of the texts whose tokens decode back to the original bytes."""
    ids, offsets = tokenizer.encode(texts)
    data, byte_offsets = text_bytes(tokenizer.surfaces.take(ids))
    round_trips = pc.equal(
        binary_array(data, byte_offsets[offsets]), texts.cast(pa.large_binary())
    )
    return Encoding(
        ids.astype(np.int32), offsets, byte_offsets[1:]
    ), round_trips.to_numpy(zero_copy_only=False)


def _digest_batch(
    batch: pa.RecordBatch, get_id_strings: Callable[[int], pa.Array]
) -> pa.RecordBatch:
    n_a, n_b, n_cuts = (
        batch[name].value_lengths().to_numpy().astype(np.int64)
        for name in ("a_ids", "b_ids", "a_cuts")
    )
    n_best, count_sum = (
        range_sums(
            batch[name].flatten().cast(pa.int64()).to_numpy(),
            lengths_to_offsets(n_cuts),
        )
        for name in ("link_is_best", "link_counts")
    )
    serialized, offsets = _serialize_groups(batch, n_a, n_b, n_cuts, get_id_strings)
    hashes = [
        sha256(serialized[start : stop - 1]).hexdigest() if start < stop else ""
        for start, stop in pairwise(offsets)
    ]
    stats = {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_cuts,
        "n_links": n_cuts,
        "n_best": n_best,
        "count_sum": count_sum,
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], **stats, "groups_sha256": hashes}
    )


def _serialize_groups(
    batch: pa.RecordBatch,
    n_a: np.ndarray,
    n_b: np.ndarray,
    n_cuts: np.ndarray,
    get_id_strings: Callable[[int], pa.Array],
) -> tuple[np.ndarray, list[int]]:
    """Serialize all groups as semicolon-terminated text, and return the bytes and the row offsets into them."""
    a_cuts, b_cuts = (
        np.append(
            0,
            batch[name].flatten().to_numpy()
            + np.repeat(lengths_to_offsets(counts)[:-1], n_cuts),
        )
        for name, counts in (("a_cuts", n_a), ("b_cuts", n_b))
    )
    is_a = np.repeat(
        np.tile([True, False], len(a_cuts) - 1),
        np.stack([np.diff(a_cuts), np.diff(b_cuts)], 1).ravel(),
    )
    indices = np.empty(len(is_a), np.int32)
    indices[is_a], indices[~is_a] = (
        3 * batch[name].flatten().to_numpy() for name in ("a_ids", "b_ids")
    )
    indices[a_cuts[1:] + b_cuts[:-1] - 1] += 1
    indices[a_cuts[1:] + b_cuts[1:] - 1] += 2
    serialized, offsets = text_bytes(
        get_id_strings(int(indices.max(initial=0) // 3).bit_length()).take(indices)
    )
    return serialized, offsets[lengths_to_offsets(n_a + n_b)].tolist()


def _build_id_strings(bits: int) -> pa.Array:
    """Format every `bits`-bit ID in decimal with each delimiter: `,` within a list, `|` ending A's, `;` ending B's."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(1 << bits)
            for delimiter in ",|;"
        ],
        pa.large_binary(),
    )
