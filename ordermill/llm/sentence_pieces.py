"""SentencePiece segmentation sampling (Kudo, "Subword regularization", 2018) and lossless decoding.

A text's lattice has a node after each byte and an edge for each matching piece. The forward pass sums the weights of
all paths into each node, and the backward pass samples edges in proportion to those weights, so each segmentation is
sampled with its exact probability. The lattice splits into independent spans wherever no piece contains two adjacent
bytes, mostly between words. The forward pass runs once per distinct span, and both passes are vectorized across spans.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when, xxhash64
from sentencepiece import SentencePieceProcessor

from ordermill.llm.arrays import (
    GOLDEN,
    binary_array,
    list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
    make_text_udf,
)

SPACE_MARKER = "▁"
# Low enough that a byte-fallback piece is sampled only where no regular piece fits.
BYTE_LOG_WEIGHT = -1e4
TICKETS_PER_NODE = 1 << 30
DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the bytes and log probability of each piece id, plus a trie of the regular pieces."""

    surfaces: pa.Array
    log_probabilities: np.ndarray
    is_byte: np.ndarray
    piece_of_byte: np.ndarray
    joinable_pairs: np.ndarray
    trie_steps: np.ndarray
    piece_of_state: np.ndarray

    @cached_property
    def next_state(self) -> np.ndarray:
        """Trie transitions indexed by `256 * state + byte`, 0 if none. Built on executors because it is large."""
        transitions = np.zeros(
            256 * len(self.piece_of_state), np.min_scalar_type(len(self.piece_of_state))
        )
        transitions[self.trie_steps] = np.arange(1, len(self.piece_of_state))
        return transitions


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model file. Byte-fallback pieces are required so that any text can be encoded.

    Unigram scores are already log probabilities. BPE models only have merge ranks, which are converted with Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=path)
    surfaces, regular_pieces, byte_pieces = [], {}, {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_pieces[surfaces[-1]] = piece_id
        elif (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            surfaces.append(b"")
        else:
            surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
            regular_pieces[surfaces[-1]] = piece_id
    if len(byte_pieces) != 256:
        raise ValueError(
            f"{path} has no byte pieces, so it cannot encode every text without loss"
        )

    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
    )
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(frequencies / frequencies.sum())

    prefixes = sorted(
        {surface[:end] for surface in regular_pieces for end in range(len(surface) + 1)}
    )
    prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
    joinable_pairs = np.zeros(1 << 16, bool)
    joinable_pairs[
        [256 * prefix[-2] + prefix[-1] for prefix in prefixes if len(prefix) > 1]
    ] = True
    surface_to_id = byte_pieces | regular_pieces
    return PieceModel(
        surfaces=pa.array(surfaces, pa.binary()),
        log_probabilities=scores,
        is_byte=np.isin(np.arange(len(surfaces)), list(byte_pieces.values())),
        piece_of_byte=np.array(
            [surface_to_id[bytes([byte])] for byte in range(256)], np.int32
        ),
        joinable_pairs=joinable_pairs,
        trie_steps=np.array(
            [256 * prefix_to_state[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        ),
        piece_of_state=np.array(
            [regular_pieces.get(prefix, -1) for prefix in prefixes], np.int32
        ),
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of `text`, and `lossless`, whether it decodes to the original text.

    Segmentations are sampled in proportion to their probability raised to the power `alpha`: 0 samples uniformly, and
    a large value picks the most likely one. Sampling depends only on the text, `seed` and the row's `key`, so duplicate
    rows get identical pieces, a null key behaves like any other, and a new seed per epoch gives new segmentations.

    The usual leading space is added, but the text is not normalised. Null text yields null ids and empty text an empty
    list; both count as lossless. Texts are never truncated. No shuffle is required.
    """
    if not 0 <= alpha <= 100:
        raise ValueError("alpha must lie between 0 and 100")
    result_type = "struct<piece_ids: array<int>, lossless: boolean>"
    encode_udf = make_text_udf(partial(_encode_and_verify, model, alpha), result_type)
    encoded = encode_udf(
        "text", xxhash64(lit(seed).cast("long"), col(key).cast("string"))
    )
    piece_ids = when(col("text").isNotNull(), encoded["piece_ids"])
    return docs.withColumns({"piece_ids": piece_ids, "lossless": encoded["lossless"]})


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add `text`, decoded from `piece_ids`.

    Control pieces decode to an empty string, and invalid UTF-8 is replaced with U+FFFD. The result is null if the list
    is null or contains a null or out-of-vocabulary id.
    """

    def decode(piece_ids: pa.Array) -> pa.Array:
        starts = range(0, len(piece_ids), DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                _decode(model, piece_ids.slice(start, DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    return df.withColumn(
        "text", make_valid_utf8(arrow_udf(decode, "binary")("piece_ids").cast("string"))
    )


def sample_pieces(
    model: PieceModel, alpha: float, texts: pa.Array, seeds: np.ndarray
) -> pa.Array:
    """Sample one segmentation per text, using that text's unsigned 64-bit seed."""
    binary = texts.cast(pa.binary())
    data, offsets = text_bytes(
        pc.if_else(
            pc.equal(binary, b""), binary, pc.binary_replace_slice(binary, 0, 0, b" ")
        )
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable_pairs.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    spans = binary_array(data, boundaries).dictionary_encode()

    first_spans = np.searchsorted(boundaries, offsets)
    span_counts = np.diff(first_spans)
    span_seeds = mix(
        np.repeat(mix(seeds), span_counts)
        + concat_ranges(0, span_counts).astype(np.uint64) * GOLDEN
    )
    ids, span_offsets = _Lattice(model, alpha, spans.dictionary).sample(
        spans.indices.to_numpy(), span_seeds
    )
    return list_array(ids, span_offsets[first_spans])


class _Lattice:
    """Segmentation lattices for a batch of spans, with the forward pass already computed.

    All spans start at node 0. Other nodes are ordered by depth, and edges by target node, longest piece first.
    `tickets` holds cumulative sampling weights: edge `e` covers `tickets[e]` to `tickets[e + 1]`. The weights are
    integers so that a sample never depends on rounding errors accumulated over other spans.
    """

    def __init__(self, model: PieceModel, alpha: float, spans: pa.Array):
        data, offsets = text_bytes(spans)
        lengths = np.diff(offsets)
        depth = concat_ranges(1, lengths).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )
        node_after = np.empty(len(data), np.int32)
        node_after[np.argsort(depth, kind="stable")] = np.arange(1, len(data) + 1)
        node_before = np.where(depth == 1, 0, np.roll(node_after, 1))
        self.last_nodes = node_after[offsets[1:] - 1]

        matches = _find_piece_matches(model, data, np.repeat(lengths, lengths) - depth)
        targets = [
            node_after[starts + end_offset]
            for end_offset, (starts, _) in enumerate(matches)
        ]
        in_degrees = np.bincount(np.concatenate(targets), minlength=1)
        self.first_edges = lengths_to_offsets(in_degrees)
        self.sources, self.pieces = np.empty((2, self.first_edges[-1]), np.int32)
        next_edge = self.first_edges.copy()
        for (starts, pieces), target in zip(reversed(matches), reversed(targets)):
            edges = next_edge[target]
            self.sources[edges], self.pieces[edges], next_edge[target] = (
                node_before[starts],
                pieces,
                edges + 1,
            )

        weights = np.where(
            model.is_byte, BYTE_LOG_WEIGHT, alpha * model.log_probabilities
        )[self.pieces]
        forward = np.zeros(len(data) + 1)
        for low, high in pairwise((1 + np.cumsum(np.bincount(depth))).tolist()):
            edges = slice(self.first_edges[low], self.first_edges[high])
            weights[edges] += forward[self.sources[edges]]
            forward[low:high] = np.logaddexp.reduceat(
                weights[edges], self.first_edges[low:high] - edges.start
            )
        weights -= np.repeat(forward, in_degrees)
        self.tickets = lengths_to_offsets(
            (np.exp(weights, out=weights) * TICKETS_PER_NODE).astype(np.int32)
        )

    def sample(
        self, span_indices: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path backwards from the end of each given span. Return the flattened piece ids and their offsets."""
        nodes = self.last_nodes[span_indices]
        path_ids = np.arange(len(span_indices))
        path_lengths = np.zeros(len(span_indices), np.int64)
        steps = []
        while len(path_ids):
            seeds = seeds + GOLDEN
            edges = self.first_edges[nodes]
            lower_bound = self.tickets[edges]
            random_bits = (mix(seeds) >> 32).view(np.int64)
            draws = lower_bound + (
                random_bits * (self.tickets[self.first_edges[nodes + 1]] - lower_bound)
                >> 32
            )
            pending = np.flatnonzero(self.tickets[edges + 1] <= draws)
            while len(pending):
                edges[pending] += 1
                pending = pending[self.tickets[edges[pending] + 1] <= draws[pending]]
            steps.append((path_ids, self.pieces[edges]))
            path_lengths[path_ids] = len(steps)
            nodes = self.sources[edges]
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            path_ids = path_ids[active]
            seeds = seeds[active]
        offsets = lengths_to_offsets(path_lengths)
        ids = np.empty(offsets[-1], np.int32)
        for steps_from_end, (path_ids, pieces) in enumerate(steps, 1):
            ids[offsets[path_ids + 1] - steps_from_end] = pieces
        return ids, offsets


def _find_piece_matches(
    model: PieceModel, data: np.ndarray, bytes_left: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the start positions and ids of matching pieces, with one entry per piece length starting at 1."""
    starts = np.arange(len(data))
    states = model.next_state[data]
    matches = [(starts, model.piece_of_byte[data])]
    while len(starts):
        active = np.flatnonzero((states != 0) & (bytes_left[starts] >= len(matches)))
        starts = starts[active]
        states = model.next_state[
            256 * states[active].astype(np.intp) + data[starts + len(matches)]
        ]
        pieces = model.piece_of_state[states]
        matched = np.flatnonzero(pieces >= 0)
        matches.append((starts[matched], pieces[matched]))
    return matches


def _decode(model: PieceModel, piece_ids: pa.Array) -> pa.Array:
    ids = piece_ids.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(model.surfaces)))
    surfaces = model.surfaces.take(pc.if_else(in_vocab, ids, None))
    decoded = pc.binary_join(
        list_array(
            surfaces,
            lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy()),
        ),
        b"",
    )
    stripped = pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )
    return pc.if_else(piece_ids.is_valid(), stripped, None)


def _encode_and_verify(
    model: PieceModel, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    piece_ids = sample_pieces(model, alpha, texts, seeds.to_numpy().view(np.uint64))
    lossless = pc.equal(
        _decode(model, piece_ids), texts.cast(pa.binary()).fill_null(b"")
    )
    return pa.StructArray.from_arrays([piece_ids, lossless], ["piece_ids", "lossless"])
