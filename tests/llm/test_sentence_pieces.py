"""Test the distribution, reproducibility and round-trip decoding of sampled SentencePiece segmentations."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ordermill.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from ordermill.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_piece_model,
    sample_pieces,
)
from ordermill.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted

TEXTS = [
    *EDGE_CASE_TEXTS,
    "  two  blanks ",
    "<s></s><unk><0x41>",
    "▁▁a",
    "x;\r\n",
    random_text(Random(1), 60_000),
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL))


def sample_segmentations(
    model, alpha: float, texts: list[str], seeds
) -> list[list[int]]:
    return sample_pieces(
        model, alpha, pa.array(texts, pa.string()), np.array(seeds, np.uint64)
    ).to_pylist()


def enumerate_segmentations(model, text: bytes) -> list[tuple[int, ...]]:
    vocab = {
        surface: piece_id
        for piece_id, surface in enumerate(model.surfaces.to_pylist())
        if not model.is_byte[piece_id]
    }
    paths_by_end = [[()]]
    for end in range(1, len(text) + 1):
        matches = [
            (start, vocab[text[start:end]])
            for start in range(end)
            if text[start:end] in vocab
        ]
        paths_by_end.append(
            [
                (*path, piece_id)
                for start, piece_id in matches
                for path in paths_by_end[start]
            ]
        )
    return paths_by_end[-1]


@pytest.mark.parametrize("alpha", [0, 0.2])
def test_sampled_segmentations_follow_exact_distribution(model, alpha):
    paths = enumerate_segmentations(model, b" then to")
    num_samples = 40_000
    weights = np.array(
        [np.exp(alpha * model.log_probabilities[list(path)].sum()) for path in paths]
    )
    expected = num_samples * weights / weights.sum()
    counts = Counter(
        map(
            tuple,
            sample_segmentations(
                model, alpha, ["then to"] * num_samples, range(num_samples)
            ),
        )
    )

    assert len(paths) > 40 and set(counts) <= set(paths)
    assert sum(
        (counts[path] - mean) ** 2 / mean for path, mean in zip(paths, expected)
    ) < 1.6 * len(paths)


def test_large_alpha_selects_most_probable_segmentation(model):
    best_path = max(
        enumerate_segmentations(model, b" thenous"),
        key=lambda path: model.log_probabilities[list(path)].sum(),
    )
    assert set(
        map(tuple, sample_segmentations(model, 100, ["thenous"] * 50, range(50)))
    ) == {best_path}


def test_sampling_is_independent_of_other_texts_in_batch(model):
    texts = [random_text(Random(seed), 80) for seed in range(6)]
    assert sample_segmentations(model, 0.1, texts, range(6)) == [
        sample_segmentations(model, 0.1, [text], [seed])[0]
        for seed, text in enumerate(texts)
    ]
    assert sample_segmentations(model, 0.1, [None, ""], [1, 2]) == [[], []]


def test_texts_round_trip_through_both_decoders(spark, model):
    encoded_df = encode_pieces(documents(spark, enumerate(TEXTS)), model)
    rows = collect_sorted(encoded_df)
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))

    assert [ids for _, _, ids, _ in rows[:2]] == [None, []] and all(
        lossless for *_, lossless in rows
    )
    assert [processor.decode(ids) for _, _, ids, _ in rows[1:]] == TEXTS[1:]
    assert collect_sorted(
        decode_pieces(encoded_df.drop("text"), model).select("doc_id", "text")
    ) == list(enumerate(TEXTS))
    assert get_physical_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)


def test_sampling_depends_only_on_key_and_seed(spark, model):
    text = random_text(Random(2), 200)
    docs_df = with_conflicting_columns(
        documents(spark, [(key, text) for key in (1, 1, 2, None)]), "piece_ids lossless"
    )

    def collect_piece_ids(df, seed: int = 0) -> list[tuple]:
        return [
            tuple(ids)
            for _, ids in collect_sorted(
                encode_pieces(df, model, seed=seed).select("doc_id", "piece_ids")
            )
        ]

    null_key_ids, first_ids, duplicate_ids, second_ids = collect_piece_ids(docs_df)
    assert (
        first_ids == duplicate_ids
        and len(
            {null_key_ids, first_ids, second_ids, *collect_piece_ids(docs_df, seed=1)}
        )
        == 6
    )
    assert collect_piece_ids(docs_df.repartition(3)) == [
        null_key_ids,
        first_ids,
        duplicate_ids,
        second_ids,
    ]
    assert (
        encode_pieces(docs_df, model).columns == docs_df.columns
        and collect_piece_ids(docs_df.limit(0)) == []
    )


def test_decode_handles_special_and_invalid_piece_ids(spark, model):
    invalid_utf8_id = int(model.piece_of_byte[0xFF])
    pieces_df = create_local_df(
        spark,
        enumerate([[1, 2], [invalid_utf8_id], [-1], [32_000], [None]]),
        "n int, piece_ids array<int>",
    )
    assert [text for *_, text in collect_sorted(decode_pieces(pieces_df, model))] == [
        "",
        "�",
        None,
        None,
        None,
    ]
