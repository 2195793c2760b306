"""Test shard files against a single-process reference that tokenizes, packs and shuffles all documents."""

from base64 import b64decode
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ordermill.llm import token_shards
from ordermill.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder
from ordermill.llm.permutation import FeistelPermutation
from ordermill.llm.queries import BYTE_PAIR_RANKS, resolve_tokenizer_path
from ordermill.llm.token_shards import read_training_shards, write_training_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted


@pytest.fixture(scope="module")
def encoder() -> BytePairEncoder:
    return BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def encode_whole():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(BYTE_PAIR_RANKS)).read_bytes().splitlines(),
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.inverse(permutation.forward(indices)), indices)


def test_permutation_is_pseudorandom_key_dependent_and_supports_large_sizes():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_perm = FeistelPermutation(3 * 10**15, "a")
    assert (
        np.array_equal(large_perm.inverse(large_perm.forward(indices)), indices)
        and 10**15 < large_perm.forward(indices).max() < large_perm.size
    )
    with pytest.raises(ValueError, match="below"):
        large_perm.forward(np.array([-1]))


def test_deduplicated_segment_encoding_matches_full_text_encoding(
    encoder, encode_whole
):
    rng = Random(1)
    fragments = [
        *"   \0\1\n\x1c\x85\xa0\u1680\u2003\u3000",
        "'s",
        "'l",
        "l",
        "É",
        "12",
        "«",
        "漢",
        ".",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *("".join(rng.choices(fragments, k=12)) for _ in range(3_000)),
    ]
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == [encode_whole(text or "") for text in texts]


def test_shards_match_reference_layout_and_support_resumed_reads(
    spark, tmp_path, encoder, encode_whole
):
    rng = Random(2)
    texts = [
        "No id",
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(90)) for _ in range(60)),
        random_text(rng, 20_000),
    ]
    rows = [(3 * i - 8 if i else None, text) for i, text in enumerate(texts)]
    shuffled_rows = rng.sample([*rows, *rows[:10]], len(rows) + 10)
    docs_df = with_conflicting_columns(
        documents(spark, shuffled_rows), "first_token n_tokens shard"
    )
    layout = write_training_shards(
        docs_df, encoder, str(tmp_path), "key", sequence_length=64, shard_sequences=200
    )

    encoded_docs = [[*encode_whole(text or ""), encoder.end_of_text] for text in texts]
    token_stream = np.concatenate(encoded_docs)
    sequences = (
        np.append(token_stream, [encoder.end_of_text] * (-len(token_stream) % 64))
        .astype("<u2")
        .reshape(-1, 64)
    )
    sequence_order = np.argsort(
        FeistelPermutation(len(sequences), "key").forward(np.arange(len(sequences)))
    ).tolist()
    shards = [path.read_bytes() for path in sorted(tmp_path.glob("shard-*"))]
    assert (
        layout.n_tokens == len(token_stream)
        and len(shards) > 3
        and {len(shard) for shard in shards[:-1]} == {200 * 128}
    )
    assert b"".join(shards) == sequences[sequence_order].tobytes()

    expected = [
        (
            slot,
            sequence_no,
            slot // 200,
            slot % 200 * 128,
            len(token_stream[64 * sequence_no :][:64]),
            sequences[sequence_no].tobytes(),
        )
        for slot, sequence_no in enumerate(sequence_order)
    ]
    assert collect_sorted(read_training_shards(spark, str(tmp_path))) == expected
    assert (
        collect_sorted(read_training_shards(spark, str(tmp_path), first_slot=333))
        == expected[333:]
    )
    doc_spans = collect_sorted(spark.read.parquet(str(tmp_path / "documents")))
    assert [
        token_stream[start : start + count].tolist() for _, start, count in doc_spans
    ] == encoded_docs
    with pytest.raises(FileExistsError):
        write_training_shards(docs_df, encoder, str(tmp_path), "other key")


def read_sharded_documents(spark, folder: Path) -> list[tuple[int, list[int]]]:
    sequences = collect_sorted(
        read_training_shards(spark, str(folder)).select("sequence_no", "tokens")
    )
    token_stream = np.frombuffer(
        b"".join(tokens for _, tokens in sorted(sequences)), "<u2"
    )
    doc_spans = collect_sorted(spark.read.parquet(str(folder / "documents")))
    return sorted(
        (doc_id, token_stream[start : start + count].tolist())
        for doc_id, start, count in doc_spans
    )


@pytest.fixture
def outcomes(monkeypatch) -> list[bool]:
    """Record whether each write attempt produced a complete set of shards."""
    results = []
    original_write = token_shards._write_shards

    def write_and_record(*args) -> bool:
        results.append(original_write(*args))
        return results[-1]

    monkeypatch.setattr(token_shards, "_write_shards", write_and_record)
    return results


def test_materialized_input_needs_no_join_despite_duplicate_rows_and_ids(
    spark, tmp_path, encoder, encode_whole, outcomes
):
    rng = Random(3)
    rows = [(i // 2, random_text(rng, 1 + rng.randrange(40))) for i in range(30)]
    for name, table_rows in (("all", rows), ("repeats", rows[:7] * 2)):
        documents(spark, table_rows).write.parquet(str(tmp_path / name))
    docs_df = spark.read.parquet(str(tmp_path / "all"), str(tmp_path / "repeats"))
    write_training_shards(
        docs_df,
        encoder,
        str(tmp_path / "shards"),
        "key",
        sequence_length=16,
        shard_sequences=20,
    )

    assert outcomes == [True]
    expected = sorted(
        (doc_id, [*encode_whole(text), encoder.end_of_text]) for doc_id, text in rows
    )
    assert read_sharded_documents(spark, tmp_path / "shards") == expected


def test_retry_writes_all_tokens_when_documents_change_partition(
    spark, tmp_path, encoder, encode_whole, outcomes, monkeypatch
):
    compute_offsets = token_shards._places_in_stream

    def compute_offsets_with_moved_doc(texts_df, encoder):
        return compute_offsets(
            texts_df.selectExpr("* EXCEPT (home)", "home + int(doc_id = 7) AS home"),
            encoder,
        )

    monkeypatch.setattr(
        token_shards, "_places_in_stream", compute_offsets_with_moved_doc
    )
    rows = [(doc_id, random_text(Random(doc_id), 20)) for doc_id in range(30)]
    write_training_shards(
        documents(spark, rows),
        encoder,
        str(tmp_path),
        "key",
        sequence_length=16,
        shard_sequences=20,
    )

    assert outcomes == [False, True]
    expected = [
        (doc_id, [*encode_whole(text), encoder.end_of_text]) for doc_id, text in rows
    ]
    assert read_sharded_documents(spark, tmp_path) == expected


def test_empty_input_writes_manifest_without_shards(spark, tmp_path, encoder):
    assert (
        write_training_shards(
            documents(spark, []), encoder, str(tmp_path), "key"
        ).n_shards
        == 0
    )
    assert read_training_shards(spark, str(tmp_path)).isEmpty()
