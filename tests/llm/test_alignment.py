"""Test token alignment against the upstream tokenizer libraries and a reference that intersects token offsets."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm.alignment import (
    Encoding,
    align_tokens,
    compute_alignment_digests,
    count_links,
    find_shared_boundaries,
)
from ordermill.llm.queries import BYTE_LEVEL_MODEL, PIECE_MODEL, resolve_tokenizer_path
from ordermill.llm.spelling import ByteLevelTokenizer, PieceTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "a",
    "The",
    "é",
    "漢",
    "😀",
    "'s",
    "'",
    "12",
    ".",
    "\x00",
    "\x01",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x41>", "\ufffd"]


@pytest.fixture(scope="module")
def both() -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(resolve_tokenizer_path(BYTE_LEVEL_MODEL)), PieceTokenizer(
        resolve_tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_MODEL))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


def random_texts(count: int) -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(count)
    ]


def compute_alignment_groups(
    text: str | None, byte_level: Tokenizer, sp_model: SentencePieceProcessor
) -> list[tuple[list, list]]:
    """Group both token sequences at their shared byte offsets.

    Texts containing U+2581 are skipped: SentencePiece treats this marker as a space, but preserves all other text.
    """
    if not text or "▁" in text:
        return []
    a_ids = byte_level.encode(f" {text}", add_special_tokens=False).ids
    b_ids = sp_model.encode(text)
    a_sizes = (len(byte_level.id_to_token(token_id)) for token_id in a_ids)
    b_sizes = (
        (
            1
            if sp_model.is_byte(token_id)
            else len(sp_model.id_to_piece(token_id).replace("▁", " ").encode())
        )
        for token_id in b_ids
    )
    a_index, b_index = (
        {end: i for i, end in enumerate(accumulate(sizes, initial=0))}
        for sizes in (a_sizes, b_sizes)
    )
    return [
        (a_ids[a_index[start] : a_index[stop]], b_ids[b_index[start] : b_index[stop]])
        for start, stop in pairwise(sorted(a_index.keys() & b_index.keys()))
    ]


def reference_alignment(rows: list[tuple], libraries: tuple) -> list[tuple]:
    aligned = [
        (doc_id, compute_alignment_groups(text, *libraries)) for doc_id, text in rows
    ]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    result = []
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups)
        count_sum = sum(link_counts[a[-1], b[-1]] for a, b in groups)
        digest = sha256(serialized.encode()).hexdigest()
        result.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(groups),
                n_best,
                count_sum,
                serialized and digest,
            )
        )
    return result


def test_per_word_encoding_matches_full_text_encoding(both, libraries):
    texts = [*random_texts(3_000), "x" * 9_000 + " y", " " * 1_100_000, "end "]
    reference_ids = [
        encoding.ids
        for encoding in libraries[0].encode_batch([f" {text}" for text in texts])
    ], libraries[1].encode(texts)
    for tokenizer, expected in zip(both, reference_ids):
        for count in (0, 3_000, len(texts)):
            ids, offsets = tokenizer.encode(
                pa.array([" x", "", *(f" {text}" for text in texts[:count]), ""])[1:]
            )
            assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
                [],
                *expected[:count],
                [],
            ]


@pytest.mark.parametrize("entry_tokens", [1, 7, 10**6])
def test_finds_all_shared_boundaries_for_any_entry_interval(entry_tokens):
    rng = np.random.default_rng(entry_tokens)
    text_ends = np.sort(np.append(rng.integers(1, 3_000, 40), [9_000, 9_000]))

    def make_encoding(boundary_prob: float) -> Encoding:
        ends = np.union1d(
            np.flatnonzero(rng.random(9_000) < boundary_prob) + 1, text_ends
        )
        return Encoding(
            ends, np.searchsorted(ends, np.append(0, text_ends), "right"), ends
        )

    a, b = make_encoding(0.5), make_encoding(0.2)
    _, *expected = np.intersect1d(a.ends, b.ends, return_indices=True)
    assert np.array_equal(find_shared_boundaries(a, b, entry_tokens), expected)


def test_digests_match_reference_on_edge_case_long_and_duplicate_rows(
    spark, both, libraries
):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(200),
        *(random_text(rng, 50) for _ in range(50)),
        random_text(rng, 150_000),
    ]
    rows = [(None, "no id"), *enumerate(texts), (999, "twice"), (999, "twice")]
    docs_df = with_conflicting_columns(documents(spark, rows), "a_ids count n_a")
    assert collect_sorted(
        compute_alignment_digests(docs_df, *both)
    ) == reference_alignment(rows, libraries)


def test_align_tokens_groups_tokens_and_scores_links_from_another_corpus(
    spark, both, libraries
):
    links = count_links(documents(spark, [(1, "the the"), (2, "the")]), *both)
    aligned_df = align_tokens(
        documents(spark, [(1, "Unbelievably, the 2048")]), *both, links
    )
    row = aligned_df.first()
    groups_per_side = (
        [
            row[f"{side}_ids"][start:stop]
            for start, stop in pairwise([0, *row[f"{side}_cuts"]])
        ]
        for side in "ab"
    )
    assert list(zip(*groups_per_side)) == compute_alignment_groups(
        "Unbelievably, the 2048", *libraries
    )
    assert sorted(row.link_counts)[-2:] == [0, 3] and row.link_is_best == [
        count == 3 for count in row.link_counts
    ]
    assert "Exchange" not in get_physical_plan(aligned_df)


def test_invalid_utf8_yields_no_tokens_and_empty_input_yields_no_rows(spark, both):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_sorted(compute_alignment_digests(invalid_df, *both)) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]
    assert compute_alignment_digests(documents(spark, []), *both).isEmpty()


def test_rejects_lossy_tokenizer_model():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
