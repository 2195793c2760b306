"""Test the Hamming-distance join and near-duplicate clustering against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.minhash_dedup import (
    MIN_TEXT_BYTES,
    drop_near_duplicates,
    near_duplicates,
    assign_neighbourhoods,
)
from ordermill.llm.signatures import MinHash
from ordermill.operators import skew
from ordermill.sources.scratch import stored
from ordermill.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    compute_connected_components,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support.comparing import collect_sorted
from tests.support.plans import get_operator_columns, noted_steps


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    shingle_sets: list[set], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def make_near_duplicate_clusters(rng: Random) -> list[str]:
    """Return texts forming a dense cluster, a star around one original, a group just below the threshold, and a chain."""
    dense = random_words(rng, 150)
    star = random_words(rng, 90)
    below_threshold = random_words(rng, 60)
    chain = [random_words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    word_lists = [
        apply_random_edits(rng, dense, rng.choice([0, 1, 1, 4])) for _ in range(80)
    ]
    word_lists += [
        star,
        *(apply_random_edits(rng, star, 2) for _ in range(50)),
        *(apply_random_edits(rng, below_threshold, 1) for _ in range(50)),
    ]
    return [" ".join(words) for words in word_lists + chain]


def find_minhash_pairs_in_tile(
    texts: list[str], minhash: MinHash = MinHash(3, 0.85)
) -> list[tuple[int, int]]:
    shingles = minhash.shingles(pa.array(texts))
    signatures = minhash.signatures(
        shingles.hashes(shingles.tokens.hashes()), shingles.offsets
    )
    return list(
        zip(
            *(
                indices.tolist()
                for indices in minhash.links(pa.array(texts), signatures)
            )
        )
    )


def test_pairs_in_tile_match_exact_jaccard_pairs():
    texts = make_near_duplicate_clusters(Random(1))
    assert find_minhash_pairs_in_tile(texts) == find_similar_pairs(
        [make_shingles(text, 3) for text in texts], 85
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(22)]
    assert find_minhash_pairs_in_tile(
        [" ".join(words[:count]) for count in (22, 19, 18)]
    ) == [(0, 1), (1, 2)]


@pytest.mark.parametrize(
    "minhash",
    [MinHash(), MinHash(symbols=48, bits=12, chunk_errors=2), MinHash(chunk_errors=0)],
)
def test_signatures_within_hamming_radius_share_a_neighbourhood(spark, minhash):
    rng = np.random.default_rng(2)
    chunks = sorted({chunk for chunk, _ in minhash.error_patterns()}, key=min)
    signatures = (
        rng.integers(0, 1 << minhash.bits, (60, minhash.symbols))
        .astype(minhash.symbol_type)
        .repeat(2, 0)
    )
    for pair_idx, signature in enumerate(signatures[1::2]):
        # Worst case: all chunks but one exceed the per-chunk error limit by one.
        for chunk_idx, chunk in enumerate(chunks):
            signature[
                rng.choice(
                    chunk,
                    minhash.chunk_errors + (chunk_idx != pair_idx % len(chunks)),
                    replace=False,
                )
            ] ^= 1
    assert (signatures[::2] != signatures[1::2]).sum(1).min() >= minhash.radius

    signatures_df = create_local_df(
        spark,
        enumerate(map(np.ndarray.tobytes, signatures)),
        "node bigint, signature binary",
    )
    result_df = assign_neighbourhoods(signatures_df, minhash).select(
        "neighbourhood", "node"
    )
    assert collect_sorted(result_df) == [(node - node % 2, node) for node in range(120)]


@pytest.mark.parametrize("tile_texts", [12, 1000])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_texts):
    rng = Random(3)
    long_doc_words = random_words(rng, 50_000)
    texts = [
        *make_near_duplicate_clusters(rng),
        *EDGE_CASE_TEXTS * 2,
        "One  TWO",
        "one\ttwo",
        "É b",
        "é b",
        *["a b c d"] * 100,
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:48_000]),
        " ".join(long_doc_words[:20_000] + random_words(rng, 9_000)),
    ]
    rng.shuffle(texts)
    shingle_sets = [make_shingles(text, 3) for text in texts]
    component_ids = compute_connected_components(
        range(len(texts)), find_similar_pairs(shingle_sets, 85)
    )

    result_df = near_duplicates(
        documents(spark, enumerate(texts)),
        MinHash(3, 0.85),
        tile_texts * MIN_TEXT_BYTES,
    )
    assert collect_sorted(result_df) == [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def test_dedup_preserves_extra_columns_repeated_rows_and_null_ids(spark):
    text = random_text(Random(4), 100)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (7, text + " more"),
        (None, text),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept digest node signature"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df.select("doc_id", "kept")) == [
        (doc_id, "given") for doc_id in (None, 5, 5, 9)
    ]


def test_dropping_duplicate_keeps_different_text_with_same_id(spark):
    first_text = random_text(Random(5), 100)
    second_text = random_text(Random(6), 100)
    docs_df = documents(
        spark,
        [
            (1, first_text),
            (2, first_text),
            (2, second_text),
            (3, f"{second_text} more"),
        ],
    )
    assert collect_sorted(drop_near_duplicates(docs_df)) == [
        (1, first_text),
        (2, second_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_signature_too_short_for_radius():
    with pytest.raises(ValueError, match="more symbols"):
        MinHash(similarity=0.01, symbols=8)


def test_dedup_does_not_shuffle_or_rewrite_materialized_input(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rows = [(n, f"{random_text(Random(n % 5), 200)} {n // 10}") for n in range(30)]
    docs_df = stored(documents(spark, rows).repartition(3), "given")
    deduped_df = drop_near_duplicates(docs_df)
    assert collect_sorted(deduped_df) == rows[:5]
    assert (
        "Exchange" not in get_physical_plan(deduped_df)
        and deduped_df.inputFiles() == docs_df.inputFiles()
    )


def test_does_not_broadcast_index_entries_signatures_or_texts(spark):
    docs_df = stored(
        documents(
            spark, [(n, f"{random_text(Random(n % 2), 200)} {n}") for n in range(4)]
        ),
        "given",
    )
    with noted_steps() as steps:
        result_df = near_duplicates(docs_df)
    assert not {"bucket", "signature", "text"} & get_operator_columns(
        "BroadcastExchange", [*steps, result_df]
    )
    assert collect_sorted(result_df.select("doc_id", "component_id")) == [
        (n, n % 2) for n in range(4)
    ]
