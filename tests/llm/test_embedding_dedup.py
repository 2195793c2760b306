"""Tests for embedding deduplication, checking the grid order join against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from ordermill.llm import embedding_dedup
from ordermill.llm.embedding_dedup import (
    Grid,
    find_candidate_interval_pairs,
    find_embedding_duplicates,
)
from ordermill.sources.tables import create_local_df
from tests.llm.corpus import compute_connected_components, with_conflicting_columns
from tests.support.comparing import collect_sorted

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def brute_force_dedup(
    ids: list[int], labels: np.ndarray, vectors: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    edges = [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    degrees = Counter(a for a, _ in edges)
    component_ids = compute_connected_components(ids, edges)
    return [
        (node, degrees[node], component_ids[node], node == component_ids[node])
        for node in sorted(ids)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "interval_rows"), [(3, 0.998, 20), (12, 0.8, 300)]
)
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, interval_rows
):
    monkeypatch.setattr(embedding_dedup, "LEAF_SIZE", 16)
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(900, width))
    labels = rng.choice(3, 900, p=[0.8, 0.15, 0.05])
    vectors[:150] = vectors[0]
    vectors[150:400] = vectors[150] + rng.normal(size=(250, width)) * np.sqrt(
        1 - threshold
    )
    ids = (rng.permutation(900) * 7 - 100).tolist()

    embeddings_df = create_local_df(
        spark, zip(ids, labels.tolist(), vectors.tolist()), SCHEMA
    )
    result = find_embedding_duplicates(
        embeddings_df, threshold, interval_bytes=8 * width * interval_rows, fit_rows=200
    )
    assert collect_sorted(result) == brute_force_dedup(ids, labels, vectors, threshold)


def test_prunes_distant_intervals_at_every_level(spark):
    collinear_df = spark.range(300).selectExpr(
        "0 AS label", "1 AS width", "id interval_no", "array(id * 0.3D) point"
    )
    pairs = find_candidate_interval_pairs(
        collinear_df, Grid(np.ones((1, 1)), threshold=0.93)
    ).select("first", "second")
    assert collect_sorted(pairs) == [
        (first, second)
        for first in range(300)
        for second in (first, first + 1)
        if second < 300
    ]


def test_prunes_distant_blocks_within_intervals():
    points = np.repeat(0.3 * np.arange(64.0), embedding_dedup.LEAF_SIZE)[:, None]
    full_range = range(len(points))
    assert (
        len(
            list(
                Grid(np.ones((1, 1)), threshold=0.93).close_blocks(
                    points, full_range, full_range
                )
            )
        )
        == 64 + 63
    )


def test_threshold_is_inclusive_and_vectors_are_shuffled_once_per_interval(
    spark, monkeypatch
):
    shuffled_rows = spark.sparkContext.accumulator(0)
    join_intervals = embedding_dedup._join_intervals
    monkeypatch.setattr(embedding_dedup, "LEAF_SIZE", 16)
    monkeypatch.setattr(
        embedding_dedup,
        "_join_intervals",
        lambda grid, pair: shuffled_rows.add(len(pair)) or join_intervals(grid, pair),
    )
    # The first two vectors have norms 1 and 100, so their cosine similarity is exactly 0.93.
    # The third has a slightly larger norm and falls just below the threshold.
    vectors = np.random.default_rng(1).normal(size=(2_000, 64))
    vectors[:3] = np.pad(
        [[1, 0, 0, 0, 0, 0], [93, 36, 7, 2, 1, 1], [93, -36, -7, -2, -1, -1.001]],
        [(0, 0), (0, 58)],
    )
    result = find_embedding_duplicates(
        create_local_df(
            spark,
            [(vec_id, 0, vector) for vec_id, vector in enumerate(vectors.tolist())],
            SCHEMA,
        )
    )
    assert collect_sorted(result.filter("n_links > 0")) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]
    assert shuffled_rows.value == 2 * len(vectors)


def test_invalid_rows_are_unmatched_and_repeated_rows_count_as_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [-float("inf"), 1.0],
    ]
    unmatched_rows = [
        (vec_id, 1, vector) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [(20, None, [1, 0]), (21, None, [1, 0])]
    unmatched_rows += [(22, 2, [1, 0]), (23, 1, [1, 0, 0]), (24, 1, [1])]
    duplicate_rows = [
        (30, 1, [1, 0]),
        (30, 1, [1, 0]),
        (31, 1, [1e300, 1e298]),
        (32, 1, [1e-300, 0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_df(
            spark, [*unmatched_rows, *duplicate_rows, (None, 1, [1, 0])], SCHEMA
        ),
        "digest node kept",
    )

    assert collect_sorted(find_embedding_duplicates(embeddings_df)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows),
        *((vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicate_rows),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_local_df(spark, [], SCHEMA)).isEmpty()
