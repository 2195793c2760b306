"""Test the array helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.arrays import connected_components, text_slices
from ordermill.llm.words import WHITE_SPACE, Shingles, Tokens, count_distinct_hashes
from tests.llm.corpus import compute_connected_components

PIECES = st.sampled_from([" ", "\n", "\x00", "a", "A", "é", "É", "abcdefgh"])
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=14).map("".join), max_size=6)
DETERMINISTIC_SETTINGS = settings(database=None, derandomize=True, deadline=None)


def is_same_grouping(left: list, right: list) -> bool:
    return len(left) == len(right) and len(set(left)) == len(set(right)) == len(
        set(zip(left, right))
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_hashes_and_ids_are_equal_iff_shingles_are_equal(texts, width):
    word_lists = [
        re.findall(r"[^ \n]+", (text or "").replace("A", "a")) for text in texts
    ]
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in word_lists
    ]
    sliced_texts = pa.array(["left out", *texts], pa.string())[1:]
    shingles = Shingles(Tokens.split(sliced_texts, WHITE_SPACE, fold_case=True), width)
    hashes = shingles.hashes(shingles.tokens.hashes())

    assert is_same_grouping(hashes.tolist(), sum(expected, []))
    assert is_same_grouping(shingles.numbers().tolist(), sum(expected, []))
    assert count_distinct_hashes(hashes, shingles.offsets).tolist() == [
        len(set(doc_shingles)) for doc_shingles in expected
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connected_components_are_labeled_with_min_node_id(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert connected_components(30, left, right).tolist() == list(
        compute_connected_components(range(30), edges).values()
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["abc", None, "d" * 25, "", "efghi", "jk"])
    assert text_slices(texts, 10) == [slice(0, 3), slice(3, 5), slice(5, 6)]
