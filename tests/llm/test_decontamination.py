"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from random import Random

import pytest

from ordermill.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    remove_contaminated_spans,
    drop_contaminated,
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

BENCHMARK_ITEM = " ".join(f"Q{i}" for i in range(15))


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string"), "doc_id words"
    )


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(doc_id: int, text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start + 1, start + ngram_size + 1))
            matched_ids.add(item_id)
    spans = zip(
        sorted(n for n in hit_positions if n - 1 not in hit_positions),
        sorted(n for n in hit_positions if n + 1 not in hit_positions),
    )
    return (
        doc_id,
        len(words),
        len(hit_positions),
        list(spans),
        sorted(matched_ids - {None}),
        20 * len(hit_positions) >= max(len(words), 1),
    )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(broadcast_windows=20)],
    ids=["one scan", "several scans"],
)
def test_detection_matches_brute_force_search(spark, overlap):
    rng = Random(1)
    long_item = random_text(rng, 40)
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (3, long_item),
        (4, "ba, de"),
        (5, "Éa"),
        (6, None),
        (7, "?!"),
    ]
    items += [(8, "ba de fi"), (None, "no id"), (11, "la " * 14)]
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.lower().replace(" ", "_\n["),
        BENCHMARK_ITEM[:37],
        "la " * 30,
        "ÉA éa",
        "ba de",
        "No id.",
    ]
    texts += [
        f"{random_text(rng, 30)} {long_item[rng.randrange(99) :][:150]} {random_text(rng, 30)}"
        for _ in range(30)
    ]
    texts += [
        "x " * 285 + BENCHMARK_ITEM,
        "x " * 286 + BENCHMARK_ITEM,
        f"{random_text(rng, 80_000)} {BENCHMARK_ITEM}",
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, BENCHMARK_ITEM)]

    docs = with_conflicting_columns(documents(spark, rows), "words first hash item_id")
    result = detect_contamination(docs, make_benchmark_df(spark, items), overlap)
    assert collect_sorted(result) == [
        reference_contamination(doc_id, text, items)
        for doc_id, text in [(None, BENCHMARK_ITEM), *enumerate(texts)]
    ]


def test_plan_uses_broadcast_joins_and_no_python_udfs(spark):
    plan = get_physical_plan(
        detect_contamination(
            documents(spark, [(1, BENCHMARK_ITEM), (2, "")]),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        )
    )
    assert plan.count("BroadcastHashJoin") == 3 and not re.search(
        "Python|Arrow|Pandas|SortMergeJoin|NestedLoop", plan
    )


def test_removes_only_contaminated_documents_or_spans(spark):
    padding = "Keep. " * 300
    texts = [
        f"  Before, {BENCHMARK_ITEM}! Between: {BENCHMARK_ITEM}",
        f"{padding}{BENCHMARK_ITEM}.\nAfter",
        "Clean",
        None,
        BENCHMARK_ITEM,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts[:4]), (None, BENCHMARK_ITEM)]),
        "spans contaminated",
    )
    benchmark_df = make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    filtered_df = drop_contaminated(docs, benchmark_df)
    cleaned_df = remove_contaminated_spans(docs, benchmark_df)

    assert filtered_df.columns == cleaned_df.columns == docs.columns
    assert collect_sorted(filtered_df) == [
        row for row in collect_sorted(docs) if row[0] not in (0, None)
    ]
    assert [row[1] for row in collect_sorted(cleaned_df)] == [
        "",
        "  Before, Between: ",
        f"{padding}After",
        "Clean",
        None,
    ]


def test_texts_with_duplicate_or_null_ids_are_checked_independently(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, 0)
        for text in ("Clean", f"So {BENCHMARK_ITEM}")
    ]
    docs = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    counts = {
        (row.doc_id, row.n_words, row.n_hit)
        for row in detect_contamination(docs, benchmark_df).collect()
    }
    assert counts == {(None, 1, 0), (None, 16, 15), (0, 1, 0), (0, 16, 15)}
    assert collect_sorted(drop_contaminated(docs, benchmark_df)) == [
        (None, "Clean"),
        (0, "Clean"),
    ]
    assert collect_sorted(remove_contaminated_spans(docs, benchmark_df)) == [
        (None, "Clean"),
        (None, "So "),
        (0, "Clean"),
        (0, "So "),
    ]


def test_handles_empty_inputs(spark):
    assert collect_sorted(
        detect_contamination(
            documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 2, 0, [], [], False)]
    assert detect_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
