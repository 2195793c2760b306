"""Test source targets against iterative redistribution, and sampling against systematic sampling invariants."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from random import Random

import pytest

from ordermill.llm.mixing import (
    mix_sources,
    plan_mix,
    compute_source_targets,
    word_count,
)
from ordermill.operators import skew
from ordermill.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.comparing import collect_sorted

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS = {"hot": 1, "small": 3, "middle": 2, "": 1, None: 2, "wordless": 3}


def reference_mix_targets(sizes: dict, weights: dict) -> dict:
    """Compute targets as exact fractions, redistributing the excess from capped sources until none remains."""
    targets, excess, uncapped = (
        dict.fromkeys(sizes, Fraction(0)),
        sum(sizes.values()),
        set(weights),
    )
    while excess:
        for source in uncapped:
            targets[source] += Fraction(
                excess * weights[source], sum(weights[other] for other in uncapped)
            )
        over_cap = {
            source for source in uncapped if targets[source] > 3 * sizes[source]
        }
        excess, uncapped = (
            sum(targets[source] - 3 * sizes[source] for source in over_cap),
            uncapped - over_cap,
        )
        targets |= {source: 3 * sizes[source] for source in over_cap}
    return targets


@pytest.fixture(scope="module")
def weights(spark):
    return create_local_df(spark, WEIGHTS.items(), "source string, weight int")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    doc_counts = {
        "hot": 5_000,
        "small": 20,
        "middle": 700,
        "": 900,
        None: 1_500,
        "unweighed": 300,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    sized_rows = [
        (n, source, int(rng.lognormvariate(4, 1.2))) for n, source in enumerate(sources)
    ]
    return [(-2, "wordless", 0), (-1, "wordless", 0), *sized_rows]


def test_target_error_per_source_is_bounded_by_largest_document(spark, rows, weights):
    plan_by_source = defaultdict(list)
    sizes = Counter()
    for row in plan_mix(
        create_local_df(spark, rows, SIZED_DOCS_SCHEMA), weights
    ).collect():
        plan_by_source[row.source].append(row)
        sizes[row.source] += row.size
    targets = reference_mix_targets(sizes, WEIGHTS)
    assert (
        sum(map(len, plan_by_source.values())) == len(rows)
        and targets["middle"] == 3 * sizes["middle"]
    )

    for source, source_rows in plan_by_source.items():
        rate = Fraction(targets[source], sizes[source] or 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {floor(rate), ceil(rate)}
        assert abs(
            sum(row.size * row.copies for row in source_rows) - targets[source]
        ) <= max(row.size for row in source_rows)
        # With a single sampling offset, the cumulative copy-count errors (ordered by size) span less than 1.
        error_by_size = Counter()
        for row in source_rows:
            error_by_size[-row.size] += row.copies - rate
        cumulative_errors = list(
            accumulate(
                (error_by_size[size] for size in sorted(error_by_size)), initial=0
            )
        )
        assert max(cumulative_errors) - min(cumulative_errors) < 1


def test_sampling_depends_on_seed_not_row_order_partitioning_or_join_strategy(
    spark, rows, weights, monkeypatch
):
    docs_df = create_local_df(spark, rows, SIZED_DOCS_SCHEMA)
    baseline = collect_sorted(plan_mix(docs_df, weights))
    assert collect_sorted(plan_mix(docs_df, weights, seed=1)) != baseline
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_sorted(
            plan_mix(
                create_local_df(spark, rows[::-1], SIZED_DOCS_SCHEMA).repartition(3),
                weights,
            )
        )
        == baseline
    )


def test_mix_emits_full_rows_including_edge_cases_and_duplicates(spark, weights):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "a b c " * 100_000),
        (10, "x y"),
        (10, "x y"),
    ]
    sized_df = (
        documents(spark, rows)
        .selectExpr("*", "string(NULL) AS source")
        .withColumn("size", word_count())
    )
    docs_df = with_conflicting_columns(sized_df, "row copies target draw copy_no")
    assert [row[3] for row in collect_sorted(docs_df)] == [
        2,
        0,
        0,
        0,
        1,
        1,
        5,
        1,
        200_000,
        2,
        2,
    ]

    doubled_df = mix_sources(docs_df, weights, share=2)
    assert doubled_df.columns == docs_df.columns
    assert Counter(collect_sorted(doubled_df)) == Counter(
        (*row[:8], n, "given") for row in collect_sorted(docs_df) for n in (1, 2)
    )
    halved_df = plan_mix(docs_df, weights, share=0.5)
    assert halved_df.columns == [
        *docs_df.columns,
        "source_size",
    ] and halved_df.groupBy().sum("copies").first()[0] in (5, 6)


def test_invalid_weights_get_zero_target_and_capped_sources_limit_mix_size(spark):
    weights = [0.5, None, 0.0, -1.0, float("nan"), float("inf")]
    sources_df = create_local_df(
        spark,
        [(n, 10, w) for n, w in enumerate(weights)],
        "n int, source_size long, weight double",
    )
    assert [row[-1] for row in collect_sorted(compute_source_targets(sources_df))] == [
        30,
        0,
        0,
        0,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="share"):
        compute_source_targets(sources_df, share=-1)


def test_empty_input_returns_no_rows(spark, weights):
    assert mix_sources(create_local_df(spark, [], SIZED_DOCS_SCHEMA), weights).isEmpty()
