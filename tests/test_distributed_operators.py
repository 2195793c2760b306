"""Tests for the skew-resistant operators, checked against plain Python on data where one hot key holds most rows."""

from bisect import bisect_right
from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest

from ordermill.operators import ordering, skew
from ordermill.operators.graphs import find_chain_roots, connected_components
from ordermill.operators.ordering import (
    Sliced,
    with_sequential_row_number,
    previous_values,
    running_sums,
)
from ordermill.operators.similarity import find_fuzzy_matches
from ordermill.session import scoped_settings
from ordermill.sources.tables import create_local_df
from tests.support.comparing import assert_same_rows, collect_sorted
from tests.support.plans import get_operator_columns
from tests.support.running import NO_COALESCE_SETTINGS


@pytest.fixture
def skewed_rows() -> list[tuple]:
    rng = Random(3)
    keys = rng.choices(["hot", "a", "z", "", None], [20, 1, 1, 1, 6], k=600)
    values = [rng.randrange(-50, 99) if rng.random() < 0.05 else None for _ in keys]
    return list(zip(keys, range(len(keys)), values))


@pytest.fixture(params=[skew.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", request.param)


@pytest.mark.parametrize(("slices", "by"), [(1, ["key"]), (23, ["key"]), (7, [])])
def test_prefix_scans_are_independent_of_slice_boundaries(
    spark, skewed_rows, slices, by, monkeypatch
):
    monkeypatch.setattr(ordering, "LEAST_ROWS_PER_SLICE", 1)
    state = defaultdict(lambda: (0, 0, None))
    expected_sums = []
    expected_previous = []
    for key, position, value in skewed_rows:
        group = key if by else None
        count, total, last_value = state[group]
        state[group] = (
            count + 1,
            total + (value or 0),
            last_value if value is None else value,
        )
        expected_sums.append((key, position, value, *state[group][:2]))
        expected_previous.append((key, position, value, last_value))

    df = create_local_df(
        spark,
        Random(1).sample(skewed_rows, len(skewed_rows)),
        "key string, place int, value bigint",
    )
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": slices, **NO_COALESCE_SETTINGS}
    ):
        assert_same_rows(
            running_sums(df, by, ["place"], n="1", total="value").collect(),
            expected_sums,
        )
        assert_same_rows(
            previous_values(df, by, ["place"], before="value").collect(),
            expected_previous,
        )


def test_scan_state_propagates_across_empty_slices_from_mismatched_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "LEAST_ROWS_PER_SLICE", 1)
    keys_df = spark.range(200).selectExpr("id div 100 AS key", "id % 100 AS place")
    df = keys_df.filter("place IN (0, 1, 50, 99)").selectExpr(
        "*", "explode(array(1, 2)) AS tie"
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        sliced = Sliced.cut(df, ["key"], ["place", "tie"], keys_df).previous_values(
            before="place"
        )
        result_df = sliced.running_sums(
            n="1", places="int(place IS DISTINCT FROM before)"
        ).result()
        expected = [(key, n + 1, n // 2 + 1) for key in (0, 1) for n in range(8)]
        assert collect_sorted(result_df.select("key", "n", "places")) == expected
        assert collect_sorted(
            running_sums(df, [], df.columns, keys_df.limit(0), n="1").select("n")
        ) == [*zip(range(1, 17))]


def test_row_numbers_follow_sort_order(spark):
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_sequential_row_number(
            spark.range(50).orderBy("id", ascending=False), "n"
        )
    assert collect_sorted(numbered_df) == [(n, 50 - n) for n in range(50)]
    assert with_sequential_row_number(spark.range(0), "n").isEmpty()


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    assert skew.is_broadcastable(spark.range(500))
    assert not skew.is_broadcastable(
        spark.range(3).selectExpr("repeat('x', 5000) AS path"), at_most=3
    )
    assert not skew.is_broadcastable(
        spark.range(3).selectExpr("sequence(1, 2000) AS shape")
    )


def test_finds_every_hot_key_that_would_overload_a_partition(spark):
    facts_df = spark.range(3_000_000).selectExpr("if(id % 2 = 0, id % 600, id) AS key")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 500}):
        assert len(skew.find_hot_keys(facts_df, ["key"])) == 300
    assert not skew.find_hot_keys(facts_df, ["key"])


def test_numbering_one_large_group_is_balanced_across_partitions(spark):
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = running_sums(spark.range(20_000), [], ["id"], seq="1")
    partition_counts_df = (
        numbered_df.selectExpr("spark_partition_id() AS task", "seq - id AS lead")
        .groupBy("task", "lead")
        .count()
    )
    assert [
        (partition_id, offset, count < 7_500)
        for partition_id, offset, count in collect_sorted(partition_counts_df)
    ] == [(n, 1, True) for n in range(4)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    facts_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN id END AS key"
    )
    lookup_df = create_local_df(
        spark,
        [(-1, "a"), (-1, "b"), (6, "c"), (7, "d"), (None, "e")],
        "key bigint, name string",
    )
    joined_df = skew.salted_join(facts_df, lookup_df, ["key"], ["id"], how)
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(40_000).selectExpr("id", "id div 39000 AS key")
    lookup_df = spark.range(2).toDF("key")
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew.salted_join(facts_df, lookup_df, ["key"], ["id"]).selectExpr(
            "spark_partition_id() AS task"
        )
        assert (
            max(count for _, count in joined_df.groupBy("task").count().collect())
            < 16_000
        )
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(facts_df, lookup_df, ["key"], ["id"], "full")


def test_find_chain_roots_handles_long_chains_and_cycles(spark, either_join):
    parent_by_node = {n: n - 1 for n in range(1, 34)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        104: 101,
        200: 7,
        201: 999,
    }

    def find_root_and_depth(node: int) -> tuple:
        for depth in range(len(parent_by_node) + 1):
            if node not in parent_by_node:
                return node, depth
            node = parent_by_node[node]
        return None, None

    edges_df = create_local_df(spark, parent_by_node.items(), "node int, parent int")
    assert collect_sorted(find_chain_roots(edges_df)) == [
        (node, parent, *find_root_and_depth(node))
        for node, parent in parent_by_node.items()
    ]
    assert find_chain_roots(edges_df.limit(0)).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark, either_join):
    rng = Random(5)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(199, n) for n in range(100, 199)]
        + [(7, 7), (8, 7), (999, 999)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    component_by_node = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = create_local_df(spark, edges, "a int, b int")
    assert collect_sorted(connected_components(edges_df)) == sorted(
        (n, min(component), len(component))
        for n, component in component_by_node.items()
    )
    assert connected_components(edges_df.filter("a = b")).isEmpty()


def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark):
    def levenshtein(left: str, right: str) -> int:
        if not left or not right:
            return len(left + right)
        substitution_cost = levenshtein(left[1:], right[1:]) + (left[0] != right[0])
        return min(
            substitution_cost,
            levenshtein(left[1:], right) + 1,
            levenshtein(left, right[1:]) + 1,
        )

    words = sorted(
        "".join(letters)
        for length in range(5)
        for letters in product("aü", repeat=length)
    )
    texts_df = create_local_df(
        spark, [(1, word) for word in words * 2] + [(2, "a")], "block int, text string"
    )
    expected = [
        (1, a, b, levenshtein(a, b))
        for a, b in combinations(words, 2)
        if levenshtein(a, b) <= 2
    ]
    assert collect_sorted(find_fuzzy_matches(texts_df, ["block"], 2)) == expected


@pytest.mark.parametrize("count", [1, 2, 32, 33])
def test_slices_are_assigned_by_compiled_binary_search_over_deterministic_bounds(
    spark, monkeypatch, count
):
    monkeypatch.setattr(ordering, "LEAST_ROWS_PER_SLICE", 1)
    df = spark.range(8_000).selectExpr("string(id % 3) AS owner", "xxhash64(id) AS at")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": count}):
        sliced, resliced = (Sliced.cut(df, ["owner"], ["at"], df) for _ in range(2))
    bounds = [
        (*bound.whose, *bound.place)
        for bound in spark.sql(f"SELECT {sliced.bounds}").first()[0]
    ]
    assert sliced.bounds == resliced.bounds and len(bounds) == count - 1
    assert all(
        slice_id == bisect_right(bounds, (group_key, sort_key))
        for group_key, sort_key, slice_id in collect_sorted(sliced.rows)
    )
    plan = (
        sliced.rows.filter("_slice > 0")._jdf.queryExecution().executedPlan().toString()
    )
    assert "lambda" not in plan and plan.count("<=") == len(bounds).bit_length()


@pytest.mark.parametrize(
    ("key", "spread_by"), [("n", ["n"]), ("n div 39000", ["n"]), ("n", [])]
)
def test_lookup_join_does_not_broadcast_when_spark_underestimates_size(
    spark, monkeypatch, key, spread_by
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 39999)) AS n")
    joined_df = skew.lookup_join(
        exploded_df.selectExpr("n", f"{key} AS key"),
        exploded_df.toDF("key"),
        ["key"],
        spread_by,
    )
    assert "key" not in get_operator_columns("BroadcastExchange", [joined_df])
    assert joined_df.count() == 40_000


def test_group_aggregates_are_added_for_hot_and_rare_keys(spark, either_join):
    df = spark.range(40_000).selectExpr("id", "if(id < 39000, 0, id div 2) AS key")
    assert skew.find_hot_keys(df, ["key"])
    result_df = skew.with_group_aggregates(
        df, ["key"], ["id"], lowest="min(id)", size="count(*)"
    )
    assert collect_sorted(result_df) == [
        (n, 0, 0, 39_000) if n < 39_000 else (n, n // 2, n - n % 2, 2)
        for n in range(40_000)
    ]
