"""Check that selections filter out non-matching records before the shuffle without dropping matching segments."""

import pytest
from pyspark.sql import DataFrame

from ordermill.config.options import Selection
from ordermill.operators import screening
from ordermill.operators.conversion import build_selected_records
from ordermill.operators.records import select_records
from ordermill.operators.screening import extract_pushdown_predicates
from ordermill.sources.scratch import stored as stored_table
from tests.support.comparing import collect_sorted
from tests.support.records import line, payment_segment, stored

# Fraction of the synthetic records with each type: 1% type 01, 9% type 10 and 90% type 21.
VOAT_SHARES = {"01": 0.01, "10": 0.09, "21": 0.9}
RECORD_COUNT = 20_000


@pytest.fixture(scope="module")
def segments(spark) -> DataFrame:
    voat_expr = (
        "CASE WHEN id % 100 = 0 THEN '01' WHEN id % 10 = 0 THEN '10' ELSE '21' END"
    )
    df = spark.range(RECORD_COUNT).selectExpr(
        "*", "posexplode(array('FT', '11', '13', '14')) AS (place, tag)"
    )
    raw_expr = f"concat(if(place = 0, concat('A', {voat_expr}), tag), sha2(concat(id, tag), 256)) AS raw"
    return stored_table(
        df.selectExpr(
            "id div 500 run_id", "id % 500 ds_id", "place + 1 seg_no", "tag", raw_expr
        ),
        "rows",
    )


def measure_rows_and_shuffle_bytes(df: DataFrame) -> tuple[int, int]:
    def sum_shuffle_bytes(node) -> int:
        if "QueryStage" in node.nodeName():
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    return len(df.toArrow()), sum_shuffle_bytes(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )


@pytest.mark.parametrize("in_conversion", [False, True])
def test_shuffle_bytes_scale_with_fraction_of_records_selected(
    segments, rules, in_conversion
):
    def select_by_voat(voat: str) -> DataFrame:
        if in_conversion:
            return build_selected_records(
                segments, rules, Selection(f"sa_71_seg_no IS NULL AND voat = '{voat}'")
            )
        return select_records(segments, rules.layout, voat, None, ["71"])

    counts, shuffle_bytes = zip(
        *(measure_rows_and_shuffle_bytes(select_by_voat(voat)) for voat in VOAT_SHARES)
    )
    assert list(counts) == [share * RECORD_COUNT for share in VOAT_SHARES.values()]
    assert (
        shuffle_bytes[0] < 0.03 * shuffle_bytes[2]
        and shuffle_bytes[1] < 0.15 * shuffle_bytes[2]
    )


def test_run_id_predicate_is_pushed_down_to_every_scan(segments, rules):
    selection = Selection(
        "(run_id IN (3, 4)) AND (voat = '21' AND sa_71_seg_no IS NULL)"
    )
    plan = (
        build_selected_records(segments, rules, selection)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count(" IN (3,4)") >= plan.count("Relation [") > 1


def test_saturated_filter_and_repeated_ft_segment_do_not_affect_results(
    table, rules, monkeypatch
):
    monkeypatch.setattr(screening, "FILTER_WORDS", 1)
    rows = stored(
        line(payment_segment(n), voat="21" if n % 3 else "71") for n in range(1, 301)
    )
    rows += [(1, 1, 3, "FT", line(voat="71")), (1, 3, 3, "FT", line(voat="21"))]
    expected = [(n,) for n in range(2, 301) if n % 3 or n == 3]
    input_df = table("segments", rows)
    assert (
        collect_sorted(
            select_records(input_df, rules.layout, "21", None, []).select("ds_id")
        )
        == expected
    )
    assert (
        collect_sorted(
            build_selected_records(input_df, rules, Selection("voat = '21'")).select(
                "ds_id"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("condition", "parts"),
    [
        ("a = 1 OR b = 'x'", ["a = 1 OR b = 'x'"]),
        ("A = 1 and other = 2 AND b = ' AND ('", ["A = 1", "b = ' AND ('"]),
        (
            "((a IN (1, 2)) AND (other = 2 AND a BETWEEN 0 AND 5))",
            ["(a IN (1, 2))", "a BETWEEN 0 AND 5"],
        ),
        ("(a = 1 OR a = 2) AND other = 2 -- AND a = 1", ["(a = 1 OR a = 2)"]),
        ("a = 1 AND other = 2 OR other = 3", []),
        ("NOT (other = 2 AND a = 1 AND other < 9)", []),
        ("CASE WHEN other = 2 AND a = 1 AND other < 9 THEN false ELSE true END", []),
        ("a = other AND rand(7) < a", []),
    ],
)
def test_pushes_down_only_deterministic_conjuncts_on_given_columns(
    spark, condition, parts
):
    df = spark.range(1).selectExpr("id AS a", "string(id) AS b", "id AS other")
    assert extract_pushdown_predicates(condition, df, {"a", "b"}) == parts
