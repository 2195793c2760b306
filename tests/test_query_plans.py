"""Check that physical plans contain no operators that prevent a job from scaling."""

import re

import pytest

from ordermill.plans.catalogue import all_queries

CROSS_JOIN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin"
# Python workers are allowed only for listing, reading and writing plain files, and for one right-to-left line scan.
FILE_TASK_PATTERN = "_entries|_read_splits|write|_join_texts|_measure_files"
PYTHON_WORKER_PATTERN = rf"InPandas|EvalPython(?! \[_offsets_that_read_on)|InArrow(?! (?:{FILE_TASK_PATTERN})\()"
# A Window node lists its functions, partition spec and order spec. With no partition spec, the order spec comes second.
UNPARTITIONED_WINDOW_PATTERN = r"Window \[.* AS \S+\], \[[^\]]* (?:ASC|DESC) NULLS"


@pytest.mark.parametrize("query", all_queries())
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(query, run_query):
    assert not re.findall(
        f"{CROSS_JOIN_PATTERN}|{PYTHON_WORKER_PATTERN}|{UNPARTITIONED_WINDOW_PATTERN}",
        run_query(query).plans,
    )


def test_window_pattern_matches_unpartitioned_window(spark):
    numbered_df = spark.range(3).selectExpr("row_number() OVER (ORDER BY id) AS n")
    assert re.search(
        UNPARTITIONED_WINDOW_PATTERN,
        numbered_df._jdf.queryExecution().executedPlan().toString(),
    )


def extract_initial_plans(plans: str) -> str:
    """Return the plans as they were before AQE. An executed query lists its initial plan after the final one."""
    return re.sub(r"(?s)== Final Plan ==.*?== Initial Plan ==", "", plans)


@pytest.mark.parametrize(
    "query", ["encode_records", "convert_delivery", "export_converted_records"]
)
def test_slice_partitioning_uses_one_shuffle(query, run_query):
    plans = extract_initial_plans(run_query(query).plans)
    assert (
        len(re.findall(r"Exchange shufflepartitionidpassthrough\(\S*_slice", plans))
        == 1
    )


def test_two_scans_share_partitioning_and_reshuffle_only_boundary_groups(run_query):
    plans = extract_initial_plans(run_query("account_history").plans)
    assert plans.count("AdaptiveSparkPlan") == 2 and "rangepartitioning" not in plans
    _, full_plan, boundary_plan = plans.split("Exchange shufflepartitionidpassthrough")
    assert (
        "Filter" not in full_plan.partition("Scan")[0]
        and ".whose = " in boundary_plan.partition("Scan")[0]
    )


def test_encoding_shuffles_records_twice_without_materialising(run_query):
    final_plan = run_query("encode_records").plans.partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"- Exchange \w+\(.*REPARTITION", final_plan)) == 2
        and "ExistingRDD" not in final_plan
    )


def test_parsing_deliveries_needs_no_shuffle(run_query):
    assert "Exchange" not in run_query("parse_deliveries").plans


@pytest.mark.parametrize(("query", "views"), [("export_converted_records", 1)])
def test_view_aggregates_once_and_finds_oversized_records_without_reading_raw_column(
    query, views, run_query
):
    plans = extract_initial_plans(run_query(query).plans)
    assert plans.count("partial_collect_list(struct(seg_no") == views
    assert (
        plans.count(
            "ReadSchema: struct<run_id:bigint,ds_id:bigint,seg_no:int,tag:string>"
        )
        == views
    )
    assert plans.count("GreaterThan(seg_no,") == views
