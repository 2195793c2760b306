"""Tests for segment decoding, checked against a character-by-character reference parser."""

from itertools import accumulate, product
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from ordermill.config.layout import Field, Layout, Segment
from ordermill.operators import views
from ordermill.operators.decoding import (
    decode_segments,
    decode_segments_with_offsets,
    get_rejected_lines,
)
from ordermill.operators.records import extract_line_fields
from ordermill.operators.views import business_view, expand_chain_combinations
from tests.support.comparing import collect_sorted
from tests.support.records import (
    fields_by_tag,
    line,
    payment_segment,
    parse_line,
    segment,
    stored,
)


@pytest.fixture
def as_lines(table):
    return lambda texts: table(
        "record_lines",
        [(1, ds_id, text, None) for ds_id, text in enumerate(texts, start=1)],
    )


def test_decoding_random_lines_matches_reference_parser(as_lines, layout):
    # Synthetic lines: complete segments in random order, mixed with invalid data and truncated at random positions.
    rng = Random(1)
    fragments = [segment(tag) for tag in fields_by_tag()] + [
        " ",
        "  ",
        "36",
        "36 ",
        "37",
        "ST",
        "SO0",
        "FT",
        "😀",
        "\x85",
    ]
    texts = [line(*rng.choices(fragments, k=rng.randrange(6))) for _ in range(1500)]
    texts += [text[: rng.randrange(len(text))] for text in texts]

    assert collect_sorted(decode_segments(as_lines(texts), layout)) == stored(texts)
    expected_rejects = [
        (ds_id, reason)
        for ds_id, text in enumerate(texts, start=1)
        if (reason := parse_line(text)[1])
    ]
    assert (
        collect_sorted(
            get_rejected_lines(as_lines(texts), layout).select("ds_id", "reason")
        )
        == expected_rejects
    )


def test_offsets_are_cumulative_segment_lengths_without_shuffle(as_lines, layout):
    rng = Random(2)
    fragments = [segment("11"), segment("ST01"), payment_segment(1)]
    texts = [
        "",
        *(
            line(*rng.choices(fragments, k=count), "71")
            for count in (*range(34), 1_022, 1_023, 5_000)
        ),
    ]
    offsets_df = decode_segments_with_offsets(as_lines([*texts, None]), layout)
    assert "Exchange" not in offsets_df._jdf.queryExecution().executedPlan().toString()

    rows = sorted(offsets_df.collect())
    assert [
        (row.run_id, row.ds_id, row.seg_no, row.tag, row.raw) for row in rows
    ] == stored(texts)
    for ds_id in range(1, len(texts) + 1):
        *complete_rows, last_row = record_rows = [
            row for row in rows if row.ds_id == ds_id
        ]
        assert [row.start_offset for row in record_rows] == list(
            accumulate((len(row.raw) for row in complete_rows), initial=0)
        )
        assert last_row.is_cut and not any(row.is_cut for row in complete_rows)


def test_rejected_lines_report_tag_and_position(as_lines, layout):
    texts = [
        "",
        line(" "),
        line("363x"),
        line("392"),
        line(payment_segment(1), "71"),
        line("  junk"),
        line(),
    ]
    assert collect_sorted(
        get_rejected_lines(as_lines(texts), layout).drop("run_id", "line", "sent_at")
    ) == [
        (1, "truncated", "FT", 0, 0, ""),
        (2, "unknown_tag", " ", 28, 1, " "),
        (3, "unknown_tag", "36", 28, 1, "363x"),
        (4, "unknown_tag", "39E", 28, 1, "392"),
        (5, "truncated", "71", 64, 2, "71"),
    ]


def test_strict_mode_raises_on_unknown_tag_but_not_on_truncated_line(as_lines, layout):
    assert get_rejected_lines(as_lines([line("71")]), layout, strict=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="unknown tag ZZ"):
        get_rejected_lines(as_lines([line("ZZ1")]), layout, strict=True).collect()


def test_layout_supports_unsuffixed_tags_and_regex_metacharacters(as_lines):
    widths = {"FT": 1, "36": 3, "36B": 4, ".*": 3}
    layout = Layout(
        tuple(
            Segment(tag, tag, (Field(tag, "all", 0, width),))
            for tag, width in widths.items()
        )
    )
    segments_df = decode_segments(as_lines(["A363361x.*!ab"]), layout)
    assert [row[3:] for row in collect_sorted(segments_df)] == [
        ("FT", "A"),
        ("36", "363"),
        ("36B", "361x"),
        (".*", ".*!"),
    ]


def test_extracts_field_from_end_of_very_long_line(as_lines, layout):
    text = line(*[segment("ST01", info="000001")] * 20_000, payment_segment(5))
    assert (
        extract_line_fields(as_lines([text]), layout, cents="61.zlbt").first().cents
        == "0000005"
    )


def test_view_row_contains_only_its_own_segments_for_large_record(table, layout):
    segments_df = table(
        "segments", stored([line(*[segment("ST01")] * 20_000, payment_segment(5))])
    )
    assert collect_sorted(
        expand_chain_combinations(segments_df, ["ST01", "61"]).groupBy("tags").count()
    ) == [(["61", "FT", "ST01"], 20_000)]


def test_combinations_are_numbered_by_selected_segments_in_tag_order(table, layout):
    name, status = segment("11"), segment("ST01")
    segments_df = table(
        "segments",
        stored(
            [
                line(
                    status,
                    name,
                    payment_segment(1),
                    status,
                    name,
                    status,
                    payment_segment(2),
                )
            ]
        ),
    )
    combinations_df = expand_chain_combinations(
        segments_df, ["ST01", "11"], last_only=["61"]
    )
    actual = [
        dict(zip(row.tags, row.seg_nos))
        for row in combinations_df.orderBy("combination").collect()
    ]
    assert actual == [
        {"FT": 1, "11": a, "ST01": b, "61": 8} for a, b in product((3, 6), (2, 5, 7))
    ]
    assert business_view(segments_df, layout, ["11", "ST01", "61", "71"]).count() == 12


@pytest.mark.parametrize("spread_records", [1, 100])
def test_record_with_many_combinations_is_distributed_across_partitions(
    table, monkeypatch, spread_records
):
    monkeypatch.setattr(views, "MAX_SPREAD_RECORDS", spread_records)
    monkeypatch.setattr(views, "COMBINATIONS_PER_BLOCK", 10)
    segment_counts = [(23, 31), (2, 5), (1, 11), (1, 1)]
    texts = [
        line(*[segment("11")] * name_count, *[segment("ST01")] * status_count)
        for name_count, status_count in segment_counts
    ]
    combinations_df = expand_chain_combinations(
        table("segments", stored(texts)), ["11", "ST01"]
    )
    rows = sorted(
        combinations_df.selectExpr("*", "spark_partition_id() AS task").collect()
    )

    actual = [
        (row.ds_id, row.combination, dict(zip(row.tags, row.seg_nos))) for row in rows
    ]
    assert actual == [
        (
            ds_id,
            combination,
            {"FT": 1, "11": 2 + name_index, "ST01": 2 + name_count + status_index},
        )
        for ds_id, (name_count, status_count) in enumerate(segment_counts, start=1)
        for combination, (name_index, status_index) in enumerate(
            product(range(name_count), range(status_count))
        )
    ]
    assert len({row.task for row in rows if row.ds_id == 1}) == 4
