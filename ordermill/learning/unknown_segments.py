"""Infer the layout of segment types that a sender added without notice, using the lines rejected because of them."""

from collections import defaultdict
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode

from ordermill.config.layout import TAG_FIELD, Field, Layout, Segment
from ordermill.config.rows import collect_config_rows
from ordermill.functions.fields import field_value
from ordermill.functions.sql import comma_join, literal, case_when
from ordermill.operators.decoding import (
    RECORD_KEY,
    UNKNOWN_TAG,
    get_rejected_lines,
    segment_pattern,
    split_lines,
)
from ordermill.sources.scratch import checkpointed

# A width is accepted if at least this many distinct line remainders support it, and they form a majority.
MIN_SUPPORT = 2
# A position is numeric if more than this fraction of its non-blank characters are digits.
NUMERIC_SHARE = 0.9
# Text is left-aligned, so a new text field starts where the non-blank rate rises by at least this much.
FILL_RATE_JUMP = 0.5


@dataclass(frozen=True)
class InferredSegment:
    """An inferred segment type, with the fraction of its tag's distinct line remainders that support its width."""

    segment: Segment
    support: float


def find_unknown_tag_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines rejected for an unknown tag, excluding those that only have one extra trailing character."""
    rejects = get_rejected_lines(lines.select(*RECORD_KEY, "line"), layout)
    return checkpointed(rejects.filter(f"reason = '{UNKNOWN_TAG}' AND length(tag) > 1"))


def infer_segments(rejects: DataFrame, layout: Layout) -> list[InferredSegment]:
    """Infer segment types for the unknown tags, including those that only appear after another unknown tag."""
    inferred: list[InferredSegment] = []
    while widths := _infer_widths(rejects, layout):
        fields_by_tag = _infer_fields(
            rejects, {tag: width for tag, (width, _) in widths.items()}
        )
        new_segments = [
            InferredSegment(
                Segment(tag, "inferred", fields_by_tag[tag]), widths[tag][1]
            )
            for tag in sorted(widths)
        ]
        inferred += new_segments
        layout = extend_layout(layout, new_segments)
        rejects = find_unknown_tag_lines(rejects, layout)
    return inferred


def extend_layout(layout: Layout, inferred: list[InferredSegment]) -> Layout:
    return replace(
        layout,
        segments=(*layout.segments, *(candidate.segment for candidate in inferred)),
    )


def recover_segments(
    rejects: DataFrame, layout: Layout, inferred: list[InferredSegment]
) -> DataFrame:
    """Return the segments that the inferred types make parsable: the unknown segments and all that follow them.

    Segments with an inferred tag also include `inferred_width`, `width_support`, the `field_layout` formatted as
    `start+width type`, and the `field_values` extracted with that layout.
    """

    def case_by_inferred_tag(build_expr) -> str:
        return case_when(
            "tag",
            {candidate.segment.tag: build_expr(candidate) for candidate in inferred},
        )

    def field_layout_expr(candidate: InferredSegment) -> str:
        return literal(
            "|".join(
                f"{field.start}+{field.width} {field.type}"
                for field in candidate.segment.fields
            )
        )

    def field_values_expr(candidate: InferredSegment) -> str:
        return f"concat_ws('|', {comma_join(field_value(field, 'raw') for field in candidate.segment.fields)})"

    return (
        split_lines(rejects, extend_layout(layout, inferred))
        .selectExpr(
            *RECORD_KEY,
            "whole_segments",
            "posexplode(arrays_zip(tags, raws)) AS (place, segment)",
        )
        .filter("place >= whole_segments")
        .selectExpr(
            *RECORD_KEY,
            "place + 1 AS seg_no",
            "segment.tags AS tag",
            "segment.raws AS raw",
        )
        .selectExpr(
            "*",
            f"int({case_by_inferred_tag(lambda candidate: candidate.segment.width)}) AS inferred_width",
            f"double({case_by_inferred_tag(lambda candidate: candidate.support)}) AS width_support",
            f"string({case_by_inferred_tag(field_layout_expr)}) AS field_layout",
            f"string({case_by_inferred_tag(field_values_expr)}) AS field_values",
        )
    )


def _infer_widths(rejects: DataFrame, layout: Layout) -> dict[str, tuple[int, float]]:
    """Infer the width and support of each unknown tag by majority vote.

    Each distinct remainder votes for every width after which it ends or parses entirely as complete known segments.
    Accidental matches spread across widths, while the true width gets nearly all votes. Later segment boundaries may
    tie with it, so the smallest width is chosen.
    """
    lookahead_pattern = literal(f"(?s)(?=({segment_pattern(layout, whole=True)})?).")
    segment_lengths = expr(
        f"transform(regexp_extract_all(remainder, {lookahead_pattern}), segment -> length(segment))"
    )
    candidate_widths = arrow_udf(_find_parsable_offsets, "array<int>")(segment_lengths)
    best_widths = (
        rejects.select("tag", "remainder")
        .distinct()
        .select("tag", posexplode(candidate_widths).alias("from_end", "width"))
        .filter("width >= length(tag)")
        .groupBy("tag", "width")
        .agg(expr("count(*) AS votes"), expr("count_if(from_end = 0) AS texts"))
        .groupBy("tag")
        .agg(
            expr("min_by(width, struct(-votes, width)) AS width"),
            expr("max(votes) AS witnesses"),
            expr("max(votes) / sum(texts) AS support"),
        )
        .filter(f"witnesses >= {MIN_SUPPORT} AND support > 0.5")
    )
    return {
        row.tag: (row.width, row.support)
        for row in collect_config_rows(best_widths, "the list of inferred tags")
    }


def _find_parsable_offsets(step_lists: pa.Array) -> pa.Array:
    """Return the offsets from which each string parses to its end, in descending order starting with the end offset.

    Each input list holds the length of the complete segment at each offset, or 0 if there is none. A single
    right-to-left pass finds all such offsets.
    """
    results = []
    for segment_lengths in step_lists.to_pylist():
        offsets = {len(segment_lengths)}
        for offset in reversed(range(len(segment_lengths))):
            if offset + segment_lengths[offset] in offsets:
                offsets.add(offset)
        results.append(sorted(offsets, reverse=True))
    return pa.array(results, pa.list_(pa.int32()))


def _infer_fields(
    rejects: DataFrame, widths: dict[str, int]
) -> dict[str, tuple[Field, ...]]:
    """Infer each tag's fields, splitting where characters switch between digits and text or the text fill rate jumps."""
    width_expr = case_when("tag", {tag: str(width) for tag, width in widths.items()})
    chars_expr = f"regexp_extract_all(substr(remainder, 1, {width_expr}), '(?s).', 0)"
    position_window = "OVER (PARTITION BY tag ORDER BY start)"
    field_starts = (
        rejects.selectExpr("tag", f"posexplode({chars_expr}) AS (start, symbol)")
        .filter("start >= length(tag)")
        .groupBy("tag", "start")
        .agg(
            expr("avg(int(symbol != ' ')) AS filled"),
            expr(
                f"count_if(symbol BETWEEN '0' AND '9') > {NUMERIC_SHARE} * count_if(symbol != ' ') AS is_numeric"
            ),
        )
        .selectExpr(
            "*",
            f"is_numeric IS DISTINCT FROM lag(is_numeric) {position_window} AS turns",
            f"NOT is_numeric AND filled - lag(filled) {position_window} >= {FILL_RATE_JUMP} AS restarts",
        )
        .filter("turns OR restarts")
    )
    starts_by_tag = defaultdict(list)
    for row in sorted(collect_config_rows(field_starts, "the list of inferred fields")):
        starts_by_tag[row.tag].append(
            (row.start, "digits" if row.is_numeric else "text")
        )
    fields_by_tag = {}
    for tag, segment_width in widths.items():
        ends = [start for start, _ in starts_by_tag[tag][1:]] + [segment_width]
        data_fields = (
            Field(tag, f"field_{field_no}", start, end - start, field_type)
            for field_no, ((start, field_type), end) in enumerate(
                zip(starts_by_tag[tag], ends), start=1
            )
        )
        fields_by_tag[tag] = (Field(tag, TAG_FIELD, 0, len(tag)), *data_fields)
    return fields_by_tag
