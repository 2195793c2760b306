"""Wide records: one row per record with a column `s<tag>__<field>` for every field of the layout."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import Layout
from ordermill.functions.fields import field_value
from ordermill.functions.sql import alias_columns, quoted
from ordermill.functions.text import escape_text, needs_escape
from ordermill.operators.decoding import RECORD_KEY, split_lines
from ordermill.operators.records import (
    RECORD_ORDER,
    explode_field_values,
    build_record_chains,
    with_segments,
)


def build_wide_records(segments: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per stored record with all its fields, its `segment_count` and its `filled_fields` count."""
    records = with_segments(build_record_chains(segments), layout.tags)
    wide_df = records.selectExpr(
        *RECORD_KEY, "size(tags) AS segment_count", *_field_columns(layout)
    )
    filled_count_expr = _sum_over_present(
        layout, {segment.tag: len(segment.fields) for segment in layout.segments}
    )
    return wide_df.selectExpr("*", f"{filled_count_expr} AS filled_fields")


def deduplicate_wide_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into wide records and deduplicate them, keeping the earliest and adding `copies` and `tag_count`."""
    wide_df = with_segments(split_lines(lines, layout), layout.tags).selectExpr(
        *RECORD_KEY, *_field_columns(layout)
    )
    deduplicated_df = wide_df.groupBy(
        *(expr(quoted(field.column)) for field in layout.fields)
    ).agg(expr(f"min({RECORD_ORDER}) AS earliest"), expr("count(*) AS copies"))
    tag_count_expr = _sum_over_present(layout, dict.fromkeys(layout.tags, 1))
    return deduplicated_df.selectExpr(
        "earliest.*", "* EXCEPT (earliest)", f"{tag_count_expr} AS tag_count"
    )


def escape_non_printable_values(segments: DataFrame, layout: Layout) -> DataFrame:
    """Return the field values that are not plain printable ASCII, in backslash-escaped form."""
    values_df = explode_field_values(
        segments.filter(needs_escape("raw")), layout.fields
    ).filter(needs_escape("value"))
    return values_df.selectExpr(
        *RECORD_KEY, "seg_no", "field", "tag", f"{escape_text('value')} AS escaped"
    )


def _field_columns(layout: Layout) -> list[str]:
    return alias_columns({field.column: field_value(field) for field in layout.fields})


def _sum_over_present(layout: Layout, weights: dict[str, int]) -> str:
    return " + ".join(
        f"if({quoted(s.fields[0].column)} IS NULL, 0, {weights[s.tag]})"
        for s in layout.segments
    )
