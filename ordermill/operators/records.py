"""Assemble records from stored segments or lines, and extract their fields.

A record is represented as a *chain*: the parallel arrays `raws` and `tags`, which hold its segments in line order.
To read fields, the required segments are extracted into `seg_<tag>` columns. If a tag repeats, its last segment is used.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ordermill.config.layout import OPENING_TAG, Field, Layout
from ordermill.functions.fields import (
    field_value,
    has_any,
    record_amount,
    segment_column,
    segment_text,
)
from ordermill.functions.sql import (
    comma_join,
    literal,
    alias_columns,
    is_in,
    quoted,
    case_when,
)
from ordermill.operators.decoding import RECORD_KEY, split_lines
from ordermill.operators.screening import prefilter_by_keys
from ordermill.session import get_shuffle_partitions
from ordermill.sources.tables import create_local_df

# Column specs for `with_fields`: a record's amount, its pension key, and the key of the pension that its cessation
# note replaces.
AMOUNT = "<amount>"
PENSION_FIELDS = {"panr": "FT.panr", "prnr": "FT.prnr"}
REFERENCED_PENSION_FIELDS = {"named_panr": "91.panr", "named_prnr": "91.prnr"}

CHAIN_COLUMNS = ("raws", "tags")
RECORD_ORDER = f"struct({comma_join(RECORD_KEY)})"


def has_note(layout: Layout) -> str:
    """Return a SQL predicate for whether a record's cessation note contains a full-length pension number."""
    return f"length(named_prnr) = {layout.field(REFERENCED_PENSION_FIELDS['named_prnr']).width}"


def last_segment_value(tag: str, value: str) -> str:
    """Return a SQL aggregate that takes `value` from a record's last segment with the given tag."""
    return f"max_by({value}, seg_no) FILTER (WHERE tag = {literal(tag)})"


def record_keys(segments: DataFrame) -> DataFrame:
    """Return approximately one key per stored record. Keys are not deduplicated, which avoids a shuffle."""
    return segments.filter(f"tag = '{OPENING_TAG}'").select(*RECORD_KEY)


def aggregate_by_record(
    segments: DataFrame, aggregates: Mapping[str, str], copied_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate segments into one row per stored record, dropping groups that have no FT segment.

    A record is a single line, so groups are small and there are no hot keys. The store splits a record's segments
    across files by tag, so map-side aggregation would sort the whole input for no benefit.

    `copied_by` lists the columns that distinguish copies of a record; each copy gets its own row. Copies are small in
    bytes but expensive to process, so the partition count is then fixed to stop Spark from coalescing partitions.
    """
    agg_exprs = alias_columns(
        {**aggregates, "_is_record": f"bool_or(tag = '{OPENING_TAG}')"}
    )
    num_partitions_arg = (
        [get_shuffle_partitions(segments.sparkSession)] if copied_by else []
    )
    grouped = segments.repartition(
        *num_partitions_arg, *RECORD_KEY, *copied_by
    ).groupBy(*RECORD_KEY, *copied_by)
    return grouped.agg(*map(expr, agg_exprs)).filter("_is_record").drop("_is_record")


def collect_record_segments(
    segments: DataFrame,
    tags: Iterable[str] | None = None,
    copied_by: Sequence[str] = (),
) -> DataFrame:
    """Collect each stored record's segments into `parts` in line order, optionally limited to FT and `tags`."""
    if tags is not None:
        segments = segments.filter(is_in("tag", sorted({OPENING_TAG, *tags})))
    return aggregate_by_record(
        segments,
        {"parts": "sort_array(collect_list(struct(seg_no, tag, raw)))"},
        copied_by,
    )


def build_record_chains(
    segments: DataFrame, tags: Iterable[str] | None = None
) -> DataFrame:
    """Return stored records as segment chains, optionally limited to FT and `tags`."""
    return collect_record_segments(segments, tags).selectExpr(
        *RECORD_KEY, "parts.raw AS raws", "parts.tag AS tags"
    )


def record_texts(segments: DataFrame) -> DataFrame:
    """Concatenate each stored record's segments into `text`, in line order."""
    return build_record_chains(segments).selectExpr(
        *RECORD_KEY, "concat_ws('', raws) AS text"
    )


def record_shapes(segments: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return each stored record's sorted, distinct `tags`, plus its transaction type `voat` if a layout is given."""
    aggregates = {"tags": "sort_array(collect_set(tag))"}
    if layout is not None:
        segments = segments.selectExpr(
            "*", f"{field_value(layout.field('FT.voat'), 'raw')} AS voat"
        )
        aggregates["voat"] = last_segment_value(OPENING_TAG, "voat")
    return aggregate_by_record(segments, aggregates)


def filter_chain_segments(chains: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Keep only the segments with the given tags in each chain."""
    tag_filter = is_in("tags[place]", tags)
    return chains.withColumns(
        {
            array: expr(f"filter({array}, (element, place) -> {tag_filter})")
            for array in CHAIN_COLUMNS
        }
    )


def with_last_segment_values(
    chains: DataFrame, lookups: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a column per `(array, tag)` lookup with the array's element for the last segment of that tag, or null."""
    reversed_arrays = comma_join(
        f"reverse({array}) AS {array}"
        for array in sorted({"tags", *(a for a, _ in lookups.values())})
    )
    element_exprs = {
        name: f"get(backward.{array}, int(array_position(backward.tags, {literal(tag)})) - 1)"
        for name, (array, tag) in lookups.items()
    }
    # In a plain projection, many lookups compile to one method too large for the JIT, and every downstream filter on
    # them is pushed below the line split and re-evaluates it. Wrapping them in a generator avoids both problems.
    lookup_expr = f"transform(array(struct({reversed_arrays})), backward -> struct({comma_join(alias_columns(element_exprs))}))"
    return chains.selectExpr("*", f"inline({lookup_expr})") if lookups else chains


def with_segments(chains: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Add a `seg_<tag>` column for each of the tags."""
    return with_last_segment_values(
        chains, {segment_column(tag): ("raws", tag) for tag in tags}
    )


def with_fields(chains: DataFrame, layout: Layout, **columns: str) -> DataFrame:
    """Add a column per keyword, specified as a field such as `"11.zuname"`, a tag such as `"65"`, or `AMOUNT`."""
    tags, exprs = _resolve_columns(layout, columns)
    return with_segments(chains, tags).selectExpr(
        *map(quoted, chains.columns), *alias_columns(exprs)
    )


def extract_record_fields(
    segments: DataFrame, layout: Layout, **columns: str
) -> DataFrame:
    """Return each stored record's key and the `columns` (see `with_fields`). Only the required fields are shuffled."""
    tags, _ = _resolve_columns(layout, columns)
    required = {
        *columns.values(),
        *(
            field.address
            for field in layout.amount_fields
            if AMOUNT in columns.values()
        ),
    }
    # Pack the required fields into a narrower layout, in which a truncated segment still yields the same values.
    pruned_segments, packed_exprs = [], {}
    for segment in layout.segments:
        fields = sorted(
            (field for field in segment.fields if field.address in required),
            key=lambda field: field.start,
        )
        if segment.tag in required or any(
            a.start + a.width > b.start for a, b in pairwise(fields)
        ):
            packed_exprs[segment.tag] = "raw"
        elif fields:
            packed_exprs[segment.tag] = (
                f"concat({literal(segment.tag)}, {comma_join(field_value(f, 'raw') for f in fields)})"
            )
            offsets = accumulate(
                (field.width for field in fields), initial=len(segment.tag)
            )
            segment = replace(
                segment,
                fields=tuple(
                    replace(field, start=offset)
                    for field, offset in zip(fields, offsets)
                ),
            )
        pruned_segments.append(segment)
    pruned_df = segments.withColumn("raw", expr(case_when("tag", packed_exprs, "''")))
    return with_fields(
        build_record_chains(pruned_df, tags),
        replace(layout, segments=tuple(pruned_segments)),
        **columns,
    ).drop(*CHAIN_COLUMNS)


def extract_line_fields(lines: DataFrame, layout: Layout, **columns: str) -> DataFrame:
    """Replace `line` with the `columns` (see `with_fields`). Needs no shuffle, so it works on streaming DataFrames."""
    return with_fields(split_lines(lines, layout), layout, **columns).drop(
        "line", *CHAIN_COLUMNS
    )


def get_last_segments(segments: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Return the last segment per stored record and requested tag, with the record's FT segment in `seg_ft`."""
    requested_tags = sorted(set(tags))
    last_segment = "element_at(raws, -int(array_position(reverse(tags), tag)))"
    return (
        with_segments(build_record_chains(segments, requested_tags), [OPENING_TAG])
        .selectExpr("*", "explode(array_distinct(tags)) AS tag")
        .filter(is_in("tag", requested_tags))
        .selectExpr(
            *RECORD_KEY, "tag", f"{last_segment} AS raw", segment_text(OPENING_TAG)
        )
    )


def explode_field_values(segments: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Explode segments to one row per field, with the `value` and the field's name, index, type, start and width."""
    field_specs_df = create_local_df(
        segments.sparkSession,
        [
            (field.tag, field.name, index, field.type, field.start, field.width)
            for index, field in enumerate(fields)
        ],
        "tag string, field string, field_index int, field_type string, start int, width int",
    )
    # Safe to broadcast: the layout is configuration, and its size was checked on load.
    return segments.join(broadcast(field_specs_df), "tag").selectExpr(
        "*", "substr(raw, start + 1, width) AS value"
    )


def select_records(
    segments: DataFrame,
    layout: Layout,
    voat: str,
    run_ids: Iterable[int] | None,
    excluded_tags: Iterable[str],
) -> DataFrame:
    """Select the records of one transaction type that have no excluded segment, optionally limited to `run_ids`.

    Records are prefiltered on the type in their FT segment to avoid shuffling the segments of other types.
    """
    if run_ids is not None:
        segments = segments.filter(is_in("run_id", run_ids))
    opening_filter = f"tag = '{OPENING_TAG}' AND {field_value(layout.field('FT.voat'), 'raw')} = {literal(voat)}"
    candidates_df = build_record_chains(
        prefilter_by_keys(segments, segments.filter(opening_filter))
    ).filter(f"NOT {has_any(excluded_tags)}")
    return (
        with_fields(
            candidates_df, layout, voat="FT.voat", **PENSION_FIELDS, amount=AMOUNT
        )
        .filter(f"voat = {literal(voat)}")
        .selectExpr(
            *RECORD_KEY, *PENSION_FIELDS, "size(tags) AS segment_count", "amount"
        )
    )


def _resolve_columns(
    layout: Layout, columns: Mapping[str, str]
) -> tuple[list[str], dict[str, str]]:
    """Resolve column specs to the tags they require and their SQL expressions."""
    tags, exprs = set(), {}
    for name, spec in columns.items():
        if spec == AMOUNT:
            tags.update(field.tag for field in layout.amount_fields)
            exprs[name] = record_amount(layout)
        elif spec in layout.tags:
            tags.add(spec)
            exprs[name] = segment_text(spec)
        else:
            field = layout.field(spec)
            tags.add(field.tag)
            exprs[name] = field_value(field)
    return sorted(tags), exprs
