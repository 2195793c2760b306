"""Business views that reassemble records from selected segments, and SQL access to them.

A view is the Cartesian product of a record's segments: one row per combination of one segment per tag. Regardless
of the number of tags, a record's segments are shuffled and collected once, then exploded. Records whose fan-out could
overload a task are detected up front from keys and tags alone, and replicated across tasks in the same shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, lit, product

from ordermill.config.layout import OPENING_TAG, TAG_FIELD, Layout
from ordermill.functions.fields import field_value, segment_column, segment_text
from ordermill.functions.sql import comma_join, literal, alias_columns, is_in, quoted
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.records import (
    CHAIN_COLUMNS,
    collect_record_segments,
    with_last_segment_values,
)
from ordermill.operators.screening import (
    find_referenced_columns,
    extract_pushdown_predicates,
    prefilter_by_keys,
)
from ordermill.operators.skew import SALTS_PER_TASK
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import checkpointed

SEGMENT_TABLE_KEYS = (*RECORD_KEY, "seg_no", "segment_name")
# Column metadata key identifying the source field, since names like `zuname` or `prnr` occur in several tables.
FIELD_METADATA = "field"
COMBINATIONS_PER_BLOCK = 50_000
# Limit on broadcast record keys, highest fan-out first. Any other record has all its blocks processed in one task.
MAX_SPREAD_RECORDS = 100_000
# Few records have more segments than this.
TYPICAL_SEGMENT_COUNT = 12


def segment_table_name(tag: str) -> str:
    return f"sa_{tag.lower()}"


def view_column(tag: str, name: str) -> str:
    """Return the name that a segment table column has in a view, such as `sa_11_zuname`."""
    return f"{segment_table_name(tag)}_{name.lower()}"


def chosen_seg_no(tag: str) -> str:
    """Return the quoted view column that holds the `seg_no` of the segment selected for this tag."""
    return quoted(view_column(tag, "seg_no"))


def segment_table(segments: DataFrame, layout: Layout, tag: str) -> DataFrame:
    """Return the segments of one tag, with a string column per field."""
    segment = layout.segment(tag)
    field_cols = (
        expr(field_value(f, "raw")).alias(f.name, metadata={FIELD_METADATA: f.address})
        for f in segment.fields
    )
    name_col = lit(segment.name).alias("segment_name")
    return segments.filter(f"tag = {literal(tag)}").select(
        *RECORD_KEY, "seg_no", name_col, *field_cols
    )


def collect_view_records(
    segments: DataFrame, fanout_tags: Iterable[str], last_only: Iterable[str] = ()
) -> DataFrame:
    """Collect each record's segments of FT and the given tags into `parts`. High-fan-out records get several `copies`."""
    fanout_tags = sorted(set(fanout_tags) - {OPENING_TAG})
    tags = [*fanout_tags, *last_only]
    if len(fanout_tags) > 1:
        return collect_record_segments(
            _replicate_segments(segments, fanout_tags),
            tags,
            copied_by=["copy", "copies"],
        )
    return collect_record_segments(segments, tags).selectExpr(
        "*", "0 AS copy", "1 AS copies"
    )


def expand_chain_combinations(
    segments: DataFrame, fanout_tags: Iterable[str], last_only: Iterable[str] = ()
) -> DataFrame:
    """Expand each stored record into chains with `seg_nos`, one per combination of its `fanout_tags` segments.

    For FT and the `last_only` tags, only the last segment is used. `combination` numbers a record's chains from 0,
    ordered by the selected `seg_no` of each tag, with tags in ascending order. `segments` may also be the output of
    `collect_view_records` for these tags or a superset, in which case no shuffle is needed.
    """
    fanout_tags = sorted(set(fanout_tags) - {OPENING_TAG})
    last_only = list(last_only)
    tag_parts_expr = "filter(parts, part -> part.tag = tag)"
    options_expr = f"if({is_in('tag', fanout_tags)}, {tag_parts_expr}, slice({tag_parts_expr}, -1, 1))"
    # Fast path: most records have no repeated tags and pass through unchanged.
    choices_expr = f"if(size(present) < size(parts), transform(sort_array(present), tag -> {options_expr}), array())"

    def count_combinations(arrays_expr: str) -> str:
        return f"aggregate({arrays_expr}, 1L, (count, list) -> count * size(list))"

    # `combination` is a mixed-radix number with one digit per tag, which indexes into that tag's options.
    digit_expr = f"int(combination div {count_combinations('slice(choices, place + 2, size(choices))')} % size(options))"
    chosen_expr = f"if(size(choices) = 0, parts, transform(choices, (options, place) -> options[{digit_expr}]))"
    tags = [*fanout_tags, *last_only]
    block_size = COMBINATIONS_PER_BLOCK
    if "parts" in segments.columns:
        tag_filter = is_in("part.tag", [OPENING_TAG, *tags])
        records = segments.withColumn(
            "parts", expr(f"filter(parts, part -> {tag_filter})")
        )
    else:
        records = collect_view_records(segments, fanout_tags, last_only)
    # A record replicated for a superset of these tags can have more copies than blocks.
    block_starts_expr = f"if(copy * {block_size}L <= last, sequence(copy * {block_size}L, last, copies * {block_size}L), NULL)"
    records = (
        records.selectExpr("*", "array_distinct(parts.tag) AS present")
        .selectExpr("*", f"{choices_expr} AS choices")
        .selectExpr("*", f"{count_combinations('choices')} - 1 AS last")
        .selectExpr("*", f"explode({block_starts_expr}) AS first")
    )
    # Select the segments before exploding to avoid copying the whole record into each output row.
    block_expr = f"transform(sequence(first, least(last, first + {block_size - 1})), combination -> {chosen_expr})"
    return (
        records.selectExpr(
            *RECORD_KEY, "first", f"posexplode({block_expr}) AS (in_block, chosen)"
        )
        .selectExpr("*", "first + in_block AS combination")
        .selectExpr(
            *RECORD_KEY,
            "combination",
            "chosen.seg_no AS seg_nos",
            "chosen.raw AS raws",
            "chosen.tag AS tags",
        )
    )


def _replicate_segments(segments: DataFrame, fanout_tags: Sequence[str]) -> DataFrame:
    """Replicate each segment once per `copy` of its record. Multi-block records get several `copies`.

    Only segments beyond `TYPICAL_SEGMENT_COUNT` are counted, a filter that is pushed down to the scan. The resulting
    underestimate can assign more than one block to a copy, but never leaves a copy without one.
    """
    max_copies = SALTS_PER_TASK * get_shuffle_partitions(segments.sparkSession)
    high_fanout_records = (
        segments.filter(
            f"seg_no > {TYPICAL_SEGMENT_COUNT} AND {is_in('tag', fanout_tags)}"
        )
        .select(*RECORD_KEY, "tag")
        .repartition(*RECORD_KEY)
        .groupBy(*RECORD_KEY, "tag")
        .count()
        .filter("count > 1")
        .groupBy(*RECORD_KEY)
        .agg((product("count") / COMBINATIONS_PER_BLOCK).alias("blocks"))
        .filter("blocks > 1")
        .orderBy(desc("blocks"), *RECORD_KEY)
        .limit(MAX_SPREAD_RECORDS)
    )
    return (
        segments.join(broadcast(high_fanout_records), list(RECORD_KEY), "left")
        .selectExpr(
            "*", f"int(least(ceil(coalesce(blocks, 1)), {max_copies})) AS copies"
        )
        .selectExpr("*", "explode(sequence(0, copies - 1)) AS copy")
    )


def with_view_columns(
    chains: DataFrame, layout: Layout, tags: Iterable[str]
) -> DataFrame:
    """Add the segments of FT and the given tags, and their fields as `sa_<tag>_<field>`; FT fields also unprefixed."""
    segment_lookups, column_exprs = _view_columns(layout, tags)
    return with_last_segment_values(chains, segment_lookups).selectExpr(
        "*", *alias_columns(column_exprs)
    )


def _view_columns(
    layout: Layout, tags: Iterable[str]
) -> tuple[dict[str, tuple[str, str]], dict[str, str]]:
    """Return a view's segment lookups for `with_last_segment_values`, and the column expressions derived from them."""
    segment_lookups = {}
    column_exprs = {
        field.name: field_value(field) for field in layout.segment(OPENING_TAG).fields
    }
    for tag in dict.fromkeys([OPENING_TAG, *tags]):
        segment = layout.segment(tag)
        segment_lookups |= {
            view_column(tag, "seg_no"): ("seg_nos", tag),
            segment_column(tag): ("raws", tag),
        }
        column_exprs[view_column(tag, "segment_name")] = (
            f"if({segment_text(tag)} IS NULL, NULL, {literal(segment.name)})"
        )
        column_exprs |= {
            view_column(tag, field.name): field_value(field) for field in segment.fields
        }
    return segment_lookups, column_exprs


def find_referenced_tags(layout: Layout, condition: str) -> list[str]:
    """Return the tags whose view columns a condition may reference."""
    return [tag for tag in layout.tags if segment_table_name(tag) in condition.lower()]


def prefilter_by_condition(
    segments: DataFrame, layout: Layout, condition: str
) -> DataFrame:
    """Drop the segments of most records that a condition on view columns excludes by record key or FT fields.

    The condition must still be applied to the view. Predicates on the record key alone are pushed down to the scan.
    """
    view = _build_ft_view(segments, layout, [])
    predicates = extract_ft_predicates(segments, layout, condition)
    field_predicates = [
        predicate
        for predicate in predicates
        if find_referenced_columns(predicate, view) - set(RECORD_KEY)
    ]
    segments = reduce(
        DataFrame.where,
        (predicate for predicate in predicates if predicate not in field_predicates),
        segments,
    )
    if not field_predicates:
        return segments
    return prefilter_by_keys(
        segments,
        reduce(DataFrame.where, field_predicates, _build_ft_view(segments, layout, [])),
    )


def extract_ft_predicates(
    segments: DataFrame, layout: Layout, condition: str
) -> list[str]:
    """Return the pushdown predicates of a condition on view columns that depend only on the record key and FT."""
    view, (segment_lookups, column_exprs) = _build_ft_view(
        segments, layout, find_referenced_tags(layout, condition)
    ), _view_columns(layout, [])
    return extract_pushdown_predicates(
        condition, view, {*RECORD_KEY, *segment_lookups, *column_exprs}
    )


def _build_ft_view(
    segments: DataFrame, layout: Layout, tags: Iterable[str]
) -> DataFrame:
    """Build a view that treats each FT segment as a standalone record."""
    segment_lookups, column_exprs = _view_columns(layout, tags)
    scalar_cols = {"seg_nos": "seg_no", "raws": "raw"}
    lookup_exprs = {
        name: f"if(tag = {literal(tag)}, {scalar_cols[array_col]}, NULL)"
        for name, (array_col, tag) in segment_lookups.items()
    }
    ft_segments = segments.filter(f"tag = '{OPENING_TAG}'")
    return ft_segments.selectExpr(*RECORD_KEY, *alias_columns(lookup_exprs)).selectExpr(
        "*", *alias_columns(column_exprs)
    )


def business_view(
    segments: DataFrame, layout: Layout, tags: Sequence[str]
) -> DataFrame:
    """Return one row per stored record and combination of its segments with these tags. Missing tags yield nulls."""
    return with_view_columns(
        expand_chain_combinations(segments, tags), layout, tags
    ).drop("combination", "seg_nos", *CHAIN_COLUMNS)


def get_first_rows(view: DataFrame, tags: Sequence[str], limit: int) -> DataFrame:
    """Return a view's first `limit` rows with a `row_no`, ordered by record key and the selected segments of `tags`."""
    sort_cols = [*RECORD_KEY, *map(chosen_seg_no, tags)]
    # Each task emits only its own top rows, so at most `limit` rows are left to number in a single partition.
    top_rows = (
        view.orderBy(*sort_cols)
        .limit(limit)
        .coalesce(1)
        .sortWithinPartitions(*sort_cols)
    )
    return top_rows.selectExpr("int(monotonically_increasing_id()) + 1 AS row_no", "*")


def register_views(
    segments: DataFrame,
    layout: Layout,
    tags_by_view: Mapping[str, Sequence[str]],
    gather_once: bool = False,
) -> None:
    """Register business views as temp views, given a mapping of view names to tags.

    Use `gather_once` when all views will be read in full: the segments are eagerly scanned and shuffled into one
    checkpoint shared by every view. Filters on those views are then no longer pushed down to the scan.
    """
    if gather_once and len(tags_by_view) > 1:
        segments = checkpointed(
            collect_view_records(
                segments, {tag for tags in tags_by_view.values() for tag in tags}
            )
        )
    views = {
        name: business_view(segments, layout, tags)
        for name, tags in tags_by_view.items()
    }
    for name, view in views.items():
        view.createOrReplaceTempView(quoted(name))


def register_segment_tables(
    segments: DataFrame, layout: Layout, tags: Iterable[str] | None = None
) -> None:
    """Register the segments of each given tag (all tags by default) as a temp view named `sa_<tag>`."""
    for tag in layout.tags if tags is None else tags:
        segment_table(segments, layout, tag).createOrReplaceTempView(
            quoted(segment_table_name(tag))
        )


def select_business_columns(
    result: DataFrame, layout: Layout, keep_repeats: bool = True
) -> DataFrame:
    """Drop the technical columns of a SELECT on views or segment tables, and rename its fields to `s<tag>__<field>`.

    Columns not in the layout, such as computed ones, keep their names. Duplicate names, e.g. from both sides of a
    join, are suffixed `_2`, `_3` and so on; if `keep_repeats` is false, the later column replaces the earlier one.
    The prefixed and unprefixed columns that `*` yields for each FT field are collapsed into one.
    """
    technical_cols = {*SEGMENT_TABLE_KEYS, TAG_FIELD, *map(segment_column, layout.tags)}
    technical_cols |= {
        view_column(tag, name)
        for tag in layout.tags
        for name in ("seg_no", "segment_name", TAG_FIELD)
    }
    rename_map = {
        view_column(field.tag, field.name): field.column for field in layout.fields
    }
    rename_map |= {
        field.name.lower(): field.column for field in layout.segment(OPENING_TAG).fields
    }
    output_names = {}
    alias_positions = _find_bare_alias_positions(
        [name.lower() for name in result.columns]
    )
    for position, column in enumerate(result.schema):
        name, field = column.name.lower(), layout.find(
            column.metadata.get(FIELD_METADATA, "")
        )
        if name not in technical_cols and position not in alias_positions:
            has_original_name = field is not None and field.name.lower() == name
            output_names[f"_{position}"] = (
                field.column if has_original_name else rename_map.get(name, column.name)
            )

    select_exprs = {}
    reserved_names = {name.lower() for name in output_names.values()}
    for source_col, name in output_names.items():
        if keep_repeats and name.lower() in select_exprs:
            name = next(
                f"{name}_{suffix}"
                for suffix in count(2)
                if f"{name.lower()}_{suffix}" not in {*reserved_names, *select_exprs}
            )
        select_exprs[name.lower()] = f"{source_col} AS {quoted(name)}"
    return result.toDF(
        *(f"_{position}" for position in range(len(result.columns)))
    ).selectExpr(*select_exprs.values())


def _find_bare_alias_positions(column_names: Sequence[str]) -> set[int]:
    """Return the positions of the unprefixed FT aliases that a view's `*` puts between `seg_ft` and the full names."""
    ft_column = segment_column(OPENING_TAG)
    positions = set()
    seen_counts = Counter()
    for position in reversed(
        range(column_names.index(ft_column), len(column_names))
        if ft_column in column_names
        else ()
    ):
        if seen_counts[full_name := view_column(OPENING_TAG, column_names[position])]:
            seen_counts[full_name] -= 1
            positions.add(position)
        seen_counts[column_names[position]] += 1
    return positions


def query_views(spark: SparkSession, select: str, layout: Layout) -> DataFrame:
    """Run a SELECT on registered views and return its business columns."""
    return select_business_columns(spark.sql(select), layout)


def summarize_view(spark: SparkSession, name: str, layout: Layout) -> DataFrame:
    """Count the rows, non-null field values and characters of a registered view, per run."""
    view = spark.table(quoted(name))
    columns = [view_column(field.tag, field.name) for field in layout.fields]
    values_expr = f"array({comma_join(quoted(column) for column in columns if column in view.columns)})"
    # Wrapping the array in a generator makes Spark evaluate it once for both sums.
    return (
        view.selectExpr(
            "run_id", f"explode(array(array_compact({values_expr}))) AS filled"
        )
        .groupBy(lit(name).alias("view_name"), "run_id")
        .agg(
            expr("count(*) AS view_rows"),
            expr("sum(size(filled)) AS filled_values"),
            expr("sum(length(concat_ws('', filled))) AS char_count"),
        )
    )
