"""Map source records, given as segment chains or wide rows, to the fields of the target format.

A mapped order has one `s<tag>__<field>` column per target field, holding padded text or null if the segment is absent.
All rules compile to a single projection, so mapping needs no shuffle and works on streaming DataFrames.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import OPENING_TAG, Field, Layout
from ordermill.config.mapping import (
    FILE_DATE,
    RECORD_LENGTH,
    RUNNING_TOTAL,
    SEQUENCE_NUMBER,
    TARGET_TAG_FIELD,
    TERMINATOR,
    FieldMapping,
    FieldRule,
)
from ordermill.config.options import ConversionRules
from ordermill.config.rows import ConfigError
from ordermill.functions.fields import field_value, has_any, has_picked
from ordermill.functions.sql import (
    NULL_TEXT,
    any_of,
    comma_join,
    literal,
    alias_columns,
    is_in,
    quoted,
)
from ordermill.functions.text import blank_filled, zero_filled
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.records import CHAIN_COLUMNS, with_segments

# Maps each counter keyword to the column of numbered records that supplies its value.
COUNTERS = {SEQUENCE_NUMBER: "seq", RUNNING_TOTAL: "running_total"}


def source_tags(rules: ConversionRules) -> list[str]:
    """Return the source tags needed to map fields and compute totals."""
    return sorted(
        {
            *rules.mapping.named_tags(rules.layout),
            *(field.tag for field in rules.layout.amount_fields),
        }
    )


def pad_value(value: str, rule: FieldRule) -> str:
    """Return SQL that pads a value to the width of its target field."""
    return (zero_filled if rule.numeric else blank_filled)(value, rule.width)


def format_counter(counter: str, width: int) -> str:
    """Return SQL that zero-pads a counter to `width`. It wraps on overflow, so the line length never changes."""
    return zero_filled(f"string({counter})", width)


def with_counters(line: str, mapping: FieldMapping, counters: Mapping[str, str]) -> str:
    """Return SQL that overwrites the generated fields of a rendered order line with new values, given by keyword."""
    for rule in mapping.rules:
        if rule.keyword in counters:
            if rule.tag != OPENING_TAG:
                raise ConfigError(
                    f"{rule.keyword} has no fixed place in a line unless it is in {OPENING_TAG}"
                )
            start = mapping.layout.field(rule.address).start
            line = f"overlay({line}, {format_counter(counters[rule.keyword], rule.width)}, {start + 1})"
    return line


def candidate_values(
    rule: FieldRule, layout: Layout, read_field: Callable[[Field], str] = field_value
) -> list[str]:
    """Return a rule's source expressions in fallback order. Fields missing from the layout evaluate to null."""
    fields = (layout.find(candidate.address) for candidate in rule.sources)
    return [read_field(field) if field else NULL_TEXT for field in fields]


def target_segments(shapes_df: DataFrame, rules: ConversionRules) -> DataFrame:
    """Return each record's `target_tags`, in target order, and the resulting `record_length`."""
    tag_exprs = comma_join(
        f"if(_has_{tag}, {literal(tag)}, NULL)" for tag in rules.triggers
    )
    target_tags = f"concat_ws(',', {tag_exprs}) AS target_tags"
    return _with_record_length(shapes_df, rules, has_any).selectExpr(
        *RECORD_KEY, target_tags, "record_length"
    )


def map_fields(
    records: DataFrame,
    rules: ConversionRules,
    file_date: date,
    passthrough: Sequence[str] = RECORD_KEY,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Select the `passthrough` columns and all target fields, or just those listed in `only`.

    Counter fields hold filler unless the records are numbered. Expressions in `passthrough` may reference
    `_has_<tag>`, which flags whether an order has that target segment.
    """
    read_field = make_source_reader(records)
    generated = {
        FILE_DATE: literal(f"{file_date:%Y%m%d}"),
        RECORD_LENGTH: "string(record_length)",
    }
    counters = {
        keyword: column
        for keyword, column in COUNTERS.items()
        if column in records.columns
    }

    def build_field_expr(rule: FieldRule) -> str:
        if rule.name == TARGET_TAG_FIELD:
            return pad_value(literal(rule.tag), rule)
        if rule.keyword in counters:
            return format_counter(counters[rule.keyword], rule.width)
        if rule.keyword in generated:
            return pad_value(generated[rule.keyword], rule)
        if rule.sources:
            return pad_value(
                f"coalesce({comma_join(candidate_values(rule, rules.layout, read_field))}, '')",
                rule,
            )
        return literal(("0" if rule.numeric else " ") * rule.width)

    def has_value(tags: list[str]) -> str:
        return any_of(
            f"{read_field(field)} IS NOT NULL"
            for field in rules.layout.fields
            if field.tag in tags
        )

    selected_rules = [
        rule
        for address, rule in rules.targets.items()
        if only is None or address in only
    ]
    field_exprs = {
        rule.column: f"if(_has_{rule.tag}, {build_field_expr(rule)}, NULL)"
        for rule in selected_rules
    }
    if _has_chain_columns(records):
        with_length_df = _with_record_length(
            with_segments(records, source_tags(rules)), rules, has_picked
        )
    else:
        with_length_df = _with_record_length(records, rules, has_value)
    return with_length_df.selectExpr(*passthrough, *alias_columns(field_exprs))


def make_source_reader(records: DataFrame) -> Callable[[Field], str]:
    """Return the function that builds the SQL for a source field in `map_fields` and its passthrough expressions.

    For wide rows, a field without a matching column evaluates to null.
    """
    column_names = set(records.columns)

    def column_value(field: Field) -> str:
        return quoted(field.column) if field.column in column_names else NULL_TEXT

    return field_value if _has_chain_columns(records) else column_value


def target_value(rules: ConversionRules, address: str) -> str:
    """Return SQL for target field `tag.field` of a mapped order, or a SQL null if the mapping does not produce it."""
    return (
        quoted(rules.targets[address].column) if address in rules.targets else NULL_TEXT
    )


def overwrite_fields(
    orders: DataFrame, rules: ConversionRules, values: Mapping[str, str]
) -> DataFrame:
    """Overwrite target fields, addressed as `tag.field`, with new values. Fields of absent segments stay null."""
    updates = {
        rule.column: expr(
            f"if({quoted(rule.column)} IS NULL, NULL, {pad_value(value, rule)})"
        )
        for address, value in values.items()
        if (rule := rules.targets.get(address))
    }
    return orders.withColumns(updates) if updates else orders


def enforce_codes(orders: DataFrame, rules: ConversionRules) -> DataFrame:
    """Replace each value that is not in its code table with the first code of that table."""
    updates = {
        rule.column: expr(f"if({is_invalid}, {default}, {quoted(rule.column)})")
        for rule, is_invalid, default in _build_code_checks(rules)
        if rule.column in orders.columns
    }
    return orders.withColumns(updates) if updates else orders


def list_code_repairs(
    orders: DataFrame, rules: ConversionRules, key_cols: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return one row per value that `enforce_codes` replaces, with the old and new value."""
    repair_exprs = [
        f"if({is_invalid}, struct({literal(rule.tag)} AS tag, {literal(rule.name)} AS field, "
        f"{quoted(rule.column)} AS old_value, {default} AS new_value), NULL)"
        for rule, is_invalid, default in _build_code_checks(rules)
    ]
    repair_type = (
        "STRUCT<tag: STRING, field: STRING, old_value: STRING, new_value: STRING>"
    )
    return (
        orders.selectExpr(
            *key_cols,
            f"explode(CAST(array({comma_join(repair_exprs)}) AS ARRAY<{repair_type}>)) AS repair",
        )
        .filter("repair IS NOT NULL")
        .selectExpr(*key_cols, "repair.*")
    )


def explode_mapped_segments(orders: DataFrame, rules: ConversionRules) -> DataFrame:
    """Unpivot mapped orders to one row per target segment, with its `tag` and `segment_text`."""
    segment_exprs = {
        tag: f"concat({comma_join(quoted(rule.column) for rule in rules.targets.values() if rule.tag == tag)})"
        for tag in rules.triggers
    }
    stack_args = comma_join(f"{literal(tag)}, {quoted(tag)}" for tag in segment_exprs)
    return (
        orders.selectExpr(*RECORD_KEY, *alias_columns(segment_exprs))
        .selectExpr(
            *RECORD_KEY,
            f"stack({len(segment_exprs)}, {stack_args}) AS (tag, segment_text)",
        )
        .filter("segment_text IS NOT NULL")
    )


def _has_chain_columns(records: DataFrame) -> bool:
    return set(CHAIN_COLUMNS) <= set(records.columns)


def _with_record_length(
    records: DataFrame, rules: ConversionRules, has_source: Callable[[list[str]], str]
) -> DataFrame:
    """Add `_has_<tag>` for each target tag, and the `record_length` of the order line including its terminator."""
    presence_flags = {
        f"_has_{tag}": has_source(tags) for tag, tags in rules.triggers.items()
    }
    widths = [
        f"if(_has_{tag}, {rules.mapping.layout.segment(tag).width}, 0)"
        for tag in rules.triggers
    ]
    length_expr = " + ".join([str(len(TERMINATOR)), *widths])
    # Use two projections. In a single one the sum would inline every flag, and Spark would infer a constraint
    # for each subset of them.
    return records.selectExpr("*", *alias_columns(presence_flags)).selectExpr(
        "*", f"{length_expr} AS record_length"
    )


def _build_code_checks(rules: ConversionRules) -> list[tuple[FieldRule, str, str]]:
    """Return `(rule, invalid-value predicate, padded default)` for each target field that has a code table."""
    return [
        (
            rule,
            f"NOT {is_in(quoted(rule.column), codes)}",
            pad_value(literal(codes[0]), rule),
        )
        for address, codes in rules.codes.codes.items()
        if (rule := rules.targets.get(address))
    ]
