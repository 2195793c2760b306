"""Validate delivered files for internal consistency, and reconcile them with the crosswalk and the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import OPENING_TAG, Layout, Span
from ordermill.config.mapping import FieldMapping
from ordermill.config.options import ConversionRules, DeliveryOptions
from ordermill.functions.dates import parse_date, utc_day
from ordermill.functions.fields import field_value
from ordermill.functions.numbers import parse_number_if_matches
from ordermill.functions.sql import comma_join, literal, alias_columns
from ordermill.operators.decoding import RECORD_KEY, split_lines
from ordermill.operators.deliveries import (
    IS_HEADER,
    IS_ORDER,
    IS_TRAILER,
    LINE_KEY,
    SEQUENCE_FIELD,
    TOTAL_FIELD,
    parse_lines,
    parse_orders,
)
from ordermill.operators.envelope import ENVELOPE_WIDTH, TRAILER_ORDERS, TRAILER_TOTAL
from ordermill.operators.mapping import (
    list_code_repairs,
    enforce_codes,
    map_fields,
    source_tags,
    target_value,
)
from ordermill.operators.masking import get_randomized_fields
from ordermill.operators.ordering import previous_values
from ordermill.operators.records import (
    AMOUNT,
    PENSION_FIELDS,
    RECORD_ORDER,
    build_record_chains,
    extract_record_fields,
    with_segments,
)
from ordermill.operators.skew import lookup_join, salted_join
from ordermill.sources.scratch import checkpointed


def _trailer_value(span: Span) -> str:
    """Return a SQL aggregate that extracts a number from a delivery's trailer, or null if it cannot be parsed."""
    number = parse_number_if_matches(
        f"substr(line, {span.start + 1}, {span.width})", " *-?[0-9]+"
    )
    return f"max({number}) FILTER (WHERE {IS_TRAILER})"


def build_delivery_digests(lines: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return each delivery's order count, stated total, header, trailer and last order line."""
    return lines.groupBy(*group_columns).agg(
        expr(f"count_if({IS_ORDER}) AS orders"),
        expr(f"{_trailer_value(TRAILER_TOTAL)} AS total"),
        expr("min_by(line, line_no) AS header_line"),
        expr("max_by(line, line_no) AS trailer_line"),
        expr(f"max_by(line, line_no) FILTER (WHERE {IS_ORDER}) AS last_line"),
    )


def validate_deliveries(lines: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Check that each export has a valid header and trailer, and that the trailer matches the order lines."""

    def has_single_valid_line(is_line_type: str, position_agg: str) -> str:
        is_valid = f"{is_line_type} AND length(line) = {ENVELOPE_WIDTH}"
        return f"count_if({is_line_type}) = 1 AND {position_agg}(line_no) <=> {position_agg}(line_no) FILTER (WHERE {is_valid})"

    export_stats = (
        parse_lines(lines, mapping)
        .groupBy("export_id")
        .agg(
            expr(f"{has_single_valid_line(IS_HEADER, 'min')} AS header_ok"),
            expr(f"{has_single_valid_line(IS_TRAILER, 'max')} AS trailer_ok"),
            expr(f"count_if({IS_ORDER}) AS orders"),
            expr(f"sum(if({IS_ORDER}, amount, 0)) AS total"),
            expr(f"count_if({IS_ORDER} AND NOT well_formed) AS malformed"),
            expr(
                f"if({has_single_valid_line(IS_TRAILER, 'max')}, {_trailer_value(TRAILER_ORDERS)}, NULL) AS stated_orders"
            ),
            expr(
                f"if({has_single_valid_line(IS_TRAILER, 'max')}, {_trailer_value(TRAILER_TOTAL)}, NULL) AS stated_total"
            ),
        )
    )
    return export_stats.selectExpr(
        "*",
        "header_ok AND malformed = 0 AND stated_orders <=> orders AND stated_total <=> total AS accepted",
    )


def find_line_errors(lines: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Find order lines whose stated length is wrong or whose counters do not follow from the previous line."""
    sequence_modulus, total_modulus = (
        10 ** mapping.layout.field(address).width
        for address in (SEQUENCE_FIELD, TOTAL_FIELD)
    )
    orders = parse_orders(lines, mapping).selectExpr(
        *LINE_KEY,
        "seq",
        "running_total",
        "stated_length",
        "amount",
        "length(line) AS length",
    )
    checks = f"""stack(3,
        'length', bigint(stated_length), bigint(length), bigint(NULL),
        'sequence', seq, if(before IS NULL, 0, before.seq) + 1, {sequence_modulus}L,
        'total', running_total, if(before IS NULL, 0, before.running_total) + amount, {total_modulus}L)"""
    return (
        previous_values(
            orders, ["export_id"], ["line_no"], before="struct(seq, running_total)"
        )
        .selectExpr(*LINE_KEY, f"{checks} AS (fault, stated, expected, wrap)")
        .filter(
            "expected IS NOT NULL AND (stated = expected OR (stated - expected) % wrap = 0) IS NOT TRUE"
        )
        .drop("wrap")
    )


def find_invalid_codes(lines: DataFrame, rules: ConversionRules) -> DataFrame:
    """Return the delivered values that the current code tables do not allow, with the default that would apply."""
    coded_fields = [
        rules.mapping.layout.field(address)
        for address in rules.targets
        if address in rules.codes.codes
    ]
    full_width_values = {
        f.column: f"if(length({field_value(f)}) = {f.width}, {field_value(f)}, NULL)"
        for f in coded_fields
    }
    chains = split_lines(lines.filter(IS_ORDER), rules.mapping.layout)
    orders = with_segments(
        chains, sorted({field.tag for field in coded_fields})
    ).selectExpr(*LINE_KEY, *alias_columns(full_width_values))
    return list_code_repairs(orders, rules, LINE_KEY).withColumnsRenamed(
        {"old_value": "code", "new_value": "default_code"}
    )


def reconcile_crosswalk(
    crosswalk: DataFrame, lines: DataFrame, mapping: FieldMapping
) -> DataFrame:
    """Compare crosswalk entries with order lines by sequence number, for exports present in both inputs."""
    entries = crosswalk.selectExpr(
        "export_id",
        "seq",
        "true AS is_entry",
        "array(panr_new, prnr_new, voat) AS keys",
    )
    orders = parse_orders(lines, mapping).selectExpr(
        "export_id", "seq", "false AS is_entry", "array(panr, prnr, voat) AS keys"
    )
    outcome = """CASE
        WHEN entry_count = 0 THEN 'no_entry'
        WHEN line_count = 0 THEN 'no_line'
        WHEN entry_count > 1 OR line_count > 1 THEN 'repeated'
        WHEN keys_differ THEN 'differs'
        ELSE 'agrees' END"""
    comparison = (
        entries.unionByName(orders)
        .groupBy("export_id", "seq")
        .agg(
            expr("count_if(is_entry) AS entry_count"),
            expr("count_if(NOT is_entry AND seq IS NOT NULL) AS line_count"),
            expr("min(keys) != max(keys) AS keys_differ"),
        )
        .filter("entry_count + line_count > 0")
        .selectExpr(
            "export_id", "seq", "entry_count", "line_count", f"{outcome} AS outcome"
        )
    )
    common_exports = (
        crosswalk.select("export_id")
        .distinct()
        .join(lines.select("export_id").distinct(), "export_id")
    )
    return lookup_join(comparison, common_exports, ["export_id"], ["seq"], "left_semi")


def trace_orders(
    crosswalk: DataFrame,
    lines: DataFrame,
    runs: DataFrame,
    segments: DataFrame,
    layout: Layout,
) -> DataFrame:
    """Match each crosswalk entry to the most recently loaded record with its old key, as of the export date.

    The as-of join unions records and entries into one timeline per pension, so each entry matches at most one record.
    """
    file_date = parse_date(
        "concat('20', substr(line, 28, 2), substr(line, 26, 2), substr(line, 24, 2))"
    )
    export_dates = (
        lines.filter(IS_HEADER)
        .groupBy("export_id")
        .agg(expr(f"min_by({file_date}, line_no) AS day"))
    )
    entries = lookup_join(
        crosswalk, export_dates, ["export_id"], ["entry_id"], "left"
    ).selectExpr("panr_old AS panr", "prnr_old AS prnr", "day", "entry_id", "export_id")
    stored_records = extract_record_fields(
        segments, layout, **PENSION_FIELDS, amount=AMOUNT
    )
    records = lookup_join(
        stored_records, runs.select("run_id", "loaded_at"), ["run_id"], ["ds_id"]
    ).selectExpr("*", f"{utc_day('loaded_at')} AS day")
    # Nulls sort first: a day's records come before its entries, and entries without a day before all records.
    timeline = previous_values(
        entries.unionByName(records, allowMissingColumns=True),
        list(PENSION_FIELDS),
        ["day", "entry_id", "loaded_at", *RECORD_KEY],
        source="if(entry_id IS NULL, struct(run_id, ds_id, amount), NULL)",
    )
    return timeline.filter("entry_id IS NOT NULL").selectExpr(
        "entry_id", "export_id", "day AS export_date", "source.*"
    )


def find_drifted_fields(
    lines: DataFrame, crosswalk: DataFrame, segments: DataFrame, rules: ConversionRules
) -> DataFrame:
    """Find the fields where well-formed order lines differ from a fresh conversion of their latest stored record.

    Each line is joined to that record on the old keys and order type of its first crosswalk entry. Fields regenerated
    for every delivery are not compared. Only records referenced by a line are assembled and mapped, once each.
    """
    target_layout = rules.mapping.layout
    source_key = [*PENSION_FIELDS, "voat"]
    entries = (
        crosswalk.groupBy("export_id", "seq")
        .agg(
            expr(
                "min_by(struct(panr_old AS panr, prnr_old AS prnr, voat), entry_id) AS old"
            )
        )
        .select("export_id", "seq", "old.*")
    )
    # Checkpoint before filtering on parsed values, or predicate pushdown would repeat the parsing.
    parsed_orders = checkpointed(
        parse_orders(lines, rules.mapping).select(
            *LINE_KEY, "seq", "well_formed", "line"
        )
    )
    matched_orders = checkpointed(
        salted_join(
            parsed_orders.filter("well_formed"),
            entries,
            ["export_id", "seq"],
            ["line_no"],
        )
    )
    source_records = checkpointed(
        extract_record_fields(segments, rules.layout, **PENSION_FIELDS, voat="FT.voat")
        .groupBy(*source_key)
        .agg(expr(f"max({RECORD_ORDER}) AS latest"))
        .join(matched_orders.select(*source_key).distinct(), source_key, "left_semi")
        .select(*source_key, "latest.*")
    )

    regenerated_addresses = {
        "61.zahlbeginnZLBE",
        *(field.address for field in get_randomized_fields(rules.mapping)),
    }
    compared_fields = [
        field
        for field in target_layout.fields
        if field.tag != OPENING_TAG and field.address not in regenerated_addresses
    ]
    chains = build_record_chains(
        lookup_join(segments, source_records, RECORD_KEY, [], "left_semi"),
        source_tags(rules),
    )
    mapped_records = map_fields(
        chains,
        rules,
        DeliveryOptions().file_date,
        only=[field.address for field in compared_fields],
    )
    current_values = f"array({comma_join(target_value(rules, field.address) for field in compared_fields)}) AS current"
    current_records = (
        enforce_codes(mapped_records, rules)
        .selectExpr(*RECORD_KEY, current_values)
        .join(source_records, list(RECORD_KEY))
    )

    comparison = with_segments(
        split_lines(
            salted_join(matched_orders, current_records, source_key, LINE_KEY),
            target_layout,
        ),
        target_layout.tags,
    )
    tags, names = (
        f"array({comma_join(map(literal, values))})"
        for values in zip(*((f.tag, f.name) for f in compared_fields))
    )
    difference = f"struct({tags}[i] AS tag, {names}[i] AS field, value AS delivered_value, current[i] AS current_value)"
    delivered_values = f"array({comma_join(map(field_value, compared_fields))})"
    differences = f"transform({delivered_values}, (value, i) -> if(value <=> current[i], NULL, {difference}))"
    return comparison.selectExpr(
        *LINE_KEY, f"inline(array_compact({differences}))", *RECORD_KEY
    )
