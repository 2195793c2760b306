"""Parse and post-process delivered lines using the target layout."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import OPENING_TAG, Field
from ordermill.config.mapping import TERMINATOR, FieldMapping
from ordermill.config.options import DeliveryOptions, Step
from ordermill.functions.fields import field_value, record_amount
from ordermill.functions.keys import normalize_pension_key
from ordermill.functions.numbers import parse_signed_number
from ordermill.functions.sql import literal, quoted, case_when
from ordermill.functions.text import blank_filled, is_blank
from ordermill.operators.decoding import split_lines, with_decode_errors
from ordermill.operators.envelope import (
    HEADER_MARK,
    TRAILER_MARK,
    TRAILER_TOTAL,
    trailer_line,
)
from ordermill.operators.mapping import format_counter
from ordermill.operators.masking import get_randomized_fields
from ordermill.operators.ordering import running_sums
from ordermill.operators.records import (
    REFERENCED_PENSION_FIELDS,
    PENSION_FIELDS,
    with_segments,
)
from ordermill.operators.skew import salted_join
from ordermill.sources.scratch import checkpointed

LINE_KEY = ("export_id", "line_no")

# The target fields that hold an order line's sequence number, running total and length.
SEQUENCE_FIELD = "FT.laufendeNummerZL"
TOTAL_FIELD = "FT.beitragssummeBTSU"
LENGTH_FIELD = "FT.gesamtlaengeSL"

IS_HEADER = f"startswith(line, '{HEADER_MARK}')"
IS_TRAILER = f"startswith(line, '{TRAILER_MARK}')"
IS_ORDER = f"NOT ({IS_HEADER} OR {IS_TRAILER})"


def parse_lines(lines: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Parse each line as an order line and add its typed columns. Truncated or malformed numbers become null."""
    layout = mapping.layout
    surname_field = layout.field("11.zunameZUNAME")
    tags = {
        OPENING_TAG,
        surname_field.tag,
        *(field.tag for field in layout.amount_fields),
    }
    return with_decode_errors(
        with_segments(split_lines(lines, layout), sorted(tags)), layout
    ).selectExpr(
        *map(quoted, lines.columns),
        "concat_ws(',', tags) AS tag_list",
        f"rest = {literal(TERMINATOR)} AS well_formed",
        f"{_parse_integer(layout.field(SEQUENCE_FIELD))} AS seq",
        f"{_parse_integer(layout.field(TOTAL_FIELD))} AS running_total",
        f"int({_parse_integer(layout.field(LENGTH_FIELD))}) AS stated_length",
        *(
            f"{field_value(layout.field(f'FT.{name}'))} AS {name}"
            for name in ("voat", "panr", "prnr")
        ),
        f"{field_value(surname_field)} AS surname",
        f"{record_amount(layout)} AS amount",
    )


def parse_orders(lines: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Apply `parse_lines` to the order lines, filtering out headers and trailers."""
    return parse_lines(lines.filter(IS_ORDER), mapping)


def recompute_line_counters(lines: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Recompute the counters in edited deliveries and flag each modified `line` as `changed`.

    Order lines get the correct sequence number, running total and length. Trailers get the count and total of the
    preceding order lines. No lines are added or removed, and lines too short to hold their counters are unchanged.
    """
    layout = mapping.layout
    parsed_df = parse_lines(lines, mapping).select(*LINE_KEY, "line", "amount")
    cumulative_df = running_sums(
        parsed_df,
        ["export_id"],
        ["line_no"],
        orders=f"int({IS_ORDER})",
        total=f"if({IS_ORDER}, amount, 0)",
    )
    order_expr = "line"
    for address, counter in (
        (SEQUENCE_FIELD, "orders"),
        (TOTAL_FIELD, "total"),
        (LENGTH_FIELD, "length(line)"),
    ):
        field = layout.field(address)
        order_expr = f"overlay({order_expr}, {format_counter(counter, field.width)}, {field.start + 1})"
    counters_end = TRAILER_TOTAL.start + TRAILER_TOTAL.width
    line_expr = f"""CASE
        WHEN {IS_ORDER} AND length(line) >= {layout.segment(OPENING_TAG).width} THEN {order_expr}
        WHEN {IS_TRAILER} AND length(line) >= {counters_end}
            THEN overlay(line, left({trailer_line(DeliveryOptions())}, {counters_end}), 1)
        ELSE line END"""
    return cumulative_df.selectExpr("*", f"{line_expr} AS recounted").selectExpr(
        *LINE_KEY, "recounted AS line", "recounted != line AS changed"
    )


def with_masked_notes(
    lines: DataFrame, mapping: FieldMapping, pseudonyms: DataFrame
) -> DataFrame:
    """Replace real pension numbers in cessation notes with their pseudonyms, matching case-insensitively.

    All other characters are preserved. `masked_notes` counts the replacements per line. `needs_review` flags order
    lines that cannot be parsed up to their terminator, since the unparsed remainder may contain an unmasked note.
    """
    layout = mapping.layout
    panr, prnr = map(layout.field, REFERENCED_PENSION_FIELDS.values())
    split_df = checkpointed(
        with_decode_errors(split_lines(lines, layout), layout).selectExpr(
            *LINE_KEY,
            "raws",
            "tags",
            "rest",
            f"{IS_ORDER} AND rest != {literal(TERMINATOR)} AS needs_review",
        )
    )
    referenced_key = normalize_pension_key(
        field_value(panr, "segment.raws"), field_value(prnr, "segment.raws")
    )
    notes = (
        split_df.selectExpr(
            *LINE_KEY, "posexplode(arrays_zip(tags, raws)) AS (place, segment)"
        )
        .filter(f"segment.tags = {literal(prnr.tag)}")
        .selectExpr(*LINE_KEY, "place", f"{referenced_key} AS pension")
    )
    valid_pseudonyms = pseudonyms.filter(
        f"length(prnr) = {prnr.width} AND NOT {is_blank('prnr')}"
    )
    join_key = expr(f"{normalize_pension_key(*PENSION_FIELDS)} AS pension")
    lookup_df = valid_pseudonyms.groupBy(join_key).agg(expr("min(pseudonym) AS new"))
    replacements = (
        salted_join(notes, lookup_df, ["pension"], LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(place, {blank_filled('new', prnr.width)}))) AS by_place"
            )
        )
    )
    masked_segment = f"coalesce(overlay(raw, try_element_at(by_place, place), {prnr.start + 1}), raw)"
    return split_df.join(replacements, list(LINE_KEY), "left").selectExpr(
        *LINE_KEY,
        f"concat_ws('', transform(raws, (raw, place) -> {masked_segment}), rest) AS line",
        "if(by_place IS NULL, 0, size(by_place)) AS masked_notes",
        "needs_review",
    )


def with_redacted_line(
    lines: DataFrame, mapping: FieldMapping, steps: Step = Step.ALL
) -> DataFrame:
    """Add `line_starred`, with randomized values redacted by `*`, so deliveries can be compared across seeds."""
    redacted_by_tag: dict[str, str] = {}
    for field in get_randomized_fields(mapping, steps):
        segment = redacted_by_tag.get(field.tag, "piece")
        mask = f"repeat('*', length({field_value(field, 'piece')}))"
        redacted_by_tag[field.tag] = f"overlay({segment}, {mask}, {field.start + 1})"
    segments = f"zip_with(raws, tags, (piece, piece_tag) -> {case_when('piece_tag', redacted_by_tag, 'piece')})"
    return with_decode_errors(
        split_lines(lines, mapping.layout), mapping.layout
    ).selectExpr(
        *map(quoted, lines.columns),
        f"if({IS_ORDER}, concat_ws('', {segments}, rest), line) AS line_starred",
    )


def _parse_integer(field: Field) -> str:
    value = field_value(field)
    return f"if(length({value}) = {field.width}, {parse_signed_number(value)}, NULL)"
