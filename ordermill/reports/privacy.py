"""Privacy reports on data leaks and re-identification risk in masked deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ordermill.config.addresses import PARTIES, STREET_SPANS, TOWN_SPANS
from ordermill.config.layout import Layout, Span
from ordermill.config.lookups import IBAN_FIELD, AddressPool, CodeTables
from ordermill.config.mapping import FieldMapping
from ordermill.functions.fields import segment_text
from ordermill.functions.sql import comma_join, literal
from ordermill.operators.decoding import split_lines
from ordermill.operators.deliveries import IS_ORDER, LINE_KEY
from ordermill.operators.records import (
    REFERENCED_PENSION_FIELDS,
    PENSION_FIELDS,
    has_note,
    extract_line_fields,
    extract_record_fields,
    with_segments,
)
from ordermill.operators.skew import salted_join
from ordermill.sources.scratch import checkpointed
from ordermill.sources.tables import create_local_df

_IDENTITY_FIELDS = ("surname", "first_name", "born")


def rekey_collisions(crosswalk: DataFrame) -> DataFrame:
    """Find new keys that map to more than one old key, and flag collisions within a single export."""
    return (
        crosswalk.dropna(subset=["panr_old", "prnr_old", "panr_new", "prnr_new"])
        .groupBy("panr_new", "prnr_new")
        .agg(
            expr("count(DISTINCT panr_old, prnr_old) AS old_keys"),
            expr("count(DISTINCT export_id) AS exports"),
            expr("count(*) AS entries"),
            expr("min(entry_id) AS first_entry_id"),
            expr(
                "count(DISTINCT export_id, panr_old, prnr_old) > count(DISTINCT export_id) AS within_export"
            ),
        )
        .filter("old_keys > 1")
    )


def find_masking_leaks(
    lines: DataFrame, mapping: FieldMapping, codes: CodeTables, pool: AddressPool
) -> DataFrame:
    """Find delivered accounts, towns and streets that are not in the masking pools. Truncated segments are skipped."""
    iban = mapping.layout.field(IBAN_FIELD)
    postcode = TOWN_SPANS["postcode"]
    town = TOWN_SPANS["town"]
    street = STREET_SPANS["street"]
    spans = {
        "iban": iban,
        "town": Span(postcode.start, postcode.width + town.width),
        "street": street,
    }
    kind_by_tag = {
        iban.tag: "iban",
        **{p.town_tag: "town" for p in PARTIES},
        **{p.street_tag: "street" for p in PARTIES},
    }
    kind_by_tag = {
        tag: kind for tag, kind in kind_by_tag.items() if tag in mapping.layout.tags
    }
    allowed_values = [
        *(("iban", account) for account in ("", *codes.iban_pool)),
        *(
            ("town", f"{a.postcode:{postcode.width}.{postcode.width}}{a.town}")
            for a in pool.addresses
        ),
        *(("street", address.street) for address in pool.addresses),
    ]
    allowlist = create_local_df(
        lines.sparkSession,
        [
            (kind, text[: spans[kind].width].rstrip(" "))
            for kind, text in allowed_values
        ],
        "leak_kind string, leaked_text string",
    )
    stack_args = comma_join(
        f"{literal(tag)}, '{kind}', if(length({segment_text(tag)}) = {mapping.layout.segment(tag).width}, "
        f"rtrim(substr({segment_text(tag)}, {spans[kind].start + 1}, {spans[kind].width})), NULL)"
        for tag, kind in kind_by_tag.items()
    )
    # Safe to broadcast: the pools come from configuration and were size-checked on load.
    return (
        with_segments(split_lines(lines.filter(IS_ORDER), mapping.layout), kind_by_tag)
        .selectExpr(
            *LINE_KEY,
            f"stack({len(kind_by_tag)}, {stack_args}) AS (tag, leak_kind, leaked_text)",
        )
        .filter("leaked_text IS NOT NULL")
        .join(broadcast(allowlist), ["leak_kind", "leaked_text"], "left_anti")
        .select(*LINE_KEY, "tag", "leak_kind", "leaked_text")
    )


def find_unmasked_notes(
    lines: DataFrame, mapping: FieldMapping, segments: DataFrame, layout: Layout
) -> DataFrame:
    """Find order lines whose cessation note still references a stored pension.

    Rekeying replaces only the order's own key, not the key in its note.
    """
    notes = extract_line_fields(
        lines.filter(IS_ORDER), mapping.layout, **REFERENCED_PENSION_FIELDS
    ).filter(has_note(mapping.layout))
    stored_records = extract_record_fields(
        segments,
        layout,
        **dict(zip(REFERENCED_PENSION_FIELDS, PENSION_FIELDS.values())),
    )
    pension_keys = stored_records.select(*REFERENCED_PENSION_FIELDS).distinct()
    unmasked_notes = salted_join(
        checkpointed(notes),
        pension_keys,
        list(REFERENCED_PENSION_FIELDS),
        LINE_KEY,
        "left_semi",
    )
    return unmasked_notes.select(*LINE_KEY, *REFERENCED_PENSION_FIELDS)


def reidentification_risk(
    lines: DataFrame, mapping: FieldMapping, segments: DataFrame, layout: Layout
) -> DataFrame:
    """Count, per export, the orders whose name and birth date match exactly one stored pension or several."""
    delivered_fields = (
        "11.zunameZUNAME",
        "11.vornameVORNAME",
        "12.geburtsdatumBerechtigterGBDTBC",
    )
    surname_width = mapping.layout.field(delivered_fields[0]).width
    pensions_per_identity = (
        extract_record_fields(
            segments,
            layout,
            **PENSION_FIELDS,
            surname="11.zuname",
            first_name="11.vorname",
            born="12.gebdat",
        )
        .selectExpr(
            *PENSION_FIELDS,
            f"rtrim(substr(surname, 1, {surname_width})) AS surname",
            "rtrim(first_name) AS first_name",
            "replace(born, ' ', '0') AS born",
        )
        .groupBy(*_IDENTITY_FIELDS)
        .agg(expr("count(DISTINCT panr, prnr) AS candidates"))
    )
    orders_per_identity = checkpointed(
        extract_line_fields(
            lines.filter(IS_ORDER),
            mapping.layout,
            **dict(zip(_IDENTITY_FIELDS, delivered_fields)),
        )
        .selectExpr(
            "export_id",
            "nullif(rtrim(surname), '') AS surname",
            "rtrim(first_name) AS first_name",
            "born",
        )
        .groupBy("export_id", *_IDENTITY_FIELDS)
        .count()
    )
    return (
        salted_join(
            orders_per_identity,
            pensions_per_identity,
            _IDENTITY_FIELDS,
            ["export_id"],
            "left",
        )
        .groupBy("export_id")
        .agg(
            expr("sum(count) AS orders"),
            expr(
                "sum(if(surname IS NOT NULL AND born IS NOT NULL, count, 0)) AS with_identity"
            ),
            expr("sum(if(candidates = 1, count, 0)) AS traced"),
            expr("sum(if(candidates > 1, count, 0)) AS ambiguous"),
        )
        .selectExpr("*", "traced / orders AS traced_share")
    )
