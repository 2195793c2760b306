"""Reports on pension history and on relationships between pensions.

Placeholder pensions and collective accounts can cause heavy data skew, so these reports never process all records
of one pension in a single task, or self-join the pensions that share an account.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import OPENING_TAG, Layout
from ordermill.config.lookups import IBAN_FIELD, CarrierRegistry
from ordermill.functions.dates import parse_date
from ordermill.functions.fields import field_value
from ordermill.functions.keys import normalize_iban
from ordermill.functions.sql import comma_join, alias_columns, is_in
from ordermill.functions.text import ascii_lower, is_blank
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.graphs import find_chain_roots, connected_components
from ordermill.operators.ordering import Sliced, previous_values
from ordermill.operators.records import (
    REFERENCED_PENSION_FIELDS,
    PENSION_FIELDS,
    RECORD_ORDER,
    explode_field_values,
    has_note,
    get_last_segments,
    extract_record_fields,
)
from ordermill.operators.similarity import find_fuzzy_matches
from ordermill.operators.skew import salted_join
from ordermill.sources.scratch import checkpointed

_OWN_KEY = "concat(panr, prnr)"
_NAMED_KEY = "concat(named_panr, named_prnr)"


def account_history(segments: DataFrame, layout: Layout) -> DataFrame:
    """Build each pension's SCD Type 2 account history by order date. Reverting to an account starts a new version."""
    pension_cols = list(PENSION_FIELDS)
    order_cols = ["ordered_on", *RECORD_KEY]
    orders = (
        extract_record_fields(
            segments, layout, **PENSION_FIELDS, datum="FT.datum", iban=IBAN_FIELD
        )
        .filter(
            f"length(iban) = {layout.field(IBAN_FIELD).width} AND NOT {is_blank('iban')}"
        )
        .selectExpr(
            *RECORD_KEY,
            *pension_cols,
            f"{parse_date('datum')} AS ordered_on",
            f"{normalize_iban('iban')} AS iban",
        )
        .filter("ordered_on IS NOT NULL")
    )
    with_previous = Sliced.cut(orders, pension_cols, order_cols).previous_values(
        iban_before="iban"
    )
    versioned = with_previous.running_sums(
        version_no="int(iban IS DISTINCT FROM iban_before)"
    ).result()
    # An order that opens a new version also closes the previous one, so emit a row for each.
    closes_expr = (
        "explode(if(iban != iban_before, array(false, true), array(false))) AS closes"
    )
    return (
        versioned.selectExpr("*", closes_expr)
        .groupBy(*pension_cols, expr("version_no - int(closes) AS version_no"))
        .agg(
            expr("min(iban) FILTER (WHERE NOT closes) AS iban"),
            expr("min(ordered_on) AS valid_from"),
            expr("min(ordered_on) FILTER (WHERE closes) AS valid_to"),
            expr("count_if(NOT closes) AS orders"),
        )
    )


def field_changes(segments: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per field that changed since the pension's previous record containing the same segment."""
    pension_exprs = alias_columns(
        {
            name: field_value(layout.field(address))
            for name, address in PENSION_FIELDS.items()
        }
    )
    current = get_last_segments(segments, set(layout.tags) - {OPENING_TAG}).selectExpr(
        *pension_exprs, "tag", *RECORD_KEY, "raw"
    )
    with_previous = previous_values(
        current,
        [*PENSION_FIELDS, "tag"],
        RECORD_KEY,
        before=f"struct({comma_join(RECORD_KEY)}, raw)",
    )
    return (
        explode_field_values(
            with_previous.filter("raw != before.raw"), layout.business_fields
        )
        .selectExpr(
            *RECORD_KEY,
            "tag",
            "field",
            "before.run_id AS previous_run_id",
            "before.ds_id AS previous_ds_id",
            "substr(before.raw, start + 1, width) AS old_value",
            "value AS new_value",
        )
        .filter("old_value != new_value")
    )


def find_cessation_note_violations(
    segments: DataFrame, layout: Layout, carriers: CarrierRegistry
) -> DataFrame:
    """Return one row per cessation note and violation.

    A note is invalid if it references its own pension, an unknown pension, a locked PANR other than its own, or a
    pension that is referenced by more than one pension (contested).
    """
    records = checkpointed(
        extract_record_fields(
            segments, layout, **PENSION_FIELDS, **REFERENCED_PENSION_FIELDS
        )
    )
    notes = records.filter(has_note(layout))
    referenced_pensions = (
        notes.selectExpr(*REFERENCED_PENSION_FIELDS, f"{_OWN_KEY} AS named_by")
        .unionByName(
            records.selectExpr(
                "panr AS named_panr", "prnr AS named_prnr", "NULL AS named_by"
            )
        )
        .groupBy(*REFERENCED_PENSION_FIELDS)
        .agg(
            expr("bool_or(named_by IS NULL) AS is_stored"),
            expr("min(named_by) != max(named_by) AS contested"),
        )
        .filter("contested IS NOT NULL")
    )
    violation_conditions = {
        "self": "named_panr = panr AND named_prnr = prnr",
        "unknown_pension": "NOT is_stored",
        "locked_panr": f"named_panr != panr AND {is_in('named_panr', carriers.locked_panrs)}",
        "contested": "contested",
    }
    stack_args = comma_join(
        f"'{violation}', {condition}"
        for violation, condition in violation_conditions.items()
    )
    return (
        salted_join(
            notes, referenced_pensions, list(REFERENCED_PENSION_FIELDS), RECORD_KEY
        )
        .selectExpr(
            "*",
            f"stack({len(violation_conditions)}, {stack_args}) AS (problem, applies)",
        )
        .filter("applies")
        .select(*RECORD_KEY, "problem", *REFERENCED_PENSION_FIELDS)
    )


def find_similar_payees(
    segments: DataFrame, layout: Layout, max_edits: int = 2
) -> DataFrame:
    """Find pension pairs with the same birth date and first name, and a surname edit distance of up to `max_edits`."""
    blocking_cols = ["gebdat", "first_name"]
    payees = checkpointed(
        extract_record_fields(
            segments,
            layout,
            **PENSION_FIELDS,
            surname="11.zuname",
            first_name="11.vorname",
            gebdat="12.gebdat",
        )
        .filter("surname IS NOT NULL AND gebdat IS NOT NULL")
        .groupBy(expr(f"{_OWN_KEY} AS pension"))
        .agg(
            expr(
                f"max_by(struct(surname, first_name, gebdat), {RECORD_ORDER}) AS latest"
            )
        )
        .selectExpr(
            "pension",
            "latest.gebdat",
            f"{ascii_lower('trim(latest.first_name)')} AS first_name",
            f"{ascii_lower('trim(latest.surname)')} AS text",
        )
        .filter(
            f"text != '' AND first_name != '' AND {parse_date('gebdat')} IS NOT NULL"
        )
    )
    exact_matches = payees.groupBy(*blocking_cols, "text").count().filter("count > 1")
    surname_pairs = find_fuzzy_matches(payees, blocking_cols, max_edits).unionByName(
        exact_matches.selectExpr(
            *blocking_cols, "text AS text_a", "text AS text_b", "0 AS edits"
        )
    )
    payees_a, payees_b = (
        payees.selectExpr(*blocking_cols, f"text AS text_{side}", f"pension AS {side}")
        for side in "ab"
    )
    matches_a = checkpointed(
        salted_join(payees_a, surname_pairs, [*blocking_cols, "text_a"], ["a"])
    )
    return (
        salted_join(matches_a, payees_b, [*blocking_cols, "text_b"], ["a"])
        .filter("edits > 0 OR a < b")
        .selectExpr(
            "least(a, b) AS pension_a", "greatest(a, b) AS pension_b", "gebdat", "edits"
        )
    )


def resolve_succession_chains(segments: DataFrame, layout: Layout) -> DataFrame:
    """Resolve each pension that replaces another to the root of its chain. The root is null if the chain has a cycle."""
    edges = (
        extract_record_fields(
            segments, layout, **PENSION_FIELDS, **REFERENCED_PENSION_FIELDS
        )
        .filter(has_note(layout))
        .groupBy(expr(f"{_OWN_KEY} AS node"))
        .agg(expr(f"max_by({_NAMED_KEY}, {RECORD_ORDER}) AS parent"))
    )
    return find_chain_roots(edges).selectExpr(
        "node AS pension_key",
        "parent AS predecessor_key",
        "origin AS origin_key",
        "hops",
        "origin IS NULL AS looped",
    )


def find_connected_pensions(segments: DataFrame, layout: Layout) -> DataFrame:
    """Group pensions into connected components via shared accounts and cessation notes, labeled by the lowest key."""
    is_account = (
        f"length(iban) = {layout.field(IBAN_FIELD).width} AND NOT contains(iban, ' ')"
    )
    # A pension owns its key and accounts (`holds` is true), but only references the key in its cessation note.
    identifiers = checkpointed(
        extract_record_fields(
            segments,
            layout,
            **PENSION_FIELDS,
            **REFERENCED_PENSION_FIELDS,
            iban=IBAN_FIELD,
        )
        .selectExpr(
            f"{_OWN_KEY} AS a",
            f"""stack(3,
                'key', {_OWN_KEY}, true,
                'account', if({is_account}, iban, NULL), true,
                'key', if({has_note(layout)}, {_NAMED_KEY}, NULL), false) AS (kind, value, holds)""",
        )
        .filter("value IS NOT NULL")
        .distinct()
    )
    # Linking each pension to the identifier's lowest-keyed owner yields the same components as linking all pairs.
    hubs = (
        identifiers.groupBy("kind", "value")
        .agg(expr("min(a) FILTER (WHERE holds) AS b"), expr("count(*) AS tied"))
        .filter("b IS NOT NULL AND tied > 1")
    )
    components = connected_components(
        salted_join(identifiers, hubs, ["kind", "value"], ["a"])
    )
    pensions = identifiers.filter("kind = 'key' AND holds").selectExpr("a AS node")
    return pensions.join(components, "node", "left").selectExpr(
        "node AS pension_key",
        "coalesce(lowest, node) AS group_key",
        "coalesce(size, 1) AS group_size",
    )
