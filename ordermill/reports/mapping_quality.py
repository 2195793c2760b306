"""Reports on the data loss and row fan-out that a mapping would cause if applied to the stored records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import OPENING_TAG
from ordermill.config.mapping import Candidate, FieldRule
from ordermill.config.options import ConversionRules
from ordermill.functions.fields import field_value, has_picked
from ordermill.functions.numbers import cents
from ordermill.functions.sql import NULL_TEXT, comma_join, literal, is_in
from ordermill.functions.text import is_blank
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.mapping import candidate_values, source_tags
from ordermill.operators.records import (
    explode_field_values,
    last_segment_value,
    get_last_segments,
    aggregate_by_record,
    build_record_chains,
    with_segments,
)
from ordermill.sources.tables import create_local_df

_CANDIDATE_INDEX_BY_COLUMN = {
    "from_first": 1,
    "from_second": 2,
    "from_third": 3,
    "from_filler": 0,
}


def unmapped_fields(segments: DataFrame, rules: ConversionRules) -> DataFrame:
    """Return, per run, the source fields that hold values but are not referenced by any mapping rule."""
    unmapped = [
        f
        for f in rules.layout.business_fields
        if Candidate(f.tag, f.name) not in rules.mapping.named_fields
    ]
    return (
        explode_field_values(
            get_last_segments(segments, (field.tag for field in unmapped)), unmapped
        )
        .groupBy("run_id", "tag", "field")
        .agg(
            expr("count(*) AS record_count"),
            expr(f"count_if(NOT {is_blank('value')}) AS non_blank"),
            expr("min(ds_id) AS first_ds_id"),
        )
    )


def mapping_loss(segments: DataFrame, rules: ConversionRules) -> DataFrame:
    """For each target field with a source, count how often each candidate fills it and how often it is truncated."""
    rules_with_source = [
        rule
        for rule in rules.mapping.rules
        if any(c.tag is not None for c in rule.candidates)
    ]
    outcomes = comma_join(_mapping_outcome(rule, rules) for rule in rules_with_source)
    outcome_counts = (
        with_segments(
            build_record_chains(segments, source_tags(rules)), source_tags(rules)
        )
        .selectExpr(
            f"posexplode(CAST(array({outcomes}) AS ARRAY<INT>)) AS (place, outcome)"
        )
        .groupBy("place", "outcome")
        .count()
    )
    fields = create_local_df(
        segments.sparkSession,
        [(index, rule.tag, rule.name) for index, rule in enumerate(rules_with_source)],
        "place int, tag string, field string",
    )
    conditions = {
        "record_count": "outcome IS NOT NULL",
        **{
            name: f"abs(outcome) = {candidate_index}"
            for name, candidate_index in _CANDIDATE_INDEX_BY_COLUMN.items()
        },
        "lossy": "outcome < 0",
    }
    return (
        fields.join(outcome_counts, "place", "left")
        .groupBy("tag", "field")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def view_fanout(segments: DataFrame, rules: ConversionRules) -> DataFrame:
    """Return the records that fan out into several orders due to repeated segments, with those orders' total amount.

    Both are derived from per-tag counts and sums, so the Cartesian product is never materialized.
    """
    fanout_tags = [
        tag for tag in rules.mapping.named_tags(rules.layout) if tag != OPENING_TAG
    ]
    count_by_tag = {tag: f"count_if(tag = {literal(tag)})" for tag in fanout_tags}
    view_rows = " * ".join(
        ["1L", *(f"greatest({count}, 1)" for count in count_by_tag.values())]
    )
    repeated_tags = comma_join(
        f"if({count} > 1, {literal(tag)}, NULL)" for tag, count in count_by_tag.items()
    )

    segment_amounts = []
    last_amounts = []
    view_totals = []
    for field in rules.layout.amount_fields:
        is_tag = f"tag = {literal(field.tag)}"
        last_amount = last_segment_value(field.tag, "cents")
        segment_amounts.append(f"WHEN {is_tag} THEN {cents(field_value(field, 'raw'))}")
        last_amounts.append(last_amount)
        if field.tag in count_by_tag:
            rows_per_segment = (
                f"({view_rows}) div greatest({count_by_tag[field.tag]}, 1)"
            )
            view_totals.append(
                f"{rows_per_segment} * sum(cents) FILTER (WHERE {is_tag})"
            )
        else:
            view_totals.append(f"{view_rows} * {last_amount}")

    segments_with_amounts = segments.filter(
        is_in("tag", [OPENING_TAG, *source_tags(rules)])
    ).selectExpr(
        *RECORD_KEY, "seg_no", "tag", f"CASE {' '.join(segment_amounts)} END AS cents"
    )
    aggregations = {
        "view_rows": view_rows,
        "repeated_tags": f"concat_ws(',', array({repeated_tags}))",
        "amount": f"coalesce({comma_join(last_amounts)}, 0)",
        "view_total": f"coalesce({comma_join(view_totals)}, 0)",
    }
    return aggregate_by_record(segments_with_amounts, aggregations).filter(
        "view_rows > 1"
    )


def _mapping_outcome(rule: FieldRule, rules: ConversionRules) -> str:
    """Return SQL for the 1-based index of the candidate used: 0 for filler, negated if lossy, null if no segment."""
    values = candidate_values(rule, rules.layout)
    candidate_indexes = comma_join(
        [
            *(
                f"if({value} IS NULL, NULL, {index})"
                for index, value in enumerate(values, start=1)
            ),
            "0",
        ]
    )
    value = f"coalesce({comma_join([*values, NULL_TEXT])})"
    if rule.numeric:
        truncated_part = (
            f"replace(substr({value}, 1, length({value}) - {rule.width}), '0', ' ')"
        )
    else:
        truncated_part = f"substr({value}, {rule.width + 1})"
    has_segment = has_picked(rules.triggers.get(rule.tag, []))
    return f"if({has_segment}, coalesce({candidate_indexes}) * if(NOT {is_blank(truncated_part)}, -1, 1), NULL)"
