"""Data quality reports: layout conformance of stored records, and store integrity after loads and deletes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import OPENING_TAG, Layout
from ordermill.config.lookups import IBAN_FIELD
from ordermill.functions.fields import CHECKED_TYPES, matches_field_type
from ordermill.functions.keys import is_valid_iban
from ordermill.functions.sql import comma_join, literal
from ordermill.functions.text import is_blank
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.ordering import previous_values
from ordermill.operators.records import (
    explode_field_values,
    aggregate_by_record,
    record_texts,
)
from ordermill.operators.skew import lookup_join
from ordermill.sources.scratch import checkpointed
from ordermill.sources.tables import create_local_df


def cardinality_violations(segments: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per record and tag whose occurrence count is outside the layout's bounds."""
    count_exprs = {
        f"n{index}": f"int(count_if(tag = {literal(tag)}))"
        for index, tag in enumerate(layout.tags)
    }
    stack_args = (
        f"{literal(segment.tag)}, {count_col}, int({literal(segment.min_count)}), int({literal(segment.max_count)})"
        for segment, count_col in zip(layout.segments, count_exprs)
    )
    return (
        aggregate_by_record(segments.select(*RECORD_KEY, "tag"), count_exprs)
        .selectExpr(
            *RECORD_KEY,
            f"stack({len(count_exprs)}, {comma_join(stack_args)}) AS (tag, occurrences, least, most)",
        )
        .filter("occurrences < least OR occurrences > most")
        .selectExpr(
            *RECORD_KEY,
            "tag",
            "occurrences",
            "if(occurrences < least, 'too_few', 'too_many') AS violation",
            "if(occurrences < least, least, most) AS bound",
        )
    )


def find_field_violations(segments: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per value that is truncated or fails type or IBAN validation. Full-width blank values pass."""
    type_checks = (
        f"WHEN field_type = '{t}' AND NOT {matches_field_type('value', t)} THEN '{t}'"
        for t in CHECKED_TYPES
    )
    reason_expr = f"""CASE
        WHEN length(value) < width THEN 'cut'
        WHEN {is_blank("value")} THEN NULL
        {" ".join(type_checks)}
        WHEN concat(tag, '.', field) = '{IBAN_FIELD}' AND NOT {is_valid_iban("rtrim(value)")} THEN 'iban'
        END"""
    return (
        explode_field_values(segments, layout.fields)
        .selectExpr(
            *RECORD_KEY,
            "seg_no",
            "field",
            "tag",
            f"{reason_expr} AS reason",
            "value AS field_value",
        )
        .filter("reason IS NOT NULL")
    )


def field_profile(segments: DataFrame, layout: Layout) -> DataFrame:
    """Compute exact counts, min/max and the most frequent value of every field.

    Only `value_count`, `blank_count` and `cut_count` include blank values.
    """
    non_blank_filter = f"FILTER (WHERE NOT {is_blank('value')})"
    frequencies = (
        explode_field_values(segments, layout.fields)
        .groupBy("tag", "field", "width", "value")
        .count()
    )
    zero_counts = create_local_df(
        segments.sparkSession,
        [(field.tag, field.name, field.width, "", 0) for field in layout.fields],
        "tag string, field string, width int, value string, count bigint",
    )
    return (
        frequencies.unionByName(zero_counts)
        .groupBy("tag", "field")
        .agg(
            expr("sum(count) AS value_count"),
            expr(f"sum(count) FILTER (WHERE {is_blank('value')}) AS blank_count"),
            expr("sum(count) FILTER (WHERE length(value) < width) AS cut_count"),
            expr(f"count(*) {non_blank_filter} AS distinct_values"),
            expr(f"min(value) {non_blank_filter} AS min_value"),
            expr(f"max(value) {non_blank_filter} AS max_value"),
            expr(
                f"min_by(value, struct(-count, value)) {non_blank_filter} AS top_value"
            ),
            expr(f"max(count) {non_blank_filter} AS top_count"),
            expr(f"max(length(rtrim(value))) {non_blank_filter} AS max_length"),
        )
    )


def store_integrity(
    segments: DataFrame, runs: DataFrame, pending_lines: DataFrame
) -> DataFrame:
    """Report whether each run is registered or pending, and count its missing, orphaned and incomplete lines."""
    lines = segments.groupBy(*RECORD_KEY).agg(
        expr(f"NOT bool_or(tag = '{OPENING_TAG}') AS orphan"),
        expr("min(seg_no) != 1 OR max(seg_no) != count(*) AS broken"),
    )
    return (
        lines.unionByName(
            runs.selectExpr("run_id", "true AS registered"), allowMissingColumns=True
        )
        .unionByName(
            pending_lines.selectExpr("run_id", "true AS pending"),
            allowMissingColumns=True,
        )
        .groupBy("run_id")
        .agg(
            expr("count(registered) > 0 AS registered"),
            expr("count(pending) > 0 AS pending"),
            expr("count(ds_id) AS line_count"),
            expr("count_if(orphan) AS orphan_lines"),
            expr("count_if(broken) AS broken_lines"),
            expr(
                "coalesce(max(ds_id) - min(ds_id) + 1 - count(ds_id), 0) AS lost_lines"
            ),
        )
    )


def duplicate_runs(segments: DataFrame) -> DataFrame:
    """Find runs with identical segments, each with the lowest run ID that has the same content.

    Runs are grouped by a fingerprint that is partially aggregated before the shuffle. Only runs that share a
    fingerprint are then compared segment by segment. On a hash collision, the search retries with a new salt.
    """
    content_cols = ("ds_id", "seg_no", "tag", "raw")
    for attempt in count():
        hash_expr = f"xxhash64({attempt}, {comma_join(content_cols)})"
        fingerprints = checkpointed(
            segments.groupBy("run_id").agg(
                expr(
                    f"concat_ws(':', bit_xor({hash_expr}), sum({hash_expr} >> 32)) AS fingerprint"
                ),
                expr("count(*) AS segment_count"),
            )
        )
        join_keys = ["fingerprint", "segment_count"]
        groups = fingerprints.groupBy(*join_keys).agg(
            expr("min(run_id) AS original_run_id"), expr("count(*) AS copies")
        )
        duplicates = checkpointed(
            lookup_join(
                fingerprints, groups.filter("copies > 1"), join_keys, ["run_id"]
            )
        )
        grouped_segments = lookup_join(
            segments, duplicates, ["run_id"], ["ds_id"]
        ).groupBy("original_run_id", "copies", *content_cols)
        if grouped_segments.count().filter("pmod(count, copies) != 0").isEmpty():
            return duplicates.select(
                "run_id", "original_run_id", "copies", "segment_count"
            )


def reload_differences(segments: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each run's unchanged, added and removed records relative to the previous load of the same file name."""
    named_runs = runs.filter("file_name IS NOT NULL").select(
        "run_id", "file_name", "loaded_at"
    )
    reloads = checkpointed(
        previous_values(
            named_runs, ["file_name"], ["loaded_at", "run_id"], previous_run_id="run_id"
        )
        .filter("previous_run_id IS NOT NULL")
        .selectExpr("run_id AS reload", "previous_run_id", "file_name")
    )
    runs_to_compare = reloads.selectExpr(
        "reload", "stack(2, reload, true, previous_run_id, false) AS (run_id, is_new)"
    )
    segments_to_compare = lookup_join(
        segments, runs_to_compare, ["run_id"], ["ds_id"], "left_semi"
    )
    record_hashes = record_texts(segments_to_compare).selectExpr(
        *RECORD_KEY, "unhex(sha2(text, 256)) AS digest"
    )
    changes = (
        lookup_join(record_hashes, runs_to_compare, ["run_id"], ["ds_id"])
        .groupBy("reload", "digest")
        .agg(expr("count_if(is_new) AS now"), expr("count_if(NOT is_new) AS before"))
        .groupBy("reload")
        .agg(
            expr("sum(least(now, before)) AS unchanged"),
            expr("sum(greatest(now - before, 0)) AS added"),
            expr("sum(greatest(before - now, 0)) AS removed"),
        )
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in ("unchanged", "added", "removed")
    )
    return reloads.join(changes, "reload", "left").selectExpr(
        "reload AS run_id", "previous_run_id", "file_name", *count_exprs
    )
