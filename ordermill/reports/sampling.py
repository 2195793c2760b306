"""Test data sampling, and discovery of the segment patterns that tests and views should cover."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import OPENING_TAG, Layout
from ordermill.functions.draws import lot
from ordermill.functions.fields import field_value
from ordermill.functions.numbers import DIGITS_PATTERN, parse_number_if_matches
from ordermill.functions.sql import array_of, comma_join
from ordermill.functions.text import is_blank
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.ordering import running_sums
from ordermill.operators.records import (
    RECORD_ORDER,
    explode_field_values,
    get_last_segments,
    record_shapes,
)
from ordermill.sources.scratch import checkpointed


def stratified_sample(
    records: DataFrame, strata_cols: list[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` records per stratum, returning their `draw_no` and the `stratum_size`.

    Spark applies the limit in every task before the shuffle, so a large stratum never ends up in one partition.
    """
    order_by = comma_join([lot(seed, "sample", RECORD_KEY), *RECORD_KEY])
    return (
        records.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {comma_join(strata_cols)} ORDER BY {order_by}) AS draw_no",
        )
        .filter(f"draw_no <= {sample_size}")
        .join(
            records.groupBy(*strata_cols).agg(expr("count(*) AS stratum_size")),
            strata_cols,
        )
        .select(*strata_cols, "draw_no", "stratum_size", *RECORD_KEY)
    )


def find_boundary_records(
    segments: DataFrame, layout: Layout, top_n: int = 3
) -> DataFrame:
    """Find the `top_n` records with the lowest and highest number or text length, per transaction type and field."""
    measure_expr = f"if(field_type = 'text', length(rtrim(value)), {parse_number_if_matches('value', DIGITS_PATTERN)})"
    voat = field_value(layout.field("FT.voat"))
    fields = layout.business_fields
    # Each task keeps only its top N rows before the shuffle. Field and low/high are encoded as one integer for sorting.
    window_spec = f"PARTITION BY contest, voat ORDER BY score, {comma_join(RECORD_KEY)}"
    return (
        explode_field_values(get_last_segments(segments, layout.tags), fields)
        .filter(f"length(value) = width AND NOT {is_blank('value')}")
        .selectExpr(
            f"{voat} AS voat", "field_index", *RECORD_KEY, f"{measure_expr} AS measure"
        )
        .selectExpr(
            "*",
            "stack(2, 2 * field_index, measure, 2 * field_index + 1, -measure) AS (contest, score)",
        )
        .filter("score IS NOT NULL")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS rank_no")
        .filter(f"rank_no <= {top_n}")
        .selectExpr(
            "voat",
            f"{array_of(field.tag for field in fields)}[int(contest div 2)] AS tag",
            f"{array_of(field.name for field in fields)}[int(contest div 2)] AS field",
            "if(contest % 2 = 0, 'low', 'high') AS extreme",
            "rank_no",
            *RECORD_KEY,
            "abs(score) AS measure",
        )
    )


def segment_patterns(segments: DataFrame, layout: Layout) -> DataFrame:
    """Return the distinct tag sets per transaction type, each with its frequency and first record."""
    patterns = checkpointed(
        record_shapes(segments, layout)
        .groupBy(
            "voat",
            expr(f"concat_ws(',', array_remove(tags, '{OPENING_TAG}')) AS tag_set"),
        )
        .agg(
            expr("count(*) AS record_count"),
            expr("count(DISTINCT run_id) AS run_count"),
            expr(f"min({RECORD_ORDER}) AS earliest"),
        )
    )
    type_counts = patterns.groupBy("voat").agg(expr("sum(record_count) AS type_count"))
    return patterns.join(type_counts, "voat").selectExpr(
        "voat",
        "tag_set",
        "record_count",
        "run_count",
        "record_count / type_count AS voat_share",
        "earliest.run_id AS first_run_id",
        "earliest.ds_id AS first_ds_id",
    )


def select_covering_records(segments: DataFrame, layout: Layout) -> DataFrame:
    """Select records that cover every observed (transaction type, tag) pair, using greedy set cover.

    Records of different types share no features, so each iteration selects a record for every type at once and the
    number of iterations is bounded by the number of tags. Marginal gains never increase within a type, so sorting
    the selected records by gain reproduces the sequential greedy order.
    """
    state = record_shapes(segments, layout).selectExpr(
        "voat", "tags", f"{RECORD_ORDER} AS record", "false AS picked"
    )
    while True:
        # Deduplicate candidates that would cover the same tags, since only the first can ever be selected.
        state = checkpointed(
            state.groupBy("voat", "tags", "picked").agg(expr("min(record) AS record"))
        )
        candidates = state.filter("NOT picked")
        if candidates.isEmpty():
            break
        best_per_type = candidates.groupBy("voat").agg(
            expr("min(struct(-size(tags), record, tags)) AS best")
        )
        state = (
            state.join(best_per_type, "voat", "left")
            .selectExpr(
                "voat",
                "tags",
                "record",
                "picked OR record = best.record AS picked",
                "best.tags AS covered",
            )
            .selectExpr(
                "voat",
                "if(picked, tags, array_except(tags, covered)) AS tags",
                "record",
                "picked",
            )
            .filter("size(tags) > 0")
        )
    selected = state.selectExpr(
        "record.*", "voat", "size(tags) AS new_features", "-size(tags) AS rank"
    )
    return running_sums(
        selected, [], ["rank", *RECORD_KEY], pick_no="1", covered="new_features"
    ).selectExpr(
        "int(pick_no) AS pick_no",
        *RECORD_KEY,
        "voat",
        "new_features",
        "int(covered) AS covered_features",
    )


def find_frequent_tag_sets(segments: DataFrame, inverse_support: int = 20) -> DataFrame:
    """Find tag sets (excluding FT) that occur in at least 1/`inverse_support` of records, and flag the maximal ones."""
    baskets = checkpointed(
        record_shapes(segments).selectExpr(
            f"array_remove(tags, '{OPENING_TAG}') AS items"
        )
    )
    record_count = max(baskets.count(), 1)
    min_count = -(-record_count // inverse_support)
    # FP-growth uses ceil(minSupport * count) as its threshold, so subtract 0.5 to guard against floating-point error.
    model = FPGrowth(minSupport=(min_count - 0.5) / record_count).fit(baskets)
    frequent_sets = checkpointed(
        model.freqItemsets.selectExpr("sort_array(items) AS items", "freq")
    )
    non_maximal_sets = frequent_sets.selectExpr(
        "explode(transform(items, item -> array_remove(items, item))) AS items"
    ).distinct()
    return frequent_sets.join(
        non_maximal_sets.selectExpr("*", "true AS extensible"), "items", "left"
    ).selectExpr(
        "concat_ws(',', items) AS tag_set",
        "size(items) AS set_size",
        "freq AS record_count",
        "extensible IS NULL AS is_maximal",
    )
