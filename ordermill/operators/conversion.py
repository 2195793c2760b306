"""Convert stored segments to orders: select, number, map, repair and mask.

Orders are numbered before mapping, while they are still a third of their final size.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from ordermill.config.layout import OPENING_TAG, Layout
from ordermill.config.mapping import TERMINATOR
from ordermill.config.options import (
    ConversionRules,
    DeliveryOptions,
    Selection,
    Step,
    ViewQuery,
)
from ordermill.config.rows import ConfigError
from ordermill.functions.dates import recomputed_start
from ordermill.functions.fields import record_amount
from ordermill.functions.numbers import cents
from ordermill.functions.sql import comma_join, literal, alias_columns, quoted
from ordermill.operators.carriers import repair_panr
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.mapping import (
    enforce_codes,
    map_fields,
    overwrite_fields,
    make_source_reader,
    source_tags,
    target_value,
)
from ordermill.operators.masking import mask_addresses, mask_ibans, rekey
from ordermill.operators.ordering import with_sequential_row_number, running_sums
from ordermill.operators.records import (
    AMOUNT,
    CHAIN_COLUMNS,
    filter_chain_segments,
    build_record_chains,
    with_fields,
)
from ordermill.operators.screening import prefilter_by_keys
from ordermill.operators.skew import lookup_join
from ordermill.operators.views import (
    select_business_columns,
    expand_chain_combinations,
    find_referenced_tags,
    extract_ft_predicates,
    prefilter_by_condition,
    with_view_columns,
)
from ordermill.session import scoped_settings, get_shuffle_partitions
from ordermill.sources.scratch import checkpointed

DELIVERY_ORDER = (*RECORD_KEY, "combination")
# Limits up to this size use a top-k in a single task. Larger limits number all rows and then filter.
TOP_K_LIMIT = 10_000

_LOOKUP_BY_STEP = {
    Step.ENFORCE_CODES: "codes",
    Step.MASK_IBANS: "codes",
    Step.REPAIR_CARRIERS: "carriers",
    Step.MASK_ADDRESSES: "addresses",
}


def with_panr_and_amount(chains: DataFrame, layout: Layout) -> DataFrame:
    """Add the source `panr` and `amount`, which are needed to build a delivery's header and trailer."""
    return with_fields(chains, layout, panr="FT.panr", amount=AMOUNT)


def build_stored_orders(segments: DataFrame, rules: ConversionRules) -> DataFrame:
    """Build one order per stored record, ready for numbering."""
    return with_panr_and_amount(
        build_record_chains(segments, source_tags(rules)), rules.layout
    )


def number_orders(
    records: DataFrame,
    group_cols: Sequence[str] = (),
    order: Sequence[str] = RECORD_KEY,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add a gap-free `seq` and the `running_total` of `amount` within each delivery. For `keys`, see `Sliced.cut`."""
    return running_sums(
        records, group_cols, order, keys, seq="1", running_total="amount"
    )


def build_selected_records(
    segments: DataFrame,
    rules: ConversionRules,
    selection: Selection,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the selected records as one chain per order, with `DELIVERY_ORDER` and the view expressions in `keep`.

    Filters on the keys and the FT segment are pushed down before record assembly, so small selections shuffle little.
    """
    layout = rules.layout
    segments = prefilter_by_condition(segments, layout, selection.where)
    if selection.keys is not None:
        keys = checkpointed(selection.keys.select(*RECORD_KEY).distinct())
        segments = lookup_join(
            prefilter_by_keys(segments, keys), keys, RECORD_KEY, [], "left_semi"
        )
    allowed_tags = {
        layout.segment(tag).tag
        for tag in (layout.tags if selection.tags is None else selection.tags)
    }
    output_tags = [
        OPENING_TAG,
        *(tag for tag in source_tags(rules) if tag in allowed_tags),
    ]
    expand_tags = (
        allowed_tags.intersection(rules.mapping.named_tags(layout))
        if selection.multiply
        else []
    )
    where_tags = find_referenced_tags(layout, selection.where)

    view = with_view_columns(
        expand_chain_combinations(segments, expand_tags, output_tags + where_tags),
        layout,
        where_tags,
    )
    selected_df = view.filter(selection.where).selectExpr(
        *RECORD_KEY, "combination", *CHAIN_COLUMNS, *keep
    )
    if not set(where_tags) <= set(output_tags):
        selected_df = filter_chain_segments(selected_df, output_tags)
    if selection.limit is None:
        return selected_df
    if selection.limit <= TOP_K_LIMIT:
        return selected_df.orderBy(*DELIVERY_ORDER).limit(selection.limit)
    return (
        running_sums(selected_df, [], DELIVERY_ORDER, place="1")
        .filter(f"place <= {selection.limit}")
        .drop("place")
    )


def select_with_shared_scan(
    segments: DataFrame,
    rules: ConversionRules,
    selections: Sequence[Selection | ViewQuery],
) -> list[DataFrame | None]:
    """Return `build_selected_records` results for selections that can share scans and a shuffle, and None for the rest.

    Selections qualify if they differ only in `where` and it depends only on the key and the FT segment. Any other
    predicate would let extra records into the shuffle. Records matching any of the selections are assembled eagerly,
    flagged per selection and checkpointed.
    """
    spark = segments.sparkSession
    num_partitions = get_shuffle_partitions(segments.sparkSession)
    predicate_groups = defaultdict(dict)
    results = [None] * len(selections)
    for index, selection in enumerate(selections):
        is_filter_only = (
            isinstance(selection, Selection)
            and selection.keys is None
            and selection.limit is None
        )
        if is_filter_only and extract_ft_predicates(
            segments, rules.layout, selection.where
        ) == [selection.where]:
            predicate_groups[repr(replace(selection, where=""))][index] = (
                f"({selection.where}\n)"
            )
    for predicates in (group for group in predicate_groups.values() if len(group) > 1):
        combined_selection = replace(
            selections[min(predicates)], where=" OR ".join(predicates.values())
        )
        flags = {f"_in_{index}": predicate for index, predicate in predicates.items()}
        # Use the total partition count of the shuffles being replaced, so the data per task does not grow.
        with scoped_settings(
            spark, {"spark.sql.shuffle.partitions": len(flags) * num_partitions}
        ):
            flagged_df = checkpointed(
                build_selected_records(
                    segments, rules, combined_selection, alias_columns(flags)
                )
            )
        for index, flag in zip(predicates, flags):
            results[index] = (
                flagged_df.filter(flag).drop(*flags).coalesce(num_partitions)
            )
    return results


def result_to_records(result_df: DataFrame, rules: ConversionRules) -> DataFrame:
    """Convert the result of a view query to wide records, with a `DELIVERY_ORDER` that preserves its row order."""
    wide_df = select_business_columns(result_df, rules.layout, keep_repeats=False)
    fields = [field for field in rules.layout.fields if field.column in wide_df.columns]
    if missing := [
        field.address
        for field in rules.layout.segment(OPENING_TAG).fields
        if field not in fields
    ]:
        raise ConfigError(f"the result lacks {', '.join(missing)}")
    cast_df = wide_df.selectExpr(
        *alias_columns(
            {field.column: f"string({quoted(field.column)})" for field in fields}
        )
    )
    return with_sequential_row_number(cast_df, "ds_id").selectExpr(
        "0L AS run_id", "0L AS combination", "*"
    )


def with_delivery_columns(
    records: DataFrame, rules: ConversionRules, options: DeliveryOptions
) -> DataFrame:
    """Add the source `panr`, `has_<tag>` for each target tag, and the `amount` of the converted order.

    Padding and code repair can make this differ from the source amount, and the trailer total must match the orders.
    """
    _require_lookups(rules, options.steps)
    read_field = make_source_reader(records)
    exprs = {
        "panr": read_field(rules.layout.field("FT.panr")),
        **{f"has_{tag}": f"_has_{tag}" for tag in rules.triggers},
    }
    keep = [*map(quoted, records.columns), *alias_columns(exprs)]
    if options.total_source_amounts:
        amount_expr = f"{record_amount(rules.layout, read_field)} AS amount"
        return map_fields(
            records, rules, options.file_date, [*keep, amount_expr], only=[]
        )

    sources = rules.mapping.layout.format.amounts
    mapped_df = map_fields(
        records,
        rules,
        options.file_date,
        keep,
        only=[source.field for source in sources],
    )
    if Step.ENFORCE_CODES in options.steps:
        mapped_df = enforce_codes(mapped_df, rules)
    amounts = [
        f"substr({target_value(rules, source.field)}, {source.offset + 1})"
        for source in sources
    ]
    amounts = [
        f"left({expr}, {source.width})" if source.width else expr
        for expr, source in zip(amounts, sources)
    ]
    passthrough_cols = map(quoted, mapped_df.columns[: len(keep)])
    return mapped_df.selectExpr(
        *passthrough_cols, f"{cents(f'coalesce({comma_join(amounts)})')} AS amount"
    )


def convert_orders(
    numbered_df: DataFrame,
    rules: ConversionRules,
    options: DeliveryOptions,
    dominant_panr: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map numbered records and apply the enabled steps in sequence, each to the output of the previous one.

    The result contains the record key, `seq`, the `keep` columns and the target fields. `panr_old` and `prnr_old` hold
    the target keys from before repair and rekeying. Carrier repair requires `dominant_panr`.
    """
    steps = options.steps
    _require_lookups(rules, steps)
    orders = map_fields(
        numbered_df, rules, options.file_date, [*RECORD_KEY, "seq", *keep]
    )
    if Step.ENFORCE_CODES in steps:
        orders = enforce_codes(orders, rules)
    if Step.MASK_IBANS in steps:
        orders = mask_ibans(orders, rules, options.seed)
    if Step.RECOMPUTE_START in steps:
        inputs = (
            "FT.voat",
            "61.zahlbeginnZLBE",
            "61.zahlzeitraumZLZR",
            "61.zahlterminZLTE",
        )
        start_expr = recomputed_start(
            options.base_month, *(target_value(rules, address) for address in inputs)
        )
        orders = overwrite_fields(orders, rules, {"61.zahlbeginnZLBE": start_expr})
    old_keys = {
        "panr_old": target_value(rules, "FT.panr"),
        "prnr_old": target_value(rules, "FT.prnr"),
    }
    orders = orders.selectExpr("*", *alias_columns(old_keys))
    if Step.REPAIR_CARRIERS in steps:
        main_panr = rules.carriers.listed_or_fallback(dominant_panr)
        orders = overwrite_fields(
            orders,
            rules,
            {"FT.panr": repair_panr("panr_old", rules.carriers, main_panr)},
        )
    if Step.REKEY in steps:
        orders = rekey(orders, rules, options.rekey_by_birth)
    if Step.MASK_ADDRESSES in steps:
        orders = mask_addresses(orders, rules, options.seed)
    return orders


def format_order_lines(
    orders: DataFrame, rules: ConversionRules, keep: Sequence[str]
) -> DataFrame:
    """Serialize each converted order to `line`, omitting absent segments, and pass through the `keep` columns."""
    available_cols = set(orders.columns)
    fields = comma_join(
        quoted(rule.column)
        for rule in rules.targets.values()
        if rule.column in available_cols
    )
    return orders.selectExpr(
        *keep, f"concat_ws('', {fields}, {literal(TERMINATOR)}) AS line"
    )


def _require_lookups(rules: ConversionRules, steps: Step) -> None:
    for step, lookup in _LOOKUP_BY_STEP.items():
        if step in steps and getattr(rules, lookup) is None:
            raise ConfigError(f"{step.name} needs the {lookup}")
