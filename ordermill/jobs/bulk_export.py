"""Bulk export jobs. Each writes many files to a new folder and fails if the folder already exists."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ordermill.config.options import ConversionRules, DeliveryOptions, Step
from ordermill.functions.sql import comma_join, literal
from ordermill.operators.carriers import summarize_deliveries, with_carrier
from ordermill.operators.conversion import (
    convert_orders,
    number_orders,
    format_order_lines,
    build_stored_orders,
    with_delivery_columns,
)
from ordermill.operators.decoding import RECORD_KEY, get_rejected_lines, split_lines
from ordermill.operators.envelope import SENDER_COLUMNS, add_header_and_trailer
from ordermill.operators.ordering import Sliced, running_sums
from ordermill.operators.records import CHAIN_COLUMNS, record_keys, record_texts
from ordermill.session import run_concurrently, get_shuffle_partitions
from ordermill.sources.inbox import FILE_COLUMNS, Inbox
from ordermill.sources.scratch import checkpointed
from ordermill.sources.text_files import LINES_PER_PART, write_text_files

# A generated pension number includes three digits of the sequence number, so it is unique within this many orders.
ORDERS_PER_DELIVERY = 1_000
CARRIER_DELIVERY = ("carrier_no", "delivery_no")
# A task that assigns delivery numbers sorts its records twice, so it gets half the data of a normal partition.
SLICES_PER_PARTITION = 2

DELIVERIES = "deliveries"
DIRECT_STEPS = Step.ENFORCE_CODES | Step.MASK_IBANS | Step.RECOMPUTE_START


def convert_files(
    inbox: Inbox, rules: ConversionRules, options: DeliveryOptions, folder: str
) -> None:
    """Convert each pending inbox file into its own delivery, bypassing the store. Keys and addresses are preserved.

    Writes deliveries to `deliveries/file_id=<id>`, rejected lines to `rejects` and the list of input files to `files`.
    """
    options = replace(options, steps=options.steps & DIRECT_STEPS)
    lines_df = checkpointed(inbox.lines(inbox.files.drop("file_path", "arrived_at")))
    records_df = split_lines(lines_df, rules.layout).selectExpr(
        "file_id", "file_id AS run_id", "ds_id", *CHAIN_COLUMNS
    )
    enriched_df = with_delivery_columns(records_df, rules, options).select(
        *records_df.columns, "panr", "amount"
    )
    numbered_df = number_orders(enriched_df, ["file_id"], ["ds_id"])
    order_lines_df = format_order_lines(
        convert_orders(numbered_df, rules, options, keep=["file_id"]),
        rules,
        ["file_id", "seq"],
    )
    senders_df = with_carrier(
        summarize_deliveries(numbered_df, ["file_id"]),
        rules.carriers,
        SENDER_COLUMNS,
        "dominant_panr",
    )
    deliveries_df = add_header_and_trailer(
        order_lines_df, senders_df, ["file_id"], options
    )
    (max_ds_id,) = lines_df.selectExpr("coalesce(max(ds_id), 0)").first()
    run_concurrently(
        lines_df.sparkSession,
        lambda: write_text_files(
            deliveries_df, f"{folder}/{DELIVERIES}", ["file_id"], max_ds_id + 1
        ),
        lambda: get_rejected_lines(lines_df, rules.layout).write.parquet(
            f"{folder}/rejects"
        ),
        lambda: inbox.files.select(*FILE_COLUMNS).write.parquet(f"{folder}/files"),
    )


def split_by_carrier(
    segments: DataFrame,
    rules: ConversionRules,
    options: DeliveryOptions,
    folder: str,
    orders_per_delivery: int = ORDERS_PER_DELIVERY,
) -> None:
    """Deliver every stored record, rekeyed, under `carrier_no=<carrier>/delivery_no=<number>`."""
    records_df = with_carrier(
        build_stored_orders(segments, rules),
        rules.carriers,
        ["carrier_no", *SENDER_COLUMNS],
    )
    numbered_df = _assign_delivery_numbers(
        checkpointed(records_df), orders_per_delivery
    )
    passthrough_cols = [*CARRIER_DELIVERY, *SENDER_COLUMNS, "orders", "total"]
    orders_df = convert_orders(
        numbered_df, rules, replace(options, steps=Step.REKEY), keep=passthrough_cols
    )
    deliveries_df = add_header_and_trailer(
        format_order_lines(orders_df, rules, [*passthrough_cols, "seq"]),
        None,
        CARRIER_DELIVERY,
        options,
        "delivery_no",
    )
    write_text_files(
        deliveries_df, folder, CARRIER_DELIVERY, orders_per_delivery + 1, in_order=True
    )


def _assign_delivery_numbers(
    records_df: DataFrame, orders_per_delivery: int
) -> DataFrame:
    """Add `delivery_no`, `seq`, `running_total` and the per-delivery `orders` and `total`, and sort each delivery.

    The first record of each delivery can be found from the keys alone. Using those records as slice boundaries keeps
    each delivery within one slice, so numbering, aggregating and writing share a single shuffle of the records.
    """
    partition_cols = ["carrier_no"]
    seq_expr = f"(place - 1) % {orders_per_delivery} + 1"
    numbered_keys_df = running_sums(
        records_df.select(*partition_cols, *RECORD_KEY),
        partition_cols,
        RECORD_KEY,
        place="1",
    )
    boundaries_df = checkpointed(
        numbered_keys_df.filter(f"{seq_expr} = 1").drop("place")
    )
    num_slices = min(
        boundaries_df.count(),
        SLICES_PER_PARTITION * get_shuffle_partitions(records_df.sparkSession),
    )
    numbered_df = (
        Sliced.cut(records_df, partition_cols, RECORD_KEY, boundaries_df, num_slices)
        .running_sums(place="1")
        .rows
    )

    delivery_cols = ["_slice", *CARRIER_DELIVERY]
    running_window = f"PARTITION BY {comma_join(delivery_cols)} ORDER BY seq"
    full_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        numbered_df.selectExpr(
            "*",
            f"(place - 1) div {orders_per_delivery} + 1 AS delivery_no",
            f"{seq_expr} AS seq",
        )
        .selectExpr(
            "*",
            f"sum(amount) OVER ({running_window}) AS running_total",
            f"count(*) OVER ({full_window}) AS orders",
            f"sum(amount) OVER ({full_window}) AS total",
        )
        .sortWithinPartitions(*delivery_cols, "seq")
    )


def export_source_files(segments: DataFrame, folder: str, least_parts: int = 1) -> None:
    """Export each stored run in the source format, under `run_id=<id>`.

    Part files are sized so that the longest run has at least `least_parts` of them, provided it has enough lines.
    """
    _export_texts(record_texts(segments), record_keys(segments), folder, least_parts)


def export_outbox(lines: DataFrame, folder: str, least_parts: int = 1) -> None:
    """Write pending deliveries (columns `export_id`, `line_no` and `line`) unchanged under `export_id=<id>`."""
    _export_texts(
        lines.withColumnRenamed("line", "text"),
        lines.select("export_id", "line_no"),
        folder,
        least_parts,
    )


def _export_texts(
    texts_df: DataFrame, keys_df: DataFrame, folder: str, least_parts: int
) -> None:
    """Write each `text` value as one line.

    `keys_df` has two columns: the first identifies the output file, and the second is the sort key for its lines,
    which may have gaps.
    """
    file_col, sort_col = keys_df.columns
    numbered_df = running_sums(texts_df, [file_col], [sort_col], keys_df, place="1")
    (max_line_count,) = (
        keys_df.groupBy(file_col).count().selectExpr("coalesce(max(count), 0)").first()
    )
    line_expr = f"regexp_replace(text, {literal(r'[\r\n]')}, ' ')"
    lines_df = numbered_df.selectExpr(
        file_col, "place - 1 AS line_no", f"{line_expr} AS line"
    )
    write_text_files(
        lines_df,
        folder,
        [file_col],
        max_line_count,
        min(max(max_line_count // least_parts, 1), LINES_PER_PART),
    )
