"""Build the header and trailer records that enclose a delivery's order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.config.layout import Span
from ordermill.config.options import DeliveryOptions
from ordermill.functions.sql import comma_join, literal
from ordermill.functions.text import blank_filled, right_align

# The header and trailer prefixes, and the fixed width of both records.
HEADER_MARK, TRAILER_MARK = "VOSZ", "NCSZ"
ENVELOPE_WIDTH = 80

# The positions of the order count and the total in the trailer.
TRAILER_ORDERS = Span(14, 8)
TRAILER_TOTAL = Span(30, 13)

SENDER_COLUMNS = ("company_no", "short_name")


def header_line(options: DeliveryOptions, delivery_no_expr: str | None = None) -> str:
    """Build SQL for the header from the sender columns `company_no` and `short_name`. Nulls become spaces."""
    parts = [
        literal(f"{HEADER_MARK}RP "),
        blank_filled("coalesce(company_no, '')", 8),
        blank_filled(literal(options.recipient_no), 8),
        literal(f"{options.file_date:%d%m%y}"),
        blank_filled("coalesce(short_name, '')", 15),
        blank_filled(literal(options.recipient_name), 15),
        literal(f"ZA{options.base_month:%m.%y}"),
        right_align(literal(options.shipment_no), 4),
        "space(7)",
        right_align(delivery_no_expr or literal(options.delivery_no), 3, "0"),
    ]
    return f"concat({comma_join(parts)})"


def trailer_line(options: DeliveryOptions, delivery_no_expr: str | None = None) -> str:
    """Build SQL for the trailer from `orders` and `total`. Deliveries contain no notices, so both counts are equal."""
    order_count = right_align("orders", 8, "0")
    notice_count = right_align("0", 8, "0")
    parts = [
        literal(f"{TRAILER_MARK} "),
        order_count,
        "space(1)",
        order_count,
        notice_count,
        right_align("total", 13),
        "space(34)",
        right_align(delivery_no_expr or literal(options.delivery_no), 3, "0"),
    ]
    return f"concat({comma_join(parts)})"


def add_header_and_trailer(
    lines: DataFrame,
    summaries: DataFrame | None,
    group_cols: Sequence[str],
    options: DeliveryOptions,
    delivery_no_expr: str | None = None,
) -> DataFrame:
    """Return complete deliveries as rows with a zero-based `line_no` and `line`.

    `lines` holds `seq` and `line` per order; `summaries` holds `orders`, `total` and the sender per delivery.
    Without `summaries`, each line must include those columns. The header is then emitted right before the first order
    and the trailer right after the last, which preserves the sort order.
    """
    header = header_line(options, delivery_no_expr)
    trailer = trailer_line(options, delivery_no_expr)
    if summaries is None:
        stack_args = f"0L, if(seq = 1, {header}, NULL), seq, line, orders + 1, if(seq = orders, {trailer}, NULL)"
        return lines.selectExpr(
            *group_cols, f"stack(3, {stack_args}) AS (line_no, line)"
        ).filter("line IS NOT NULL")
    envelopes = summaries.selectExpr(
        *group_cols, f"stack(2, 0L, {header}, orders + 1, {trailer}) AS (line_no, line)"
    )
    return lines.selectExpr(*group_cols, "seq AS line_no", "line").unionByName(
        envelopes
    )
