"""Date parsing, UTC date extraction and payment start month calculation."""

from datetime import date

from ordermill.functions.sql import literal, is_in, case_when
from ordermill.functions.text import matches

MONTH_PATTERN = "(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])"
NO_MONTH = "000000"

# Payment period codes.
MONTHLY = "1"
QUARTERLY = "3"
HALF_YEARLY = "6"
YEARLY = "9"
LONG_PERIODS = (QUARTERLY, HALF_YEARLY, YEARLY)

# Transaction types of one-off payments, which have no start month to recompute.
SINGLE_PAYMENT_TYPES = ("70", "71", "72")


def parse_date(text: str) -> str:
    """Parse a `yyyyMMdd` string, returning null unless it is a valid date in the years 1900 to 2099."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"if({matches(text, MONTH_PATTERN + '[0-9]{2}')}, try_cast({iso_date} AS DATE), NULL)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the UTC month of a timestamp as `yyyyMM`."""
    return f"date_format({utc_day(timestamp)}, 'yyyyMM')"


def first_payment_month(base_month: date, period: str, in_advance: bool) -> str:
    """Return the start month, as `yyyyMM`, of a payment delivered in `base_month`.

    A payment is due in the base month, or a month earlier if paid in arrears, and is deferred to the next due date
    of its period. A January due date is skipped. For quarterly payments, the July check uses the base month rather
    than the due month, so a January delivery in arrears starts in July of the previous year.
    """
    year, month_index = divmod(
        base_month.year * 12 + base_month.month - (1 if in_advance else 2), 12
    )
    due_month = month_index + 1
    # (condition, start month) pairs per period, in order of precedence. Months above 12 roll over to the next year.
    schedule = {
        QUARTERLY: [
            (2 <= due_month <= 4, 4),
            (base_month.month <= 7, 7),
            (due_month <= 10, 10),
            (True, 13),
        ],
        HALF_YEARLY: [(2 <= due_month <= 7, 7), (True, 13)],
        YEARLY: [(2 <= due_month <= 7, 7), (True, 19)],
    }
    start_month = next(
        (month for condition, month in schedule.get(period, []) if condition), due_month
    )
    year_offset, start_index = divmod(start_month - 1, 12)
    return f"{year + year_offset:04d}{start_index + 1:02d}"


def is_in_advance(timing: str) -> str:
    """Check whether a timing code means payment in advance. Blank is treated as 0, as in all numeric fields."""
    return f"(rtrim({timing}) IN ('0', ''))"


def start_is_recomputed(transaction_type: str, start_month: str) -> str:
    """Check whether an order's start month is recomputed on delivery."""
    return f"({start_month} != '{NO_MONTH}' AND {is_in(transaction_type, SINGLE_PAYMENT_TYPES)} IS NOT TRUE)"


def payment_start(base_month: date, period: str, in_advance: str) -> str:
    """Build the SQL equivalent of `first_payment_month` for a period column and a boolean column."""

    def build_month_expr(code: str) -> str:
        advance_month, arrears_month = (
            literal(first_payment_month(base_month, code, advance))
            for advance in (True, False)
        )
        return f"if({in_advance}, {advance_month}, {arrears_month})"

    return case_when(
        period,
        {code: build_month_expr(code) for code in LONG_PERIODS},
        build_month_expr(MONTHLY),
    )


def recomputed_start(
    base_month: date, transaction_type: str, start_month: str, period: str, timing: str
) -> str:
    """Return an order's start month for a delivery in `base_month`, recomputed where applicable."""
    new_start_month = payment_start(base_month, period, is_in_advance(timing))
    return f"if({start_is_recomputed(transaction_type, start_month)}, {new_start_month}, {start_month})"
