"""Field accessors for records whose segments were extracted into `seg_<tag>` columns; see `operators.records`."""

from collections.abc import Callable, Iterable

from ordermill.config.layout import Field, Layout
from ordermill.functions.dates import MONTH_PATTERN, NO_MONTH, parse_date
from ordermill.functions.numbers import DIGITS_PATTERN, cents
from ordermill.functions.sql import NULL_TEXT, any_of, comma_join, literal, quoted
from ordermill.functions.text import is_blank, matches

CHECKED_TYPES = ("digits", "date", "month")


def segment_column(tag: str) -> str:
    """Return the name of the column that holds the segment with this tag."""
    return f"seg_{tag.lower()}"


def segment_text(tag: str) -> str:
    """Return the record's segment with this tag, or null if it is absent."""
    return quoted(segment_column(tag))


def has_any(tags: Iterable[str]) -> str:
    """Check whether the record's `tags` array contains any of the given tags."""
    return any_of(f"array_contains(tags, {literal(tag)})" for tag in tags)


def has_picked(tags: Iterable[str]) -> str:
    """Like `has_any` but cheaper. Requires the segments with these tags to be extracted into columns."""
    return any_of(f"{segment_text(tag)} IS NOT NULL" for tag in tags)


def field_value(field: Field, segment: str | None = None) -> str:
    """Extract the untrimmed field value: short or empty if the segment is truncated, null if it is absent."""
    return f"substr({segment or segment_text(field.tag)}, {field.start + 1}, {field.width})"


def record_amount(
    layout: Layout, get_value: Callable[[Field], str] = field_value
) -> str:
    """Return the first non-null amount field in cents. Fields are never summed, and the result is never null."""
    return cents(
        f"coalesce({comma_join([*map(get_value, layout.amount_fields), NULL_TEXT])})"
    )


def matches_field_type(value: str, field_type: str) -> str:
    """Check whether a value is blank or valid for its field type. Year-only dates (`yyyy0000`) are accepted."""
    predicates = {
        "digits": matches(value, DIGITS_PATTERN),
        "date": f"{parse_date(value)} IS NOT NULL OR {matches(value, '[0-9]{4}0000')}",
        "month": matches(value, f"{MONTH_PATTERN}|{NO_MONTH}"),
    }
    return (
        f"({is_blank(value)} OR {predicates[field_type]})"
        if field_type in predicates
        else "true"
    )
