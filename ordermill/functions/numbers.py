"""SQL expressions for parsing numbers. None of them fails on malformed input, with or without ANSI mode."""

from ordermill.functions.text import matches

DIGITS_PATTERN = " *[0-9]+"


def parse_number_if_matches(text: str, pattern: str) -> str:
    """Cast the text to BIGINT if it matches the pattern, otherwise return null."""
    return f"if({matches(text, pattern)}, try_cast({text} AS BIGINT), NULL)"


def parse_signed_number(text: str) -> str:
    """Parse ASCII digits with an optional leading sign. Any other input yields null."""
    return parse_number_if_matches(text, "[+-]?[0-9]+")


def cents(text: str) -> str:
    """Parse an amount field as cents. Spaces are treated as zeros; malformed and null values yield 0."""
    digits = f"replace({text}, ' ', '0')"
    return f"coalesce({parse_signed_number(digits)}, 0)"
