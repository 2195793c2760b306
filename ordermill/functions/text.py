"""SQL expressions for padding, comparing and cleaning fixed-width text. Only U+0020 counts as a space or blank."""

from string import ascii_lowercase, ascii_uppercase

from ordermill.functions.sql import literal, case_when

_INVISIBLE = literal(r"[\p{C}\p{Z}&&[^ ]]")
_NEEDS_ESCAPE = r"[^ -\[\]-~]"
_SHORT_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def is_blank(text: str) -> str:
    return f"(rtrim({text}) = '')"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a Java regular expression."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters only, so that a key's length and umlauts are preserved."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def blank_filled(text: str, width: int) -> str:
    """Return the leftmost `width` characters, right-padded with spaces."""
    return f"rpad({text}, {width}, ' ')"


def zero_filled(text: str, width: int) -> str:
    """Return the rightmost `width` characters, zero-padded after any leading sign, with spaces replaced by zeros."""
    return f"""replace(CASE
        WHEN length({text}) >= {width} THEN substr({text}, -{width})
        WHEN substr({text}, 1, 1) IN ('+', '-')
            THEN concat(substr({text}, 1, 1), lpad(substr({text}, 2), {width - 1}, '0'))
        ELSE lpad({text}, {width}, '0') END, ' ', '0')"""


def right_align(number: str, width: int, pad_char: str = " ") -> str:
    """Return the rightmost `width` characters of a number in decimal notation, left-padded with `pad_char`."""
    return f"substr(concat({literal(pad_char * width)}, string({number})), -{width})"


def has_invisible(text: str) -> str:
    """Check whether `replace_invisible` would change the text."""
    return f"({text} RLIKE {_INVISIBLE})"


def replace_invisible(text: str) -> str:
    """Replace each control, format, unassigned or separator code point with a space."""
    return f"regexp_replace({text}, {_INVISIBLE}, ' ')"


def needs_escape(text: str) -> str:
    """Check whether `escape_text` would change the text."""
    return f"({text} RLIKE {literal(_NEEDS_ESCAPE)})"


def escape_text(text: str) -> str:
    """Backslash-escape backslashes and all code points outside printable ASCII."""
    hex2_format, hex4_format, hex8_format = (
        literal(fmt) for fmt in (r"\x%02x", r"\u%04x", r"\U%08x")
    )
    code_point_escape = f"""CASE
        WHEN ascii(piece) BETWEEN 32 AND 126 THEN piece
        WHEN ascii(piece) <= 255 THEN format_string({hex2_format}, ascii(piece))
        WHEN ascii(piece) <= 65535 THEN format_string({hex4_format}, ascii(piece))
        ELSE format_string({hex8_format}, ascii(piece)) END"""
    escape_expr = case_when(
        "piece",
        {char: literal(escaped) for char, escaped in _SHORT_ESCAPES.items()},
        code_point_escape,
    )
    token_pattern = literal(rf"[ -\[\]-~]+|{_NEEDS_ESCAPE}")
    return f"array_join(transform(regexp_extract_all({text}, {token_pattern}, 0), piece -> {escape_expr}), '')"
