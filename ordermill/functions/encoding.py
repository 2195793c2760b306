"""Windows-1252 encoding and decoding, which Spark's `encode` and `decode` do not support.

Windows-1252 differs from ISO-8859-1 only in bytes 0x80 to 0x9F, so these functions use ISO-8859-1 and remap that
range. The five bytes that are unassigned in Windows-1252 map to the code points of the same value.
"""

from ordermill.functions.sql import literal

_LATIN1_C1_CHARS = "".join(chr(byte) for byte in range(0x80, 0xA0))
_CP1252_C1_CHARS = "".join(
    char.encode("latin-1").decode("cp1252", "ignore") or char
    for char in _LATIN1_C1_CHARS
)
_CHARSET_CHUNK_PATTERN = literal(r"[\x00-\x7F\xA0-\xFF]+|(?s:.)")


def from_windows_1252(binary: str) -> str:
    """Decode Windows-1252 bytes to a string."""
    return _translate_charset(
        f"decode({binary}, 'ISO-8859-1')", _LATIN1_C1_CHARS, _CP1252_C1_CHARS
    )


def to_windows_1252(text: str) -> str:
    """Encode a string as Windows-1252, one byte per character, replacing unsupported characters with `?`."""
    return f"encode({_translate_charset(text, _CP1252_C1_CHARS, _LATIN1_C1_CHARS)}, 'ISO-8859-1')"


def _translate_charset(text: str, from_chars: str, to_chars: str) -> str:
    """Remap characters, passing through runs common to both charsets, which is 10x faster than `translate`."""
    is_common = "ascii(piece) < 128 OR ascii(piece) BETWEEN 160 AND 255"
    remapped = f"if({is_common}, piece, substr({literal('?' + to_chars)}, instr({literal(from_chars)}, piece) + 1, 1))"
    return f"array_join(transform(regexp_extract_all({text}, {_CHARSET_CHUNK_PATTERN}, 0), piece -> {remapped}), '')"
