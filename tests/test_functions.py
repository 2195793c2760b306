"""Tests for scalar functions, checked against hand-computed values and Python's built-in codecs."""

from datetime import date
from itertools import product

import pytest

from ordermill.functions import dates, encoding, keys, numbers, text
from ordermill.functions.sql import literal, is_in, quoted
from ordermill.sources.tables import create_local_df
from tests.support.records import encode_windows_1252


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a SQL expression for each input value, bound to column `x`."""

    def evaluate(expression: str, values, data_type: str = "string") -> list:
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"x {data_type}")
            .selectExpr(expression)
            .collect()
        ]

    return evaluate


def test_literals_escape_quotes_backslashes_and_variables(apply):
    for value in ["it's", "a\\b\\", "${env:HOME}", "\x00\n", "\\u0041", "%_"]:
        assert apply(literal(value), [""]) == [value]
    assert apply(is_in("x", []), ["a"]) == [False]
    assert quoted("a`b") == "`a``b`"


def test_zero_padding_matches_python_zfill(apply):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(" +-7Ä", repeat=length)
    ]
    for width in (1, 3, 6):
        expected = [value.replace(" ", "0").zfill(width)[-width:] for value in values]
        assert apply(text.zero_filled("x", width), values) == expected


def test_space_padding_and_right_alignment(apply):
    assert apply(text.blank_filled("x", 3), ["abcd", " a", "", "€😀", None]) == [
        "abc",
        " a ",
        "   ",
        "€😀 ",
        None,
    ]
    assert apply(text.right_align("x", 4), [7, -12, 123456], "bigint") == [
        "   7",
        " -12",
        "3456",
    ]


def test_is_blank_ignores_whitespace_other_than_spaces(apply):
    assert apply(text.is_blank("x"), ["", "  ", "\t", "\xa0", " a", None]) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_cents_parses_spaces_as_zeros_and_defaults_invalid_input_to_zero(apply):
    expected_by_input = {
        "0001234": 1234,
        "  12 4 ": 12040,
        "-000005": -5,
        "+7": 7,
        " -5": 0,
        "-": 0,
        "": 0,
        "1E3": 0,
        "１": 0,
    }
    assert apply(numbers.cents("x"), [*expected_by_input, "12\x85", None]) == [
        *expected_by_input.values(),
        0,
        0,
    ]


def test_replace_invisible_preserves_length_and_is_idempotent(apply):
    values = ["a\tb\nc", "\xa0\u200b ", "ü😀→", "\U000e0001\u0378", None]
    expected = ["a b c", "   ", "ü😀→", "  ", None]
    assert apply(text.replace_invisible("x"), values) == expected
    assert (
        apply(text.replace_invisible(text.replace_invisible("x")), values) == expected
    )
    assert apply(text.has_invisible("x"), ["a b", "a\tb"]) == [False, True]


def test_escape_text_matches_python_unicode_escape(apply):
    values = [chr(code_point) for code_point in range(300)] + ["", "a\\n'\"€😀 ~]["]
    assert apply(text.escape_text("x"), values) == [
        value.encode("unicode_escape").decode() for value in values
    ]


def test_windows_1252_round_trips_all_bytes(apply):
    all_bytes = bytes(range(256))
    (decoded,) = apply(encoding.from_windows_1252("x"), [all_bytes], "binary")
    assert (decoded[0x80], decoded[0x81], decoded[0x9F]) == ("€", "\x81", "Ÿ")
    assert encode_windows_1252(decoded) == all_bytes
    assert apply(encoding.to_windows_1252("x"), [decoded, "", "a😀\x80ł"]) == [
        all_bytes,
        b"",
        b"a???",
    ]


def test_parse_date_returns_null_for_invalid_or_out_of_range_dates(apply):
    values = [
        "20240229",
        "19000101",
        "20230229",
        "18991231",
        "21000101",
        "19690000",
        "2023011",
        "2023 101",
        "20231301",
    ]
    assert (
        apply(dates.parse_date("x"), values)
        == [date(2024, 2, 29), date(1900, 1, 1)] + [None] * 7
    )


@pytest.mark.parametrize(
    ("month", "starts"),
    [
        (1, "202101 202012 202107 202007 202201 202101 202207 202107"),
        (2, "202102 202101 202104 202107 202107 202201 202107 202207"),
        (3, "202103 202102 202104 202104 202107 202107 202107 202107"),
        (5, "202105 202104 202107 202104 202107 202107 202107 202107"),
        (7, "202107 202106 202107 202107 202107 202107 202107 202107"),
        (8, "202108 202107 202110 202110 202201 202107 202207 202107"),
        (11, "202111 202110 202201 202110 202201 202201 202207 202207"),
        (12, "202112 202111 202201 202201 202201 202201 202207 202207"),
    ],
)
def test_first_payment_month_by_period_and_timing(month, starts):
    schedules = product("1369", (True, False))
    assert [
        dates.first_payment_month(date(2021, month, 1), *schedule)
        for schedule in schedules
    ] == starts.split()


def test_iban_validation(apply):
    # Synthetic accounts with a nonexistent country code.
    valid_iban = "XX20997455292969085831"
    values = [
        valid_iban,
        valid_iban[:-1] + "2",
        valid_iban.lower(),
        "XX20",
        "XX20 97455292969085831",
        "",
    ]
    assert apply(keys.is_valid_iban("x"), values) == [True] + [False] * 5


def test_generated_pension_numbers(apply):
    assert apply(
        keys.generate_pension_number("x", "1001"), ["öz", "+a", "=", "", None]
    ) == [
        f"19690000{person_code}001"
        for person_code in ("ö55", "A55", "A55", " 55", "A00")
    ]
    assert apply(
        keys.generate_pension_number("'M'", "7", "'19500102'", "x"), ["1", "2", None]
    ) == [f"19500102M{sex_code}007" for sex_code in ("05", "55", "55")]
