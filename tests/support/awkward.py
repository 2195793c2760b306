"""The smallest sample tables, extended with edge cases for every rule.

All added rows, including the corrupted copies of sample rows, are synthetic test data.
"""

from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests.support.records import (
    line,
    cessation_note_segment,
    payment_segment,
    person_segments,
    segment,
    stored,
    encode_windows_1252,
)
from tests.support.tables import sample_rows, write_tables

NOON = datetime(2023, 12, 5, 12, tzinfo=UTC)
SPECIAL_CHARS = " +-0\t\x00\x1a\x81\xa0\\'\"%_€Ÿüß"
ACCOUNT = "XX20997455292969085831"
OTHER_ACCOUNT = "XX51471947630818188672"
SURNAME_VARIANTS = ["Maier", " MAIER", "Meyer", "Mäyr", "M", "Xy", "aMier"]
PENSION_KEY = "970" + "7".zfill(14)


def write_edge_case_tables(folder: Path) -> str:
    rng = Random(7)
    lines = make_edge_case_lines() + [
        _corrupt_text(row[2], rng)
        for row in rng.choices(sample_rows("record_lines"), k=300)
    ]
    extra_rows = {
        "segments": _make_segments(lines),
        "runs": _runs(),
        "record_lines": _make_record_lines(lines, rng),
        "inbox_files": _make_inbox_files(lines),
        "crosswalk": _make_crosswalk(),
        "delivery_lines": _make_delivery_lines(rng),
        "outbox_lines": [
            (0, n, _corrupt_text(row[2], rng))
            for n, row in enumerate(sample_rows("outbox_lines"))
        ],
        "sheet_rows": _make_sheet_rows(),
    }
    tables = {name: sample_rows(name) + rows for name, rows in extra_rows.items()}
    return write_tables(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def make_edge_case_lines() -> list[str]:
    accounts = [
        segment("15", iban=iban)
        for iban in (ACCOUNT, ACCOUNT.lower(), OTHER_ACCOUNT, "", ACCOUNT, "XX1")
    ]
    suffixes = [
        " ",
        "  junk",
        " x",
        "3",
        "36",
        "363",
        "36 ",
        "392",
        "ST",
        "ST0",
        "ST01",
        "b7",
        "FT",
        "7601",
        "76ZI12",
    ]
    return [
        "",
        "A2",
        "A21970",
        *(line(suffix) for suffix in suffixes),
        line(payment_segment(5), "FT2564" + "9" * 14 + "20230301", payment_segment(6)),
        *(
            line(payment_segment(cents), segment("71", zlbt="0000040"))
            for cents in ("-5", "+5", "12 4  7", "1E3", 0, 9999999)
        ),
        *(line(payment_segment(1)[:length]) for length in (2, 5, 11, 17, 18)),
        line("61  202001-"),
        line(
            payment_segment(
                1, zlbe="", zlzr="X", zlte="7", rtbt="91234567", egpt="0000000"
            ),
            voat=" 1",
        ),
        *(
            line(payment_segment(1, zlzr=period, zlte=timing), voat=voat)
            for period, timing, voat in product("369", "0 1", ("21", "70"))
        ),
        line(
            person_segments("A"),
            person_segments("B"),
            payment_segment(1),
            payment_segment(2),
            payment_segment(3),
            *[segment("ST01", info="000001")] * 101,
        ),
        line(
            segment("71", zlbt="0000001"),
            segment("71", zlbt="0000002"),
            person_segments("A"),
            person_segments("A"),
            voat="71",
        ),
        *(
            line(segment(tag, zuname=name))
            for tag in ("11", "36B", "36E")
            for name in ("+a", "=b", "", "Ö" * 35)
        ),
        line(
            segment("B7", land="811", ort="${env:HOME} \\ ' € \x81"),
            segment("M8", strasse="x" * 36),
        ),
        line(segment("65", art="1")[:10] + "ab" + " " * 9),
        line(segment("65", art="1")[:10] + "cd" + " " * 9),
        *(
            line(person_segments(name), prnr=100 + n)
            for n, name in enumerate(SURNAME_VARIANTS)
        ),
        *(
            line(person_segments("Maier", born=birth_date), prnr=birth_date)
            for birth_date in ("19500230", "19500000", "18991231", "1950 101")
        ),
        *(
            line(account, payment_segment(n), prnr=7, datum=f"2023010{9 - n // 2}")
            for n, account in enumerate(accounts)
        ),
        *(
            line(payment_segment(1), prnr=7, datum=datum)
            for datum in ("20240229", "20230229", "21000101", "2023011")
        ),
        *(line(cessation_note_segment(200 + n + 1), prnr=200 + n) for n in range(20)),
        *(
            line(cessation_note_segment(referenced_prnr), payment_segment(9), prnr=prnr)
            for prnr, referenced_prnr in (
                (300, 301),
                (301, 300),
                (302, 300),
                (303, 303),
            )
        ),
        line(cessation_note_segment(7, panr="564"), panr="000"),
        line(cessation_note_segment(7)[:-1], prnr="abc"),
        line(cessation_note_segment(7)[:-2], panr="   "),
    ]


def _corrupt_text(text: str, rng: Random) -> str:
    for _ in range(rng.randrange(6) if text else 0):
        index = rng.randrange(len(text))
        text = text[:index] + rng.choice(SPECIAL_CHARS) + text[index + 1 :]
    return text[: rng.randrange(len(text) + 1)] if rng.random() < 0.3 else text


def _make_segments(lines: list[str]) -> list[tuple]:
    payment_lines = [
        line(payment_segment(1)),
        line(payment_segment(1)),
        line(payment_segment(2)),
    ]
    return [
        *stored(lines, 999),
        *stored(payment_lines, 1000),
        *stored(payment_lines, 1001),
        *stored([payment_lines[2], payment_lines[2], payment_lines[0]], 1002),
        (1500, 1, 1, "FT", line()),
        (1500, 1, 3, "71", "710000001"),
        (1500, 9, 2, "61", payment_segment(4)),
        (1500, 5_000_000_000, 1, "FT", line()),
        (1501, 1, 2, "11", "11"),
    ]


def _runs() -> list[tuple]:
    end_of_month = datetime(2023, 6, 30, 23, 59, 59, 999999, tzinfo=UTC)
    return [
        (999, None, end_of_month),
        (1000, "again.dat", NOON),
        (1001, "again.dat", NOON),
        (1002, "again.dat", NOON - timedelta(days=1)),
        (1003, "again.dat", NOON + timedelta(days=1)),
        (2000, "AGAIN.dat", NOON),
        (2001, None, NOON),
    ]


def _make_record_lines(lines: list[str], rng: Random) -> list[tuple]:
    rows = [
        (
            2000,
            2 * ds_id,
            text,
            None if ds_id % 17 == 0 else NOON + timedelta(minutes=rng.randrange(3000)),
        )
        for ds_id, text in enumerate(lines, start=1)
    ]
    epsilon = timedelta(microseconds=1)
    gap = timedelta(minutes=30)
    week = timedelta(days=7)
    offsets = [
        timedelta(),
        gap,
        2 * gap + epsilon,
        week,
        week + epsilon,
        -week,
        -week - epsilon,
        timedelta(hours=12),
    ]
    rows += [
        (2001, n, line(payment_segment(n), prnr=7), NOON + offset)
        for n, offset in enumerate(offsets, start=2)
    ]
    rows += [
        (2001, 1, line(cessation_note_segment(7), payment_segment(1), prnr=7), NOON),
        (1000, 1, line(payment_segment(77)), NOON),
    ]
    return rows + rng.choices(rows, k=40)


def _make_inbox_files(lines: list[str]) -> list[tuple]:
    encoded_line = encode_windows_1252(line(payment_segment(1)))
    contents = [
        encode_windows_1252("\r\n".join(lines)),
        b"",
        b"\n",
        b"\r\r",
        encoded_line + b"\r" + encoded_line + b"\n\r\n" + encoded_line,
        b"\xef\xbb\xbf" + encoded_line + b"\r\n",
        bytes(byte for byte in range(256) if byte not in b"\r\n"),
    ]
    paths = [
        "in/a b.dat",
        "in/_hidden",
        "plain.gz",
        "in/",
        "in/ä[1]:*.txt",
        "in/same",
        "in/same",
    ]
    return [
        (900 - n, path, NOON, content)
        for n, (path, content) in enumerate(zip(paths, contents))
    ]


def _make_crosswalk() -> list[tuple]:
    panr, prnr = PENSION_KEY[:3], PENSION_KEY[3:]
    keys = [
        (panr, prnr),
        (panr, "ABC".zfill(14)),
        (PENSION_KEY[:4], PENSION_KEY[4:]),
        (None, prnr),
        (panr, prnr[1:]),
        ("9_0", prnr),
    ]
    return [
        (
            5_000 * export_id + n,
            export_id,
            1 + n // 2,
            None,
            old_prnr,
            "NEW" if n else None,
            old_panr,
            "970",
            voat,
        )
        for export_id, voat in ((1200, "21"), (1201, None), (1202, "2a"), (1299, ""))
        for n, (old_panr, old_prnr) in enumerate(keys)
    ]


def _make_delivery_lines(rng: Random) -> list[tuple]:
    sample_lines = [row[2] for row in sample_rows("delivery_lines")]
    orders = [text for text in sample_lines if text.endswith("Ÿ")]
    header = next(text for text in sample_lines if text.startswith("VOSZ"))

    def make_header(file_date: str) -> str:
        return header[:23] + file_date + header[29:]

    def make_order(seq: str, total: str) -> str:
        return orders[0][:11] + seq + total + "0056" + orders[0][32:55] + "Ÿ"

    wraparound_orders = [
        make_order("999999", "99999999999"),
        make_order("000000", "-0000000001"),
        make_order("00 001", "+0000000001"),
    ]
    exports = {
        1200: [
            make_header("300623"),
            *(_corrupt_text(text, rng) for text in rng.choices(sample_lines, k=150)),
        ],
        1201: [
            make_header("290623"),
            *wraparound_orders,
            wraparound_orders[0],
            "",
            "Ÿ",
            orders[0][:-1] + orders[1][55:],
            orders[0] + "Ÿ",
        ],
        1202: [make_header("310623"), make_header("010723"), "NCSZ"],
        1203: [header, "NCSZ 00000000        000000000           -0".ljust(80)],
    }
    return [
        (export_id, 3 * n, text)
        for export_id, texts in exports.items()
        for n, text in enumerate(texts)
    ]


def _make_sheet_rows() -> list[tuple]:
    def make_case_row(
        key: str | None, types: str | None = "21", period: str = " 3 "
    ) -> list[str | None]:
        return ["1", key, None, None, period, "UEBW", types]

    cells = [
        ["Nr. "],
        ["Nr."],
        [],
        [None] * 19,
        ["Nr."],
        make_case_row(f"X {PENSION_KEY[:3]}\xa0{PENSION_KEY[3:]}\t"),
        make_case_row(PENSION_KEY, "121,2A", "1"),
        make_case_row(PENSION_KEY, None, ""),
        make_case_row(PENSION_KEY[1:]),
        make_case_row("970" + "aBc".zfill(14)),
        make_case_row(None),
        ["\u200b\U0001f600\u2028\ue000\U000e0001\u0378"] * 18,
    ]
    rows_with_header = [
        ("odd.xlsx", "marked", row_no, row) for row_no, row in enumerate(cells, start=1)
    ]
    return [*rows_with_header, ("odd.xlsx", "bare", 1, make_case_row(PENSION_KEY))]
