"""Tests for splitting the store into per-carrier deliveries. All records are synthetic."""

from itertools import batched

import pytest

from ordermill.config.options import DeliveryOptions
from ordermill.jobs import bulk_export
from ordermill.operators.envelope import (
    HEADER_MARK,
    TRAILER_MARK,
    TRAILER_ORDERS,
    TRAILER_TOTAL,
)
from ordermill.sources import text_files
from tests.support.plans import get_operator_columns, noted_steps
from tests.support.small_format import SMALL_RULES

CARRIER_BY_PANR = {"002": 1, "702": 1, "009": 2, "970": 3, "555": 3}
SIZE = 3


def make_record_segments(
    run_id: int, ds_id: int | None, panr: str, cents: int
) -> list[tuple]:
    return [
        (run_id, ds_id, 1, "FT", f"A71{panr}{'1' * 14}"),
        (run_id, ds_id, 2, "71", f"71{cents:07d}"),
    ]


def parse_int_at(text: str, start: int, width: int) -> int:
    return int(text[start : start + width])


def parse_int_field(text: str, qualified_name: str) -> int:
    field = SMALL_RULES.mapping.layout.field(qualified_name)
    return parse_int_at(text, field.start, field.width)


@pytest.mark.parametrize("lines_per_part", [2, 100])
def test_deliveries_are_numbered_and_written_without_reshuffling(
    table, tmp_path, monkeypatch, lines_per_part
):
    monkeypatch.setattr(text_files, "LINES_PER_PART", lines_per_part)
    panrs = ["002", "702", "002", "009", "970", "002", "555"]
    keys = [(run_id, ds_id) for run_id in (1, 2, 3) for ds_id in (None, *range(1, 20))]
    records = [
        (*key, panrs[index % len(panrs)], index + 1) for index, key in enumerate(keys)
    ]
    rows = [row for record in records for row in make_record_segments(*record)]
    # A duplicate row, a segment with null text and an orphan segment with no FT must not affect the output.
    segments_df = table(
        "segments",
        [*rows[::-1], rows[5], (1, 1, 3, "11", None), (4, 1, 2, "71", "710000009")],
    )
    with noted_steps() as steps:
        bulk_export.split_by_carrier(
            segments_df, SMALL_RULES, DeliveryOptions(), str(tmp_path / "out"), SIZE
        )

    expected = {
        f"carrier_no={carrier_no}/delivery_no={delivery_no}": amounts
        for carrier_no in set(CARRIER_BY_PANR.values())
        for delivery_no, amounts in enumerate(
            batched(
                (
                    cents
                    for *_, panr, cents in records
                    if CARRIER_BY_PANR[panr] == carrier_no
                ),
                SIZE,
            ),
            1,
        )
    }
    assert len(list(tmp_path.glob("out/carrier_no=*/delivery_no=*"))) == len(expected)
    for partition, amounts in expected.items():
        parts = sorted((tmp_path / "out" / partition).glob("part-*"))
        header, *orders, trailer = "".join(
            part.read_text("cp1252") for part in parts
        ).splitlines()
        assert header.startswith(HEADER_MARK) and trailer.startswith(TRAILER_MARK)
        counters = [
            (
                parse_int_field(text, "FT.laufendeNummerZL"),
                parse_int_field(text, "FT.beitragssummeBTSU"),
            )
            for text in orders
        ]
        assert counters == [
            (seq, sum(amounts[:seq])) for seq in range(1, len(amounts) + 1)
        ]
        assert (
            parse_int_at(trailer, *TRAILER_ORDERS),
            parse_int_at(trailer, *TRAILER_TOTAL),
        ) == (len(amounts), sum(amounts))
    shuffled_columns = get_operator_columns("Exchange", steps)
    assert (
        "raws" in shuffled_columns and not {"seq", "line", "value"} & shuffled_columns
    )


def test_empty_store_produces_no_deliveries(table, tmp_path):
    bulk_export.split_by_carrier(
        table("segments", []), SMALL_RULES, DeliveryOptions(), str(tmp_path / "out")
    )
    assert not list(tmp_path.glob("out/carrier_no=*"))
