"""Tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import UTC, date, datetime

from ordermill.operators.cases import extract_cases
from ordermill.operators.decoding import decode_segments
from ordermill.operators.deliveries import recompute_line_counters, with_masked_notes
from ordermill.reports import (
    cases,
    deliveries,
    mapping_quality,
    payments,
    pensions,
    privacy,
)
from ordermill.sources.tables import create_local_df
from tests.support.comparing import collect_sorted
from tests.support.records import (
    line,
    cessation_note_segment,
    payment_segment,
    person_segments,
    segment,
    stored,
)
from tests.support.small_format import DELIVERY_LINES, SMALL_RULES, SOURCE_LINES

HEADER, *ORDERS, TRAILER = DELIVERY_LINES
ONE, TWO, THREE = (str(number).zfill(14) for number in (1, 2, 3))


def make_delivery_lines_df(table, *files: list[str]):
    rows = [
        (export_id, *numbered_line)
        for export_id, file in enumerate(files, start=1)
        for numbered_line in enumerate(file)
    ]
    return table("delivery_lines", rows)


def make_crosswalk_entry(
    entry_id: int,
    export_id: int,
    prnr: str,
    seq: int = 1,
    panr: str = "970",
    prnr_new: str = "N",
) -> tuple:
    return entry_id, export_id, seq, None, prnr, prnr_new, panr, "970", "21"


def make_order_line(rules, tag: str, **values: str) -> str:
    """Build an order line in the sample format: a blank FT segment and one segment with the given field values."""
    layout = rules.mapping.layout
    fields = "".join(
        values.get(field.name, "").ljust(field.width)
        for field in layout.segment(tag).fields[1:]
    )
    return " " * layout.segment("FT").width + tag + fields + "Ÿ"


def test_validation_accepts_only_intact_delivery(table):
    lines = make_delivery_lines_df(
        table,
        DELIVERY_LINES,
        [HEADER, *ORDERS[1:], TRAILER],
        DELIVERY_LINES[1:],
        [HEADER, ORDERS[2][:-3]],
    )
    assert collect_sorted(
        deliveries.validate_deliveries(lines, SMALL_RULES.mapping)
    ) == [
        (1, True, True, 4, 3545, 0, 4, 3545, True),
        (2, True, True, 3, 2545, 0, 4, 3545, False),
        (3, False, True, 4, 3545, 0, 4, 3545, False),
        (4, True, False, 1, 0, 1, None, None, False),
    ]


def test_missing_line_is_reported_on_next_line_and_counters_are_recomputed(table):
    lines = make_delivery_lines_df(table, [HEADER, ORDERS[0], ORDERS[2], TRAILER])
    errors_df = deliveries.find_line_errors(lines, SMALL_RULES.mapping)
    assert collect_sorted(errors_df) == [
        (1, 2, "sequence", 3, 2),
        (1, 2, "total", 3540, 1040),
    ]
    assert [
        row[2:]
        for row in collect_sorted(recompute_line_counters(lines, SMALL_RULES.mapping))
    ] == [
        (HEADER, False),
        (ORDERS[0], False),
        ("00020240104000002000000010400065   7100219690000A00003 710000040Ÿ", True),
        (
            "NCSZ 00000002 0000000200000000         1040                                  001",
            True,
        ),
    ]


def test_finds_delivered_code_missing_from_code_table(table):
    lines = make_delivery_lines_df(
        table, [HEADER, ORDERS[0].replace("111Muster", "119Muster"), *ORDERS[1:]]
    )
    assert collect_sorted(deliveries.find_invalid_codes(lines, SMALL_RULES)) == [
        (1, 1, "11", "anredeschluesselANREDSC", "9", "0")
    ]


def test_drift_is_measured_against_latest_record_of_first_crosswalk_entry(table):
    renamed_line = SOURCE_LINES[0].replace("Mustermann", "Beispiel  ")
    texts = [SOURCE_LINES[0], renamed_line + "710000005", SOURCE_LINES[3]]
    segments = decode_segments(
        table("record_lines", [(1, *row, None) for row in enumerate(texts, 1)]),
        SMALL_RULES.layout,
    )
    entries = [
        make_crosswalk_entry(1, 1, "1" * 14, 1, "002"),
        make_crosswalk_entry(2, 1, "4" * 14, 1, "002"),
        make_crosswalk_entry(3, 1, "4" * 14, 4, "002"),
    ]
    drift_df = deliveries.find_drifted_fields(
        make_delivery_lines_df(table, DELIVERY_LINES),
        table("crosswalk", entries),
        segments,
        SMALL_RULES,
    )
    assert collect_sorted(drift_df) == [
        (1, 1, "11", "zunameZUNAME", "Musterma", "Beispiel", 1, 2),
        (1, 1, "71", "satzartbezeichnungSZAT", None, "71", 1, 2),
        (1, 1, "71", "zlbt", None, "0000005", 1, 2),
    ]


def test_traces_order_to_latest_record_as_of_export_date(table, layout):
    load_times = {
        1: datetime(2024, 1, 4, 23, 59),
        2: datetime(2024, 1, 3),
        3: datetime(2024, 1, 5),
    }
    runs = table(
        "runs",
        [
            (run_id, None, loaded_at.replace(tzinfo=UTC))
            for run_id, loaded_at in load_times.items()
        ],
    )
    segments = table(
        "segments",
        [
            row
            for run_id in load_times
            for row in stored([line(payment_segment(10 * run_id))], run_id)
        ],
    )
    entries = table(
        "crosswalk",
        [
            make_crosswalk_entry(1, 1, ONE),
            make_crosswalk_entry(2, 1, TWO),
            make_crosswalk_entry(3, 9, ONE),
        ],
    )
    assert collect_sorted(
        deliveries.trace_orders(
            entries,
            make_delivery_lines_df(table, DELIVERY_LINES),
            runs,
            segments,
            layout,
        )
    ) == [
        (1, 1, date(2024, 1, 4), 1, 1, 10),
        (2, 1, date(2024, 1, 4), None, None, None),
        (3, 9, None, None, None, None),
    ]


def test_account_history_orders_backdated_changes_and_versions_reused_accounts(
    table, layout
):
    iban_days = [("xx1", 1), ("XX1", 2), ("XX1", 9), ("XX2", 5), ("", 6), ("XX3", 32)]
    lines = [
        line(segment("15", iban=iban), datum=f"202301{day:02d}")
        for iban, day in iban_days
    ]
    assert [
        row[2:]
        for row in collect_sorted(
            pensions.account_history(table("segments", stored(lines)), layout)
        )
    ] == [
        (1, "XX1", date(2023, 1, 1), date(2023, 1, 5), 2),
        (2, "XX2", date(2023, 1, 5), date(2023, 1, 9), 1),
        (3, "XX1", date(2023, 1, 9), None, 1),
    ]


def test_field_changes_compare_against_previous_order_with_same_segment(table, layout):
    lines = [
        line(payment_segment(1)),
        line(person_segments("Test")),
        line(payment_segment(2), prnr=2),
        line(payment_segment(3)),
    ]
    changes_df = pensions.field_changes(table("segments", stored(lines)), layout)
    assert collect_sorted(changes_df) == [
        (1, 4, "61", "zlbt", 1, 1, "0000001", "0000003")
    ]


def test_flags_cessation_notes_with_self_unknown_or_contested_references(table, rules):
    lines = [
        line(cessation_note_segment(1)),
        line(cessation_note_segment(9), prnr=2),
        line(cessation_note_segment(2), prnr=3),
        line(cessation_note_segment(2), prnr=4),
        line(cessation_note_segment(3), prnr=5),
    ]
    violations_df = pensions.find_cessation_note_violations(
        table("segments", stored(lines)), rules.layout, rules.carriers
    )
    expected = [(1, "self"), (2, "unknown_pension"), (3, "contested"), (4, "contested")]
    assert collect_sorted(violations_df.select("ds_id", "problem")) == expected


def test_finds_duplicate_payments(table, layout):
    rows = stored(
        [
            line(payment_segment(7)),
            line(payment_segment(7)),
            line(payment_segment(8)),
            line(),
            line(),
        ]
    )
    rows += stored([line(payment_segment(7))], run_id=2)
    assert collect_sorted(
        payments.repeated_payments(table("segments", rows), layout)
    ) == [(1, 1, "970", ONE, 7, 3, True, 14)]


def test_reports_unmasked_notes_only_for_stored_pensions(table, rules):
    lines = make_delivery_lines_df(
        table,
        [make_order_line(rules, "91", panr="970", prnr=prnr) for prnr in (ONE, TWO)],
    )
    unmasked_df = privacy.find_unmasked_notes(
        lines, rules.mapping, table("segments", stored([line()] * 2)), rules.layout
    )
    assert collect_sorted(unmasked_df) == [(1, 0, "970", ONE)]


def test_masks_notes_referencing_real_pensions_and_flags_unparsable_lines(
    spark, table, rules
):
    def make_note_line(*prnrs: str) -> str:
        first, *rest = (
            make_order_line(rules, "91", panr="970", prnr=prnr.zfill(14))
            for prnr in prnrs
        )
        return first[:-1] + "".join(text.lstrip()[:-1] for text in rest) + "Ÿ"

    unparsable_line = make_note_line("A1").replace("91", "ZZ91", 1)
    pseudonyms = create_local_df(
        spark,
        [("970", "A1".zfill(14), ONE)],
        "panr string, prnr string, pseudonym string",
    )
    masked_df = with_masked_notes(
        make_delivery_lines_df(
            table, [HEADER, make_note_line("A1", "B2", "a1"), unparsable_line]
        ),
        rules.mapping,
        pseudonyms,
    )
    expected = [
        (HEADER, 0, False),
        (make_note_line("1", "B2", "1"), 2, False),
        (unparsable_line, 0, True),
    ]
    assert [row[2:] for row in collect_sorted(masked_df)] == expected


def test_reports_only_ibans_outside_pool_as_leaks(table, rules):
    lines = make_delivery_lines_df(
        table,
        [
            make_order_line(rules, "15", iban=iban)
            for iban in ("", rules.codes.iban_pool[0], "XX00")
        ],
    )
    assert collect_sorted(
        privacy.find_masking_leaks(lines, rules.mapping, rules.codes, rules.addresses)
    ) == [(1, 2, "15", "iban", "XX00")]


def test_case_coverage_conflicts_latest_records_and_import_audit(table, layout):
    keys = [f"X 970 {ONE}", f"970{TWO}", f"970{THREE}", "short"]
    cells = [
        ["Title"],
        ["Nr."],
        *(["1", key, None, None, "3"] for key in keys),
        [None] * 19,
    ]
    sheet = table(
        "sheet_rows",
        [("w", "s", row_no, row) for row_no, row in enumerate(cells, start=1)],
    )
    segments = table(
        "segments",
        stored(
            [line(payment_segment(1, zlzr="3")), line(payment_segment(1)), line(prnr=2)]
        ),
    )
    crosswalk = table(
        "crosswalk",
        [
            make_crosswalk_entry(1, 4, ONE),
            make_crosswalk_entry(2, 4, ONE),
            make_crosswalk_entry(3, 6, ONE),
        ],
    )

    assert [
        row[4:]
        for row in collect_sorted(
            cases.case_coverage(extract_cases(sheet), crosswalk, segments, layout)
        )
    ] == [
        (2, 2, 6, "delivered"),
        (1, 0, None, "stored"),
        (0, 0, None, "missing"),
        (0, 0, None, "no_key"),
    ]
    assert collect_sorted(
        cases.find_case_conflicts(extract_cases(sheet), segments, layout)
    ) == [("w", "s", 3, "zlzr", "3", "1", 1, 2)]
    assert collect_sorted(
        cases.get_latest_case_records(extract_cases(sheet), segments, layout)
    ) == [(1, 2), (1, 3)]
    assert collect_sorted(cases.sheet_import_audit(sheet)) == [
        ("w", "s", 2, 2, 1, 4, 0, 0, 0)
    ]


def test_mapping_loss_view_fanout_and_unmapped_fields(table):
    texts = [*SOURCE_LINES, SOURCE_LINES[2] + "710000002" + "111A".ljust(21) * 3]
    segments = decode_segments(
        table("record_lines", [(1, *row, None) for row in enumerate(texts, 1)]),
        SMALL_RULES.layout,
    )
    surname_loss_df = mapping_quality.mapping_loss(segments, SMALL_RULES).filter(
        "field = 'zunameZUNAME'"
    )
    assert collect_sorted(surname_loss_df) == [("11", "zunameZUNAME", 4, 3, 1, 0, 0, 1)]
    assert collect_sorted(mapping_quality.view_fanout(segments, SMALL_RULES)) == [
        (1, 5, 6, "11,71", 2, 126)
    ]
    unmapped_df = mapping_quality.unmapped_fields(segments, SMALL_RULES)
    assert collect_sorted(unmapped_df) == [
        (1, "36B", "folge", 1, 1, 2),
        (1, "FT", "ind", 5, 5, 1),
    ]
