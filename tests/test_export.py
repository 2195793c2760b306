"""Tests for exports: hand-computed output, crash recovery and rejected requests. All people and accounts are fictional."""

import csv
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ordermill.config.lookups import CodeTables
from ordermill.config.options import DeliveryOptions, Selection, Step, ViewQuery
from ordermill.config.rows import ConfigError
from ordermill.jobs import export, loading, saved_views
from ordermill.operators.conversion import (
    convert_orders,
    format_order_lines,
    build_selected_records,
    select_with_shared_scan,
    build_stored_orders,
)
from ordermill.operators.decoding import decode_segments
from ordermill.plans.exporting import publish_case_delivery
from ordermill.reports.deliveries import find_line_errors, validate_deliveries
from ordermill.reports.sampling import select_covering_records
from ordermill.sources import text_files
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.store import CROSSWALK, EXPORTS, Store
from ordermill.sources.tables import create_local_df
from tests.support.comparing import collect_sorted
from tests.support.files import read_part_files
from tests.support.plans import get_operator_columns, noted_steps
from tests.support.records import (
    line,
    payment_segment,
    person_segments,
    segment,
    stored,
    encode_windows_1252,
)
from tests.support.small_format import DELIVERY_LINES, SMALL_RULES, SOURCE_LINES
from tests.support.stops import stopped_before
from tests.support.tables import get_sample_folder

UNMASKED_OPTIONS = DeliveryOptions(
    steps=Step.ALL & ~Step.MASK_IBANS & ~Step.MASK_ADDRESSES
)
DELIVERED_BYTES = encode_windows_1252("".join(f"{text}\r\n" for text in DELIVERY_LINES))


@pytest.fixture
def store(spark, table, tmp_path) -> Store:
    lines_df = table(
        "record_lines",
        [(1, ds_id, text, None) for ds_id, text in enumerate(SOURCE_LINES, start=1)],
    )
    return Store(spark, str(tmp_path / "store")).adopt(
        decode_segments(lines_df, SMALL_RULES.layout)
    )


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def everything(out) -> export.Export:
    return export.Export(f"{out}/all.txt", Selection(), UNMASKED_OPTIONS)


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    return [
        row
        for part in read_part_files(folder)
        for row in csv.DictReader(part.decode().splitlines())
    ]


def test_delivery_matches_hand_computed_output_byte_for_byte(
    store, table, out, everything, monkeypatch
):
    def make_case_row(prnr_digit: str, order_types: str) -> list[str | None]:
        return ["1", f"X 002 {prnr_digit * 14}", None, None, None, None, order_types]

    sheet_rows = [["Nr."], make_case_row("1", "21,71"), make_case_row("4", "71")]
    loading.import_test_cases(
        store,
        table(
            "sheet_rows", [("w", "s", n, cells) for n, cells in enumerate(sheet_rows)]
        ),
    )

    monkeypatch.setattr(text_files, "LINES_PER_PART", 2)

    assert export.export_delivery(store, SMALL_RULES, everything) == 1
    assert [part.count(b"\r\n") for part in read_part_files(out / "all.txt")] == [
        2,
        2,
        2,
    ]
    assert b"".join(read_part_files(out / "all.txt")) == DELIVERED_BYTES
    path = f"file:{out}/all.txt"
    assert collect_sorted(store.read(CROSSWALK))[2] == (
        3,
        1,
        3,
        path,
        "3" * 14,
        "19690000A00003",
        "009",
        "002",
        "71",
    )
    assert collect_sorted(store.read(EXPORTS).drop("written_at", "fingerprint")) == [
        (1, "true", "all", path)
    ]
    assert collect_sorted(store.case_report(1).select("new_key", "voat", "dekas")) == [
        ("002 19690000M55001", "21", "21,71")
    ]
    (report_row,) = read_csv_rows(out / "all_testfallbeschreibungen.csv")
    assert (report_row["new_key"], report_row["dekas"]) == (
        "002 19690000M55001",
        "21,71",
    )

    review_rows = read_csv_rows(out / "all_testdaten.csv")
    assert list(review_rows[0]) == [
        rule.column for rule in SMALL_RULES.targets.values()
    ]
    assert ["".join(row.values()) + "Ÿ" for row in review_rows] == DELIVERY_LINES[1:-1]

    single_file_request = export.Export(
        f"{out}/again",
        Selection(),
        replace(UNMASKED_OPTIONS, all_cases=True),
        single_file=True,
    )
    assert export.export_delivery(store, SMALL_RULES, single_file_request) == 2
    assert (out / "again").read_bytes() == DELIVERED_BYTES
    assert collect_sorted(store.delivery_lines(2)) == list(enumerate(DELIVERY_LINES))
    assert collect_sorted(store.case_report(2).select("entry_id", "voat_listed")) == [
        (5, True),
        (8, False),
    ]


@pytest.mark.parametrize(
    "files_published", [0, 1], ids=["before the files are moved", "before the commit"]
)
def test_interrupted_export_resumes_and_committed_export_is_idempotent(
    store, tmp_path, out, everything, files_published
):
    with stopped_before(HadoopFolder, "publish_text", after_calls=files_published):
        export.export_delivery(store, SMALL_RULES, everything)
    assert (out / "all.txt").exists() == files_published
    assert store.read(EXPORTS).isEmpty() and store.read(CROSSWALK).isEmpty()

    export.export_delivery(store, SMALL_RULES, everything)
    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert export.export_delivery(store, SMALL_RULES, everything) == 1
    assert sorted(tmp_path.rglob("*")) == files_before_rerun
    assert not list(out.glob("draft*")) and not store.obsolete_folders()
    assert (
        collect_sorted(store.delivery_lines(1)) == list(enumerate(DELIVERY_LINES))
        and store.read(CROSSWALK).count() == 4
    )


def test_batch_export_resumes_after_interruption_between_write_and_commit(store, out):
    no_step_options = DeliveryOptions(steps=Step.NONE)
    order_types = ("21", "99", "71")
    requests = [
        export.Export(
            f"{out}/{t}.txt",
            Selection(f"voat = '{t}'"),
            no_step_options,
            review_table=False,
        )
        for t in order_types
    ]
    with stopped_before(HadoopFolder, "publish_text", after_calls=2):
        export.export_deliveries(store, SMALL_RULES, requests)
    first_export_files = sorted((out / "21.txt").iterdir())
    assert not (out / "71.txt").exists()

    export.export_deliveries(store, SMALL_RULES, requests)
    assert collect_sorted(store.read(EXPORTS).select("export_id", "file_stem")) == [
        (1, "21"),
        (2, "71"),
    ]
    assert (
        sorted((out / "21.txt").iterdir()) == first_export_files
        and read_part_files(out / "71.txt")[0].count(b"\r\n") == 3
    )


def test_batch_export_shuffles_records_once_and_logs_same_entries_as_single_exports(
    store, out
):
    no_step_options = DeliveryOptions(steps=Step.NONE)
    order_types = ("21", "71")
    requests = [
        export.Export(
            f"{out}/{t}.txt",
            Selection(f"voat = '{t}'"),
            no_step_options,
            review_table=False,
        )
        for t in order_types
    ]
    with noted_steps() as steps:
        export.export_deliveries(store, SMALL_RULES, requests)
    assert sum("raw" in get_operator_columns("Exchange", [step]) for step in steps) == 1
    assert [
        export.export_delivery(store, SMALL_RULES, request) for request in requests
    ] == [1, 2]

    with noted_steps() as steps:
        export.export_deliveries(store, SMALL_RULES, requests)
    assert len(steps) == 1 and store.read(EXPORTS).count() == 2
    export.export_deliveries(store, SMALL_RULES, requests, store.segments().limit(0))
    with pytest.raises(FileExistsError):
        export.export_deliveries(
            store, SMALL_RULES, requests, store.segments().filter("tag = 'FT'")
        )


def test_shared_scan_returns_same_records_as_individual_selections(table, rules):
    # Synthetic edge cases: repeated segments, duplicate rows, null keys and raw text, a second FT, and a segment with no FT.
    rows = stored(
        [
            line(payment_segment(1), payment_segment(2)),
            line(voat="71"),
            line(person_segments("Muster"), voat="72"),
            line(voat="99"),
        ]
    )
    malformed_rows = [
        (1, None, 1, "FT", line()),
        (1, None, 2, "61", None),
        (2, 1, 1, "FT", None),
        (1, 2, 2, "FT", line()),
    ]
    segments_df = table(
        "segments",
        [*rows, *malformed_rows, rows[1], (3, 1, 2, "61", payment_segment(3))],
    )
    shared_selections = [
        Selection(predicate)
        for predicate in (
            "voat = '21' -- regular",
            "voat = '71'",
            "ds_id < 4",
            "voat IS NULL",
        )
    ]
    standalone_selections = [
        Selection("voat = '21'", multiply=False),
        Selection("voat = '21'", limit=1),
        Selection("voat = '21'", tags=("11",)),
        Selection("voat = '21'", keys=segments_df),
        Selection("sa_61_zlbt IS NULL"),
        Selection("rand() < 0.5"),
        ViewQuery("SELECT 1"),
    ]
    results = select_with_shared_scan(
        segments_df, rules, [*shared_selections, *standalone_selections]
    )
    assert [records_df is None for records_df in results] == [False] * len(
        shared_selections
    ) + [True] * len(standalone_selections)
    for selection, records_df in zip(shared_selections, results):
        expected_df = build_selected_records(segments_df, rules, selection)
        assert Counter(map(str, records_df.collect())) == Counter(
            map(str, expected_df.collect())
        )


def test_changed_request_does_not_reuse_existing_delivery(
    store, table, tmp_path, everything
):
    base_request = replace(
        everything, options=DeliveryOptions(steps=Step.NONE), review_table=False
    )
    export.export_delivery(store, SMALL_RULES, base_request)
    modified_df = store.segments().selectExpr(
        "* EXCEPT (raw)", "replace(raw, 'Probe', 'Prima') AS raw"
    )
    for rules, request, segments_df in [
        (SMALL_RULES, replace(base_request, options=UNMASKED_OPTIONS), None),
        (
            SMALL_RULES,
            replace(base_request, options=replace(base_request.options, seed=1)),
            None,
        ),
        (SMALL_RULES, replace(base_request, selection=Selection("voat = '71'")), None),
        (replace(SMALL_RULES, codes=CodeTables({})), base_request, None),
        (SMALL_RULES, base_request, modified_df),
    ]:
        with pytest.raises(FileExistsError, match="other records, rules or options"):
            export.export_delivery(store, rules, request, segments_df)

    assert (
        export.export_delivery(
            store,
            SMALL_RULES,
            replace(everything, file_path=f"{tmp_path}/other/all.txt"),
        )
        == 2
    )
    assert read_part_files(tmp_path / "other" / "all.txt") == [DELIVERED_BYTES]
    (tmp_path / "mine.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="taken"):
        export.export_delivery(
            store, SMALL_RULES, replace(base_request, file_path=f"{tmp_path}/mine.txt")
        )


def test_writes_nothing_for_empty_selection_or_missing_lookup(store, out, everything):
    empty_request = replace(everything, selection=Selection("voat = '99'"))
    with pytest.raises(export.EmptySelectionError):
        export.export_delivery(store, SMALL_RULES, empty_request)
    with pytest.raises(ConfigError, match="MASK_ADDRESSES needs the addresses"):
        export.export_delivery(
            store, SMALL_RULES, replace(everything, options=DeliveryOptions())
        )
    assert store.read(EXPORTS).isEmpty() and not out.exists()


def test_total_matches_delivered_lines_when_amount_is_truncated(
    store, table, rules, out
):
    segments_df = table(
        "segments", stored([line(payment_segment(100)), line("76ZI123")])
    )
    request = export.Export(
        f"{out}/cut.txt",
        Selection(),
        DeliveryOptions(steps=Step.NONE),
        review_table=False,
    )
    lines_df = store.delivery_lines(
        export.export_delivery(store, rules, request, segments_df)
    ).selectExpr("1 export_id", "*")
    assert collect_sorted(
        validate_deliveries(lines_df, rules.mapping).select("total", "accepted")
    ) == [(1_230_100, True)]
    assert find_line_errors(lines_df, rules.mapping).isEmpty()
    source_total_options = replace(request.options, total_source_amounts=True)
    assert (
        export.convert_selection(
            segments_df, rules, Selection(), source_total_options
        ).total
        == 223
    )


def test_selection_accepts_key_table_such_as_covering_set(spark, store):
    def get_delivered_prnr_digits(keys_df) -> list[str]:
        orders_df = export.convert_selection(
            store.segments(), SMALL_RULES, Selection(keys=keys_df), UNMASKED_OPTIONS
        ).orders
        return [
            prnr[0] for _, prnr in collect_sorted(orders_df.select("seq", "prnr_old"))
        ]

    assert get_delivered_prnr_digits(
        create_local_df(
            spark, [(1, 4), (1, 2), (1, 4), (7, 7)], "run_id bigint, ds_id bigint"
        )
    ) == ["2", "4"]
    assert get_delivered_prnr_digits(
        select_covering_records(store.segments(), SMALL_RULES.layout)
    ) == ["1", "2", "3"]


def test_saved_view_query_export_preserves_rows_values_and_order(store, table, out):
    def export_query(query: str) -> list[str]:
        request = export.Export(
            f"{out}/v.txt",
            ViewQuery(query),
            DeliveryOptions(steps=Step.NONE),
            review_table=False,
        )
        lines = collect_sorted(
            store.delivery_lines(export.export_delivery(store, SMALL_RULES, request))
        )[1:-1]
        return [f"{text[40]} {text[17:28]} {text[55:]}" for _, text in lines]

    saved_views.save_views(
        store, table("view_definitions", [(1, "v_paid", ["61"])]), SMALL_RULES.layout
    )
    with pytest.raises(ConfigError, match="lacks FT.ind"):
        export_query("SELECT sa_61_zlbt FROM v_paid")
    with pytest.raises(export.EmptySelectionError):
        export_query("SELECT * FROM v_paid WHERE voat = '99'")
    assert not out.exists()

    query = """SELECT ind, voat, panr, prnr, if(voat = '21', 7, NULL) AS sa_61_zlbt
        FROM (SELECT * FROM v_paid WHERE ds_id > 2 UNION ALL SELECT * FROM v_paid WHERE ds_id = 4) ORDER BY prnr DESC"""
    payment_suffix = "61000000000000700Ÿ"
    assert export_query(query) == [
        f"4 00000000007 {payment_suffix}",
        f"4 00000000014 {payment_suffix}",
        "3 00000000014 Ÿ",
    ]
    assert store.read(EXPORTS).first().selection == query


def test_append_crosswalk_is_idempotent_per_export(store):
    conversion = export.convert_selection(
        store.segments(), SMALL_RULES, Selection(), UNMASKED_OPTIONS
    )
    for export_id in (7, 7, 8):
        export.append_crosswalk(store, conversion, SMALL_RULES, export_id, "x")
    assert [row[:3] for row in collect_sorted(store.read(CROSSWALK))] == [
        (n + 1, 7 + n // 4, n % 4 + 1) for n in range(8)
    ]


def test_uses_fallback_carrier_when_most_frequent_panr_is_unlisted(table):
    lines = [
        (1, n, f"A21{panr}".ljust(20), None)
        for n, panr in enumerate(["999", "999", "971", "002"])
    ]
    segments_df = decode_segments(table("record_lines", lines), SMALL_RULES.layout)
    orders_df = export.convert_selection(
        segments_df, SMALL_RULES, Selection(), UNMASKED_OPTIONS
    ).orders
    assert [
        panr for _, panr in collect_sorted(orders_df.select("seq", "sft__panr"))
    ] == ["970", "970", "971", "970"]
    assert not [name for name in orders_df.columns if name.startswith(("s11", "s61"))]


def test_selection_supports_segment_filters_multiply_and_limit(table, rules):
    lines = [
        line(payment_segment(1), payment_segment(2), segment("ST01", info="000009")),
        line(payment_segment(3)),
    ]
    segments_df = table("segments", stored(lines))

    def get_amounts(selection: Selection) -> list[int]:
        orders_df = export.convert_selection(
            segments_df, rules, selection, DeliveryOptions(steps=Step.NONE)
        ).orders
        return [
            int(cents)
            for _, cents in collect_sorted(
                orders_df.select("seq", "s61__zahlbetragzlbt")
            )
        ]

    assert get_amounts(Selection()) == [1, 2, 3]
    assert get_amounts(Selection(multiply=False, limit=1, tags=("61",))) == [2]
    assert get_amounts(
        Selection(
            "SA_ST01_info = '000009' AND sa_61_zlbt > '0000001' AND run_id IN (1, 2)"
        )
    ) == [2]


def test_selection_can_filter_on_segment_excluded_from_conversion(table, rules):
    segments_df = table(
        "segments",
        stored(
            [
                line(person_segments("Test"), payment_segment(1), payment_segment(2)),
                line(person_segments("Other")),
            ]
        ),
    )
    selection = Selection("sa_61_seg_no IS NOT NULL", tags=("11",))
    conversion = export.convert_selection(
        segments_df, rules, selection, DeliveryOptions(steps=Step.NONE)
    )
    assert (conversion.order_count, conversion.total) == (1, 0)
    assert {
        name.partition("__")[0] for name in conversion.orders.columns if "__" in name
    } == {"sft", "s11"}


def test_options_apply_to_dates_and_pension_numbers(table, rules):
    options = DeliveryOptions(date(2030, 2, 3), date(2029, 2, 1), rekey_by_birth=True)
    segments_df = table(
        "segments",
        stored([line(person_segments("Test"), payment_segment(1, zlzr="3"))]),
    )
    orders_df = export.convert_selection(
        segments_df, rules, Selection(), options
    ).orders
    result_df = orders_df.select(
        "sft__auftragsdatumdt", "s61__zahlbeginnzlbe", "sft__prnr"
    )
    assert collect_sorted(result_df) == [("20300203", "202904", "19500101T55001")]


def test_counters_wrap_on_field_overflow(table, rules):
    records_df = build_stored_orders(table("segments", stored([line()])), rules)
    numbered_df = records_df.selectExpr(
        "*", "stack(2, 1000000L, 123456789012L, 2L, -5L) AS (seq, running_total)"
    )
    lines_df = format_order_lines(
        convert_orders(numbered_df, rules, DeliveryOptions(steps=Step.NONE)), rules, []
    )
    counters_and_lengths = [
        (text[11:28], len(text)) for (text,) in collect_sorted(lines_df)
    ]
    assert counters_and_lengths == [
        ("00000023456789012", 56),
        ("000002-0000000005", 56),
    ]


def test_publish_case_delivery_does_not_broadcast_catalogue_or_delivered_files(
    spark, table, tmp_path
):
    for name in (
        "source_layout",
        "field_mapping",
        "code_tables",
        "carriers",
        "address_pool",
    ):
        (tmp_path / f"{name}.parquet").symlink_to(
            Path(get_sample_folder(), f"{name}.parquet")
        )
    sheet_rows = [
        ("w", "s", 0, ["Nr."]),
        ("w", "s", 1, ["1", f"X 970 {'1' * 14}", None, None, None, None, "21"]),
    ]
    table("sheet_rows", sheet_rows).write.parquet(str(tmp_path / "sheet_rows.parquet"))
    segment_rows = stored(
        [line(payment_segment(100), prnr=digit * 14) for digit in "12"]
    )
    table("segments", segment_rows).write.parquet(str(tmp_path / "segments.parquet"))

    with noted_steps() as steps:
        published_df = publish_case_delivery(spark, str(tmp_path))
    assert collect_sorted(published_df.select("seq", "prnr_old", "case_rows")) == [
        (1, "1" * 14, 1)
    ]
    large_table_columns = {
        "case_key",
        "beschreibung",
        "line_starred",
        "sft__prnr",
        "prnr_old",
    }
    assert not large_table_columns & get_operator_columns(
        "BroadcastExchange", [*steps, published_df]
    )
