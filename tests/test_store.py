"""Tests for loading, deleting and merging, including crash recovery around commits."""

import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.jobs import loading, maintenance, saved_views
from ordermill.jobs.current_pensions import (
    ORDER_FIELDS,
    PENSIONS,
    UNDATED,
    CurrentPensions,
)
from ordermill.jobs.segment_tables import SegmentTables
from ordermill.operators import views
from ordermill.operators.records import extract_record_fields
from ordermill.operators.views import (
    select_business_columns,
    query_views,
    register_segment_tables,
    register_views,
)
from ordermill.sources import filesystem
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.inbox import open_inbox
from ordermill.sources.store import (
    CROSSWALK,
    REJECTED_SHEET_ROWS,
    REJECTS,
    RUNS,
    SEGMENTS,
    TABLES,
    TEST_CASES,
    Store,
)
from tests.support.comparing import collect_sorted
from tests.support.plans import get_operator_columns, noted_steps
from tests.support.records import (
    line,
    cessation_note_segment,
    payment_segment,
    person_segments,
    stored,
    encode_windows_1252,
)
from tests.support.stops import stopped_before

LOADED_AT = datetime(2023, 1, 1, tzinfo=UTC)
TWO_LINES = [line(payment_segment(1)), line(payment_segment(2), "ZZ")]


def read_ids_on_disk(location: Path, table: str, column: str) -> set[int]:
    """Return the IDs in all of a table's data files, including uncommitted ones."""
    files = (location / table).rglob("*.parquet")
    return {
        value
        for file in files
        for value in pq.ParquetFile(file).read([column])[column].to_pylist()
    }


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.location)


@pytest.fixture
def location(tmp_path) -> Path:
    return tmp_path / "store"


@pytest.fixture
def inbox(tmp_path) -> Path:
    folder = tmp_path / "inbox"
    folder.mkdir()
    for mtime_offset, (name, lines) in enumerate(
        {"b.dat": TWO_LINES, "a.dat": []}.items()
    ):
        (folder / name).write_bytes(encode_windows_1252("\r\n".join(lines)))
        os.utime(folder / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    return folder


@pytest.fixture
def filled(spark, table, location) -> Store:
    """Return a populated store with runs 1 and 2 in one shard and run 5000 in another."""
    run_ids = (1, 2, 5000)
    return Store(spark, str(location)).adopt(
        table(
            "segments", [row for run_id in run_ids for row in stored(TWO_LINES, run_id)]
        ),
        table("runs", [(run_id, "old.dat", LOADED_AT) for run_id in run_ids]),
        table(
            "crosswalk", [(n, 1, n, None, " ", None, "", None, None) for n in (1, 2, 3)]
        ),
    )


def test_store_rejects_folder_with_unrelated_files(spark, inbox):
    with pytest.raises(FileExistsError):
        Store(spark, str(inbox))


def test_load_is_atomic_and_idempotent(spark, layout, inbox, location):
    def load() -> int:
        return loading.load_folder(spark, str(inbox), layout, str(location))

    with stopped_before(HadoopFolder, "publish_text"):
        load()
    store = Store(spark, str(location))
    assert read_ids_on_disk(location, "segments", "run_id") == {1}
    assert store.segments().isEmpty() and store.read(RUNS).isEmpty()

    assert (load(), load()) == (2, 0)
    assert collect_sorted(store.read(RUNS).select("run_id", "file_name")) == [
        (1, "b.dat"),
        (2, "a.dat"),
    ]
    assert collect_sorted(store.segments()) == stored(TWO_LINES)
    assert collect_sorted(store.read(REJECTS)) == [
        (1, 2, TWO_LINES[1], "unknown_tag", "ZZ", 64)
    ]
    assert len(list((location / "segments").glob("batch=*"))) == 1

    os.utime(inbox / "b.dat")
    assert load() == 1
    store.compact(SEGMENTS)
    assert store.batch_count(SEGMENTS) == 1
    assert collect_sorted(reopen_store(store).segments()) == stored(
        TWO_LINES, 1
    ) + stored(TWO_LINES, 3)


def test_batched_load_retries_only_uncommitted_batch(spark, layout, inbox, location):
    store = Store(spark, str(location))
    with stopped_before(HadoopFolder, "publish_text", after_calls=1):
        loading.load_inbox(
            store, open_inbox(spark, str(inbox)), layout, runs_per_commit=1
        )
    assert loading.load_folder(spark, str(inbox), layout, str(location)) == 1
    assert collect_sorted(store.read(RUNS).select("run_id", "file_name")) == [
        (1, "b.dat"),
        (2, "a.dat"),
    ]


def test_watch_folder_loads_empty_and_underscore_prefixed_files_once_and_compacts(
    spark, layout, inbox, location, monkeypatch
):
    monkeypatch.setattr(loading, "LOADS_PER_COMPACTION", 2)
    store = Store(spark, str(location))
    polls = loading.watch_folder(store, str(inbox), layout, pause_seconds=0)
    assert (next(polls), next(polls)) == (0, 2)
    (inbox / "_orders.dat").write_bytes(b"\xef\xbb\xbf")
    assert (next(polls), next(polls), next(polls)) == (0, 1, 0)
    assert collect_sorted(store.read(RUNS).select("run_id", "file_name")) == [
        (1, "b.dat"),
        (2, "a.dat"),
        (3, "_orders.dat"),
    ]
    assert (
        collect_sorted(store.segments([3])) == [(3, 1, 1, "FT", "ï»¿")]
        and store.batch_count(SEGMENTS) == 1
    )


@pytest.mark.parametrize("completed_waves", [0, 2])
def test_load_registered_runs_resumes_after_crash(
    table, layout, filled, completed_waves
):
    rows = [
        (run_id, n, text, None)
        for run_id in (2, 6, 7, 8)
        for n, text in enumerate(TWO_LINES, start=1)
    ]
    lines_df = table("record_lines", [*rows, *rows, (2, 3, line(), None)])

    with stopped_before(HadoopFolder, "publish_text", after_calls=completed_waves):
        loading.load_registered_runs(filled, lines_df, layout, runs_per_commit=1)
    assert filled.segments().count() == 4 * (3 + completed_waves)

    for _ in range(2):
        loading.load_registered_runs(filled, lines_df, layout)
    assert collect_sorted(filled.segments()) == [
        row for run_id in (1, 2, 6, 7, 8, 5000) for row in stored(TWO_LINES, run_id)
    ]
    assert collect_sorted(filled.read(REJECTS).select("run_id")) == [(6,), (7,), (8,)]


def test_run_and_tag_filters_prune_partitions(filled):
    def get_input_files(df) -> set[str]:
        return {row[0] for row in df.selectExpr("input_file_name()").collect()}

    plan = (
        filled.segments([5000])
        .filter("tag = '61'")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.collectLeaves().head().selectedPartitions().partitionCount() == 1
    assert len(get_input_files(filled.segments())) == 4


def test_delete_runs_removes_data_from_disk_without_rewriting_other_shards(
    filled, location
):
    other_shard_files = sorted(location.glob("segments/*/shard=5/*/*.parquet"))
    for run_ids in (None, 1, 1, [77]):
        assert maintenance.delete_runs(filled, run_ids) == []

    assert (
        read_ids_on_disk(location, "segments", "run_id")
        == read_ids_on_disk(location, "runs", "run_id")
        == {2, 5000}
    )
    assert collect_sorted(filled.segments()) == stored(TWO_LINES, 2) + stored(
        TWO_LINES, 5000
    )
    assert sorted(location.glob("segments/*/shard=5/*/*.parquet")) == other_shard_files
    assert filled.read(CROSSWALK).count() == 3


@pytest.mark.parametrize(
    "moment",
    [(HadoopFolder, "publish_text"), (HadoopFolder, "remove_if_own")],
    ids=["before", "after"],
)
def test_interrupted_delete_can_be_retried_without_data_loss(filled, location, moment):
    with stopped_before(*moment):
        maintenance.delete_crosswalk_entries(filled, [2])
    store = reopen_store(filled)
    assert {1, 3} <= {row.entry_id for row in store.read(CROSSWALK).collect()}

    maintenance.delete_crosswalk_entries(store, [2])
    assert collect_sorted(store.read(CROSSWALK)) == [
        (n, 1, n, None, " ", None, "", None, None) for n in (1, 3)
    ]
    assert read_ids_on_disk(location, "crosswalk", "entry_id") == {1, 3}


def test_obsolete_folders_from_earlier_process_are_reported_but_not_removed(
    filled, location, monkeypatch
):
    files_before = set(location.rglob("*.parquet"))
    monkeypatch.setattr(filesystem, "PROCESS_MARK", "later")
    obsolete_folders = maintenance.delete_runs(filled, 1)

    assert collect_sorted(filled.segments()) == stored(TWO_LINES, 2) + stored(
        TWO_LINES, 5000
    )
    assert files_before <= set(location.rglob("*.parquet"))
    shards = [
        f"file:{shard}"
        for table in ("segments", "runs")
        for shard in location.glob(f"{table}/*/shard=0")
    ]
    assert (
        obsolete_folders
        == filled.obsolete_folders()
        == [shard for shard in shards if "_later_" not in shard]
    )


def test_concurrent_transactions_reject_second_commit_and_preserve_first(
    spark, table, filled, location
):
    other_store = Store(spark, str(location))
    with pytest.raises(FileExistsError), other_store.transaction() as rejected_txn:
        rejected_txn.clear(CROSSWALK)
        with filled.transaction() as committed_txn:
            committed_txn.append(SEGMENTS, table("segments", stored(TWO_LINES, 9)))
            maintenance.delete_runs(other_store, None)
    assert collect_sorted(other_store.segments([9])) == stored(TWO_LINES, 9)
    assert other_store.read(CROSSWALK).count() == 3


def test_delete_all_preserves_schemas_and_max_run_id(
    spark, layout, filled, inbox, location
):
    schemas = [filled.read(table).dtypes for table in TABLES]
    maintenance.delete_runs(filled, maintenance.ALL)
    maintenance.delete_crosswalk_entries(filled, maintenance.ALL)

    store = reopen_store(filled)
    assert not list(location.rglob("*.parquet"))
    assert [store.read(table).dtypes for table in TABLES] == schemas
    loading.load_folder(spark, str(inbox), layout, str(location))
    assert collect_sorted(store.read(RUNS).select("run_id")) == [(5001,), (5002,)]
    with pytest.raises(ValueError, match="expected ids"):
        maintenance.delete_runs(store, "5001")


def test_sheet_rows_with_too_many_cells_are_rejected(spark, table, location):
    store = Store(spark, str(location))
    overlong_row = [None] * 19
    rows = [
        ("w", "s", 1, ["Nr."]),
        ("w", "s", 2, ["1"]),
        ("w", "s", 3, overlong_row),
        ("w", "unmarked", 1, overlong_row),
    ]
    loading.import_test_cases(store, table("sheet_rows", rows))
    assert collect_sorted(store.read(TEST_CASES).select("row_no", "nr")) == [(2, "1")]
    assert collect_sorted(store.read(REJECTED_SHEET_ROWS)) == [
        ("w", "s", 3, overlong_row)
    ]


def test_segment_tables_have_per_tag_schemas_and_persist_rows(
    spark, table, layout, location
):
    SegmentTables(spark, str(location), layout).append(
        table("segments", stored([line("71 0")]))
    )
    reopened = SegmentTables(spark, str(location), layout)
    assert spark.table(reopened.name("71")).columns == [
        "run_id",
        "ds_id",
        "seg_no",
        "segment_name",
        "satzart",
        "zlbt",
    ]
    assert collect_sorted(spark.table(reopened.name("71"))) == [
        (1, 1, 2, "Einmalzahlung", "71", " 0")
    ]
    assert spark.table(reopened.name("36B")).isEmpty()


def test_segment_tables_sort_before_parsing_fields(spark, table, layout, location):
    with noted_steps() as steps:
        SegmentTables(spark, str(location), layout).append(
            table("segments", stored([line(payment_segment(1))]))
        )
    assert get_operator_columns("Sort", steps) == {
        "run_id",
        "ds_id",
        "seg_no",
        "tag",
        "raw",
        "table_name",
    }


def test_segment_table_columns_are_prefixed_with_their_tag(spark, table, layout):
    segments_df = table(
        "segments",
        stored([line(cessation_note_segment(7), person_segments("Test"), prnr=8)]),
    )
    register_segment_tables(segments_df, layout, ["FT", "11", "91"])
    notes_df = query_views(spark, "SELECT * FROM sa_91", layout)
    assert notes_df.columns == [
        "s91__datum",
        "s91__monat",
        "s91__panr",
        "s91__prnr",
        "s91__grund",
    ]
    query = """SELECT f.prnr, n.prnr, zuname, vorname AS called
        FROM sa_ft f JOIN sa_91 n USING (ds_id) JOIN sa_11 USING (ds_id)"""
    values = {
        name: text.strip("0 ")
        for name, text in query_views(spark, query, layout).first().asDict().items()
    }
    assert values == {
        "sft__prnr": "8",
        "s91__prnr": "7",
        "s11__zuname": "Test",
        "called": "Erika",
    }


def test_field_selected_twice_gets_unique_column_names(spark, table, layout):
    def fetch_first_row(query: str, **options) -> dict[str, str]:
        row = select_business_columns(spark.sql(query), layout, **options).first()
        return {name: str(value).strip() for name, value in row.asDict().items()}

    segments_df = table(
        "segments",
        stored(
            [line(person_segments("First"), person_segments("Second")), line(voat="71")]
        ),
    )
    register_segment_tables(segments_df, layout, ["11"])
    register_views(segments_df, layout, {"v": []})
    self_join_sql = "SELECT a.zuname, b.zuname{} FROM sa_11 a JOIN sa_11 b USING (run_id, ds_id) WHERE a.seg_no < b.seg_no"
    assert fetch_first_row(self_join_sql.format("")) == {
        "s11__zuname": "First",
        "s11__zuname_2": "Second",
    }
    assert fetch_first_row(self_join_sql.format(""), keep_repeats=False) == {
        "s11__zuname": "Second"
    }
    columns = query_views(
        spark, self_join_sql.format(", 1 s11__zuname_2, 2 n, 3 N"), layout
    ).columns
    assert columns == ["s11__zuname", "s11__zuname_3", "s11__zuname_2", "n", "N_2"]

    header_columns = [field.column for field in layout.segment("FT").fields]
    assert query_views(spark, "SELECT * FROM v", layout).columns == header_columns
    assert query_views(spark, "SELECT *, '99' AS voat FROM v", layout).columns == [
        *header_columns,
        "sft__voat_2",
    ]
    assert query_views(spark, "SELECT voat, sa_ft_voat FROM v", layout).columns == [
        "sft__voat",
        "sft__voat_2",
    ]
    joined_row = fetch_first_row("SELECT * FROM v a JOIN v b ON a.ds_id + 1 = b.ds_id")
    assert len(joined_row) == 2 * len(header_columns) and (
        joined_row["sft__voat"],
        joined_row["sft__voat_2"],
    ) == ("21", "71")


def test_saved_views_persist_across_sessions_and_include_new_runs(
    spark, table, layout, filled, location
):
    rows = [
        (1, "v_a", ["61", "FT", "61"]),
        (2, "V_A", []),
        (3, "v_b", ["b7"]),
        (4, "V_B", []),
    ]
    expected_rejects = [
        (2, "V_A", "the name is taken"),
        (3, "v_b", "the layout has no segment b7"),
    ]
    assert (
        collect_sorted(
            saved_views.save_views(
                filled, table("view_definitions", rows[::-1]), layout
            )
        )
        == expected_rejects
    )
    files_before = sorted(location.rglob("*"))
    assert (
        collect_sorted(
            saved_views.save_views(filled, table("view_definitions", rows), layout)
        )
        == expected_rejects
    )
    assert sorted(location.rglob("*")) == files_before

    loading.load_registered_runs(
        filled,
        table(
            "record_lines", [(9, 1, line(payment_segment(5), payment_segment(6)), None)]
        ),
        layout,
    )
    new_session = spark.newSession()
    assert saved_views.open_views(Store(new_session, str(location))) == {
        "v_a": ["61"],
        "V_B": [],
    }
    assert collect_sorted(
        new_session.sql("SELECT int(sa_61_zlbt) FROM v_a WHERE run_id = 9")
    ) == [(5,), (6,)]


def test_gather_once_views_return_same_rows_without_shuffle(
    spark, table, layout, monkeypatch
):
    monkeypatch.setattr(views, "COMBINATIONS_PER_BLOCK", 10)
    # Synthetic edge cases: a record with many segment combinations, null keys and text, a duplicate row,
    # and an orphan segment with no FT header.
    high_fanout_line = line(
        person_segments("Muster"),
        *(
            text
            for number in range(15)
            for text in (cessation_note_segment(number), payment_segment(number))
        ),
    )
    rows = stored(
        [high_fanout_line, line(payment_segment(1), payment_segment(2)), line()]
    )
    rows_with_nulls = [
        (1, None, 1, "FT", line()),
        (1, None, 2, "61", None),
        (1, 2, None, "91", cessation_note_segment(7)),
        (1, 3, 2, None, "x"),
    ]
    segments_df = table(
        "segments",
        [*rows, *rows_with_nulls, rows[-2], (2, 1, 2, "61", payment_segment(3))],
    )
    view_definitions = {
        "v_both": ["61", "91"],
        "v_paid": ["61"],
        "v_names": ["11", "12"],
        "v_keys": [],
    }

    register_views(segments_df, layout, view_definitions)
    expected_by_view = {
        name: Counter(spark.table(name).collect()) for name in view_definitions
    }
    register_views(segments_df, layout, view_definitions, gather_once=True)
    for name, expected in expected_by_view.items():
        assert Counter(spark.table(name).collect()) == expected
        assert not get_operator_columns("Exchange", [spark.table(name)])
    assert [row_counts.total() for row_counts in expected_by_view.values()] == [
        230,
        20,
        4,
        4,
    ]
    assert (
        spark.table("v_both")
        .filter("ds_id = 1")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_pension_merge_handles_out_of_order_batches_and_crashes(
    spark, table, layout, location
):
    def make_orders(run_id: int, *prnr_date_pairs: tuple[int, str]):
        lines = [line(prnr=prnr, datum=datum) for prnr, datum in prnr_date_pairs]
        return extract_record_fields(
            table("segments", stored(lines, run_id)), layout, **ORDER_FIELDS
        )

    def collect_current_pensions() -> list[tuple]:
        return collect_sorted(
            pensions.current().selectExpr("int(prnr)", "run_id", "outcome")
        )

    pensions = CurrentPensions(spark, str(location), merges_per_compaction=3)
    pensions.rebuild(make_orders(1, (1, "20230601"), (2, "20230601")))
    newer_df = make_orders(2, (1, "20230701"), (3, "20230701"), (4, "20230230"))
    older_df = make_orders(3, (1, "20230615"), (2, "20230101"), (3, "20230101"))

    with stopped_before(HadoopFolder, "publish_text"):
        pensions.merge(newer_df)
    assert collect_current_pensions() == [(1, 1, "kept"), (2, 1, "kept")]
    for batch_df in (newer_df, older_df, newer_df):
        pensions.merge(batch_df)
    assert collect_current_pensions() == [
        (1, 2, "updated"),
        (2, 1, "kept"),
        (3, 2, "inserted"),
    ]
    assert collect_sorted(pensions.read(UNDATED).select("run_id", "ds_id")) == [(2, 3)]

    files_before = set(location.rglob("*.parquet"))
    pensions.merge(make_orders(4, (3, "20230801")))
    (new_file,) = set(location.rglob("*.parquet")) - files_before
    assert (
        all(file.exists() for file in files_before)
        and pq.read_metadata(new_file).num_rows == 1
    )
    pensions.merge(make_orders(5, (2, "20230801")))
    assert pensions.batch_count(PENSIONS) == 1
    assert collect_current_pensions() == [
        (1, 2, "updated"),
        (2, 5, "updated"),
        (3, 4, "inserted"),
    ]
