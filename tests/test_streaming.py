"""Tests for streaming job behavior across micro-batches. Final results are compared with SQL in other tests."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.operators.cases import extract_cases
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.store import RUNS, Store
from ordermill.sources.tables import SCHEMAS, create_local_df
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import pensions
from ordermill.streaming.intake import FileLoader
from ordermill.streaming.job import UpsertTable, StreamJob
from ordermill.streaming.monitors import CarrierDayTotals, RejectRates, TransferSessions
from ordermill.streaming.replay import replay
from tests.support.comparing import collect_sorted
from tests.support.records import (
    line,
    cessation_note_segment,
    payment_segment,
    person_segments,
    stored,
    encode_windows_1252,
)
from tests.support.stops import SimulatedCrash

NOON = datetime(2023, 12, 5, 12, tzinfo=UTC)


def run_until_idle(job: StreamJob, source_df) -> None:
    for query in job.start(source_df):
        try:
            query.processAllAvailable()
        finally:
            query.stop()


def test_upsert_table_ignores_replayed_batches_and_drops_stale_rows(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(
        spark, str(tmp_path / "table"), schema, ["key"], batches_per_compaction=3
    )
    for batch_id, rows in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", None)]),
        (1, [("a", None)]),
    ]:
        table.update(create_local_df(spark, rows, schema), batch_id)
    assert collect_sorted(table.rows()) == [("a", None), ("b", 1)]
    assert spark.read.parquet(str(tmp_path / "table" / "updates")).count() == 2


def test_late_line_merges_two_sessions_after_restart(spark, table, tmp_path):
    def append_line(ds_id: int, minute: int) -> None:
        lines_df = table(
            "record_lines", [(1, ds_id, "x", NOON + timedelta(minutes=minute))]
        )
        lines_df.write.mode("append").parquet(str(tmp_path / "landed"))

    def restart_and_collect_sessions() -> list[tuple]:
        job = TransferSessions(spark, str(tmp_path / "job"))
        run_until_idle(
            job,
            spark.readStream.schema(SCHEMAS["record_lines"]).parquet(
                str(tmp_path / "landed")
            ),
        )
        return collect_sorted(
            job.result().select("first_ds_id", "last_ds_id", "line_count")
        )

    append_line(1, minute=0)
    append_line(3, minute=60)
    assert restart_and_collect_sessions() == [(1, 1, 1), (3, 3, 1)]
    append_line(2, minute=30)
    append_line(3, minute=60)
    assert restart_and_collect_sessions() == [(1, 3, 3)]


def test_quarantines_lines_without_timestamp_and_deduplicates(
    spark, table, rules, tmp_path
):
    timed_row = (1, 1, line(payment_segment(5)), NOON)
    untimed_row = (1, 2, line(payment_segment(7)), None)
    job = CarrierDayTotals(spark, str(tmp_path / "job"), rules.layout, rules.carriers)
    totals_df = replay(
        table(
            "record_lines", [timed_row, timed_row, untimed_row, untimed_row]
        ).coalesce(1),
        job,
        batches_per_start=(1, 1),
    )
    assert collect_sorted(totals_df) == [
        (NOON.date(), rules.carriers.fallback.carrier_no, 1, 5, 5)
    ]
    assert collect_sorted(job.untimed_lines()) == [untimed_row]


def test_file_is_loaded_exactly_once_despite_checkpoint_loss(
    spark, table, layout, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    files = [
        (
            number,
            f"in/file {number}.dat",
            NOON,
            encode_windows_1252(line(payment_segment(number))),
        )
        for number in (1, 2)
    ]
    for count in (1, 2):
        replay(
            table("inbox_files", files[:count]),
            FileLoader(str(tmp_path / f"job-{count}"), store, layout),
            (1,),
        )
    assert collect_sorted(store.read(RUNS).select("run_id", "file_name")) == [
        (1, "file 1.dat"),
        (2, "file 2.dat"),
    ]
    assert collect_sorted(store.segments()) == stored(
        [line(payment_segment(1))], 1
    ) + stored([line(payment_segment(2))], 2)


@pytest.mark.parametrize(
    "moment",
    [(HadoopFolder, "publish_text"), (Warehouse, "_obsolete")],
    ids=["written", "committed"],
)
def test_conflicts_are_written_exactly_once_after_mid_batch_failure(
    spark, table, layout, tmp_path, moment
):
    def append_lines(*lines: tuple[int, str, timedelta]) -> None:
        rows = [(1, ds_id, text, NOON + offset) for ds_id, text, offset in lines]
        table("record_lines", rows).write.mode("append").parquet(
            str(tmp_path / "landed")
        )

    def restart_and_collect_conflicts() -> list[tuple]:
        job = pensions.CessationConflicts(spark, str(tmp_path / "job"), layout)
        run_until_idle(
            job,
            spark.readStream.schema(SCHEMAS["record_lines"]).parquet(
                str(tmp_path / "landed")
            ),
        )
        return collect_sorted(
            job.result().select("note_ds_id", "ds_id", "amount", "after_note")
        )

    def simulate_crash(*_) -> None:
        raise SimulatedCrash

    week = timedelta(days=7)
    second = timedelta(seconds=1)
    append_lines(
        (1, line(payment_segment(10)), -week),
        (2, line(cessation_note_segment(1), payment_segment(20)), 0 * week),
        (3, line(payment_segment(3)), -week - second),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*moment, simulate_crash)
        restart_and_collect_conflicts()
    append_lines(
        (4, line(payment_segment(40)), week),
        (5, line(cessation_note_segment(1), prnr=2), 2 * week),
        (1, line(payment_segment(10)), -week),
    )
    assert restart_and_collect_conflicts() == [
        (2, 1, 10, False),
        (2, 4, 40, True),
        (5, 4, 40, False),
    ]


def test_arrivals_match_cases_across_catalogue_shards(
    spark, table, layout, tmp_path, monkeypatch
):
    monkeypatch.setattr(pensions, "CASES_PER_SHARD", 2)
    sheet_rows = [
        ["Nr."],
        *(
            ["1", f"970 {number:014d}", None, None, None, None, "21"]
            for number in range(1, 9)
        ),
    ]
    cases_df = extract_cases(
        table(
            "sheet_rows",
            [("w", "s", row_no, row) for row_no, row in enumerate(sheet_rows)],
        )
    )
    raw_lines = [
        line(prnr=3),
        line(prnr=7),
        line(prnr=3),
        line(prnr=5, voat="71"),
        line(prnr=99),
    ]
    lines_df = table(
        "record_lines",
        [(1, ds_id, text, None) for ds_id, text in enumerate(raw_lines, start=1)],
    )
    arrivals_df = replay(
        lines_df.coalesce(1),
        pensions.CaseArrivals(spark, str(tmp_path), layout, cases_df),
        (2,),
    )
    assert collect_sorted(arrivals_df.select("row_no", "line_count", "ds_id")) == [
        (3, 2, 1),
        (7, 1, 2),
    ]


def test_late_or_partial_order_does_not_overwrite_pension_state(
    spark, table, layout, tmp_path
):
    newer_row = (1, 2, line(payment_segment(2)), NOON)
    older_row = (
        1,
        1,
        line(person_segments("Early"), payment_segment(1)),
        NOON - timedelta(days=1),
    )
    job = pensions.PensionState(spark, str(tmp_path), layout)
    state_df = replay(
        table("record_lines", [newer_row, older_row]).coalesce(1), job, (2,)
    )
    assert collect_sorted(
        state_df.selectExpr("orders", "trim(zuname)", "iban", "zlbt")
    ) == [(2, "Early", None, "0000002")]


def test_reject_rate_above_five_percent_alerts_in_three_sliding_windows(
    spark, table, layout, tmp_path
):
    raw_lines = [line("ZZ"), line("61"), *[line()] * 18]
    lines_df = table(
        "record_lines", [(1, ds_id, text, NOON) for ds_id, text in enumerate(raw_lines)]
    )
    rates_df = replay(lines_df, RejectRates(spark, str(tmp_path), layout), (1,))
    assert collect_sorted(rates_df.drop("window_start")) == [(20, 1, 1, 0.1, True)] * 3
