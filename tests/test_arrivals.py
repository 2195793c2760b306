"""Tests for files that are still being written while the inbox is polled. All records are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ordermill.jobs import loading, maintenance
from ordermill.sources import task_files
from ordermill.sources.arrivals import InboxWatcher, ReadinessPolicy
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.inbox import FILE_NAME_EXPR
from ordermill.sources.store import REJECTS, RUNS, Store
from tests.support.comparing import collect_sorted
from tests.support.records import line, payment_segment, stored, encode_windows_1252
from tests.support.stops import stopped_before

LINES = [line(payment_segment(cents)) for cents in (1, 2, 3)]
CONTENT = encode_windows_1252("".join(f"{text}\r\n" for text in LINES))
SECOND_LINE_SPLIT_OFFSET = 100
MARKER_READINESS = ReadinessPolicy(marker_suffix=".ok")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def write_with_mtime(file: Path, content: bytes, second: int = 0) -> None:
    """Write a file with an old modification time, simulating a copy that preserves timestamps."""
    file.write_bytes(content)
    os.utime(file, (1e9 + second, 1e9 + second))


def poll_ready_files(watcher: InboxWatcher) -> list[str]:
    return [
        name
        for (name,) in collect_sorted(watcher.look().files.selectExpr(FILE_NAME_EXPR))
    ]


def test_file_is_ready_once_size_and_mtime_are_stable_for_quiet_period(spark, inbox):
    now = 0
    watcher = InboxWatcher(
        spark,
        str(inbox),
        ReadinessPolicy(60, draft_suffixes=(".part",)),
        clock=lambda: now,
    )
    for name in ("still", "growing", "touched", "upload.part"):
        write_with_mtime(inbox / name, b"A")
    assert poll_ready_files(watcher) == []
    now = 59
    write_with_mtime(inbox / "growing", b"AB")
    write_with_mtime(inbox / "touched", b"B", second=1)
    assert poll_ready_files(watcher) == []
    now = 60
    assert poll_ready_files(watcher) == ["still"]
    now = 119
    assert poll_ready_files(watcher) == ["growing", "still", "touched"]


def test_marker_makes_file_ready_immediately_unless_stale(spark, inbox):
    for second, name in enumerate(
        ["sent again.ok", "sent again", "sent", "sent.ok", "unannounced", "lone.ok"]
    ):
        write_with_mtime(inbox / name, b"A", second)
    assert poll_ready_files(
        InboxWatcher(spark, str(inbox), ReadinessPolicy(marker_suffix=".ok"))
    ) == ["sent"]


def test_poll_tolerates_folder_renamed_during_listing(spark, inbox, monkeypatch):
    (inbox / "uploading").mkdir()
    for name in ("orders", "orders.ok"):
        write_with_mtime(inbox / "uploading" / name, b"A")
    watcher = InboxWatcher(spark, str(inbox), MARKER_READINESS)
    original_checkpointed = task_files.checkpointed

    def rename_after_first_level(entries_df):
        level_df = original_checkpointed(entries_df)
        if (inbox / "uploading").exists():
            (inbox / "uploading").rename(inbox / "monday")
        return level_df

    monkeypatch.setattr(task_files, "checkpointed", rename_after_first_level)
    assert (poll_ready_files(watcher), poll_ready_files(watcher)) == ([], ["orders"])


def test_listing_skips_named_pipes_and_raises_on_missing_inbox(spark, inbox):
    os.mkfifo(inbox / "pipe")
    write_with_mtime(inbox / "orders", b"A")
    assert collect_sorted(task_files.list_files(spark, str(inbox)).select("size")) == [
        (1,)
    ]
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        task_files.list_files(spark, str(inbox / "misspelled"))


def test_file_growing_between_polls_and_during_read_loads_as_one_complete_run(
    layout, inbox, store, monkeypatch
):
    polls = loading.watch_folder(store, str(inbox), layout, pause_seconds=0)
    original_load_inbox = loading.load_inbox
    for size in (10, SECOND_LINE_SPLIT_OFFSET):
        write_with_mtime(inbox / "orders", CONTENT[:size])
        assert next(polls) == 0

    def finish_upload_then_load(*args, **kwargs) -> int:
        write_with_mtime(inbox / "orders", CONTENT)
        return original_load_inbox(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(loading, "load_inbox", finish_upload_then_load)
        assert next(polls) == 0
    assert (next(polls), next(polls)) == (0, 1)
    assert (
        collect_sorted(store.segments()) == stored(LINES)
        and store.read(REJECTS).isEmpty()
    )


def test_resumed_transfer_completes_existing_run_and_corrected_file_creates_new_run(
    spark, layout, inbox, store
):
    def load() -> int:
        return loading.load_folder(spark, str(inbox), layout, store.location)

    write_with_mtime(inbox / "stalled", CONTENT[:SECOND_LINE_SPLIT_OFFSET])
    write_with_mtime(inbox / "corrected", encode_windows_1252(LINES[1]), second=1)
    assert load() == 2 and store.read(REJECTS).count() == 1
    segments_before = collect_sorted(store.segments())

    write_with_mtime(inbox / "stalled", CONTENT)
    write_with_mtime(inbox / "corrected", CONTENT, second=2)
    with stopped_before(HadoopFolder, "publish_text"):
        load()
    assert collect_sorted(store.segments()) == segments_before
    assert (load(), load()) == (1, 0)
    assert collect_sorted(store.segments()) == stored(LINES, 1) + stored(
        LINES[1:2], 2
    ) + stored(LINES, 3)
    assert collect_sorted(store.read(RUNS).select("run_id", "file_size")) == [
        (1, len(CONTENT)),
        (2, 64),
        (3, len(CONTENT)),
    ]
    assert store.read(REJECTS).isEmpty()


@pytest.mark.parametrize(
    ("deleted", "left"), [(1, [(2, "kept")]), (maintenance.ALL, [])]
)
def test_deleted_run_is_reloaded_by_load_but_not_by_watch(
    spark, layout, inbox, store, deleted, left
):
    def read_runs() -> list[tuple]:
        return collect_sorted(store.read(RUNS).select("run_id", "file_name"))

    for second, name in enumerate(["faulty", "faulty.ok", "kept", "kept.ok"]):
        write_with_mtime(inbox / name, CONTENT, second)
    assert (
        next(loading.watch_folder(store, str(inbox), layout, 0, MARKER_READINESS)) == 2
    )
    maintenance.delete_runs(store, deleted)

    restarted_watch = loading.watch_folder(
        Store(spark, store.location), str(inbox), layout, 0, MARKER_READINESS
    )
    assert (next(restarted_watch), read_runs()) == (0, left)
    loading.load_folder(
        spark, str(inbox), layout, store.location, readiness=MARKER_READINESS
    )
    assert (3, "faulty") in read_runs() and len(read_runs()) == 2


def test_superseded_run_is_not_reloaded_until_file_is_resent(layout, inbox, store):
    def upload(day: str, second: int) -> None:
        (inbox / day).mkdir(exist_ok=True)
        write_with_mtime(inbox / day / "orders", CONTENT, second)
        write_with_mtime(inbox / day / "orders.ok", b"", second)

    polls = loading.watch_folder(store, str(inbox), layout, 0, MARKER_READINESS)
    upload("monday", 0)
    upload("tuesday", 1)
    assert next(polls) == 2
    with stopped_before(HadoopFolder, "publish_text"):
        maintenance.delete_superseded_runs(store)
    maintenance.delete_superseded_runs(store)
    assert next(polls) == 0
    upload("monday", 2)
    assert next(polls) == 1 and collect_sorted(store.read(RUNS).select("run_id")) == [
        (2,),
        (3,),
    ]
