"""Tests for replaying quarantined lines after tags are added to the layout. All records are synthetic."""

from dataclasses import replace

import pytest

from ordermill.config.layout import Layout
from ordermill.config.rows import ConfigError
from ordermill.jobs import loading, saved_views
from ordermill.jobs.replay import ReplayResult, replay_rejects
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.store import REJECTS, Store
from tests.support.comparing import collect_sorted
from tests.support.records import (
    line,
    cessation_note_segment,
    payment_segment,
    segment,
    stored,
)
from tests.support.stops import stopped_before

LINES = [
    line(payment_segment(1)),
    line(
        payment_segment(2), cessation_note_segment(7), payment_segment(3), segment("17")
    ),
    line(segment("17"), "ZZ rest"),
    line(cessation_note_segment(7)[:9]),
    line("ZZ", cessation_note_segment(7)),
    line(payment_segment(4)[:9]),
]
RUN_IDS = (1, 5_000)


def drop_layout_tags(layout: Layout, *tags: str) -> Layout:
    return replace(
        layout, segments=tuple(spec for spec in layout.segments if spec.tag not in tags)
    )


@pytest.fixture
def store(spark, table, layout, tmp_path) -> Store:
    rows = [
        (run_id, ds_id, text, None)
        for run_id in RUN_IDS
        for ds_id, text in enumerate(LINES, start=1)
    ]
    store = Store(spark, str(tmp_path))
    loading.load_registered_runs(
        store, table("record_lines", rows), drop_layout_tags(layout, "17", "91")
    )
    return store


def test_resumed_replay_matches_fresh_load_and_is_idempotent(
    spark, layout, store, tmp_path
):
    segment_files = set(tmp_path.glob("segments/**/*.parquet"))
    with stopped_before(HadoopFolder, "publish_text", after_calls=1):
        replay_rejects(spark, store.location, layout, shards_per_commit=1)
    assert replay_rejects(spark, store.location, layout) == ReplayResult(
        5, recovered_lines=1, still_faulty_lines=2
    )

    assert collect_sorted(store.segments()) == [
        row for run_id in RUN_IDS for row in stored(LINES, run_id)
    ]
    errors = [
        ("unknown_tag", "ZZ", 70),
        ("truncated", "91", 28),
        ("unknown_tag", "ZZ", 28),
        ("truncated", "61", 28),
    ]
    expected_rejects = [
        (run_id, n, LINES[n - 1], *error)
        for run_id in RUN_IDS
        for n, error in enumerate(errors, start=3)
    ]
    assert collect_sorted(store.read(REJECTS)) == expected_rejects

    files = set(tmp_path.rglob("*"))
    assert replay_rejects(spark, store.location, layout) == ReplayResult()
    assert segment_files < files == set(tmp_path.rglob("*"))


def test_replay_refuses_incompatible_layout_and_saves_extended_layout(
    spark, table, layout, store
):
    narrowed_segment = replace(
        layout.segment("61"), fields=layout.segment("61").fields[:-1]
    )
    incompatible_layout = replace(
        layout, segments=(*drop_layout_tags(layout, "61").segments, narrowed_segment)
    )
    rejects_before = collect_sorted(store.read(REJECTS))
    with pytest.raises(ConfigError, match="2 lines"):
        replay_rejects(spark, store.location, incompatible_layout)
    saved_views.save_views(
        store,
        table("view_definitions", [(1, "v_paid", ["61"])]),
        drop_layout_tags(layout, "17", "91"),
    )
    with pytest.raises(ConfigError, match="segments 61"):
        replay_rejects(spark, store.location, incompatible_layout)
    assert collect_sorted(store.read(REJECTS)) == rejects_before

    assert replay_rejects(
        spark, store.location, drop_layout_tags(layout, "17")
    ) == ReplayResult(6, 0, 4)
    assert saved_views.load_saved_layout(store) == drop_layout_tags(layout, "17")
