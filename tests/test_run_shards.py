"""Tests for how runs are assigned to shards and which files a delete rewrites."""

from pathlib import Path

import pyarrow.parquet as pq

from ordermill.jobs import loading, maintenance
from ordermill.sources import run_shards
from ordermill.sources.run_shards import (
    KEY_BYTES,
    get_last_shard_per_level,
    get_shards_for_runs,
)
from ordermill.sources.store import SEGMENTS, Store
from ordermill.sources.tables import create_local_df
from tests.support.comparing import collect_sorted
from tests.support.records import line, payment_segment, stored


def read_run_ids_by_file(folder: Path) -> dict[Path, set[int]]:
    return {
        file: set(pq.ParquetFile(file).read()["run_id"].to_pylist())
        for file in folder.rglob("*.parquet")
    }


def test_delete_does_not_rewrite_large_adjacent_run_or_other_loads(
    spark, table, layout, tmp_path
):
    store = Store(spark, str(tmp_path))
    text = line(payment_segment(1), "ZZ")
    lines = [
        (run_id, n, text, None)
        for run_id, count in {3: 2, 4: 300, 5: 2, 6: 1}.items()
        for n in range(count)
    ]
    loading.load_registered_runs(store, table("record_lines", lines), layout)
    store.adopt(table("segments", stored([text], 7)))
    unaffected_files = {
        file: runs
        for file, runs in read_run_ids_by_file(tmp_path).items()
        if runs & {4, 7}
    }
    assert sorted(map(tuple, unaffected_files.values())) == [(4,)] * 3 + [(7,)] * 2

    maintenance.delete_runs(store, 5)
    files_after_delete = read_run_ids_by_file(tmp_path)
    assert all(file in files_after_delete for file in unaffected_files) and set().union(
        *files_after_delete.values()
    ) == {3, 4, 6, 7}
    assert store.segments([4]).count() == 600

    maintenance.delete_runs(store, 4)
    assert read_run_ids_by_file(tmp_path) == {
        file: runs for file, runs in files_after_delete.items() if runs != {4}
    }


def test_bulk_load_and_delete_collect_only_existing_shards(
    spark, table, layout, tmp_path, monkeypatch
):
    text = line(payment_segment(1))
    df_class = type(spark.range(1))
    collected = []
    store = Store(spark, str(tmp_path)).adopt(
        table("segments", stored([text], 7) + stored([text], 90_000))
    )

    def spy_collect(df, original_collect=df_class.collect):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(run_shards, "COMPARED_RUNS", 10)
    monkeypatch.setattr(df_class, "collect", spy_collect)
    lines = table("record_lines", [(run_id, 1, text, None) for run_id in range(2_000)])
    loading.load_registered_runs(store, lines, layout)
    assert store.segments().count() == 2_001 * len(stored([text]))
    maintenance.delete_runs(store, spark.range(1, 50_000).toDF("run_id"))
    assert max(map(len, collected)) < 20
    assert collect_sorted(store.segments()) == stored([text], 0) + stored(
        [text], 90_000
    )


def test_run_id_ranges_are_split_to_fit_shard_size(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(run_shards, "SHARD_BYTES", 2 * (KEY_BYTES + 1))
    expected_groups = [
        [-5],
        [1, 999],
        [1_000, 1_099],
        [1_100],
        [2_000, 2_009],
        [2_010],
        [3_000],
        [3_001],
        [3_002],
        [2**63 - 1],
    ]
    run_ids = [run_id for group in expected_groups for run_id in group]
    store = Store(spark, str(tmp_path)).adopt(
        table("segments", [(run_id, 1, 1, "FT", "A") for run_id in run_ids])
    )
    assert (
        sorted(map(sorted, read_run_ids_by_file(tmp_path).values())) == expected_groups
    )

    assert SEGMENTS.shards_of(
        create_local_df(spark, zip(run_ids), "run_id bigint")
    ) == get_shards_for_runs(run_ids)
    assert all(
        len(get_shards_for_runs([run_id]) & store.shards(SEGMENTS)) == 1
        for run_id in run_ids
    )
    last_shards_df = store.read(
        SEGMENTS, get_last_shard_per_level(store.shards(SEGMENTS))
    )
    assert collect_sorted(last_shards_df.select("run_id")) == [
        (1_100,),
        (2_010,),
        (3_002,),
        (2**63 - 1,),
    ]
