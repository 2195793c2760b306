"""Tests for reading and writing Windows-1252 record files."""

import os
from random import Random

import pytest
from pyspark.errors import AnalysisException

from ordermill.jobs.bulk_export import export_source_files
from ordermill.session import scoped_settings
from ordermill.sources import task_files
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.inbox import open_inbox
from ordermill.sources.scratch import generate_scratch_path
from ordermill.sources.tables import create_local_df
from ordermill.sources.text_files import read_text_folder, write_text_files
from tests.support.comparing import collect_sorted
from tests.support.files import read_part_files
from tests.support.plans import noted_steps
from tests.support.records import line, encode_windows_1252


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_line_numbers_do_not_depend_on_file_splits(
    spark, tmp_path, split_bytes, monkeypatch
):
    monkeypatch.setattr(task_files, "SPLIT_BYTES", split_bytes)
    monkeypatch.setattr(task_files, "SEARCH_BYTES", 3)
    rng = Random(2)
    texts = [rng.choice(["€ Ÿ…\x81\x00\x1a ", " ", str(n) * 9]) for n in range(300)]
    content = "".join(text + rng.choice(["\r\n", "\n", "\r"]) for text in texts)
    (tmp_path / "big.dat").write_bytes(encode_windows_1252(content))
    inbox = open_inbox(spark, str(tmp_path))
    assert collect_sorted(inbox.lines(inbox.files).select("ds_id", "line")) == list(
        enumerate(texts, start=1)
    )


def test_split_can_end_at_any_byte_offset(tmp_path):
    content = b"\r\na\r\r\n\nbc\rd"
    (tmp_path / "file").write_bytes(content)
    file_info = {"location": str(tmp_path / "file"), "size": len(content)}
    splits = (
        {**file_info, "start": start, "stop": start + 1}
        for start in range(len(content))
    )
    assert [
        text for split in splits for text in task_files.read_split_lines(split)
    ] == [b"", b"a", b"", b"", b"bc", b"d"]


def test_leading_bom_is_read_as_three_regular_characters(spark, tmp_path):
    (tmp_path / "marked.dat").write_bytes(b"\xef\xbb\xbfA\r\n\r\n")
    inbox = open_inbox(spark, str(tmp_path))
    assert collect_sorted(inbox.lines(inbox.files).select("ds_id", "line")) == [
        (1, "ï»¿A"),
        (2, ""),
    ]


def test_inbox_lists_files_with_special_names_in_modification_time_order(
    spark, tmp_path
):
    names = [
        "z first.dat",
        "sub/100% a+b (neu).TXT",
        "[1]{2}*?.dat",
        "a%20b#c",
        "_orders.dat",
        ".dot",
        "empty",
    ]
    (tmp_path / "sub").mkdir()
    (tmp_path / ".empty.crc").write_bytes(b"x")
    for mtime_offset, name in enumerate(names):
        (tmp_path / name).write_bytes(b"" if name == "empty" else name.encode())
        os.utime(tmp_path / name, (1e9 + mtime_offset, 1e9 + mtime_offset))

    inbox = open_inbox(spark, str(tmp_path))
    assert collect_sorted(inbox.files.select("file_id", "file_path")) == [
        (file_id, f"file:{tmp_path}/{name}")
        for file_id, name in enumerate(names, start=1)
    ]
    assert collect_sorted(inbox.lines(inbox.files).select("file_id", "line")) == list(
        enumerate(names[:-1], start=1)
    )
    assert inbox.lines(inbox.files.limit(0)).isEmpty()


def test_inbox_skips_only_real_checksum_files(spark, tmp_path):
    spark.range(1).selectExpr("'x'").coalesce(1).write.text(str(tmp_path / "in"))
    (tmp_path / "in" / "_SUCCESS").unlink()
    assert len(list(tmp_path.glob("in/.*.crc"))) == 2
    (tmp_path / ".folder.crc").mkdir()
    for name in (".orders.crc", ".in.crc", ".folder.crc/inner"):
        (tmp_path / name).write_text(name)
    inbox = open_inbox(spark, str(tmp_path))
    loaded_lines = sorted(row.line for row in inbox.lines(inbox.files).collect())
    assert loaded_lines == [".folder.crc/inner", ".in.crc", ".orders.crc", "x"]


def test_run_starting_with_bom_bytes_round_trips(spark, table, tmp_path):
    export_source_files(
        table("segments", [(1, 1, 1, "FT", "ï»¿abc")]), str(tmp_path / "out")
    )
    lines_df = read_text_folder(spark, str(tmp_path / "out"), ["run_id"])
    assert collect_sorted(lines_df.selectExpr("run_id", "line_no", "hex(bytes)")) == [
        (1, 1, "EFBBBF616263")
    ]


def test_texts_of_any_size_are_written_as_ordered_part_files_with_manifest(
    spark, tmp_path
):
    lines_by_key = {1: [f"{n} äŸ€" for n in range(500)], 2: ["", " x "]}
    rows = [
        (key, n, text)
        for key, lines in lines_by_key.items()
        for n, text in enumerate(lines)
    ]
    lines_df = create_local_df(
        spark,
        Random(4).sample(rows, len(rows)),
        "key bigint, line_no bigint, line string",
    )
    folder = tmp_path / "out"
    write_text_files(lines_df, str(folder), ["key"], longest=499, lines_per_part=50)

    for key, expected in lines_by_key.items():
        parts = (expected[start : start + 50] for start in range(0, len(expected), 50))
        assert read_part_files(folder, key=key) == [
            encode_windows_1252("".join(f"{text}\r\n" for text in part))
            for part in parts
        ]
    assert (
        collect_sorted(
            read_text_folder(spark, str(folder), ["key"], first_line_no=0).drop("bytes")
        )
        == rows
    )

    with pytest.raises(AnalysisException, match="already exists"):
        write_text_files(lines_df, str(folder), ["key"], longest=499)


def test_short_run_writes_one_part_file_regardless_of_line_numbers(table, tmp_path):
    segments_df = table(
        "segments",
        [(1, ds_id, 1, "FT", line(prnr=ds_id)) for ds_id in (499_999, 500_000)],
    )
    export_source_files(segments_df, str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out", run_id=1) == [
        f"{line(prnr=499_999)}\r\n{line(prnr=500_000)}\r\n".encode()
    ]


def test_control_file_is_not_overwritten_when_existence_check_is_stale(
    spark, tmp_path, monkeypatch
):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.publish_text("commit", "first")
    monkeypatch.setattr(HadoopFolder, "exists", lambda self, name: False)
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first" and os.listdir(tmp_path) == ["commit"]


def test_empty_dataframe_round_trips(spark, table, tmp_path):
    write_text_files(
        table("delivery_lines", []), str(tmp_path / "out"), ["export_id"], longest=0
    )
    assert read_text_folder(spark, str(tmp_path / "out"), ["export_id"]).isEmpty()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = generate_scratch_path(spark, "x")
    second_path = generate_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )


def test_writes_all_lines_for_many_keys_without_listing_files(spark, tmp_path):
    lines_df = spark.range(280).selectExpr(
        "id div 7 AS key", "id % 7 AS line_no", "nullif(string(id % 7), '3') AS line"
    )
    with scoped_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ), noted_steps() as steps:
        write_text_files(
            lines_df, str(tmp_path / "out"), ["key"], longest=6, lines_per_part=5
        )
    for key in range(40):
        assert read_part_files(tmp_path / "out", key=key) == [
            b"0\r\n1\r\n2\r\n\r\n4\r\n",
            b"5\r\n6\r\n",
        ]
    assert not any(step.inputFiles() for step in steps)
