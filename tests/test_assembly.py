"""Tests for concatenating the part files of bulk exports into single files."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from ordermill.config.options import DeliveryOptions
from ordermill.jobs.assembly import assemble_files, verify_files
from ordermill.jobs.bulk_export import convert_files, export_outbox
from ordermill.sources import single_files
from ordermill.sources.inbox import open_inbox
from ordermill.sources.tables import create_local_df
from ordermill.sources.text_files import write_text_files
from tests.support.comparing import collect_sorted
from tests.support.files import read_part_files
from tests.support.records import line, payment_segment, encode_windows_1252
from tests.support.stops import stopped_before

LINES = ["ï»¿first", "", "ï»¿€Ÿ", "same", "same", " "]
CONTENT = encode_windows_1252("".join(f"{text}\r\n" for text in LINES))


def read_output_files(folder: Path) -> dict[str, bytes]:
    files_by_name = {
        str(file.relative_to(folder)): file
        for file in folder.rglob("*")
        if file.is_file()
    }
    return {
        name: file.read_bytes()
        for name, file in files_by_name.items()
        if not name.startswith("_manifest")
    }


@pytest.mark.parametrize("lines_per_part", [1, 4])
def test_assembles_one_file_per_partition_regardless_of_part_size(
    spark, tmp_path, lines_per_part
):
    rows = [
        (6, delivery_no, *numbered_line)
        for delivery_no in (1, -2)
        for numbered_line in enumerate(LINES)
    ]
    lines_df = create_local_df(
        spark, rows, "carrier_no long, delivery_no long, line_no long, line string"
    )
    parts_dir = tmp_path / "in [1]"
    output_dir = tmp_path / "whole {2}"
    write_text_files(
        lines_df,
        str(parts_dir),
        ["carrier_no", "delivery_no"],
        len(LINES),
        lines_per_part,
    )

    assert assemble_files(spark, str(parts_dir), str(output_dir)).isEmpty()
    names = ["carrier_no=6/delivery_no=-2.txt", "carrier_no=6/delivery_no=1.txt"]
    assert read_output_files(output_dir) == dict.fromkeys(names, CONTENT)
    expected_stats = (len(LINES), len(CONTENT), sha256(CONTENT).hexdigest(), True)
    assert collect_sorted(verify_files(spark, str(output_dir))) == [
        (name, *expected_stats) for name in names
    ]


def test_invalid_partitions_are_reported_and_assembled_after_repair(
    spark, table, tmp_path
):
    parts_dir = tmp_path / "parts"
    output_dir = tmp_path / "whole"
    rows = [
        (export_id, 10 * n, text)
        for export_id in (1, 2, 3, 4)
        for n, text in enumerate(LINES)
    ]
    export_outbox(table("outbox_lines", rows[::-1]), str(parts_dir), least_parts=2)
    first_content, second_content = read_part_files(parts_dir, export_id=2)
    (missing_part, _), (_, truncated_part) = (
        sorted(parts_dir.glob(f"export_id={export_id}/part-*")) for export_id in (2, 3)
    )
    missing_part.unlink()
    truncated_part.write_bytes(second_content[:6])
    output_dir.mkdir()
    (output_dir / "export_id=4.txt").write_bytes(b"mine")

    name_conflict = ("export_id=4.txt", "another file has this name")
    expected_errors = [
        ("export_id=2.txt", "part 1 is missing"),
        ("export_id=3.txt", "part 2 has 6 of 15 bytes"),
        name_conflict,
    ]
    assert (
        collect_sorted(assemble_files(spark, str(parts_dir), str(output_dir)))
        == expected_errors
    )
    assert read_output_files(output_dir) == {
        "export_id=1.txt": CONTENT,
        "export_id=4.txt": b"mine",
    }

    missing_part.write_bytes(first_content)
    truncated_part.write_bytes(second_content)
    original_inode = (output_dir / "export_id=1.txt").stat().st_ino
    assert collect_sorted(assemble_files(spark, str(parts_dir), str(output_dir))) == [
        name_conflict
    ]
    assert (output_dir / "export_id=1.txt").stat().st_ino == original_inode
    (output_dir / "export_id=3.txt").unlink()
    integrity_results = collect_sorted(
        verify_files(spark, str(output_dir)).select("file", "is_intact")
    )
    assert integrity_results == [
        ("export_id=1.txt", True),
        ("export_id=2.txt", True),
        ("export_id=3.txt", False),
    ]


def test_task_crash_between_parts_leaves_no_file_at_final_path(tmp_path):
    (tmp_path / "part").write_bytes(CONTENT)
    parts = [
        {"part_no": part_no, "location": str(tmp_path / "part"), "size": len(CONTENT)}
        for part_no in (1, 2)
    ]
    with stopped_before(single_files, "resolve", after_calls=6):
        single_files._concat_files(
            parts, str(tmp_path / "whole"), str(tmp_path / "drafts")
        )
    assert (
        list(read_output_files(tmp_path / "drafts").values()) == [CONTENT]
        and not (tmp_path / "whole").exists()
    )


def test_empty_export_has_empty_manifest_and_incomplete_export_is_rejected(
    spark, table, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no manifest"):
        assemble_files(spark, str(tmp_path), str(tmp_path / "whole"))
    export_outbox(table("outbox_lines", []), str(tmp_path / "parts"))
    assert assemble_files(
        spark, str(tmp_path / "parts"), str(tmp_path / "whole")
    ).isEmpty()
    assert verify_files(spark, str(tmp_path / "whole")).isEmpty()


def test_direct_conversion_is_assembled_with_totals_matching_line_amounts(
    spark, rules, tmp_path
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "orders").write_text(
        f"{line(payment_segment(100))}\n{line('76ZI123')}"
    )
    convert_files(
        open_inbox(spark, str(tmp_path / "inbox")),
        rules,
        DeliveryOptions(),
        str(tmp_path / "parts"),
    )
    assert assemble_files(
        spark, str(tmp_path / "parts"), str(tmp_path / "whole")
    ).isEmpty()
    *_, last_order, trailer = read_output_files(tmp_path / "whole")[
        "file_id=1.txt"
    ].splitlines()
    assert int(last_order[17:28]) == int(trailer[30:43]) == 100 + 1_230_000


def test_stats_for_small_files_are_returned_in_one_batch(spark, tmp_path, monkeypatch):
    names = [f"{number}.txt" for number in range(50)]
    for name in names[1:]:
        (tmp_path / name).write_bytes(CONTENT)
    files_df = create_local_df(spark, zip(names), "file string")
    monkeypatch.setattr(type(files_df), "mapInArrow", lambda df, func, schema: func)
    (stats_batch,) = single_files.compute_file_stats(files_df, str(tmp_path))(
        iter([pa.record_batch({"file": names})])
    )
    assert stats_batch["file"].to_pylist() == names
    assert stats_batch["byte_count"].to_pylist() == [None, *[len(CONTENT)] * 49]
