"""End-to-end CLI tests covering the lifecycle of a store. All records are synthetic."""

import pytest

from ordermill.cli import EXIT_FAULTY_FILES, EXIT_CLEANUP_REQUIRED, main
from ordermill.config.options import REGULAR_PAYMENTS
from ordermill.sources import filesystem
from ordermill.sources.store import CROSSWALK, Store
from tests.support.records import (
    line,
    payment_segment,
    person_segments,
    encode_windows_1252,
)
from tests.support.tables import get_sample_folder


def test_load_select_convert_export_and_delete(spark, tmp_path, capsys, monkeypatch):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    def read_single_part(folder: str) -> bytes:
        (file,) = tmp_path.glob(f"{folder}/part-*")
        return file.read_bytes()

    inbox = tmp_path / "inbox"
    content = encode_windows_1252(
        f"{line(person_segments('Šimek'), payment_segment(250))}\r\n{line(voat='71')}\r\n"
    )
    inbox.mkdir()
    (inbox / "orders.dat").write_bytes(content)
    store_args = ("--store", tmp_path / "store")
    config_args = ("--config", get_sample_folder())
    date_args = ("--file-date", "2030-02-03", "--base-month", "2029-12")

    assert (
        run_cli("load", inbox, "--marker", ".ok", *store_args, *config_args)
        == "0 new runs\n"
    )
    assert run_cli("load", inbox, *store_args, *config_args) == "1 new runs\n"
    assert run_cli("replay", *store_args, *config_args).startswith("0 segments added")
    run_cli("import-cases", get_sample_folder() / "sheet_rows.parquet", *store_args)
    select_output = run_cli(
        "select",
        "SELECT * FROM v WHERE voat = '21'",
        "--view",
        "v",
        "11",
        *store_args,
        *config_args,
    )
    assert (
        "s11__zuname" in select_output
        and "Šimek" in select_output
        and "run_id" not in select_output
    )

    trial_path = tmp_path / "trial.txt"
    convert_output = run_cli(
        "convert",
        trial_path,
        "--runs",
        1,
        "--delivery-no",
        12,
        "--skip",
        "rekey",
        *date_args,
        *store_args,
        *config_args,
    )
    assert convert_output.startswith("export 1")
    header, order, trailer = read_single_part("trial.txt").splitlines()
    assert (header[23:29], header[61:66], trailer[-3:]) == (b"030230", b"12.29", b"012")
    assert b"00000000000001" in order and b"\x8aimek" in order
    assert Store(spark, str(tmp_path / "store")).read(CROSSWALK).isEmpty()
    run_cli(
        "table",
        "exports",
        "--where",
        "export_id = 1",
        "--csv",
        "--output",
        tmp_path / "log",
        *store_args,
    )
    csv_header, csv_row = read_single_part("log").decode().splitlines()
    assert (
        csv_header == "export_id,selection,file_stem,written_at,file_path,fingerprint"
    )
    assert csv_row.startswith(
        f"1,(run_id IN (1)) AND ({REGULAR_PAYMENTS.where}),trial,"
    )

    assert "is refused" in run_cli(
        "save-views",
        get_sample_folder() / "view_definitions.parquet",
        *store_args,
        *config_args,
    )
    select_args = ("SELECT * FROM v_payments", "--single-file", "--skip", "rekey")
    run_cli(
        "convert-select",
        tmp_path / "view.txt",
        *select_args,
        *date_args,
        *store_args,
        *config_args,
    )
    assert len((tmp_path / "view.txt").read_bytes().splitlines()) == 4

    run_cli(
        "convert-files",
        inbox,
        tmp_path / "direct",
        "--join-into",
        tmp_path / "whole",
        *date_args,
        *config_args,
    )
    assert (tmp_path / "whole/file_id=1.txt").read_bytes() == read_single_part(
        "direct/deliveries/file_id=1"
    )
    assert len(read_single_part("direct/deliveries/file_id=1").splitlines()) == 4
    run_cli("compact", *store_args)
    run_cli("export-sources", tmp_path / "back", *store_args)
    assert read_single_part("back/run_id=1") == content
    run_cli("assemble", tmp_path / "back", tmp_path / "whole")
    assert (tmp_path / "whole/run_id=1.txt").read_bytes() == content
    (tmp_path / "whole/run_id=1.txt").write_bytes(content.lower())
    with pytest.raises(SystemExit) as exc_info:
        run_cli("verify", tmp_path / "whole")
    assert (
        exc_info.value.code == EXIT_FAULTY_FILES
        and capsys.readouterr().out == "run_id=1.txt: changed\n"
    )

    run_cli("delete-entries", "--all", *store_args)
    monkeypatch.setattr(filesystem, "PROCESS_MARK", "later")
    with pytest.raises(SystemExit) as exc_info:
        run_cli("delete-runs", "--ids", 1, *store_args)
    captured = capsys.readouterr()
    assert (
        exc_info.value.code == EXIT_CLEANUP_REQUIRED
        and "remain on disk" in captured.err
        and "store/segments/batch=" in captured.out
    )
    with pytest.raises(SystemExit):
        run_cli(
            "convert", tmp_path / "nothing-left", *date_args, *store_args, *config_args
        )
    assert "no record matches" in capsys.readouterr().err


def test_predefined_query_writes_result_to_new_folder(spark, tmp_path):
    main(
        [
            "query",
            "delivery_trailers",
            str(get_sample_folder()),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .filter("length(trailer_line) = 80")
        .count()
        > 0
    )
