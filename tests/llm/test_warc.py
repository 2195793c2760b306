"""Test WARC round trips and reading archives from other writers. All pages and corruption are synthetic."""

import gzip
import io
import re
from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.datasource import EqualTo, In, IsNotNull, Not

from ordermill.llm.page_archive import archive_pages, read_archived_pages
from ordermill.llm.warc_format import (
    WarcError,
    encode_record,
    gzip_member,
    scan_records,
)
from ordermill.llm.warc_source import WarcReader, WarcWriter, read_warc
from ordermill.sources.tables import create_local_df
from tests.llm.corpus import get_physical_plan, random_text, with_conflicting_columns
from tests.support.comparing import assert_same_rows, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"
RANDOM_BYTES = Random(1).randbytes(200_000)
RECORDS = [
    encode_record([("WARC-Type", "warcinfo")], b""),
    encode_record(
        [("WARC-Type", "resource"), ("WARC-Target-URI", "http://a.example/big")],
        RANDOM_BYTES,
    ),
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://b.example/\r\nNote: folded\r\n\tline\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n",
]
ENCODED_ARCHIVES = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(map(gzip_member, RECORDS)),
    "ordinary members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_all_rows(reader: WarcReader) -> list[dict]:
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_pages_round_trip_exactly_and_payloads_are_deduplicated(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        warc_like_html,
        random_text(Random(2), 400_000),
    ]
    rows = [(n, f"http://{n}.example/", html) for n, html in enumerate(htmls)]
    rows += [
        rows[0],
        (None, "http://no.example/", large_html),
        (20, None, "a"),
        (21, "http://x/\r\nWARC-Type: forged", "b"),
    ]
    archive_pages(
        with_conflicting_columns(
            create_local_df(spark, rows, PAGES_SCHEMA), "payload content original"
        ),
        str(tmp_path),
    )

    def make_expected_record(page_id, url, html) -> tuple:
        payload = (html or "").encode()
        type_fields = (
            ("revisit", 2, None) if page_id in (0, 1) else ("response", None, payload)
        )
        return (
            page_id,
            url and url.replace("\r\n", "%0D%0A"),
            *type_fields,
            len(payload),
            sha1(payload).hexdigest(),
        )

    assert_same_rows(
        read_archived_pages(spark, str(tmp_path)).collect(),
        [make_expected_record(*row) for row in rows],
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert decompressed.count(large_html.encode()) == 2
    records = read_all_rows(WarcReader(str(tmp_path)))
    assert {row["refers_to"] for row in records} - {None} < {
        row["record_id"] for row in records
    }


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).isEmpty()


@pytest.mark.parametrize("packing", ENCODED_ARCHIVES)
def test_scan_reads_or_skips_blocks_for_every_compression_layout(packing):
    all_records = list(
        scan_records(io.BytesIO(ENCODED_ARCHIVES[packing]), lambda headers: True)
    )
    assert [block for _, block in all_records][:2] == [
        b"",
        RANDOM_BYTES,
    ] and all_records[2][0]["note"] == "folded line"
    filtered_records = scan_records(
        io.BytesIO(ENCODED_ARCHIVES[packing]),
        lambda headers: headers["warc-type"] == "response",
    )
    assert list(filtered_records) == [
        (all_records[0][0], None),
        (all_records[1][0], None),
        all_records[2],
    ]


@pytest.mark.parametrize("packing", ENCODED_ARCHIVES)
@pytest.mark.parametrize("payloads", [True, False])
def test_truncated_archive_raises_error_with_filename(tmp_path, packing, payloads):
    (tmp_path / "cut.warc").write_bytes(ENCODED_ARCHIVES[packing][:100_000])
    with pytest.raises(WarcError, match="cut.warc"):
        read_all_rows(WarcReader(str(tmp_path), payloads))


def test_filtered_out_record_is_not_decompressed(tmp_path):
    corrupted = bytearray(ENCODED_ARCHIVES["sized members"])
    corrupted[50_000:60_000] = bytes(10_000)
    (tmp_path / "damaged.warc.gz").write_bytes(corrupted)
    reader = WarcReader(str(tmp_path))
    payload_filter = IsNotNull(("payload",))
    with pytest.raises(WarcError):
        read_all_rows(reader)
    assert reader.pushFilters(
        [EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]
    assert [row["payload"] for row in read_all_rows(reader)] == [b"body"]
    reader.pushFilters([Not(In(("record_type",), ("resource", None)))])
    assert read_all_rows(reader) == []


@pytest.mark.parametrize(
    ("condition", "types"),
    [
        (
            "record_type IN ('warcinfo', 'response') AND content_length < 23",
            ["warcinfo"],
        ),
        ("target_uri NOT LIKE '%big' AND payload_digest IS NULL", ["response"]),
    ],
)
def test_header_predicates_are_pushed_down_to_reader(spark, tmp_path, condition, types):
    (tmp_path / "a.warc").write_bytes(ENCODED_ARCHIVES["plain"])
    records_df = read_warc(spark, str(tmp_path), condition, payloads=False)
    assert collect_sorted(records_df.select("record_type", "payload")) == [
        (record_type, None) for record_type in types
    ]
    assert re.findall(r"Filter (.*)", get_physical_plan(records_df)) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(ENCODED_ARCHIVES["plain"])
    types_df = read_warc(spark, str(tmp_path)).select("record_type")
    union_df = types_df.filter("record_type = 'warcinfo'").union(
        types_df.filter("record_type = 'response'")
    )
    assert (
        collect_sorted(union_df) == [("response",), ("warcinfo",)]
        and types_df.count() == 3
    )


def test_files_roll_over_stay_hidden_until_commit_and_are_packed_into_partitions(
    tmp_path,
):
    headers = pa.array(
        [[("WARC-Type", "resource")]] * 12, pa.map_(pa.string(), pa.string())
    )
    batch = pa.record_batch({"headers": headers, "block": [RANDOM_BYTES] * 12})
    writer = WarcWriter(str(tmp_path), 300_000)
    abandoned_attempt = writer.write(iter([batch]))
    successful_attempt = writer.write(iter([batch]))
    assert (
        len(abandoned_attempt.paths) == 6
        and read_all_rows(WarcReader(str(tmp_path))) == []
    )

    writer.commit([successful_attempt])
    reader = WarcReader(str(tmp_path), min_partitions=3)
    assert [len(partition.paths) for partition in reader.partitions()] == [
        2,
        2,
        2,
    ] and len(read_all_rows(reader)) == 12


def test_failed_write_removes_only_its_own_uncommitted_files(tmp_path):
    headers = pa.array(
        [[("WARC-Type", "resource")]] * 2, pa.map_(pa.string(), pa.string())
    )
    batch = pa.record_batch({"headers": headers, "block": [b"a", b"b"]})
    writer = WarcWriter(str(tmp_path), file_bytes=1)

    def yield_batch_then_fail():
        yield batch
        raise OSError("this failure is made up for the test")

    (tmp_path / "of another job.warc.gz.open").touch()
    commit_message = writer.write(iter([batch]))
    with pytest.raises(OSError, match="made up"):
        writer.write(yield_batch_then_fail())
    assert len(list(tmp_path.iterdir())) == 3
    writer.abort([commit_message, None])
    assert [path.name for path in tmp_path.iterdir()] == ["of another job.warc.gz.open"]
