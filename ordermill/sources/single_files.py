"""Concatenate ordered part files into one file per text output, and compute statistics for such files.

A file can have only one writer, so a single task streams it block by block. Different files are written in parallel.
"""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import batched
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import checkpointed
from ordermill.sources.task_files import TEMP_FILE_SUFFIX, ENTRIES_PER_BATCH, resolve

BLOCK_BYTES = 8 << 20
FILE_STATS_COLUMNS = ("line_count", "byte_count", "sha256")

_RESULT_SCHEMA = pa.schema(
    zip(
        ("file", *FILE_STATS_COLUMNS, "fault"),
        (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()),
    )
)


def concat_parts(parts: DataFrame, folder: str, staging_folder: str) -> DataFrame:
    """Concatenate the parts (`part_no`, `location`, `size`) of each `file` into that file under `folder`.

    Returns each `file` with its `FILE_STATS_COLUMNS`, or with an error message in `fault` if it was not written. Files
    are written to `staging_folder` and moved into place once complete. An existing file is never overwritten: it
    counts as a success if its content matches the parts, and is reported in `fault` otherwise.
    """

    def _join_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _map_rows_to_batches(
            batches,
            lambda file, parts: _concat_files(
                parts, f"{folder}/{file}", staging_folder
            ),
        )

    repartitioned_df = parts.repartition(
        get_shuffle_partitions(parts.sparkSession), "file"
    )
    grouped_df = repartitioned_df.groupBy("file").agg(
        expr("sort_array(collect_list(struct(part_no, location, size))) AS parts")
    )
    return checkpointed(
        grouped_df.mapInArrow(_join_texts, from_arrow_schema(_RESULT_SCHEMA))
    )


def compute_file_stats(files: DataFrame, folder: str) -> DataFrame:
    """Read each `file` under `folder` in full and return its `FILE_STATS_COLUMNS`, or a `fault` if it is missing."""

    def compute_stats(file: str) -> dict:
        location = f"{folder}/{file}"
        return (
            {"fault": "the file is missing"}
            if _get_file_size(location) is None
            else _compute_combined_stats([location])
        )

    def _measure_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _map_rows_to_batches(batches, compute_stats)

    repartitioned_df = files.select("file").repartition(
        get_shuffle_partitions(files.sparkSession), "file"
    )
    return repartitioned_df.mapInArrow(
        _measure_files, from_arrow_schema(_RESULT_SCHEMA)
    )


def _map_rows_to_batches(
    batches: Iterator[pa.RecordBatch], row_fn: Callable[..., dict]
) -> Iterator[pa.RecordBatch]:
    """Apply `row_fn` to each row and batch the results, since sending a batch costs more than reading a small file."""
    results = (
        {"file": row["file"], **row_fn(**row)}
        for batch in batches
        for row in batch.to_pylist()
    )
    for chunk in batched(results, ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _RESULT_SCHEMA)


def _concat_files(parts: list[dict], target: str, staging_folder: str) -> dict:
    for part_no, part in enumerate(parts, start=1):
        size = _get_file_size(part["location"]) if part["part_no"] == part_no else None
        if size != part["size"]:
            reason = (
                "is missing" if size is None else f"has {size} of {part['size']} bytes"
            )
            return {"fault": f"part {part_no} {reason}"}
    locations = [part["location"] for part in parts]
    if _get_file_size(target) is not None:
        stats = _compute_combined_stats([target])
        return (
            stats
            if stats == _compute_combined_stats(locations)
            else {"fault": "another file has this name"}
        )

    (filesystem, path), (_, temp_path) = resolve(target), resolve(
        f"{staging_folder}/{uuid4().hex}{TEMP_FILE_SUFFIX}"
    )
    filesystem.create_dir(dirname(temp_path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stats = _compute_combined_stats(locations, stream.write)
    filesystem.create_dir(dirname(path))
    filesystem.move(temp_path, path)
    return stats


def _get_file_size(location: str) -> int | None:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).size


def _compute_combined_stats(
    locations: Iterable[str], on_block: Callable[[bytes], object] | None = None
) -> dict:
    """Compute `FILE_STATS_COLUMNS` over the concatenated files, passing each block to `on_block` if given."""
    digest, line_count, byte_count = sha256(), 0, 0
    for filesystem, path in map(resolve, locations):
        with filesystem.open_input_stream(path, compression=None) as stream:
            while block := stream.read(BLOCK_BYTES):
                digest.update(block)
                line_count, byte_count = line_count + block.count(
                    b"\n"
                ), byte_count + len(block)
                if on_block:
                    on_block(block)
    return dict(zip(FILE_STATS_COLUMNS, (line_count, byte_count, digest.hexdigest())))
