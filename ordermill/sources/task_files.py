"""List, read and write plain files directly from Spark tasks using Arrow file systems.

Spark's built-in readers skip empty files and names starting with `_` or `.`, strip a leading byte order mark, and
hold the full file listing on the driver. That makes them unsuitable for folders populated by third parties.
"""

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce, update_wrapper
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.scratch import checkpointed
from ordermill.sources.tables import create_local_df

TEMP_FILE_SUFFIX = ".open"
SPLIT_BYTES = 32 << 20
FILES_PER_TASK = 128
ENTRIES_PER_BATCH = 10_000
SEARCH_BYTES = 1 << 16

_ENTRY_SCHEMA = "location string, is_file boolean, size bigint, modified_ms bigint"
_SPLIT_COLUMNS = ["location", "size", "start", "stop", "lines_before"]
_LINE_END_RE = re.compile(rb"\r\n?|\n")
# File name pattern and magic bytes of Hadoop checksum files.
_CHECKSUM_NAME = re.compile(r"\.(.+)\.crc", re.DOTALL)
_CHECKSUM_MARK = b"crc\0"


def resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a local path or a URI such as `s3://` or `hdfs://` to a file system and a path, without URL decoding."""
    uri_match = re.fullmatch(r"(\w+):(//[^/]*)?(/.*)?", location, re.DOTALL)
    if not uri_match:
        return LocalFileSystem(), os.path.abspath(location)
    scheme, authority, path = uri_match.groups("")
    if scheme == "file":
        return LocalFileSystem(), path.rstrip("/")
    # Hadoop's `s3a` scheme is called `s3` in Arrow.
    filesystem, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return filesystem, root.rstrip("/") + path.rstrip("/")


def write_atomic(location: str, content: bytes | memoryview) -> None:
    """Write a file atomically so that readers never see partial content, even if two task attempts overlap."""
    write_blocks_atomic(location, [content])


def write_blocks_atomic(location: str, blocks: Iterable[bytes | memoryview]) -> int:
    """Like `write_atomic`, but stream the content block by block. Returns the file size."""
    filesystem, path = resolve(location)
    temp_path = f"{path}.{uuid4().hex}{TEMP_FILE_SUFFIX}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        size = sum(map(stream.write, blocks))
    filesystem.move(temp_path, path)
    return size


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `location`, `size` and `modified_at` of a folder's files, excluding Hadoop checksum files.

    Folders at the same depth are listed in parallel, and the listing is never collected to the driver. A subfolder
    that is renamed or deleted before it is listed is treated as empty. Pipes, sockets and devices are skipped.
    """
    folders_df = create_local_df(
        spark, [[HadoopFolder(spark, folder).location]], "location string"
    )
    level_dfs = []
    while not level_dfs or not folders_df.isEmpty():
        # Query plans show the function's name, which a bare `partial` does not have.
        list_level = update_wrapper(partial(_entries, bool(level_dfs)), _entries)
        level_dfs.append(checkpointed(folders_df.mapInArrow(list_level, _ENTRY_SCHEMA)))
        folders_df = (
            level_dfs[-1]
            .filter("NOT is_file")
            .repartition(spark.sparkContext.defaultParallelism, "location")
        )
    files_df = reduce(DataFrame.union, level_dfs).filter("is_file")
    return files_df.selectExpr(
        "location", "size", "timestamp_millis(modified_ms) AS modified_at"
    )


def read_lines(files: DataFrame, spread: bool = False) -> DataFrame:
    """Read the files given by `location` and `size` as `line_no` (1-based) and `bytes`, keeping their other columns.

    CRLF, LF and CR are all line terminators. The last line may be unterminated; a trailing terminator adds no empty
    line. Large files are read in parallel splits, whose lines are counted first so that numbering needs no shuffle of
    the lines. For expensive per-line processing, set `spread` to repartition the lines when there are so few splits
    that most cores would be idle.
    """
    spark = files.sparkSession
    passthrough_schema = files.drop("location", "size").schema
    total_cost, max_size = files.selectExpr(
        f"sum(size + {SPLIT_BYTES // FILES_PER_TASK})", "max(size)"
    ).first()
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max((total_cost or 0) // SPLIT_BYTES, num_cores // 2, 1)
    splits_df = (
        files.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, size - 1, {SPLIT_BYTES})) AS start")
        .selectExpr(
            "*", f"least(start + {SPLIT_BYTES}, size) AS stop", "0L AS lines_before"
        )
        .repartition(num_tasks, "location", "start")
    )
    if (max_size or 0) > SPLIT_BYTES:
        counts_df = checkpointed(
            splits_df.mapInArrow(
                _count_lines, f"{splits_df.schema.toDDL()}, lines bigint"
            )
        )
        lines_before_expr = "sum(lines) OVER (PARTITION BY location ORDER BY start) - lines AS lines_before"
        splits_df = counts_df.selectExpr(
            "* EXCEPT (lines_before, lines)", lines_before_expr
        ).repartition(num_tasks, "location", "start")
    lines_df = splits_df.mapInArrow(
        _read_splits, f"{passthrough_schema.toDDL()}, line_no bigint, bytes binary"
    )
    return (
        lines_df.repartition(num_cores, *passthrough_schema.names, "line_no")
        if spread and 2 * num_tasks <= num_cores
        else lines_df
    )


def _entries(
    may_be_gone: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for folder in (
        folder for batch in batches for folder in batch["location"].to_pylist()
    ):
        filesystem, path = resolve(folder)
        file_infos = filesystem.get_file_info(
            FileSelector(path, allow_not_found=may_be_gone)
        )
        listing = {
            entry.base_name: entry
            for entry in file_infos
            if entry.type in (FileType.File, FileType.Directory)
        }
        entries = (
            (
                f"{folder}/{name}",
                entry.is_file,
                entry.size or 0,
                (entry.mtime_ns or 0) // 1_000_000,
            )
            for name, entry in listing.items()
            if not _is_checksum_file(filesystem, entry, listing)
        )
        for chunk in batched(entries, ENTRIES_PER_BATCH):
            yield pa.record_batch(
                list(zip(*chunk)), ["location", "is_file", "size", "modified_ms"]
            )


def _is_checksum_file(
    filesystem: FileSystem, entry: FileInfo, listing: dict[str, FileInfo]
) -> bool:
    """Check for a `.name.crc` file that has a sibling file `name`, or is orphaned but has the checksum magic bytes."""
    name_match = _CHECKSUM_NAME.fullmatch(entry.base_name)
    if not (name_match and entry.is_file):
        return False
    if name_match[1] in listing and listing[name_match[1]].is_file:
        return True
    try:
        with filesystem.open_input_file(entry.path) as file:
            return file.read(len(_CHECKSUM_MARK)) == _CHECKSUM_MARK
    except FileNotFoundError:
        # The checksum file was moved or deleted along with its data file after the folder was listed.
        return True


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the lines in each split. A file's last split is reported as 0, since no offset depends on it."""
    for batch in batches:
        counts = [
            len(read_split_lines(split)) if split["stop"] < split["size"] else 0
            for split in batch.to_pylist()
        ]
        yield batch.append_column("lines", pa.array(counts, pa.int64()))


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough_cols = batch.drop_columns(_SPLIT_COLUMNS).column_names
        for row_idx, split in enumerate(batch.select(_SPLIT_COLUMNS).to_pylist()):
            lines, first_line_no = read_split_lines(split), split["lines_before"] + 1
            columns = [
                pa.repeat(batch[name][row_idx], len(lines)) for name in passthrough_cols
            ]
            columns += [
                pa.array(range(first_line_no, first_line_no + len(lines)), pa.int64()),
                pa.array(lines, pa.binary()),
            ]
            yield pa.record_batch(columns, [*passthrough_cols, "line_no", "bytes"])


def read_split_lines(split: dict) -> list[bytes]:
    """Read the lines that start within a split."""
    filesystem, path = resolve(split["location"])
    with filesystem.open_input_file(path) as file:
        if file.size() != split["size"]:
            raise OSError(f"{path} has changed since it was listed")
        start = _find_next_line_start(file, split["start"])
        stop = _find_next_line_start(file, split["stop"])
        return file.read_at(stop - start, start).splitlines()


def _find_next_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line that starts at or after `position`, or the file size if there is none."""
    if position in (0, file.size()):
        return position
    for offset in range(position - 1, file.size(), SEARCH_BYTES):
        # Read one extra byte to distinguish a lone CR at the end of the block from the first half of a CRLF.
        line_end = _LINE_END_RE.search(file.read_at(SEARCH_BYTES + 1, offset))
        if line_end and line_end.start() < SEARCH_BYTES:
            return offset + line_end.end()
    return file.size()
