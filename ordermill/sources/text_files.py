"""Ordered outputs: Windows-1252 text and CSV tables written in parallel by many tasks.

Regardless of size, an output is a folder of part files. Its `_manifest` is a JSON Lines table with each part's
`part_no`, `file` and `bytes`, plus `first_line` for text outputs. The full output is the parts in `part_no` order.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from posixpath import dirname

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.functions.encoding import from_windows_1252, to_windows_1252
from ordermill.functions.sql import comma_join, literal, is_in
from ordermill.operators.skew import lookup_join
from ordermill.session import get_shuffle_partitions
from ordermill.sources.filesystem import HadoopFolder, escape_glob
from ordermill.sources.scratch import checkpointed
from ordermill.sources.tables import create_local_df
from ordermill.sources.task_files import (
    ENTRIES_PER_BATCH,
    read_lines,
    resolve,
    write_blocks_atomic,
)

LINE_END = "\r\n"
LINES_PER_PART = 100_000
MANIFEST = "_manifest"
# Spreadsheet-compatible CSV that preserves leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_PART_FIELDS = ("part_no", "file", "bytes", "first_line")
# Spark's part file names contain the task's partition id and a per-task file counter.
_PART_NUMBER_PATTERNS = ("^part-([0-9]+)", "c([0-9]+)[.][a-z]+$")
_PART_SORT_EXPRS = comma_join(
    f"try_cast(regexp_extract(file, '{pattern}') AS int)"
    for pattern in _PART_NUMBER_PATTERNS
)


def write_text_files(
    lines: DataFrame,
    folder: str,
    by: Sequence[str],
    longest: int,
    lines_per_part: int | None = None,
    in_order: bool = False,
) -> None:
    """Write `line` to a new folder, either as a single text output or as one subfolder per `by` key.

    Within each output, `line_no` must be contiguous from 0 and at most `longest`. Every part except an output's last
    has `lines_per_part` lines. With `in_order`, the caller guarantees that each subfolder's lines are adjacent within
    one partition and sorted by `line_no`, so they are written without a shuffle.
    """
    lines_per_part = lines_per_part or LINES_PER_PART
    encoded_df = lines.selectExpr(*by, "line_no", f"{to_windows_1252('line')} AS value")
    if by:
        _write_partitioned_text(encoded_df, folder, by, lines_per_part, in_order)
    else:
        _write_unpartitioned_text(encoded_df, folder, longest, lines_per_part)


def write_csv(
    rows: DataFrame, folder: str, order: Sequence[str], columns: Sequence[str]
) -> None:
    """Sort the rows by `order` and write `columns` to a new folder as UTF-8 CSV. Every part has a header row."""
    writer = (
        rows.orderBy(*order)
        .selectExpr(*columns)
        .write.options(**CSV_OPTIONS, maxRecordsPerFile=LINES_PER_PART)
    )
    writer.csv(folder)
    _write_manifest(rows.sparkSession, folder)


def list_manifest_files(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's manifest files. Spark's readers need each path explicitly because they skip `_manifest`."""
    parent = HadoopFolder(spark, folder)
    names = (name for name in parent.names(MANIFEST) if name.startswith("part-"))
    return [escape_glob(parent.path(f"{MANIFEST}/{name}")) for name in names]


def read_manifest_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest written by `write_text_files`, returning one row per part.

    Each row has `part_no`, `location`, `size`, `first_line`, and its output's `subfolder` and map of partition `keys`.
    """
    if not (manifest_files := list_manifest_files(spark, folder)):
        raise FileNotFoundError(
            f"{folder} has no manifest, so it is not a finished export"
        )
    keys_expr = f"map_filter(part, (name, value) -> NOT {is_in('name', _PART_FIELDS)})"
    return (
        spark.read.text(manifest_files)
        .selectExpr("from_json(value, 'map<string, string>') AS part")
        .selectExpr("part", f"{keys_expr} AS keys")
        .selectExpr(
            "*",
            "transform(map_entries(keys), key -> concat(key.key, '=', key.value)) AS levels",
        )
        .selectExpr(
            "keys",
            "concat_ws('/', levels) AS subfolder",
            "int(part.part_no) AS part_no",
            f"concat_ws('/', {literal(HadoopFolder(spark, folder).location)}, levels, part.file) AS location",
            "bigint(part.bytes) AS size",
            f"coalesce(bigint(part.first_line), (int(part.part_no) - 1L) * {LINES_PER_PART}) AS first_line",
        )
    )


def read_text_folder(
    spark: SparkSession, folder: str, by: Sequence[str] = (), first_line_no: int = 1
) -> DataFrame:
    """Read the output of `write_text_files`, or a single concatenated file.

    Returns the integer `by` columns, `line_no`, `line` and `bytes`. All bytes are preserved, including any that look
    like a byte order mark. A missing or truncated part raises an error.
    """
    if (source := HadoopFolder(spark, folder)).is_file():
        parts_df = create_local_df(
            spark,
            [(source.location, source.size(), 0)],
            "location string, size long, first_line long",
        )
    else:
        key_exprs = (f"bigint(keys.{name}) AS {name}" for name in by)
        parts_df = read_manifest_parts(spark, folder).selectExpr(
            *key_exprs, "location", "size", "first_line"
        )
    line_no_expr = f"first_line + line_no + {first_line_no - 1} AS line_no"
    return read_lines(parts_df, spread=True).selectExpr(
        *by, line_no_expr, f"{from_windows_1252('bytes')} AS line", "bytes"
    )


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_csv` as string columns, adding a 1-based `line_no` to each row."""
    scan_df = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(escape_glob(folder))
    return _numbered(scan_df.select("*", "_metadata")).select(
        "line_no", *scan_df.columns
    )


def _write_unpartitioned_text(
    lines: DataFrame, folder: str, longest: int, lines_per_part: int
) -> None:
    """Write consecutive line ranges from consecutive partitions, since Spark numbers part files by partition id."""
    lines_per_task = lines_per_part * (
        longest // lines_per_part // get_shuffle_partitions(lines.sparkSession) + 1
    )
    repartitioned_df = lines.repartitionById(
        1 + longest // lines_per_task, expr(f"int(line_no div {lines_per_task})")
    )
    writer = (
        repartitioned_df.sortWithinPartitions("line_no")
        .selectExpr("string(value) AS value")
        .write
    )
    writer.option("maxRecordsPerFile", lines_per_part).text(folder, lineSep=LINE_END)
    _write_manifest(
        lines.sparkSession, folder, f"(part_no - 1L) * {lines_per_part} AS first_line"
    )


def _write_partitioned_text(
    lines: DataFrame,
    folder: str,
    by: Sequence[str],
    lines_per_part: int,
    in_order: bool,
) -> None:
    """Write parts to their final paths directly from the tasks, then commit the output by writing the manifest.

    With Spark's built-in writer, the driver would move every subfolder and then hold the full file listing. For many
    small outputs, that takes far longer than the write itself.
    """
    spark = lines.sparkSession
    target = HadoopFolder(lines.sparkSession, folder)
    part_key_cols = [*by, "part_no"]
    schema = pa.schema(
        [
            *((name, pa.int64()) for name in part_key_cols),
            ("file", pa.string()),
            ("bytes", pa.int64()),
        ]
    )
    location = target.location

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = groupby(_group_consecutive_rows(batches, part_key_cols), itemgetter(0))
        entries = (
            _write_part(location, part_key, map(itemgetter(1), groups))
            for part_key, groups in parts
        )
        for chunk in batched(entries, ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    # Writing an empty DataFrame creates the folder and fails if it already exists.
    empty_writer = lines.limit(0).selectExpr(*by, "'' AS value").write.partitionBy(*by)
    empty_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(
        folder
    )
    terminated_line_expr = (
        f"concat(coalesce(value, X''), X'{LINE_END.encode().hex()}') AS value"
    )
    key_exprs = (f"bigint({name}) AS {name}" for name in by)
    part_lines_df = lines.selectExpr(
        *key_exprs,
        f"line_no div {lines_per_part} + 1 AS part_no",
        "line_no",
        terminated_line_expr,
    )
    if not in_order:
        part_lines_df = part_lines_df.repartition(
            get_shuffle_partitions(spark), *part_key_cols
        ).sortWithinPartitions(*by, "line_no")
    manifest_df = part_lines_df.mapInArrow(write, from_arrow_schema(schema))
    manifest_df.selectExpr(
        "*", f"(part_no - 1) * {lines_per_part} AS first_line"
    ).write.json(target.path(MANIFEST))


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch], key: list[str]
) -> Iterator[tuple[dict, bytes]]:
    """Yield the key and the concatenated `value` bytes for each group of consecutive same-key rows in a batch."""
    for batch in filter(len, batches):
        group_ends = sorted(
            {
                end
                for name in key
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
        )
        values = batch["value"].to_numpy(zero_copy_only=False)
        contents = (
            b"".join(values[start:stop]) for start, stop in pairwise([0, *group_ends])
        )
        yield from zip(
            batch.select(key).take([0, *group_ends[:-1]]).to_pylist(), contents
        )


def _write_part(folder: str, part_key: dict, blocks: Iterator[bytes]) -> dict:
    """Write the part identified by `part_key` (partition keys and `part_no`); return the key plus `file` and `bytes`."""
    partition_dirs = (
        f"{name}={value}"
        for name, value in part_key.items()
        if name != "part_no" and value is not None
    )
    file_name = f"part-{part_key['part_no']:06d}.txt"
    location = "/".join([folder, *partition_dirs, file_name])
    filesystem, path = resolve(location)
    filesystem.create_dir(dirname(path))
    return {
        **part_key,
        "file": file_name,
        "bytes": write_blocks_atomic(location, blocks),
    }


def _write_manifest(spark: SparkSession, folder: str, *more: str) -> None:
    listing_df = spark.read.format("binaryFile").load(escape_glob(folder))
    parts_df = listing_df.selectExpr(
        "path", "_metadata.file_name AS file", "length AS bytes"
    )
    parent_dir_expr = "left(path, length(path) - length(file))"
    part_no_expr = f"row_number() OVER (PARTITION BY {parent_dir_expr} ORDER BY {_PART_SORT_EXPRS}) AS part_no"
    parts_df.selectExpr(part_no_expr, "file", "bytes").selectExpr(
        "*", *more
    ).write.json(f"{folder}/{MANIFEST}")


def _numbered(scan_df: DataFrame) -> DataFrame:
    """Add `line_no`, starting at 1 in each folder, without shuffling the lines.

    Each task reads its file split in order and assigns consecutive ids. A small lookup table holds one offset per
    split, which shifts those ids to continue from the preceding splits. The checkpoint keeps the ids stable between
    computing the offsets and joining them back.
    """
    split_keys = ["_text", "file", "split_start"]
    lines_df = checkpointed(
        scan_df.selectExpr(
            "* EXCEPT (_metadata)",
            "regexp_replace(_metadata.file_path, '[^/]*$', '') AS _text",
            "_metadata.file_name AS file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS line_id",
        )
    )
    lines_before_expr = f"sum(size) OVER (PARTITION BY _text ORDER BY {_PART_SORT_EXPRS}, split_start) - size"
    offsets_df = checkpointed(
        lines_df.groupBy(*split_keys)
        .agg(expr("count(*) AS size"), expr("min(line_id) AS first_id"))
        .selectExpr(*split_keys, f"1 + {lines_before_expr} - first_id AS shift")
    )
    return lookup_join(lines_df, offsets_df, split_keys, ["line_id"]).selectExpr(
        "*", "line_id + shift AS line_no"
    )
