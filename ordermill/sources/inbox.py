"""Source files waiting to be loaded or converted.

CRLF, LF and CR are all line terminators. The last line may be unterminated; a trailing terminator adds no empty line.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.functions.encoding import from_windows_1252
from ordermill.functions.sql import literal
from ordermill.operators.ordering import running_sums
from ordermill.session import get_shuffle_partitions
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.scratch import checkpointed
from ordermill.sources.task_files import list_files, read_lines, resolve

FILE_COLUMNS = ("file_id", "file_path", "arrived_at")
FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"

_LINE_END_PATTERN = literal(r"\r\n|\n|\r")
_TRAILING_LINE_END_PATTERN = literal(r"(?:\r\n|\n|\r)\z")
_DECODED_LINE_EXPRS = (
    "* EXCEPT (line_no, bytes)",
    "line_no AS ds_id",
    f"{from_windows_1252('bytes')} AS line",
)


class Inbox(ABC):
    """A set of pending files. `files` has one row per file: a unique `file_id`, `file_path`, `arrived_at` and `size`.

    The first three columns identify a file across reads of the inbox. If `loose` is set, the files come from a plain
    folder listing: their ids are not stable between listings, and the files may grow in the meantime.
    """

    def __init__(self, files: DataFrame, loose: bool = False):
        self.files = files
        self.loose = loose

    def unregistered(self, runs_df: DataFrame) -> DataFrame:
        """Return the rows of `files` that have no matching run in `runs_df`."""
        join_keys = ("file_path", "arrived_at") if self.loose else FILE_COLUMNS
        conditions = [
            *(f"file.{name} = run.{name}" for name in join_keys),
            "coalesce(file.size = run.file_size, true)",
        ]
        return self.files.alias("file").join(
            runs_df.alias("run"), expr(" AND ".join(conditions)), "left_anti"
        )

    @abstractmethod
    def lines(self, selected_df: DataFrame) -> DataFrame:
        """Read a subset of `files` as `ds_id` (1-based) and `line`, keeping any extra columns of `selected_df`."""


class FolderInbox(Inbox):
    """An inbox backed by a folder, where each file is read from its `location`."""

    def lines(self, selected_df: DataFrame) -> DataFrame:
        return read_lines(selected_df).selectExpr(*_DECODED_LINE_EXPRS)


class InlineInbox(Inbox):
    """An inbox backed by a DataFrame that holds each file's content in `file_bytes`."""

    def __init__(self, files: DataFrame):
        super().__init__(
            files.selectExpr(*FILE_COLUMNS, "bigint(length(file_bytes)) AS size")
        )
        self._contents = files

    def lines(self, selected_df: DataFrame) -> DataFrame:
        content_expr = f"regexp_replace(decode(file_bytes, 'ISO-8859-1'), {_TRAILING_LINE_END_PATTERN}, '')"
        return (
            selected_df.join(
                self._contents.filter("length(file_bytes) > 0").select(
                    "file_id", "file_bytes"
                ),
                "file_id",
            )
            .selectExpr(
                *selected_df.columns,
                f"posexplode(split({content_expr}, {_LINE_END_PATTERN})) AS (place, latin)",
            )
            .repartition(
                get_shuffle_partitions(selected_df.sparkSession), "file_id", "place"
            )
            .selectExpr(
                *selected_df.columns,
                "place + 1L AS line_no",
                "encode(latin, 'ISO-8859-1') AS bytes",
            )
            .selectExpr(*_DECODED_LINE_EXPRS)
        )


def open_inbox(
    spark: SparkSession, folder: str, transfer_log_df: DataFrame | None = None
) -> Inbox:
    """Create an inbox of all files under a folder, regardless of name, with ids assigned by modification time.

    If a transfer renamed the files, `transfer_log_df` maps each `stored_as` name to its `file_id`, `file_path` and
    `arrived_at`. A file that is missing from the log raises an error.
    """
    listing_df = list_files(spark, folder)
    if transfer_log_df is None:
        return create_inbox_from_listing(listing_df)
    joined_df = listing_df.selectExpr(
        "*", "substring_index(location, '/', -1) AS stored_as"
    ).join(transfer_log_df, "stored_as", "left")
    file_id_expr = "coalesce(file_id, raise_error(concat('the transfer log lacks ', location))) AS file_id"
    return FolderInbox(
        checkpointed(
            joined_df.selectExpr(
                file_id_expr, "file_path", "arrived_at", "location", "size"
            )
        )
    )


def create_inbox_from_listing(listing_df: DataFrame) -> Inbox:
    """Create an inbox from the output of `list_files`, with ids assigned by modification time."""
    files_df = listing_df.selectExpr(
        "location AS file_path", "modified_at AS arrived_at", "location", "size"
    )
    numbered_df = running_sums(
        files_df, [], ["arrived_at", "file_path"], keys=files_df, file_id="1"
    )
    return FolderInbox(checkpointed(numbered_df), loose=True)


def unpack_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's `file_bytes` unchanged to a file in a new folder and return the transfer log.

    Files are named by id because their original paths may be duplicated or invalid on the target file system.
    """
    target = HadoopFolder(files.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    target.create()
    location = target.location

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve(location)
        for batch in batches:
            for name, content in zip(
                batch["stored_as"].to_pylist(), batch["file_bytes"]
            ):
                with filesystem.open_output_stream(f"{path}/{name}") as stream:
                    stream.write(content.as_py())
            yield batch.drop_columns(["file_bytes"])

    named_df = files.selectExpr(
        *FILE_COLUMNS, "concat(file_id, '.dat') AS stored_as", "file_bytes"
    )
    return checkpointed(named_df.mapInArrow(write, named_df.drop("file_bytes").schema))
