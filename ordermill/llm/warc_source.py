"""The `warc` Spark data source for reading and writing web archives.

The reader parses each record's headers first and evaluates the pushed-down predicates against them. If a record does
not match, its block is not decompressed, decoded or sent to Spark.
"""

import io
import operator
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, pairwise
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.warc_format import (
    Headers,
    WarcError,
    encode_record,
    gzip_member,
    extract_payload,
    scan_records,
)
from ordermill.sources.task_files import TEMP_FILE_SUFFIX, resolve

# Maps column names to WARC header names. Predicates on these columns and on `content_length` are pushed down.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}
SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
NULL_TESTS = (datasource.IsNull, datasource.IsNotNull)
FILE_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
BUFFER_BYTES = 1 << 20
MAX_CONCURRENT_RENAMES = 32


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", payloads: bool = True
) -> DataFrame:
    """Read an archive, or all `*.warc` and `*.warc.gz` files under a directory, into a DataFrame with `SCHEMA`.

    If `payloads` is false, the `payload` column is null and no blocks are read. Missing headers are null, an empty file
    or directory yields no records, and a corrupt file raises an error that includes its path.

    Predicates on header columns in `where` are pushed down. Filters applied later are deliberately not pushed down:
    Spark 4.1 caches one set of pushed predicates per loaded DataFrame and would apply it to every other query on it.
    """
    _register(spark)
    options = {
        "payloads": payloads,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = (
        spark.read.format(WarcSource.name()).options(**options).load(path).where(where)
    )
    # Block further pushdown: the optimiser never pushes a filter past a non-deterministic one.
    return records.where("spark_partition_id() >= 0")


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Append archives to a directory, with one record per row of `headers` (map) and `block` (binary; null is empty).

    Each task rolls over to a new file after `file_bytes`. Files are renamed to their final names only once all tasks
    have succeeded, so output from a failed task attempt is never read.
    """
    _register(records.sparkSession)
    rows = records.selectExpr(
        "coalesce(headers, map()) AS headers", "coalesce(block, X'') AS block"
    )
    rows.write.format(WarcSource.name()).option("fileBytes", file_bytes).mode(
        "append"
    ).save(path)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        payloads = self.options.get("payloads", "true").lower() == "true"
        return WarcReader(
            self.options["path"], payloads, int(self.options.get("minPartitions", 1))
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to a folder")
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", FILE_BYTES))
        )


@dataclass
class WarcFileGroup(datasource.InputPartition, datasource.WriterCommitMessage):
    """The files that one task reads or has written."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, location: str, payloads: bool = True, min_partitions: int = 1):
        self._location = location
        self._payloads = payloads
        self._min_partitions = min_partitions
        self._predicates: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[WarcFileGroup]:
        """Bin-pack whole files into partitions, largest first. Archives are not safely splittable."""
        filesystem, path = resolve(self._location)
        files = [filesystem.get_file_info(path)]
        if files[0].type != FileType.File:
            entries = filesystem.get_file_info(FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = min(
            FILE_BYTES, sum(file.size for file in files) // self._min_partitions
        )
        partitions = [WarcFileGroup([])]
        partition_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if partition_bytes and partition_bytes + file.size > target_bytes:
                partitions.append(WarcFileGroup([]))
                partition_bytes = 0
            partitions[-1].paths.append(file.path)
            partition_bytes += file.size
        return partitions

    def read(self, partition: WarcFileGroup) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for headers, payload in self._records(path):
                header_values = map(headers.get, HEADER_COLUMNS.values())
                rows.append(
                    (
                        *header_values,
                        int(headers["content-length"]),
                        list(headers.items()),
                        payload,
                        path,
                    )
                )
                batch_bytes += len(payload or b"") + sum(map(len, headers.values()))
                if batch_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=SCHEMA)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=SCHEMA)

    def _records(self, path: str) -> Iterator[tuple[Headers, bytes | None]]:
        filesystem, _ = resolve(self._location)
        with io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES) as file:
            try:
                for headers, block in scan_records(
                    file, lambda hdrs: self._payloads and self._is_wanted(hdrs)
                ):
                    if block is not None:
                        yield headers, extract_payload(headers, block)
                    elif not self._payloads and self._is_wanted(headers):
                        yield headers, None
            except (WarcError, zlib.error) as error:
                raise WarcError(f"{path}: {error}") from error

    def _is_wanted(self, headers: Headers) -> bool:
        return all(
            _evaluate_predicate(predicate, headers) for predicate in self._predicates
        )


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, location: str, file_bytes: int = FILE_BYTES):
        self._location = location
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcFileGroup:
        filesystem, output_dir = resolve(self._location)
        filesystem.create_dir(output_dir)
        members = map(gzip_member, chain.from_iterable(map(_encode_batch, iterator)))
        temp_paths = []
        try:
            for first_member in members:
                temp_paths.append(
                    f"{output_dir}/{uuid4().hex}.warc.gz{TEMP_FILE_SUFFIX}"
                )
                with filesystem.open_output_stream(
                    temp_paths[-1], compression=None, buffer_size=BUFFER_BYTES
                ) as stream:
                    bytes_written = stream.write(first_member)
                    while bytes_written < self._file_bytes and (
                        member := next(members, None)
                    ):
                        bytes_written += stream.write(member)
        except BaseException:
            self.abort([WarcFileGroup(temp_paths)])
            raise
        return WarcFileGroup(temp_paths)

    def abort(self, messages: list[WarcFileGroup | None]) -> None:
        """Delete the temporary files created by this write. The commit message of a failed task is None."""
        filesystem, _ = resolve(self._location)
        for temp_path in (
            path for message in messages if message for path in message.paths
        ):
            with suppress(FileNotFoundError):
                filesystem.delete_file(temp_path)

    def commit(self, messages: list[WarcFileGroup]) -> None:
        filesystem, output_dir = resolve(self._location)
        filesystem.create_dir(output_dir)
        temp_paths = [path for message in messages for path in message.paths]
        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    lambda path: filesystem.move(
                        path, path.removesuffix(TEMP_FILE_SUFFIX)
                    ),
                    temp_paths,
                )
            )


def _register(spark: SparkSession) -> None:
    # Spark rejects a source that implements filter pushdown unless this is enabled, and only checks at planning time.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _encode_batch(batch: pa.RecordBatch) -> Iterator[bytes]:
    headers = batch["headers"]
    names, values, blocks = (
        array.to_numpy(zero_copy_only=False)
        for array in (headers.keys, headers.items, batch["block"])
    )
    for (start, stop), block in zip(pairwise(headers.offsets.to_pylist()), blocks):
        yield encode_record(zip(names[start:stop], values[start:stop]), block)


def _is_header_predicate(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(predicate, (*COMPARISONS, *NULL_TESTS))
    return is_supported and predicate.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_predicate(predicate: datasource.Filter, headers: Headers) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    column = predicate.attribute[0]
    value = (
        int(headers["content-length"])
        if column == "content_length"
        else headers.get(HEADER_COLUMNS[column])
    )
    if isinstance(predicate, NULL_TESTS):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else COMPARISONS[type(predicate)](value, predicate.value)
    )
