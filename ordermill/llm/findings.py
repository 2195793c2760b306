"""Attach findings to their documents without shuffling the documents, regardless of the number of findings.

A join would shuffle every text once the findings are too large to broadcast. Instead, each row gets a block id (the
`home` column) identifying a range of rows in its Parquet file, which is stable however the table is read. Findings are
partitioned by block id in the shared scratch directory, and each task reads those for the rows it scans.
"""

from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.llm.columns import ROW_HASH
from ordermill.sources.scratch import checkpointed, generate_scratch_path, stored
from ordermill.sources.task_files import resolve

ROW_LOCATOR = ("home", "row_hash")
# A block holds at most 2**HOME_BITS rows.
HOME_BITS = 16
FINDINGS_PER_FOLDER = 20_000
ROWS_PER_READ = 4096


class Corpus:
    """Documents that are read in place. Any input other than a plain Parquet scan is materialized once up front.

    `address` holds the `ROW_LOCATOR` column expressions for `docs`. Duplicate rows in one block share a locator.
    """

    def __init__(self, docs: DataFrame):
        self.docs = docs if _is_plain_scan(docs) else stored(docs, "documents")
        self.address = [
            _block_id(self.docs).alias("home"),
            expr(ROW_HASH).alias("row_hash"),
        ]

    @property
    def texts(self) -> DataFrame:
        """Return `doc_id`, the `ROW_LOCATOR` columns and `text`."""
        return self.docs.select(col("doc_id").cast("long"), *self.address, "text")


@dataclass
class Findings:
    """Values keyed by row locator, partitioned so that each task can look up those for its own rows."""

    location: str
    folders: int
    schema: pa.Schema
    _last_read: dict[int, pa.Table] = field(default_factory=dict)

    @classmethod
    def file(cls, rows: DataFrame, column: str) -> "Findings":
        """Write `column` to the scratch directory. `rows` must have one value per `ROW_LOCATOR`."""
        rows = checkpointed(rows.select(*ROW_LOCATOR, col(column).alias("value")))
        location = generate_scratch_path(rows.sparkSession, "findings")
        folder_count = rows.count() // FINDINGS_PER_FOLDER + 1
        partitioned_df = rows.withColumn(
            "folder", pmod("home", folder_count)
        ).repartition("folder")
        partitioned_df.sortWithinPartitions("folder", "home").write.partitionBy(
            "folder"
        ).parquet(location)
        return cls(location, folder_count, to_arrow_schema(rows.schema.toNullable()))

    def at(self, block_ids: pa.Array, row_hashes: pa.Array) -> pa.Array:
        """Look up the value for each row locator from within a task, returning null where there is none."""
        cached = self._last_read
        self._last_read = {
            b: cached[b] if b in cached else self._read(b)
            for b in block_ids.unique().to_pylist()
        }
        lookup = pa.concat_tables(
            [self.schema.empty_table(), *self._last_read.values()]
        )
        return (
            lookup["value"]
            .take(pc.index_in(row_hashes, lookup["row_hash"]))
            .combine_chunks()
        )

    def _read(self, block_id: int) -> pa.Table:
        filesystem, path = resolve(self.location)
        if filesystem.get_file_info(path).type == FileType.NotFound:
            raise FileNotFoundError(
                f"this executor does not see the scratch folder {self.location}"
            )
        batches = []
        selector = FileSelector(
            f"{path}/folder={block_id % self.folders}", allow_not_found=True
        )
        for entry in filesystem.get_file_info(selector):
            if entry.extension == "parquet":
                with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
                    for batch in file.iter_batches(ROWS_PER_READ, use_threads=False):
                        batches.append(
                            batch.filter(pc.equal(batch["home"], block_id)).cast(
                                self.schema
                            )
                        )
        return pa.Table.from_batches(batches, self.schema)


def _block_id(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return xxhash64(metadata["file_path"], shiftright(metadata["row_index"], HOME_BITS))


def _is_plain_scan(docs: DataFrame) -> bool:
    """Return whether block ids can be derived from file metadata and no shuffle spreads the blocks across tasks."""
    try:
        with_block_id_df = docs.select("*", _block_id(docs))
    except AnalysisException:
        return False
    return (
        "Exchange"
        not in with_block_id_df._jdf.queryExecution().executedPlan().toString()
    )
