"""The store: tables for loaded segments, the run registry and export metadata."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.sql import comma_join, is_in
from ordermill.operators.cases import CASE_CELLS
from ordermill.session import run_concurrently
from ordermill.sources.run_shards import RunShardedTable, get_shards_for_runs
from ordermill.sources.tables import SCHEMAS
from ordermill.sources.text_files import read_text_folder
from ordermill.sources.warehouse import Table, Warehouse

# Consecutive ids share a partition. Rows are sorted by id within it, so Parquet data skipping can prune the other ids
# when a single id is read.
IDS_PER_SHARD = 1_000
ENTRIES_PER_SHARD = 5_000_000

HIGHEST_RUN_ID = "highest_run_id"
HIGHEST_EXPORT_ID = "highest_export_id"
HIGHEST_ENTRY_ID = "highest_entry_id"

_RUN_SHARD_EXPR = f"floor(run_id / {IDS_PER_SHARD}BD)"
_EXPORT_SHARD_EXPR = f"floor(export_id / {IDS_PER_SHARD}BD)"
_ARRIVAL_SCHEMA = (
    "file_id bigint, file_path string, arrived_at timestamp, file_size bigint"
)
_CASE_SCHEMA = comma_join(
    [
        "workbook string, sheet string, row_no bigint",
        *(f"{cell} string" for cell in CASE_CELLS),
    ]
)

SEGMENTS = RunShardedTable(
    "segments", SCHEMAS["segments"], split_by=("tag",), sort_by=("run_id", "ds_id")
)
RUNS = Table("runs", f"{SCHEMAS['runs']}, {_ARRIVAL_SCHEMA}", _RUN_SHARD_EXPR)
# Source file metadata for deleted runs. No file content is retained.
DELETED_ARRIVALS = Table(
    "deleted_arrivals", f"run_id bigint, {_ARRIVAL_SCHEMA}", _RUN_SHARD_EXPR
)
REJECTS = RunShardedTable(
    "rejects",
    "run_id bigint, ds_id bigint, line string, reason string, tag string, start_offset int",
    sort_by=("run_id",),
    text="line",
)
CROSSWALK = Table(
    "crosswalk",
    SCHEMAS["crosswalk"],
    f"entry_id div {ENTRIES_PER_SHARD}",
    sort_by=("entry_id",),
)
EXPORTS = Table(
    "exports",
    "export_id bigint, selection string, file_stem string, written_at timestamp, file_path string, fingerprint string",
)
VIEWS = Table("views", SCHEMAS["view_definitions"])
LAYOUT = Table("layout", SCHEMAS["source_layout"])
TEST_CASES = Table("test_cases", _CASE_SCHEMA)
REJECTED_SHEET_ROWS = Table("rejected_sheet_rows", SCHEMAS["sheet_rows"])
CASE_REPORTS = Table(
    "case_reports",
    f"export_id bigint, entry_id bigint, new_key string, voat string, voat_listed boolean, {_CASE_SCHEMA}",
    _EXPORT_SHARD_EXPR,
    sort_by=("export_id", "entry_id"),
)

RUN_TABLES = (SEGMENTS, RUNS, REJECTS)
INTAKE_TABLES = (*RUN_TABLES, DELETED_ARRIVALS)
TABLES = (
    *INTAKE_TABLES,
    CROSSWALK,
    EXPORTS,
    TEST_CASES,
    REJECTED_SHEET_ROWS,
    CASE_REPORTS,
    VIEWS,
    LAYOUT,
)


class Store(Warehouse):
    """Open the store at `location`, creating it if it does not exist."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, TABLES)

    def segments(self, run_ids: Collection[int] | None = None) -> DataFrame:
        """Return all segments, or only those of the given runs. Filtering on `tag` also prunes partitions."""
        if run_ids is None:
            return self.read(SEGMENTS)
        return self.read(SEGMENTS, get_shards_for_runs(run_ids)).filter(
            is_in("run_id", run_ids)
        )

    def around(self, table: Table, runs: DataFrame) -> DataFrame:
        """Read all rows of the shards that may contain a `run_id` from `runs`, which can be arbitrarily large."""
        return self.read(table, table.shards_of(runs, among=self.shards(table)))

    def case_report(self, export_id: int) -> DataFrame:
        """Return the test cases that correspond to the orders of an export."""
        return self.read(CASE_REPORTS, [export_id // IDS_PER_SHARD]).filter(
            f"export_id = {export_id}"
        )

    def delivery_lines(self, export_id: int) -> DataFrame:
        """Read a logged delivery from its output path as `line_no` (0-based) and `line`."""
        export_row = self.read(EXPORTS).filter(f"export_id = {export_id}").first()
        if export_row is None:
            raise KeyError(f"export {export_id} is not logged")
        return read_text_folder(self.spark, export_row.file_path, first_line_no=0).drop(
            "bytes"
        )

    def adopt(
        self,
        segments: DataFrame | None = None,
        runs: DataFrame | None = None,
        crosswalk: DataFrame | None = None,
    ) -> "Store":
        """Import external tables and advance the high-water marks so that new ids start above the imported ones."""

        def update_high_water_marks(df: DataFrame, **marks: str) -> None:
            for mark, value in zip(
                marks.values(),
                df.selectExpr(*(f"max({column})" for column in marks)).first(),
            ):
                txn.raise_mark(mark, value)

        with self.transaction() as txn:
            steps = []
            if segments is not None:
                steps.append(partial(txn.append, SEGMENTS, segments))
            if runs is not None:
                registry_df = self.read(RUNS, shards=[]).unionByName(
                    runs, allowMissingColumns=True
                )
                steps += [
                    partial(txn.append, RUNS, registry_df),
                    partial(update_high_water_marks, runs, run_id=HIGHEST_RUN_ID),
                ]
            if crosswalk is not None:
                steps.append(partial(txn.append, CROSSWALK, crosswalk))
                steps.append(
                    partial(
                        update_high_water_marks,
                        crosswalk,
                        entry_id=HIGHEST_ENTRY_ID,
                        export_id=HIGHEST_EXPORT_ID,
                    )
                )
            run_concurrently(self.spark, *steps)
        return self
