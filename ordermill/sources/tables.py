"""The input tables, each stored as `<folder>/<name>.parquet`."""

from collections.abc import Iterable, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.config.layout import Layout
from ordermill.config.lookups import AddressPool, CarrierRegistry, CodeTables
from ordermill.config.mapping import FieldMapping
from ordermill.config.options import ConversionRules
from ordermill.session import run_concurrently

SCHEMAS = {
    "segments": "run_id bigint, ds_id bigint, seg_no int, tag string, raw string",
    "runs": "run_id bigint, file_name string, loaded_at timestamp",
    "record_lines": "run_id bigint, ds_id bigint, line string, sent_at timestamp",
    "inbox_files": "file_id bigint, file_path string, arrived_at timestamp, file_bytes binary",
    "crosswalk": (
        "entry_id bigint, export_id bigint, seq bigint, file_path string, "
        "prnr_old string, prnr_new string, panr_old string, panr_new string, voat string"
    ),
    "delivery_lines": "export_id bigint, line_no bigint, line string",
    "outbox_lines": "export_id bigint, line_no bigint, line string",
    "sheet_rows": "workbook string, sheet string, row_no bigint, cells array<string>",
    "source_layout": (
        "tag string, segment_name string, field_no int, field string, start_pos int, width int, "
        "field_type string, min_count int, max_count int"
    ),
    "field_mapping": (
        "row_no bigint, tag string, field string, width int, kind string, "
        "sources array<struct<tag: string, field: string>>"
    ),
    "code_tables": "tag string, field string, codes array<string>",
    "address_pool": "idx bigint, postcode string, town string, street string",
    "carriers": (
        "carrier_no bigint, carrier_name string, panrs array<string>, company_no string, short_name string, "
        "sector string, locked_panrs array<string>"
    ),
    "view_definitions": "view_no bigint, view_name string, tags array<string>",
}


class TableCatalog:
    """Exposes a folder's data tables as DataFrames and its config tables as lazily loaded, validated objects."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it if it has too few input splits."""
        df = self.read(name)
        return repartition_if_few_splits(df, *df.columns[:2])

    @property
    def segments(self) -> DataFrame:
        return self.read("segments")

    @property
    def runs(self) -> DataFrame:
        return self.read("runs")

    @property
    def record_lines(self) -> DataFrame:
        return self.read("record_lines")

    @property
    def inbox_files(self) -> DataFrame:
        return self.read("inbox_files")

    @property
    def crosswalk(self) -> DataFrame:
        return self.read("crosswalk")

    @property
    def delivery_lines(self) -> DataFrame:
        return self.read("delivery_lines")

    @property
    def outbox_lines(self) -> DataFrame:
        return self.read("outbox_lines")

    @property
    def view_definitions(self) -> DataFrame:
        return self.read("view_definitions")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")

    @cached_property
    def layout(self) -> Layout:
        return Layout.from_table(self.read("source_layout"))

    @cached_property
    def mapping(self) -> FieldMapping:
        return FieldMapping.from_table(self.read("field_mapping"))

    @cached_property
    def codes(self) -> CodeTables:
        return CodeTables.from_table(self.read("code_tables"))

    @cached_property
    def addresses(self) -> AddressPool:
        return AddressPool.from_table(self.read("address_pool"))

    @cached_property
    def carriers(self) -> CarrierRegistry:
        return CarrierRegistry.from_table(self.read("carriers"))

    def rules(self, *lookups: str) -> ConversionRules:
        """Load the layout, the mapping and the requested lookups (any of `carriers`, `codes` and `addresses`)."""
        attr_names = ("layout", "mapping", *lookups)
        values = run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in attr_names)
        )
        return ConversionRules(**dict(zip(attr_names, values)))


def repartition_if_few_splits(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan by `partition_cols` if it has so few input splits that most cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if df.rdd.getNumPartitions() * 2 <= num_cores
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers and gives Spark size statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
