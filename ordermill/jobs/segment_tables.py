"""One catalog table per segment tag, with a string column per field, for SQL-only clients."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ordermill.config.layout import Layout
from ordermill.functions.fields import field_value
from ordermill.functions.sql import (
    comma_join,
    literal,
    alias_columns,
    quoted,
    case_when,
)
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.views import SEGMENT_TABLE_KEYS, segment_table_name
from ordermill.sources.filesystem import HadoopFolder


class SegmentTables:
    """The `sa_<tag>` tables of a layout, stored under one folder. Creation is idempotent and preserves existing rows."""

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        self._spark = spark
        self._layout = layout
        folder = HadoopFolder(spark, location)
        self._location = folder.location
        self.database = f"ordermill_{sha256(self._location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {literal(f'{self._location}/_database')}"
        )
        for segment in layout.segments:
            subfolder = f"table_name={segment_table_name(segment.tag)}"
            fields_ddl = comma_join(
                f"{quoted(field.name.lower())} string" for field in segment.fields
            )
            folder.create(subfolder)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(segment.tag)} "
                f"(run_id bigint, ds_id bigint, seg_no int, segment_name string, {fields_ddl}) "
                f"USING parquet LOCATION {literal(f'{self._location}/{subfolder}')}"
            )

    def name(self, tag: str) -> str:
        """Return the fully qualified table name for a tag."""
        return f"{self.database}.{quoted(segment_table_name(tag))}"

    def append(self, segments: DataFrame) -> None:
        """Append each segment to the table for its tag.

        A single partitioned write fills all tables: the files contain the field columns of every tag, null where not
        applicable, and each table's schema declares only its own. Rows are sorted by table before the fields are
        projected; otherwise the writer would sort wide rows with a column for every field in the layout.
        """
        field_exprs: dict[str, dict[str, str]] = defaultdict(dict)
        for field in self._layout.fields:
            field_exprs[field.name.lower()][field.tag] = field_value(field, "raw")
        unknown_tag_error = "raise_error(concat('the layout has no segment ', tag))"
        table_name_expr = case_when(
            "tag",
            {tag: literal(segment_table_name(tag)) for tag in self._layout.tags},
            unknown_tag_error,
        )
        columns = {
            "segment_name": case_when(
                "tag",
                {
                    segment.tag: literal(segment.name)
                    for segment in self._layout.segments
                },
            ),
            **{
                name: case_when("tag", exprs_by_tag)
                for name, exprs_by_tag in field_exprs.items()
            },
        }
        output_df = (
            segments.hint("rebalance", "tag")
            .selectExpr(
                *RECORD_KEY, "seg_no", "tag", "raw", f"{table_name_expr} AS table_name"
            )
            .sortWithinPartitions("table_name")
            .selectExpr(*RECORD_KEY, "seg_no", "table_name", *alias_columns(columns))
        )
        output_df.write.mode("append").partitionBy("table_name").parquet(self._location)
        for tag in self._layout.tags:
            self._spark.catalog.refreshTable(self.name(tag))

    def listing(self) -> DataFrame:
        """Return the union of all tables, with each row's fields formatted as `field=value|...`."""
        queries = []
        for segment in self._layout.segments:
            key_value_exprs = comma_join(
                f"concat({literal(f'{f.name}=')}, {quoted(f.name)})"
                for f in segment.fields
            )
            queries.append(
                f"SELECT {literal(segment_table_name(segment.tag))} AS table_name, {comma_join(SEGMENT_TABLE_KEYS)}, "
                f"concat_ws('|', {key_value_exprs}) AS field_values FROM {self.name(segment.tag)}"
            )
        return self._spark.sql(" UNION ALL ".join(queries))
