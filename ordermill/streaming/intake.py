"""Streaming file ingestion and line conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.config.layout import Layout
from ordermill.config.options import ConversionRules, DeliveryOptions
from ordermill.functions.fields import record_amount
from ordermill.jobs.loading import compact_if_needed, load_inbox, summarize_runs
from ordermill.operators.conversion import number_orders, format_order_lines
from ordermill.operators.decoding import RECORD_KEY, deduplicate_lines, split_lines
from ordermill.operators.mapping import (
    COUNTERS,
    enforce_codes,
    map_fields,
    with_counters,
)
from ordermill.sources.inbox import InlineInbox
from ordermill.sources.store import Store
from ordermill.streaming.job import StreamJob


class FileLoader(StreamJob):
    """Loads each incoming file into the store exactly once.

    The source has one row per file, with the content in `file_bytes`; use `loading.watch_folder` to stream a folder.
    The store skips arrivals it has already registered, so replaying a batch is idempotent, even after a delete.
    """

    def __init__(self, location: str, store: Store, layout: Layout):
        super().__init__(store.spark, location)
        self._store = store
        self._layout = layout

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        def load_batch(files_df: DataFrame, _batch_id: int) -> None:
            load_inbox(
                self._store, InlineInbox(files_df), self._layout, reload_deleted=False
            )
            compact_if_needed(self._store)

        return [self._launch(source.writeStream.foreachBatch(load_batch))]

    def result(self) -> DataFrame:
        return summarize_runs(self._store).filter("file_id IS NOT NULL")


class OrderConverter(StreamJob):
    """Converts incoming lines to order lines with valid codes, treating each run as a separate delivery.

    A late line shifts the counters of all subsequent lines. Each line is therefore converted and written once with
    placeholders in its counter fields, and the counters are computed at read time from all data received so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: ConversionRules,
        options: DeliveryOptions,
    ):
        super().__init__(spark, location)
        self._rules = rules
        self._options = options
        self._folder = f"{location}/orders"
        self._numbered_line = with_counters("line", rules.mapping, COUNTERS)

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        rules = self._rules
        records_df = split_lines(
            deduplicate_lines(source.select(*RECORD_KEY, "line")), rules.layout
        )
        passthrough_cols = [*RECORD_KEY, f"{record_amount(rules.layout)} AS amount"]
        orders_df = enforce_codes(
            map_fields(records_df, rules, self._options.file_date, passthrough_cols),
            rules,
        )
        writer = format_order_lines(
            orders_df, rules, [*RECORD_KEY, "amount"]
        ).writeStream
        return [self._launch(writer.format("parquet").option("path", self._folder))]

    def result(self) -> DataFrame:
        lines_df = self.spark.read.schema(
            "run_id bigint, ds_id bigint, amount bigint, line string"
        ).parquet(self._folder)
        numbered_df = number_orders(lines_df, ["run_id"], ["ds_id"])
        return numbered_df.selectExpr(
            *RECORD_KEY, "seq", f"{self._numbered_line} AS line"
        )
