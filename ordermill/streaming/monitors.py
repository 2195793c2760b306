"""Streaming metrics for incoming lines: totals, reject rates and transfer sessions.

Each monitor projects the columns it needs before deduplicating, so only narrow rows are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from ordermill.config.layout import Layout
from ordermill.config.lookups import CarrierRegistry
from ordermill.functions.dates import utc_day
from ordermill.operators.carriers import with_carrier
from ordermill.operators.decoding import (
    RECORD_KEY,
    TRUNCATED,
    UNKNOWN_TAG,
    deduplicate_lines,
    split_lines,
    with_decode_errors,
)
from ordermill.operators.records import AMOUNT, extract_line_fields
from ordermill.sources.tables import SCHEMAS
from ordermill.streaming.job import UpsertTable, StreamJob

ALERT_MIN_LINES = 20
ALERT_RATE_DENOMINATOR = 20
SESSION_GAP_MINUTES = 30


class CarrierDayTotals(StreamJob):
    """Aggregates order counts and amounts per carrier and UTC day. Lines with a null `sent_at` go to a separate sink."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout,
        carriers: CarrierRegistry,
    ):
        super().__init__(spark, location)
        self._layout = layout
        self._carriers = carriers
        self._untimed_folder = f"{location}/untimed"
        schema = "sent_day date, carrier_no bigint, orders bigint, total bigint, max_amount bigint"
        self._totals = UpsertTable(
            spark, f"{location}/totals", schema, ["sent_day", "carrier_no"]
        )

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        orders_df = extract_line_fields(
            source.filter("sent_at IS NOT NULL"),
            self._layout,
            panr="FT.panr",
            amount=AMOUNT,
        )
        totals_df = (
            with_carrier(deduplicate_lines(orders_df), self._carriers)
            .groupBy(expr(f"{utc_day('sent_at')} AS sent_day"), "carrier_no")
            .agg(
                expr("count(*) AS orders"),
                expr("sum(amount) AS total"),
                expr("max(amount) AS max_amount"),
            )
        )
        untimed_writer = (
            source.filter("sent_at IS NULL")
            .writeStream.format("parquet")
            .option("path", self._untimed_folder)
        )
        return [
            self._launch(self._totals.updated_by(totals_df)),
            self._launch(untimed_writer, "untimed"),
        ]

    def result(self) -> DataFrame:
        return self._totals.rows()

    def untimed_lines(self) -> DataFrame:
        return deduplicate_lines(
            self.spark.read.schema(SCHEMAS["record_lines"]).parquet(
                self._untimed_folder
            )
        )


class RejectRates(StreamJob):
    """Computes the rate of undecodable lines and an alert flag over six-hour windows that slide every two hours."""

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        super().__init__(spark, location)
        self._layout = layout
        schema = f"window_start timestamp, line_count bigint, {UNKNOWN_TAG} bigint, {TRUNCATED} bigint"
        self._counts = UpsertTable(
            spark, f"{location}/counts", schema, ["window_start"]
        )

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        validated_df = with_decode_errors(
            split_lines(source.filter("sent_at IS NOT NULL"), self._layout),
            self._layout,
        )
        counts_df = (
            deduplicate_lines(validated_df.select(*RECORD_KEY, "sent_at", "fault"))
            .groupBy(window("sent_at", "6 hours", "2 hours"))
            .agg(
                expr("count(*) AS line_count"),
                *(
                    expr(f"count_if(fault = '{error}') AS {error}")
                    for error in (UNKNOWN_TAG, TRUNCATED)
                ),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )
        return [self._launch(self._counts.updated_by(counts_df))]

    def result(self) -> DataFrame:
        reject_count = f"({UNKNOWN_TAG} + {TRUNCATED})"
        return self._counts.rows().selectExpr(
            "*",
            f"{reject_count} / line_count AS reject_share",
            f"line_count >= {ALERT_MIN_LINES} AND {reject_count} * {ALERT_RATE_DENOMINATOR} > line_count AS alert",
        )


class TransferSessions(StreamJob):
    """Sessionizes each run's lines, starting a new session after a gap of more than `gap_minutes`.

    Spark's session windows need a watermark to emit results and process a whole run in one task. Instead, the stream
    aggregates each run into fixed time slots of `gap_minutes`, which are too short to contain a session gap, and the
    slots are merged into sessions at read time.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        super().__init__(spark, location)
        self._pause_micros = gap_minutes * 60_000_000
        schema = (
            "run_id bigint, slot bigint, first_sent_at timestamp, last_sent_at timestamp, line_count bigint, "
            "first_ds_id bigint, last_ds_id bigint, char_count bigint"
        )
        self._slots = UpsertTable(
            spark, f"{location}/slots", schema, ["run_id", "slot"]
        )

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        lines_df = source.filter("sent_at IS NOT NULL").selectExpr(
            *RECORD_KEY, "sent_at", "length(line) AS chars"
        )
        slot_expr = f"unix_micros(sent_at) - pmod(unix_micros(sent_at), {self._pause_micros}) AS slot"
        slots_df = (
            deduplicate_lines(lines_df)
            .groupBy("run_id", expr(slot_expr))
            .agg(
                expr("min(sent_at) AS first_sent_at"),
                expr("max(sent_at) AS last_sent_at"),
                expr("count(*) AS line_count"),
                expr("min(ds_id) AS first_ds_id"),
                expr("max(ds_id) AS last_ds_id"),
                expr("sum(chars) AS char_count"),
            )
        )
        return [self._launch(self._slots.updated_by(slots_df))]

    def result(self) -> DataFrame:
        # Window partitions stay small: a run's slot count is bounded by its duration, regardless of its line count.
        run_window = "OVER (PARTITION BY run_id ORDER BY slot)"
        gap_expr = (
            f"unix_micros(first_sent_at) - unix_micros(lag(last_sent_at) {run_window})"
        )
        return (
            self._slots.rows()
            .selectExpr("*", f"{gap_expr} > {self._pause_micros} AS follows_pause")
            .selectExpr("*", f"count_if(follows_pause) {run_window} AS session_no")
            .groupBy("run_id", "session_no")
            .agg(
                expr("min(first_sent_at) AS first_sent_at"),
                expr("max(last_sent_at) AS last_sent_at"),
                expr("sum(line_count) AS line_count"),
                expr("min(first_ds_id) AS first_ds_id"),
                expr("max(last_ds_id) AS last_ds_id"),
                expr("sum(char_count) AS char_count"),
            )
            .drop("session_no")
        )
