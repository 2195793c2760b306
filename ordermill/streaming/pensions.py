"""Streaming jobs keyed by pension: latest state, test case matching and conflict detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ordermill.config.layout import OPENING_TAG, Layout
from ordermill.functions.keys import normalize_pension_key
from ordermill.functions.sql import comma_join
from ordermill.operators.cases import CASE_KEY, CASE_PENSION_KEY, has_transaction_type
from ordermill.operators.decoding import RECORD_KEY, deduplicate_lines
from ordermill.operators.records import (
    AMOUNT,
    REFERENCED_PENSION_FIELDS,
    PENSION_FIELDS,
    RECORD_ORDER,
    has_note,
    extract_line_fields,
)
from ordermill.operators.skew import (
    find_hot_keys,
    join_with_salts,
    lookup_join,
    salted_join,
)
from ordermill.session import run_concurrently
from ordermill.sources.scratch import checkpointed, generate_scratch_path
from ordermill.sources.warehouse import Table, Warehouse
from ordermill.streaming.job import BATCHES_PER_COMPACTION, UpsertTable, StreamJob

TRACKED_FIELDS = {
    "zuname": "11.zuname",
    "ort": "13.ort",
    "iban": "15.iban",
    "zlbt": "61.zlbt",
}
CONFLICT_WINDOW_DAYS = 7
CASES_PER_SHARD = 100_000
COMMITTED_BATCHES_KEY = "batches_done"
CONFLICTS = Table(
    "conflicts",
    "note_run_id bigint, note_ds_id bigint, run_id bigint, ds_id bigint, panr string, prnr string, amount bigint, "
    "after_note boolean",
    shard="run_id div 100000",
)


class PensionState(StreamJob):
    """Tracks each pension's latest field values. Blanks overwrite a value; missing segments and older lines do not."""

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        super().__init__(spark, location)
        self._layout = layout
        tracked_ddl = comma_join(f"{name} string" for name in TRACKED_FIELDS)
        schema = f"panr string, prnr string, orders bigint, last_sent_at timestamp, {tracked_ddl}"
        self._pensions = UpsertTable(
            spark, f"{location}/pensions", schema, list(PENSION_FIELDS)
        )

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        keyed_df = source.filter(
            f"length(line) >= {self._layout.segment(OPENING_TAG).width}"
        )
        sort_key = f"struct(sent_at, {comma_join(RECORD_KEY)})"
        state_df = (
            deduplicate_lines(
                extract_line_fields(
                    keyed_df, self._layout, **PENSION_FIELDS, **TRACKED_FIELDS
                )
            )
            .groupBy(*PENSION_FIELDS)
            .agg(
                expr("count(*) AS orders"),
                expr("max(sent_at) AS last_sent_at"),
                *(
                    expr(
                        f"max_by({name}, if({name} IS NULL, NULL, {sort_key})) AS {name}"
                    )
                    for name in TRACKED_FIELDS
                ),
            )
        )
        return [self._launch(self._pensions.updated_by(state_df))]

    def result(self) -> DataFrame:
        return self._pensions.rows()


class CaseArrivals(StreamJob):
    """Counts the incoming lines that match each test case's pension key and one of its transaction types.

    Lines are pre-aggregated by pension and type before the catalogue join, so even a hot pension adds only one row
    per type and batch. The catalogue is sharded by pension and scanned for hot keys once, and each batch reads only
    the shards it needs.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout, cases: DataFrame
    ):
        super().__init__(spark, location)
        self._layout = layout
        keyed_df = cases.selectExpr(
            *CASE_KEY, "dekas", f"{CASE_PENSION_KEY} AS pension"
        )
        keyed_df = checkpointed(keyed_df).filter("pension IS NOT NULL")
        shard_expr = (
            f"pmod(xxhash64(pension), {keyed_df.count() // CASES_PER_SHARD + 1})"
        )
        self._cases = Table(
            "cases", keyed_df.schema.toDDL(), shard_expr, sort_by=("pension",)
        )
        self._catalogue = Warehouse(
            spark, generate_scratch_path(spark, "cases"), [self._cases]
        )
        with self._catalogue.transaction() as txn:
            txn.append(self._cases, keyed_df)
        self._salts = find_hot_keys(keyed_df, ["pension"])
        schema = (
            "workbook string, sheet string, row_no bigint, voat string, line_count bigint, first_sent_at timestamp, "
            "earliest struct<run_id: bigint, ds_id: bigint>"
        )
        self._arrivals = UpsertTable(
            spark, f"{location}/arrivals", schema, [*CASE_KEY, "voat"]
        )

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        counts_df = (
            deduplicate_lines(
                extract_line_fields(
                    source, self._layout, **PENSION_FIELDS, voat="FT.voat"
                )
            )
            .groupBy(
                expr(f"{normalize_pension_key('panr', 'prnr')} AS pension"), "voat"
            )
            .agg(
                expr("count(*) AS line_count"),
                expr("min(sent_at) AS first_sent_at"),
                expr(f"min({RECORD_ORDER}) AS earliest"),
            )
        )

        def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize first: a join may stop reading early, but a stateful batch commits only if fully consumed.
            batch_df = checkpointed(batch_df)
            cases_df = self._catalogue.read(
                self._cases, self._cases.shards_of(batch_df)
            )
            matches_df = join_with_salts(
                cases_df, batch_df, ["pension"], CASE_KEY, self._salts
            )
            self._arrivals.update(
                matches_df.filter(has_transaction_type("voat")), batch_id
            )

        return [
            self._launch(
                counts_df.writeStream.outputMode("update").foreachBatch(upsert_matches)
            )
        ]

    def result(self) -> DataFrame:
        return (
            self._arrivals.rows()
            .groupBy(*CASE_KEY)
            .agg(
                expr("sum(line_count) AS line_count"),
                expr("min(first_sent_at) AS first_sent_at"),
                expr("min(earliest) AS earliest"),
            )
            .select(*CASE_KEY, "line_count", "first_sent_at", "earliest.*")
        )


class CessationConflicts(StreamJob):
    """Finds pairs of a cessation note and a payment to the pension it replaces, sent within `days` of each other.

    Notes and payments are deduplicated and stored in a table sharded by time. Each batch reads only the shards near
    its time range, semi-joins them to its own pensions, and salts only its hot keys, according to their volume. The
    batch's rows, conflicts and ID are committed atomically, so replaying it is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout,
        days: int = CONFLICT_WINDOW_DAYS,
    ):
        super().__init__(spark, location)
        self._layout = layout
        self._reach = days * 86_400_000_000
        schema = "run_id bigint, ds_id bigint, sent bigint, panr string, prnr string, is_note boolean, amount bigint"
        self._mentions = Table(
            "mentions", schema, self._period("sent"), sort_by=tuple(PENSION_FIELDS)
        )
        self._warehouse = Warehouse(
            spark, f"{location}/tables", [self._mentions, CONFLICTS]
        )

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        lines_df = source.filter("sent_at IS NOT NULL").selectExpr(
            *RECORD_KEY, "line", "unix_micros(sent_at) AS sent"
        )
        unpivot_expr = f"""stack(2,
            named_panr, named_prnr, true, {has_note(self._layout)},
            panr, prnr, false, payment IS NOT NULL) AS (panr, prnr, is_note, applies)"""
        mentions_df = (
            extract_line_fields(
                lines_df,
                self._layout,
                **PENSION_FIELDS,
                **REFERENCED_PENSION_FIELDS,
                payment="61",
                amount=AMOUNT,
            )
            .selectExpr(*RECORD_KEY, "sent", "amount", unpivot_expr)
            .filter("applies")
            .select(*self._mentions.columns)
            .dropDuplicates([*RECORD_KEY, "is_note"])
        )
        return [self._launch(mentions_df.writeStream.foreachBatch(self._pair_up))]

    def result(self) -> DataFrame:
        return self._warehouse.read(CONFLICTS)

    def _pair_up(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpointed(batch_df)
        warehouse = self._warehouse
        if warehouse.mark(COMMITTED_BATCHES_KEY) > batch_id:
            return
        candidate_shards = {
            period + offset
            for period in self._mentions.shards_of(new_df)
            for offset in (-1, 0, 1)
        }
        history_df = warehouse.read(self._mentions, candidate_shards)
        pension_keys_df = new_df.select(*PENSION_FIELDS).distinct()
        existing_df = checkpointed(
            lookup_join(
                history_df,
                pension_keys_df,
                list(PENSION_FIELDS),
                RECORD_KEY,
                "left_semi",
            )
        )
        conflicts_df = self._conflicts(new_df, new_df.unionByName(existing_df)).union(
            self._conflicts(existing_df, new_df)
        )
        with warehouse.transaction() as txn:
            txn.raise_mark(COMMITTED_BATCHES_KEY, batch_id + 1)
            run_concurrently(
                self.spark,
                lambda: txn.append(self._mentions, new_df),
                lambda: txn.append(CONFLICTS, conflicts_df),
            )
        if batch_id % BATCHES_PER_COMPACTION == BATCHES_PER_COMPACTION - 1:
            warehouse.compact(self._mentions)
            warehouse.compact(CONFLICTS)

    def _conflicts(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Range-join the payments in `left_df` to the notes in `right_df`. Each note's window spans two periods."""
        payments_df = left_df.filter("NOT is_note").selectExpr(
            "*", f"{self._period('sent')} AS period"
        )
        period_exprs = comma_join(
            self._period(f"sent {sign} {self._reach}") for sign in "-+"
        )
        notes_df = right_df.filter("is_note").selectExpr(
            "run_id AS note_run_id",
            "ds_id AS note_ds_id",
            "sent AS noted",
            *PENSION_FIELDS,
            f"explode(array({period_exprs})) AS period",
        )
        return (
            salted_join(payments_df, notes_df, [*PENSION_FIELDS, "period"], RECORD_KEY)
            .filter(
                f"abs(sent - noted) <= {self._reach} AND (run_id != note_run_id OR ds_id != note_ds_id)"
            )
            .selectExpr(
                "note_run_id",
                "note_ds_id",
                *RECORD_KEY,
                *PENSION_FIELDS,
                "amount",
                "sent > noted AS after_note",
            )
        )

    def _period(self, micros: str) -> str:
        return f"(({micros}) - pmod({micros}, {2 * self._reach})) div {2 * self._reach}"
