"""Maintain a table of the latest order per pension through incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.functions.dates import parse_date
from ordermill.functions.sql import comma_join
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.records import AMOUNT, PENSION_FIELDS
from ordermill.operators.skew import lookup_join
from ordermill.session import run_concurrently
from ordermill.sources.scratch import checkpointed
from ordermill.sources.warehouse import Table, Warehouse

# Record fields required by the table; see `extract_record_fields` and `extract_line_fields`.
ORDER_FIELDS = {
    **PENSION_FIELDS,
    "voat": "FT.voat",
    "datum": "FT.datum",
    "amount": AMOUNT,
}

MERGES_PER_COMPACTION = 30
PENSIONS = Table(
    "current_pensions",
    "panr string, prnr string, run_id bigint, ds_id bigint, voat string, order_date date, amount bigint, "
    "outcome string",
    sort_by=("panr", "prnr"),
)
UNDATED = Table(
    "undated_orders",
    "run_id bigint, ds_id bigint, panr string, prnr string, datum string",
)

# Orders are compared by date, with the record key as the tiebreaker.
_ORDER_STRUCT = f"struct(order_date, {comma_join(RECORD_KEY)}, voat, amount)"


class CurrentPensions(Warehouse):
    """Merge-on-read table of the latest order per pension.

    `outcome` is a row's status relative to the last rebuild: kept, updated or inserted.

    A merge appends only the changed rows, and reads resolve the latest row per pension. Periodic compaction drops
    superseded rows. Orders without a valid date are excluded and quarantined in a separate table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        merges_per_compaction: int = MERGES_PER_COMPACTION,
    ):
        super().__init__(spark, location, [PENSIONS, UNDATED])
        self._merges_per_compaction = merges_per_compaction

    def current(self) -> DataFrame:
        """Return the latest row for each pension."""
        pensions_df = self.read(PENSIONS)
        if self.batch_count(PENSIONS) <= 1:
            return pensions_df
        return (
            _get_current_state(pensions_df)
            .select("*", "held.*")
            .select(*PENSIONS.columns)
        )

    def rebuild(self, orders_df: DataFrame) -> None:
        """Rebuild both tables from the given orders, overwriting their contents."""
        parsed_df = _add_order_date(orders_df)
        latest_df = _get_latest_orders(parsed_df).selectExpr(
            *PENSION_FIELDS, "newest.*", "'kept' AS outcome"
        )
        with self.transaction() as txn:
            run_concurrently(
                self.spark,
                lambda: txn.replace(PENSIONS, latest_df),
                lambda: txn.replace(UNDATED, parsed_df.filter("order_date IS NULL")),
            )

    def merge(self, orders_df: DataFrame) -> None:
        """Upsert orders. Only a strictly newer order replaces a row, so merges are idempotent and order-independent."""
        parsed_df = _add_order_date(orders_df)
        incoming_df = checkpointed(_get_latest_orders(parsed_df))
        matched_df = lookup_join(
            self.read(PENSIONS),
            incoming_df.select(*PENSION_FIELDS),
            list(PENSION_FIELDS),
            [],
            "left_semi",
        )
        outcome_expr = "CASE WHEN held IS NULL THEN 'inserted' WHEN outcome = 'kept' THEN 'updated' ELSE outcome END"
        upserts_df = (
            incoming_df.join(
                _get_current_state(matched_df), list(PENSION_FIELDS), "left"
            )
            .filter("held IS NULL OR newest > held")
            .selectExpr(*PENSION_FIELDS, "newest.*", f"{outcome_expr} AS outcome")
        )
        new_undated_df = parsed_df.filter("order_date IS NULL").join(
            self.read(UNDATED), list(RECORD_KEY), "left_anti"
        )
        with self.transaction() as txn:
            run_concurrently(
                self.spark,
                lambda: txn.append(PENSIONS, upserts_df),
                lambda: txn.append(UNDATED, new_undated_df),
            )
        if self.batch_count(PENSIONS) > self._merges_per_compaction:
            with self.transaction() as txn:
                txn.replace(PENSIONS, self.current())
            self.compact(UNDATED)


def _get_current_state(pensions_df: DataFrame) -> DataFrame:
    return pensions_df.groupBy(*PENSION_FIELDS).agg(
        expr(f"max({_ORDER_STRUCT}) AS held"),
        expr(f"max_by(outcome, {_ORDER_STRUCT}) AS outcome"),
    )


def _add_order_date(orders_df: DataFrame) -> DataFrame:
    return checkpointed(
        orders_df.selectExpr(
            *RECORD_KEY, *ORDER_FIELDS, f"{parse_date('datum')} AS order_date"
        )
    )


def _get_latest_orders(orders_df: DataFrame) -> DataFrame:
    return (
        orders_df.filter("order_date IS NOT NULL")
        .groupBy(*PENSION_FIELDS)
        .agg(expr(f"max({_ORDER_STRUCT}) AS newest"))
    )
