"""Payment reports: counts, totals and approximate statistics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from ordermill.config.layout import OPENING_TAG, Layout
from ordermill.config.lookups import IBAN_FIELD, CarrierRegistry
from ordermill.config.options import ONE_OFF_TAGS, REGULAR_TYPE
from ordermill.functions.dates import (
    LONG_PERIODS,
    MONTHLY,
    is_in_advance,
    payment_start,
    recomputed_start,
    start_is_recomputed,
    utc_month,
)
from ordermill.functions.keys import normalize_iban
from ordermill.functions.sql import comma_join, is_in
from ordermill.functions.text import is_blank
from ordermill.operators.carriers import with_carrier
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.records import (
    AMOUNT,
    PENSION_FIELDS,
    RECORD_ORDER,
    select_records,
    build_record_chains,
    extract_record_fields,
    with_fields,
)
from ordermill.operators.skew import lookup_join
from ordermill.sources.scratch import checkpointed

# 2^14 registers give distinct counts a standard error below 1%; quantile ranks are within 1/5000.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 5_000

_SCHEDULE_FIELDS = {
    "voat": "FT.voat",
    "zlbe": "61.zlbe",
    "zlzr": "61.zlzr",
    "zlte": "61.zlte",
}
_STORED_START = "lpad(replace(zlbe, ' ', '0'), 6, '0')"


def carrier_totals(
    segments: DataFrame, layout: Layout, carriers: CarrierRegistry
) -> DataFrame:
    """Return the order count, distinct pension count and total amount of regular payments per carrier."""
    tags = [OPENING_TAG, *ONE_OFF_TAGS, *(field.tag for field in layout.amount_fields)]
    orders = select_records(
        segments.filter(is_in("tag", tags)), layout, REGULAR_TYPE, None, ONE_OFF_TAGS
    )
    return (
        with_carrier(orders, carriers, ["carrier_no", "short_name"])
        .groupBy("carrier_no", "short_name")
        .agg(
            expr("count(*) AS orders"),
            expr("count_if(NOT is_listed) AS fallback_orders"),
            expr("count(DISTINCT panr, prnr) AS pensions"),
            expr("sum(amount) AS total"),
        )
    )


def repeated_payments(segments: DataFrame, layout: Layout) -> DataFrame:
    """Find exact duplicate records with a non-zero amount, and compute the excess amount of the duplicates."""
    records = with_fields(
        build_record_chains(segments), layout, **PENSION_FIELDS, amount=AMOUNT
    ).filter("amount != 0")
    return (
        records.groupBy(*PENSION_FIELDS, "amount", expr("concat_ws('', raws) AS text"))
        .agg(
            expr(f"min({RECORD_ORDER}) AS earliest"),
            expr("count(*) AS copies"),
            expr("min(run_id) != max(run_id) AS across_runs"),
        )
        .filter("copies > 1")
        .selectExpr(
            "earliest.*",
            *PENSION_FIELDS,
            "amount",
            "copies",
            "across_runs",
            "(copies - 1) * amount AS excess",
        )
    )


def payment_starts(segments: DataFrame, layout: Layout, base_month: date) -> DataFrame:
    """Return each recurring payment's start month, both as stored and as recomputed for a `base_month` delivery."""
    return (
        extract_record_fields(segments, layout, **_SCHEDULE_FIELDS)
        .filter("zlbe IS NOT NULL")
        .selectExpr(
            *RECORD_KEY,
            f"{_STORED_START} AS zlbe_old",
            f"{recomputed_start(base_month, 'voat', _STORED_START, 'zlzr', 'zlte')} AS zlbe_new",
        )
    )


def start_calendar(segments: DataFrame, layout: Layout, year: int) -> DataFrame:
    """Return the payment count and total by payment period and start month, for each base month of `year`.

    The start month depends only on period and timing, so records are pre-aggregated to at most eight rows before
    being expanded across the twelve base months.
    """
    months = [date(year, month, 1) for month in range(1, 13)]
    stack_args = comma_join(
        f"'{month:%Y%m}', {payment_start(month, 'zlzr', 'in_advance')}"
        for month in months
    )
    agg_exprs = [expr("sum(orders) AS orders"), expr("sum(total) AS total")]
    return (
        extract_record_fields(segments, layout, **_SCHEDULE_FIELDS, total=AMOUNT)
        .filter(start_is_recomputed("voat", _STORED_START))
        .selectExpr(
            f"if({is_in('zlzr', LONG_PERIODS)}, zlzr, '{MONTHLY}') AS zlzr",
            f"{is_in_advance('zlte')} AS in_advance",
            "1 AS orders",
            "total",
        )
        .groupBy("zlzr", "in_advance")
        .agg(*agg_exprs)
        .selectExpr(
            "*", f"stack({len(months)}, {stack_args}) AS (base_month, start_month)"
        )
        .groupBy("base_month", "zlzr", "start_month")
        .agg(*agg_exprs)
    )


def payment_rollup(
    segments: DataFrame, layout: Layout, runs: DataFrame, carriers: CarrierRegistry
) -> DataFrame:
    """Roll up order counts, pension counts and amounts by sector, carrier and load month, with subtotals."""
    rollup_cols = ("sector", "carrier_no", "load_month")
    records = _with_load_month(
        extract_record_fields(segments, layout, **PENSION_FIELDS, amount=AMOUNT),
        runs,
        "left",
    )
    return (
        with_carrier(records, carriers, ["carrier_no", "sector"])
        .fillna("unknown", ["sector", "load_month"])
        .rollup(*rollup_cols)
        .agg(
            expr(f"int({len(rollup_cols)} - bit_count(grouping_id())) AS detail_level"),
            expr("count(*) AS orders"),
            expr("count(DISTINCT panr, prnr) AS pensions"),
            expr("sum(amount) AS total"),
        )
        .selectExpr(
            f"concat_ws('/', 'all', {comma_join(rollup_cols)}) AS group_path",
            "detail_level",
            "* EXCEPT (detail_level)",
        )
    )


def distinct_pension_estimates(
    segments: DataFrame, layout: Layout, runs: DataFrame
) -> DataFrame:
    """Estimate monthly and cumulative distinct pension counts per PANR and load month, using HyperLogLog sketches."""
    cumulative_window = "OVER (PARTITION BY panr ORDER BY load_month)"
    return (
        _with_load_month(
            extract_record_fields(segments, layout, **PENSION_FIELDS), runs, "inner"
        )
        .groupBy("panr", "load_month")
        # HLL sketches ignore empty strings, so hash the value first.
        .agg(
            expr("count(*) AS record_count"),
            expr(f"hll_sketch_agg(xxhash64(prnr), {SKETCH_BITS}) AS sketch"),
        )
        .selectExpr(
            "* EXCEPT (sketch)",
            "hll_sketch_estimate(sketch) AS approx_pensions",
            f"hll_sketch_estimate(hll_union_agg(sketch) {cumulative_window}) AS approx_to_date",
        )
    )


def amount_quantiles(
    segments: DataFrame, layout: Layout, carriers: CarrierRegistry
) -> DataFrame:
    """Compute the exact min/max and approximate quantiles of positive amounts per carrier and transaction type."""
    payments = extract_record_fields(
        segments, layout, panr="FT.panr", voat="FT.voat", amount=AMOUNT
    ).filter("amount > 0")
    return (
        with_carrier(payments, carriers)
        .groupBy("carrier_no", "voat")
        .agg(
            expr("count(*) AS orders"),
            expr("min(amount) AS min_amount"),
            expr("max(amount) AS max_amount"),
            expr(
                f"percentile_approx(amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def find_heavy_hitter_accounts(
    segments: DataFrame, layout: Layout, inverse_support: int = 500
) -> DataFrame:
    """Find accounts that receive at least 1/`inverse_support` of all orders that have an account.

    Counts are partially aggregated before the shuffle. At most `inverse_support` accounts can reach the threshold,
    so only that many top accounts, plus the grand total row, need to be gathered in one partition.
    """
    accounts = extract_record_fields(segments, layout, iban=IBAN_FIELD).filter(
        f"NOT {is_blank('iban')}"
    )
    top_accounts = checkpointed(
        accounts.selectExpr(f"{normalize_iban('iban')} AS iban")
        .rollup("iban")
        .agg(expr("count(*) AS approx_orders"))
        .orderBy(desc("approx_orders"))
        .limit(inverse_support + 1)
    )
    total_orders = top_accounts.filter("iban IS NULL").select("approx_orders").scalar()
    return top_accounts.withColumn("all_orders", total_orders).filter(
        f"iban IS NOT NULL AND approx_orders * {inverse_support} >= all_orders"
    )


def _with_load_month(records: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    load_months = runs.selectExpr("run_id", f"{utc_month('loaded_at')} AS load_month")
    return lookup_join(records, load_months, ["run_id"], ["ds_id"], how)
