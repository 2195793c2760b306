"""Carrier lookup for records and main carrier resolution for deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from ordermill.config.lookups import CarrierRegistry
from ordermill.functions.sql import comma_join, literal, alias_columns, is_in, quoted
from ordermill.sources.tables import create_local_df

_ATTRIBUTE_TYPES = {
    "carrier_no": "bigint",
    "company_no": "string",
    "short_name": "string",
    "sector": "string",
    "panr_list": "string",
}


def with_carrier(
    df: DataFrame,
    registry: CarrierRegistry,
    attributes: Sequence[str] = ("carrier_no",),
    panr_col: str = "panr",
) -> DataFrame:
    """Add `is_listed` and the carrier attributes for each PANR, using the fallback carrier for unlisted PANRs."""
    lookup_df = create_local_df(
        df.sparkSession,
        [
            (panr, *(getattr(carrier, name) for name in attributes))
            for panr, carrier in registry.by_panr.items()
        ],
        comma_join(
            [
                "_listed_panr string",
                *(f"_{name} {_ATTRIBUTE_TYPES[name]}" for name in attributes),
            ]
        ),
    )
    exprs = {
        n: f"if(_listed_panr IS NULL, {literal(getattr(registry.fallback, n))}, _{n})"
        for n in attributes
    }
    # Safe to broadcast: the registry is configuration and its size was validated on load.
    return df.join(
        broadcast(lookup_df), F.expr(f"{panr_col} = _listed_panr"), "left"
    ).selectExpr(
        *map(quoted, df.columns),
        "_listed_panr IS NOT NULL AS is_listed",
        *alias_columns(exprs),
    )


def summarize_deliveries(
    orders: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: tuple[str, str]
) -> DataFrame:
    """Aggregate each delivery's `orders` count, `total` amount and most frequent PANR (the lowest wins ties).

    Each keyword argument adds an aggregate, such as `("bool_or", condition)`. Aggregation runs in two stages, so the
    function must be able to merge its own partial results.
    """
    per_panr_df = orders.groupBy(*group_cols, "panr").agg(
        F.expr("count(*) AS orders"),
        F.expr("sum(amount) AS total"),
        *(
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in extra_aggs.items()
        ),
    )
    return per_panr_df.groupBy(*group_cols).agg(
        F.expr("min_by(panr, struct(-orders, panr)) AS dominant_panr"),
        F.expr("sum(orders) AS orders"),
        F.expr("sum(total) AS total"),
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in extra_aggs.items()
        ),
    )


def repair_panr(panr_col: str, registry: CarrierRegistry, main_panr: str) -> str:
    """Build SQL that replaces any PANR the main carrier does not list with `main_panr`, even another carrier's."""
    return f"if({is_in(panr_col, registry.by_panr[main_panr].panrs)}, {panr_col}, {literal(main_panr)})"


def repair_carriers(records: DataFrame, registry: CarrierRegistry) -> DataFrame:
    """Treat the records as one delivery and add its `main_panr` and each record's `panr_new`."""
    dominant_row = (
        records.groupBy("panr").count().orderBy(desc("count"), "panr").first()
    )
    main_panr = registry.listed_or_fallback(dominant_row.panr if dominant_row else None)
    return records.selectExpr(
        "*",
        f"{repair_panr('panr', registry, main_panr)} AS panr_new",
        f"{literal(main_panr)} AS main_panr",
    )
