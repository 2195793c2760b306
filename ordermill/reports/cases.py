"""Reports that compare the test case catalog with its source workbooks, the store and the deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.layout import Layout
from ordermill.functions.keys import normalize_pension_key
from ordermill.functions.sql import comma_join
from ordermill.functions.text import has_invisible
from ordermill.operators.cases import (
    CASE_KEY,
    IS_MARKER_ROW,
    CASE_PENSION_KEY,
    SHEET_KEY,
    classify_rows,
)
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.records import PENSION_FIELDS, extract_record_fields
from ordermill.operators.skew import salted_join, shuffle_join

# Test case columns that correspond to a stored field: payment period and payment method.
DESCRIBED_FIELDS = {"zlzr": "61.zlzr", "zw": "15.zahlweg"}

_PENSION_OF_RECORD = f"{normalize_pension_key('panr', 'prnr')} AS case_key"


def sheet_import_audit(sheet_rows: DataFrame) -> DataFrame:
    """Count the skipped, rejected and imported rows per sheet, and the data quality issues in the imported rows."""
    is_imported = "fate = 'imported'"
    cleaned_cell_count = f"size(filter(cells, cell -> {has_invisible('cell')}))"
    return (
        classify_rows(sheet_rows)
        .groupBy(*SHEET_KEY, "marker_row")
        .agg(
            *(
                expr(f"count_if(fate = '{status}') AS {status}")
                for status in ("skipped", "rejected", "imported")
            ),
            expr(
                f"count_if({is_imported} AND forall(cells, cell -> cell IS NULL)) AS empty_rows"
            ),
            expr(f"count_if({is_imported} AND {IS_MARKER_ROW}) AS extra_markers"),
            expr(f"sum(if({is_imported}, {cleaned_cell_count}, 0)) AS cleaned_cells"),
        )
    )


def case_coverage(
    cases: DataFrame, crosswalk: DataFrame, segments: DataFrame, layout: Layout
) -> DataFrame:
    """Count the stored records and exports that match each test case's key, and derive its coverage status."""
    stored = extract_record_fields(segments, layout, **PENSION_FIELDS).selectExpr(
        _PENSION_OF_RECORD, "bigint(NULL) AS export_id"
    )
    delivered = crosswalk.selectExpr(
        f"{normalize_pension_key('panr_old', 'prnr_old')} AS case_key", "export_id"
    )
    stats_by_key = (
        stored.unionByName(delivered)
        .groupBy("case_key")
        .agg(
            expr("count_if(export_id IS NULL) AS stored_records"),
            expr("count(DISTINCT export_id) AS exports"),
            expr("max(export_id) AS last_export_id"),
        )
    )
    coverage = """CASE
        WHEN case_key IS NULL THEN 'no_key'
        WHEN exports > 0 THEN 'delivered'
        WHEN stored_records > 0 THEN 'stored'
        ELSE 'missing' END"""
    keyed_cases = cases.selectExpr(*CASE_KEY, f"{CASE_PENSION_KEY} AS case_key")
    return salted_join(
        keyed_cases, stats_by_key, ["case_key"], CASE_KEY, "left"
    ).selectExpr(
        *CASE_KEY,
        "case_key",
        "coalesce(stored_records, 0) AS stored_records",
        "coalesce(exports, 0) AS exports",
        "last_export_id",
        f"{coverage} AS coverage",
    )


def get_latest_case_records(
    cases: DataFrame, segments: DataFrame, layout: Layout
) -> DataFrame:
    """Return the key of the latest stored record for each pension referenced by a test case."""
    latest_records = (
        extract_record_fields(segments, layout, **PENSION_FIELDS)
        .groupBy(expr(_PENSION_OF_RECORD))
        .agg(expr(f"max(struct({comma_join(RECORD_KEY)})) AS latest"))
    )
    referenced_pensions = cases.selectExpr(f"{CASE_PENSION_KEY} AS case_key").distinct()
    return shuffle_join(
        latest_records, referenced_pensions, ["case_key"], "left_semi"
    ).select("latest.*")


def find_case_conflicts(
    cases: DataFrame, segments: DataFrame, layout: Layout
) -> DataFrame:
    """Return the test case values that differ from the pension's latest non-null stored value for the same field."""
    unpivot_expr = f"stack({len(DESCRIBED_FIELDS)}, {comma_join(f'{name!r}, trim({name})' for name in DESCRIBED_FIELDS)})"
    latest_values = (
        extract_record_fields(segments, layout, **PENSION_FIELDS, **DESCRIBED_FIELDS)
        .selectExpr(
            *RECORD_KEY,
            _PENSION_OF_RECORD,
            f"{unpivot_expr} AS (attribute_name, record_value)",
        )
        .filter("record_value IS NOT NULL")
        .groupBy("case_key", "attribute_name")
        .agg(expr(f"max(struct({comma_join(RECORD_KEY)}, record_value)) AS latest"))
    )
    case_values = cases.selectExpr(
        *CASE_KEY,
        f"{CASE_PENSION_KEY} AS case_key",
        f"{unpivot_expr} AS (attribute_name, case_value)",
    ).filter("case_value != ''")
    return (
        salted_join(
            case_values, latest_values, ["case_key", "attribute_name"], CASE_KEY
        )
        .filter("case_value != latest.record_value")
        .select(
            *CASE_KEY,
            "attribute_name",
            "case_value",
            "latest.record_value",
            "latest.run_id",
            "latest.ds_id",
        )
    )
