"""Extract the business test case catalogue from raw workbook sheets and match it to orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.functions.keys import normalize_pension_key, parse_pension_key
from ordermill.functions.text import ascii_upper, replace_invisible
from ordermill.operators.skew import lookup_join, salted_join

SHEET_KEY = ("workbook", "sheet")
CASE_KEY = (*SHEET_KEY, "row_no")

# The first cell of a sheet's header row, and the column names of a test case in cell order.
HEADER_ROW_MARKER = "Nr."
CASE_CELLS = (
    "nr",
    "panr_prnr_dekas",
    "besta",
    "besta_kenn",
    "zlzr",
    "zw",
    "dekas",
    "dekas_kenn",
    "dekas_zlzr",
    "dekas_zw",
    "dekas_kz",
    "mf",
    "h",
    "mf_als_ml",
    "beschreibung",
    "projekt",
    "sonstiges",
    "erweiterte_infos",
)

IS_MARKER_ROW = f"(get(cells, 0) <=> '{HEADER_ROW_MARKER}')"
CASE_PENSION_KEY = parse_pension_key("panr_prnr_dekas")


def classify_rows(sheet_rows: DataFrame) -> DataFrame:
    """Add the header row number (`marker_row`) and a status (`fate`): skipped, rejected (extra cells) or imported."""
    header_rows = (
        sheet_rows.filter(IS_MARKER_ROW)
        .groupBy(*SHEET_KEY)
        .agg(expr("min(row_no) AS marker_row"))
    )
    status = f"""CASE
        WHEN marker_row IS NULL OR row_no <= marker_row THEN 'skipped'
        WHEN size(cells) > {len(CASE_CELLS)} THEN 'rejected'
        ELSE 'imported' END"""
    return lookup_join(
        sheet_rows, header_rows, SHEET_KEY, ["row_no"], "left"
    ).selectExpr("*", f"{status} AS fate")


def get_imported_cases(classified_df: DataFrame) -> DataFrame:
    """Return the imported rows with their cells as cleaned, named columns. Short rows are padded with nulls."""
    cell_exprs = (
        f"{replace_invisible(f'get(cells, {index})')} AS {name}"
        for index, name in enumerate(CASE_CELLS)
    )
    return classified_df.filter("fate = 'imported'").selectExpr(*CASE_KEY, *cell_exprs)


def get_rejected_rows(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter("fate = 'rejected'").select(*CASE_KEY, "cells")


def extract_cases(sheet_rows: DataFrame) -> DataFrame:
    """Extract the test cases from all sheets."""
    return get_imported_cases(classify_rows(sheet_rows))


def has_transaction_type(type_expr: str) -> str:
    """Build a predicate that checks for the type as a substring of a case's transaction types, ignoring ASCII case."""
    return (
        f"coalesce(contains({ascii_upper('dekas')}, {ascii_upper(type_expr)}), false)"
    )


def case_report(
    crosswalk: DataFrame, cases: DataFrame, all_cases: bool = False
) -> DataFrame:
    """Join each crosswalk entry to every test case whose key ends with the entry's old key.

    Unless `all_cases` is set, the case must also list the entry's transaction type. Keys have a fixed length, so the
    suffix match runs as an equi-join on the case key's suffix, which avoids a nested loop join.
    """
    entries = crosswalk.selectExpr(
        "entry_id",
        "export_id",
        "concat(panr_new, ' ', prnr_new) AS new_key",
        "voat",
        f"{normalize_pension_key('panr_old', 'prnr_old')} AS pension",
    )
    keyed_cases = cases.selectExpr("*", f"{CASE_PENSION_KEY} AS pension")
    report = salted_join(entries, keyed_cases, ["pension"], ["entry_id"]).selectExpr(
        "export_id",
        "entry_id",
        "new_key",
        "voat",
        f"{has_transaction_type('voat')} AS voat_listed",
        *CASE_KEY,
        *CASE_CELLS,
    )
    return report if all_cases else report.filter("voat_listed")
