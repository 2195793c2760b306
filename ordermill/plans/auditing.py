"""Audits of the store, the mapping, the delivered files and the test cases."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.cases import extract_cases
from ordermill.operators.deliveries import parse_orders
from ordermill.reports import cases, deliveries, mapping_quality, privacy, store_quality
from ordermill.sources.tables import TableCatalog


def cardinality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with too few or too many segments of a tag."""
    tables = TableCatalog(spark, data_dir)
    return store_quality.cardinality_violations(tables.segments, tables.layout)


def field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that are truncated, do not match their type or fail IBAN validation."""
    tables = TableCatalog(spark, data_dir)
    return store_quality.find_field_violations(tables.spread("segments"), tables.layout)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source field, as a basis for mapping rules and code tables."""
    tables = TableCatalog(spark, data_dir)
    return store_quality.field_profile(tables.spread("segments"), tables.layout)


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for inconsistencies left by interrupted loads and deletes."""
    tables = TableCatalog(spark, data_dir)
    return store_quality.store_integrity(
        tables.segments, tables.runs, tables.record_lines
    )


def duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with identical content, regardless of file name."""
    return store_quality.duplicate_runs(TableCatalog(spark, data_dir).segments)


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each reloaded file against its previous load."""
    tables = TableCatalog(spark, data_dir)
    return store_quality.reload_differences(tables.segments, tables.runs)


def unmapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find populated source fields that no mapping rule uses."""
    tables = TableCatalog(spark, data_dir)
    return mapping_quality.unmapped_fields(tables.segments, tables.rules())


def mapping_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source of each target field's values and how many of them lose characters."""
    tables = TableCatalog(spark, data_dir)
    return mapping_quality.mapping_loss(tables.segments, tables.rules())


def view_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that a conversion would pay more than once because of view fan-out."""
    tables = TableCatalog(spark, data_dir)
    return mapping_quality.view_fanout(tables.segments, tables.rules())


def parse_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order lines of the delivered files into typed orders."""
    tables = TableCatalog(spark, data_dir)
    return parse_orders(tables.delivery_lines, tables.mapping).drop("line")


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a recipient would accept each delivered file."""
    tables = TableCatalog(spark, data_dir)
    return deliveries.validate_deliveries(tables.delivery_lines, tables.mapping)


def delivery_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered lines with an invalid length, sequence number or running total."""
    tables = TableCatalog(spark, data_dir)
    return deliveries.find_line_errors(tables.delivery_lines, tables.mapping)


def delivered_code_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in delivered files that are invalid under the current code tables."""
    tables = TableCatalog(spark, data_dir)
    return deliveries.find_invalid_codes(tables.delivery_lines, tables.rules("codes"))


def reconcile_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the orders in the crosswalk with those in the delivered files."""
    tables = TableCatalog(spark, data_dir)
    return deliveries.reconcile_crosswalk(
        tables.crosswalk, tables.delivery_lines, tables.mapping
    )


def trace_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delivered order to the stored record that was current at export time."""
    tables = TableCatalog(spark, data_dir)
    return deliveries.trace_orders(
        tables.crosswalk,
        tables.delivery_lines,
        tables.runs,
        tables.segments,
        tables.layout,
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields where delivered orders differ from what the current records and rules would produce."""
    tables = TableCatalog(spark, data_dir)
    return deliveries.find_drifted_fields(
        tables.delivery_lines, tables.crosswalk, tables.segments, tables.rules("codes")
    )


def rekey_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find generated pension keys that exports assigned to more than one real pension."""
    return privacy.rekey_collisions(TableCatalog(spark, data_dir).crosswalk)


def masking_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmasked accounts and addresses in delivered files."""
    tables = TableCatalog(spark, data_dir)
    return privacy.find_masking_leaks(
        tables.delivery_lines, tables.mapping, tables.codes, tables.addresses
    )


def unmasked_note_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cessation notes in delivered files that leak a real pension key."""
    tables = TableCatalog(spark, data_dir)
    return privacy.find_unmasked_notes(
        tables.delivery_lines, tables.mapping, tables.segments, tables.layout
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the masked orders that can still be linked to a single stored pension by name and birth date."""
    tables = TableCatalog(spark, data_dir)
    return privacy.reidentification_risk(
        tables.delivery_lines, tables.mapping, tables.segments, tables.layout
    )


def sheet_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the import outcome for the rows of each workbook sheet."""
    return cases.sheet_import_audit(TableCatalog(spark, data_dir).sheet_rows)


def case_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each test case has data in the store and whether it was ever delivered."""
    tables = TableCatalog(spark, data_dir)
    return cases.case_coverage(
        extract_cases(tables.sheet_rows),
        tables.crosswalk,
        tables.segments,
        tables.layout,
    )


def case_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test cases whose payment period or route no longer matches the stored data."""
    tables = TableCatalog(spark, data_dir)
    return cases.find_case_conflicts(
        extract_cases(tables.sheet_rows), tables.segments, tables.layout
    )
