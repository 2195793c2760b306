"""Queries for payment metrics, pension histories, test data sampling and ML models."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.config.options import DEFAULT_SEED, DeliveryOptions
from ordermill.learning import amounts, classifiers, shapes, synthesis, unknown_segments
from ordermill.operators.cases import extract_cases
from ordermill.operators.decoding import deduplicate_lines
from ordermill.operators.records import extract_record_fields
from ordermill.reports import payments, pensions, sampling
from ordermill.sources.tables import TableCatalog

BASE_YEAR = DeliveryOptions().base_month.year


def carrier_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of deliverable payment orders per carrier."""
    tables = TableCatalog(spark, data_dir)
    return payments.carrier_totals(tables.segments, tables.layout, tables.carriers)


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payment orders in the store, which a delivery would pay more than once."""
    tables = TableCatalog(spark, data_dir)
    return payments.repeated_payments(tables.segments, tables.layout)


def payment_start_calendar(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Compute when payments would start and the amount due for each base month of a year."""
    tables = TableCatalog(spark, data_dir)
    return payments.start_calendar(tables.segments, tables.layout, year)


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and amounts by sector, carrier and load month, with subtotals."""
    tables = TableCatalog(spark, data_dir)
    return payments.payment_rollup(
        tables.segments, tables.layout, tables.runs, tables.carriers
    )


def approx_distinct_pensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct pension count per carrier number, both per load month and cumulatively."""
    tables = TableCatalog(spark, data_dir)
    return payments.distinct_pension_estimates(
        tables.segments, tables.layout, tables.runs
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per carrier and transaction type."""
    tables = TableCatalog(spark, data_dir)
    return payments.amount_quantiles(tables.segments, tables.layout, tables.carriers)


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts by share of all orders, such as collective or placeholder accounts."""
    tables = TableCatalog(spark, data_dir)
    return payments.find_heavy_hitter_accounts(tables.segments, tables.layout)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pension's bank account history as consecutive validity periods."""
    tables = TableCatalog(spark, data_dir)
    return pensions.account_history(tables.segments, tables.layout)


def pension_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that changed between a pension's consecutive orders."""
    tables = TableCatalog(spark, data_dir)
    return pensions.field_changes(tables.segments, tables.layout)


def cessation_note_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cessation notes that are inconsistent with the store or the carrier registry."""
    tables = TableCatalog(spark, data_dir)
    return pensions.find_cessation_note_violations(
        tables.segments, tables.layout, tables.carriers
    )


def similar_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pensions that likely belong to the same person despite different surname spellings."""
    tables = TableCatalog(spark, data_dir)
    return pensions.find_similar_payees(tables.segments, tables.layout)


def pension_succession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each successor pension to the root of its succession chain."""
    tables = TableCatalog(spark, data_dir)
    return pensions.resolve_succession_chains(tables.segments, tables.layout)


def linked_pension_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of pensions linked by accounts or cessation notes, which test samples should not split."""
    tables = TableCatalog(spark, data_dir)
    return pensions.find_connected_pensions(tables.segments, tables.layout)


def stratified_test_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample of records, stratified by carrier number and transaction type."""
    tables = TableCatalog(spark, data_dir)
    records = extract_record_fields(
        tables.segments, tables.layout, panr="FT.panr", voat="FT.voat"
    )
    return sampling.stratified_sample(records, ["panr", "voat"], size, seed)


def boundary_test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records with the most extreme value of each field, for boundary tests."""
    tables = TableCatalog(spark, data_dir)
    return sampling.find_boundary_records(tables.segments, tables.layout)


def segment_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the segment combinations that occur per transaction type."""
    tables = TableCatalog(spark, data_dir)
    return sampling.segment_patterns(tables.segments, tables.layout)


def covering_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of records that covers every tag under every transaction type."""
    tables = TableCatalog(spark, data_dir)
    return sampling.select_covering_records(tables.segments, tables.layout)


def frequent_segment_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of frequently co-occurring tags, as candidates for business views."""
    return sampling.find_frequent_tag_sets(TableCatalog(spark, data_dir).segments)


def predict_salutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salutations from first names, which repairs invalid codes better than a fixed default."""
    tables = TableCatalog(spark, data_dir)
    return classifiers.predict_salutations(tables.segments, tables.layout)


def suggest_case_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the missing project of test cases from their descriptions."""
    return classifiers.suggest_projects(
        extract_cases(TableCatalog(spark, data_dir).sheet_rows)
    )


def predict_payment_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's payment amount from its calculation data and flag outliers."""
    tables = TableCatalog(spark, data_dir)
    return amounts.predict_amounts(tables.segments, tables.layout)


def cluster_record_shapes(
    spark: SparkSession, data_dir: str, clusters: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster records by the segments they contain, with a representative record per cluster."""
    return shapes.cluster_shapes(TableCatalog(spark, data_dir).segments, clusters, seed)


def infer_unknown_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the width and fields of unknown tags in the landed lines, and return the recovered segments."""
    tables = TableCatalog(spark, data_dir)
    unknown_tag_lines = unknown_segments.find_unknown_tag_lines(
        deduplicate_lines(tables.record_lines), tables.layout
    )
    inferred_segments = unknown_segments.infer_segments(
        unknown_tag_lines, tables.layout
    )
    return unknown_segments.recover_segments(
        unknown_tag_lines, tables.layout, inferred_segments
    )


def synthesize_test_records(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate roughly one synthetic source line per stored record, with similar structure but no real people."""
    tables = TableCatalog(spark, data_dir)
    rules = tables.rules("carriers", "codes")
    segments = tables.segments
    lines = synthesis.generate_lines(
        synthesis.learn_model(segments, rules, seed), rules.layout, seed
    )
    return synthesis.without_real_people(lines, segments, rules.layout)
