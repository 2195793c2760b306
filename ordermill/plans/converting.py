"""Conversion steps, each applied in isolation to all stored records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.config.options import DEFAULT_SEED, DeliveryOptions, Step
from ordermill.operators import carriers, conversion, mapping, masking
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.envelope import SENDER_COLUMNS, header_line, trailer_line
from ordermill.operators.records import (
    AMOUNT,
    record_keys,
    record_shapes,
    build_record_chains,
    extract_record_fields,
)
from ordermill.reports import payments
from ordermill.sources.scratch import checkpointed, generate_scratch_path
from ordermill.sources.tables import TableCatalog

PLAIN_OPTIONS = DeliveryOptions(steps=Step.NONE)
SEQUENCE_WIDTH, TOTAL_WIDTH = 6, 11


def lookup_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's paying institution, using the fallback carrier for unlisted numbers."""
    tables = TableCatalog(spark, data_dir)
    records = extract_record_fields(tables.segments, tables.layout, panr="FT.panr")
    return carriers.with_carrier(
        records, tables.carriers, ["carrier_no", *SENDER_COLUMNS, "panr_list"]
    )


def repair_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's carrier number before and after foreign numbers are remapped to the main carrier."""
    tables = TableCatalog(spark, data_dir)
    records = extract_record_fields(tables.segments, tables.layout, panr="FT.panr")
    return carriers.repair_carriers(records, tables.carriers).selectExpr(
        *RECORD_KEY,
        "panr AS panr_old",
        "panr_new",
        "main_panr",
        "panr != panr_new AS changed",
    )


def target_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's target segments and the length of its order line."""
    tables = TableCatalog(spark, data_dir)
    return mapping.target_segments(record_shapes(tables.segments), tables.rules())


def map_target_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each record's target segments, before any repair or masking."""
    tables = TableCatalog(spark, data_dir)
    rules = tables.rules()
    orders = mapping.map_fields(
        build_record_chains(tables.segments, mapping.source_tags(rules)),
        rules,
        PLAIN_OPTIONS.file_date,
    )
    return mapping.explode_mapped_segments(orders, rules)


def enforce_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every mapped value that its code table does not allow, with the default that replaces it."""
    tables = TableCatalog(spark, data_dir)
    rules = tables.rules("codes")
    orders = mapping.map_fields(
        build_record_chains(tables.segments, mapping.source_tags(rules)),
        rules,
        PLAIN_OPTIONS.file_date,
    )
    return mapping.list_code_repairs(orders, rules)


def payment_start(
    spark: SparkSession, data_dir: str, base_month: date = PLAIN_OPTIONS.base_month
) -> DataFrame:
    """Return each recurring payment's start month, as stored and as recomputed for `base_month`."""
    tables = TableCatalog(spark, data_dir)
    return payments.payment_starts(tables.segments, tables.layout, base_month)


def sequence_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's gapless sequence number and running total, both numeric and formatted for an order line."""
    tables = TableCatalog(spark, data_dir)
    return conversion.number_orders(
        extract_record_fields(tables.segments, tables.layout, amount=AMOUNT)
    ).selectExpr(
        *RECORD_KEY,
        "seq",
        "amount",
        "running_total",
        f"{mapping.format_counter('seq', SEQUENCE_WIDTH)} AS seq_text",
        f"{mapping.format_counter('running_total', TOTAL_WIDTH)} AS total_text",
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every record as a complete order line, with counters but without repairs or masking."""
    tables = TableCatalog(spark, data_dir)
    rules = tables.rules()
    records = conversion.build_stored_orders(tables.segments, rules)
    numbered_orders = conversion.number_orders(
        records, keys=record_keys(tables.segments)
    )
    return conversion.format_order_lines(
        conversion.convert_orders(numbered_orders, rules, PLAIN_OPTIONS),
        rules,
        RECORD_KEY,
    )


def delivery_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's delivery header and flag whether its sender details in the registry are complete."""
    tables = TableCatalog(spark, data_dir)
    # Headers contain no total, so skip reading the amount segments.
    records = extract_record_fields(
        tables.segments, tables.layout, panr="FT.panr"
    ).selectExpr("*", "0 AS amount")
    summaries = carriers.summarize_deliveries(records, ["run_id"])
    return carriers.with_carrier(
        summaries, tables.carriers, SENDER_COLUMNS, "dominant_panr"
    ).selectExpr(
        "run_id",
        "dominant_panr",
        "company_no IS NOT NULL AND short_name IS NOT NULL AS sender_complete",
        f"{header_line(PLAIN_OPTIONS)} AS header_line",
    )


def delivery_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's delivery trailer, with its order count and control total."""
    tables = TableCatalog(spark, data_dir)
    records = extract_record_fields(
        tables.segments, tables.layout, panr="FT.panr", amount=AMOUNT
    )
    return carriers.summarize_deliveries(records, ["run_id"]).selectExpr(
        "run_id", "orders", "total", f"{trailer_line(PLAIN_OPTIONS)} AS trailer_line"
    )


def mask_ibans(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each record's account and the test account sampled to mask it."""
    tables = TableCatalog(spark, data_dir)
    return masking.build_iban_masks(tables.segments, tables.layout, tables.codes, seed)


def mask_addresses(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample replacement addresses from the pool for each record's payee, beneficiary and notice recipient."""
    tables = TableCatalog(spark, data_dir)
    return masking.build_address_masks(tables.segments, tables.addresses, seed)


def rekey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each record's new pension number in two variants: the default and one with the real birth date."""
    tables = TableCatalog(spark, data_dir)
    return masking.generate_pension_numbers(tables.segments, tables.layout)


def consistent_pension_masks(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write a pseudonym per pension to `output`, and mask all its records with the same number, account and address."""
    tables = TableCatalog(spark, data_dir)
    pseudonyms_path = output or generate_scratch_path(spark, "pseudonyms")
    pension_references = checkpointed(
        masking.extract_pension_references(tables.segments, tables.layout)
    )
    pseudonyms = masking.assign_pension_pseudonyms(pension_references)
    pseudonyms.write.parquet(pseudonyms_path)
    saved_pseudonyms = spark.read.schema(pseudonyms.schema).parquet(pseudonyms_path)
    return masking.build_consistent_masks(
        pension_references, saved_pseudonyms, tables.codes, tables.addresses, seed
    )
