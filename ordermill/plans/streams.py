"""Streaming jobs, each replaying a whole input table in several micro-batches with a restart in between."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.config.options import DeliveryOptions
from ordermill.operators.cases import extract_cases
from ordermill.plans.storing import create_store
from ordermill.sources.scratch import generate_scratch_path
from ordermill.sources.tables import TableCatalog
from ordermill.streaming.intake import FileLoader, OrderConverter
from ordermill.streaming.monitors import CarrierDayTotals, RejectRates, TransferSessions
from ordermill.streaming.pensions import CaseArrivals, CessationConflicts, PensionState
from ordermill.streaming.replay import replay


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming file exactly once, and summarize the resulting run."""
    tables = TableCatalog(spark, data_dir)
    job = FileLoader(
        generate_scratch_path(spark, "file-loader"),
        create_store(tables, "runs"),
        tables.layout,
    )
    return replay(tables.inbox_files, job).select(
        "file_id",
        "run_id",
        "file_name",
        "line_count",
        "segment_count",
        "char_count",
        "rejected_lines",
    )


def stream_convert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert lines as they arrive, keeping each run's counters correct despite late-arriving data."""
    tables = TableCatalog(spark, data_dir)
    job = OrderConverter(
        spark,
        generate_scratch_path(spark, "converter"),
        tables.rules("codes"),
        DeliveryOptions(),
    )
    return replay(tables.record_lines, job)


def stream_carrier_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily order counts and totals per carrier as lines arrive."""
    tables = TableCatalog(spark, data_dir)
    job = CarrierDayTotals(
        spark,
        generate_scratch_path(spark, "day-totals"),
        tables.layout,
        tables.carriers,
    )
    return replay(tables.record_lines, job)


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of undecodable lines over sliding windows, to detect a sender that changed its layout."""
    tables = TableCatalog(spark, data_dir)
    return replay(
        tables.record_lines,
        RejectRates(spark, generate_scratch_path(spark, "reject-rates"), tables.layout),
    )


def stream_transfer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's incoming lines into session windows, to show where a transfer stalled."""
    return replay(
        TableCatalog(spark, data_dir).record_lines,
        TransferSessions(spark, generate_scratch_path(spark, "sessions")),
    )


def stream_pension_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pension's latest name, town, account and payment from a stream of partial change orders."""
    tables = TableCatalog(spark, data_dir)
    return replay(
        tables.record_lines,
        PensionState(
            spark, generate_scratch_path(spark, "pension-state"), tables.layout
        ),
    )


def stream_case_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the test cases whose data has arrived, so that testers can start."""
    tables = TableCatalog(spark, data_dir)
    job = CaseArrivals(
        spark,
        generate_scratch_path(spark, "case-arrivals"),
        tables.layout,
        extract_cases(tables.sheet_rows),
    )
    return replay(tables.record_lines, job)


def stream_cessation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payment orders that arrive within a week of a cessation note that replaces their pension."""
    tables = TableCatalog(spark, data_dir)
    return replay(
        tables.record_lines,
        CessationConflicts(
            spark, generate_scratch_path(spark, "conflicts"), tables.layout
        ),
    )
