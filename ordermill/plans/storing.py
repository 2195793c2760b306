"""Load, merge and delete operations on a store. Each query works on its own copy of the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from ordermill.jobs import loading, maintenance, saved_views
from ordermill.jobs.current_pensions import ORDER_FIELDS, CurrentPensions
from ordermill.operators.decoding import deduplicate_lines
from ordermill.operators.records import extract_line_fields, extract_record_fields
from ordermill.operators.skew import lookup_join
from ordermill.operators.views import summarize_view
from ordermill.plans.reading import waiting_files
from ordermill.session import run_concurrently
from ordermill.sources.scratch import checkpointed, generate_scratch_path
from ordermill.sources.store import CROSSWALK, RUNS, TEST_CASES, Store
from ordermill.sources.tables import TableCatalog, create_local_df


def create_store(tables: TableCatalog, *table_names: str) -> Store:
    """Create a store seeded with the named input tables: any of `segments`, `runs` and `crosswalk`."""
    store = Store(tables.spark, generate_scratch_path(tables.spark, "store"))
    return store.adopt(**{name: tables.read(name) for name in table_names})


def load_files_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox files as new runs appended to the runs table, and return their segments."""
    tables = TableCatalog(spark, data_dir)
    store, inbox = run_concurrently(
        spark, lambda: create_store(tables, "runs"), lambda: waiting_files(tables)
    )
    loading.load_inbox(store, inbox, tables.layout)
    file_names = store.read(RUNS).select("run_id", "file_name")
    return lookup_join(store.segments(), file_names, ["run_id"], ["ds_id"]).select(
        "run_id", "file_name", "ds_id", "seg_no", "tag", "raw"
    )


def import_test_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the test cases from all workbook sheets, and return the test case catalog."""
    tables = TableCatalog(spark, data_dir)
    store = create_store(tables)
    loading.import_test_cases(store, tables.sheet_rows)
    return store.read(TEST_CASES)


def delete_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the largest run, twice to show idempotency, and count the rows and characters left in each table."""
    store = create_store(TableCatalog(spark, data_dir), "segments", "runs", "crosswalk")
    largest_runs = (
        store.segments()
        .groupBy("run_id")
        .count()
        .orderBy(desc("count"), "run_id")
        .take(1)
    )
    for _ in range(2):
        maintenance.delete_runs(store, [row.run_id for row in largest_runs])
    return (
        store.segments()
        .selectExpr("'segments' AS table_name", "run_id AS group_id", "raw AS text")
        .union(store.read(RUNS).selectExpr("'runs'", "run_id", "file_name"))
        .union(store.read(CROSSWALK).selectExpr("'crosswalk'", "export_id", "prnr_old"))
        .groupBy("table_name", "group_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(coalesce(length(text), 0)) AS char_count"),
        )
    )


def delete_crosswalk_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicate entries and the oldest export by entry ID, twice, and return the remaining entries."""
    store = create_store(TableCatalog(spark, data_dir), "crosswalk")
    crosswalk = store.read(CROSSWALK)
    oldest_export = crosswalk.filter(
        col("export_id") == crosswalk.selectExpr("min(export_id)").scalar()
    )
    entry_ids = checkpointed(
        maintenance.find_duplicate_entries(crosswalk)
        .unionByName(oldest_export)
        .select("entry_id")
    )
    for _ in range(2):
        maintenance.delete_crosswalk_entries(store, entry_ids)
    return store.read(CROSSWALK)


def reset_store_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the store, load the inbox files without reusing any run IDs, and summarize the new runs."""
    tables = TableCatalog(spark, data_dir)
    store, inbox = run_concurrently(
        spark,
        lambda: create_store(tables, "segments", "runs", "crosswalk"),
        lambda: waiting_files(tables),
    )
    maintenance.delete_runs(store, maintenance.ALL)
    maintenance.delete_crosswalk_entries(store, maintenance.ALL)
    loading.load_inbox(store, inbox, tables.layout)
    return loading.summarize_runs(store).select(
        "run_id", "file_name", "loaded_at", "line_count", "segment_count"
    )


def replace_reloaded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed runs, keep only the latest load per file name, and summarize the remaining runs."""
    tables = TableCatalog(spark, data_dir)
    store = create_store(tables, "segments", "runs")
    loading.load_registered_runs(store, tables.record_lines, tables.layout)
    maintenance.delete_superseded_runs(store)
    return (
        loading.summarize_runs(store)
        .join(
            maintenance.get_latest_loads(tables.runs).drop("file_name"),
            "run_id",
            "left",
        )
        .selectExpr(
            "run_id",
            "file_name",
            "coalesce(replaced_runs, 0) AS replaced_runs",
            "line_count",
            "segment_count",
        )
    )


def upsert_current_pensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each pension's latest order from the store, upsert the landed lines, and return it."""
    tables = TableCatalog(spark, data_dir)
    pensions = CurrentPensions(spark, generate_scratch_path(spark, "pensions"))
    pensions.rebuild(
        extract_record_fields(tables.segments, tables.layout, **ORDER_FIELDS)
    )
    pensions.merge(
        deduplicate_lines(
            extract_line_fields(tables.record_lines, tables.layout, **ORDER_FIELDS)
        )
    )
    return pensions.current()


def save_view_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the view definitions to a store, load the landed runs, then reopen the store and summarize each view."""
    tables = TableCatalog(spark, data_dir)
    store = create_store(tables, "segments")
    saved_views.save_views(store, tables.view_definitions, tables.layout)
    loading.load_registered_runs(store, tables.record_lines, tables.layout)

    reopened_store = Store(spark, store.location)
    views = saved_views.open_views(reopened_store, gather_once=True)
    layout = saved_views.load_saved_layout(reopened_store)
    schema = "view_name string, run_id bigint, view_rows bigint, filled_values bigint, char_count bigint"
    summaries = (summarize_view(spark, name, layout) for name in views)
    return reduce(DataFrame.union, summaries, create_local_df(spark, [], schema))
