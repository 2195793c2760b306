"""Export deliveries and their companion files to the `output` folder, or to a new scratch folder by default."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.config.options import (
    REGULAR_PAYMENTS,
    ConversionRules,
    DeliveryOptions,
    Selection,
    Step,
    ViewQuery,
)
from ordermill.functions.sql import comma_join, literal, is_in, quoted
from ordermill.jobs import assembly, bulk_export, export, loading, saved_views
from ordermill.operators.cases import CASE_KEY, extract_cases
from ordermill.operators.deliveries import (
    recompute_line_counters,
    with_masked_notes,
    with_redacted_line,
)
from ordermill.operators.masking import (
    get_randomized_fields,
    extract_pension_references,
    assign_pension_pseudonyms,
)
from ordermill.operators.skew import lookup_join, shuffle_join
from ordermill.operators.views import chosen_seg_no
from ordermill.plans.reading import waiting_files
from ordermill.plans.storing import create_store
from ordermill.reports.cases import get_latest_case_records
from ordermill.reports.deliveries import build_delivery_digests
from ordermill.session import run_concurrently
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.scratch import checkpointed, generate_scratch_path
from ordermill.sources.single_files import FILE_STATS_COLUMNS
from ordermill.sources.store import (
    CASE_REPORTS,
    CROSSWALK,
    HIGHEST_EXPORT_ID,
    TEST_CASES,
    VIEWS,
    Store,
)
from ordermill.sources.tables import TableCatalog
from ordermill.sources.text_files import read_csv, read_text_folder

STANDARD_PATH = "ausgang/lieferung_neu.txt"
CASE_DELIVERY_PATH = "ausgang/faelle.txt"
PAYMENTS_VIEW = "v_payments"
# XTS is the currency code reserved for testing.
PAYMENTS_IN_TEST_CURRENCY = f"""SELECT * EXCEPT (sa_15_waehrung), nvl2(sa_15_waehrung, 'XTS', NULL) AS sa_15_waehrung
FROM {PAYMENTS_VIEW} WHERE sa_61_seg_no IS NOT NULL"""


def convert_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the regular payments as a masked test delivery with all companion files, and read the delivery back."""
    tables = TableCatalog(spark, data_dir)
    store, rules = _create_store_with_cases(tables)
    request = export.Export(
        f"{output or generate_scratch_path(spark, 'delivery')}/{STANDARD_PATH}",
        REGULAR_PAYMENTS,
    )
    export_id = export.export_delivery(store, rules, request, tables.segments)
    return with_redacted_line(store.delivery_lines(export_id), rules.mapping)


def convert_select_result(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the payments of a saved view in the test currency, sorted by pension, and read the file back."""
    tables = TableCatalog(spark, data_dir)
    store = create_store(tables)
    rules = tables.rules("carriers", "codes", "addresses")
    saved_views.save_views(
        store,
        tables.view_definitions.filter(f"view_name = '{PAYMENTS_VIEW}'"),
        rules.layout,
    )
    sort_columns = [
        "panr",
        "prnr",
        "run_id",
        "ds_id",
        *map(chosen_seg_no, store.read(VIEWS).first().tags),
    ]
    query = ViewQuery(
        f"{PAYMENTS_IN_TEST_CURRENCY} ORDER BY {comma_join(sort_columns)}"
    )
    path = f"{output or generate_scratch_path(spark, 'delivery')}/{STANDARD_PATH}"
    export_id = export.export_delivery(
        store, rules, export.Export(path, query, review_table=False), tables.segments
    )
    return with_redacted_line(store.delivery_lines(export_id), rules.mapping)


def publish_case_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest record of every test case, and join each order's crosswalk entry to the output files."""
    tables = TableCatalog(spark, data_dir)
    folder = HadoopFolder(
        spark, output or generate_scratch_path(spark, "delivery")
    ).location
    store, rules = _create_store_with_cases(tables)
    record_keys = get_latest_case_records(
        store.read(TEST_CASES), tables.segments, rules.layout
    )
    request = export.Export(
        f"{folder}/{CASE_DELIVERY_PATH}", Selection(keys=record_keys)
    )
    export.export_delivery(store, rules, request, tables.segments)

    entries = store.read(CROSSWALK).selectExpr(
        "*", "concat(panr_new, ' ', prnr_new) AS new_key"
    )
    delivery_path = entries.first().file_path
    lines, review_table, case_counts = run_concurrently(
        spark,
        lambda: read_text_folder(spark, delivery_path, first_line_no=0).selectExpr(
            "line_no AS seq", "line"
        ),
        lambda: read_csv(spark, request.beside(export.REVIEW_TABLE)).selectExpr(
            "line_no AS seq", "sft__prnr"
        ),
        lambda: checkpointed(
            read_csv(spark, request.beside(export.CASE_REPORT))
            .groupBy("new_key")
            .count()
        ),
    )
    entries_with_counts = lookup_join(
        entries, case_counts, ["new_key"], ["seq"], "left"
    )
    entries_with_lines = shuffle_join(
        entries_with_counts, with_redacted_line(lines, rules.mapping), ["seq"]
    )
    return shuffle_join(entries_with_lines, review_table, ["seq"]).selectExpr(
        "seq",
        f"substr(file_path, {len(folder) + 2}) AS file_path",
        "panr_old",
        "prnr_old",
        "line_starred",
        "sft__prnr AS review_prnr",
        "coalesce(count, 0) AS case_rows",
    )


def convert_files_direct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each inbox file directly into its own delivery, and read the deliveries back."""
    tables = TableCatalog(spark, data_dir)
    folder = output or generate_scratch_path(spark, "direct")
    rules, inbox = run_concurrently(
        spark, lambda: tables.rules("carriers", "codes"), lambda: waiting_files(tables)
    )
    bulk_export.convert_files(inbox, rules, DeliveryOptions(), folder)
    lines = read_text_folder(
        spark, f"{folder}/{bulk_export.DELIVERIES}", ["file_id"], first_line_no=0
    ).drop("bytes")
    return with_redacted_line(lines, rules.mapping, bulk_export.DIRECT_STEPS)


def export_converted_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the converted regular payments as a wide table, and profile each of its field columns.

    Columns with randomized values only get a non-null count.
    """
    tables = TableCatalog(spark, data_dir)
    rules = tables.rules("carriers", "codes", "addresses")
    conversion = export.convert_selection(
        tables.segments, rules, REGULAR_PAYMENTS, DeliveryOptions()
    )
    review_table = export.save_review_table(
        conversion, output or generate_scratch_path(spark, "orders")
    )

    column_names = f"array({comma_join(map(literal, review_table.columns))})"
    is_randomized = is_in(
        f"{column_names}[place]",
        (field.column for field in get_randomized_fields(rules.mapping)),
    )
    aggregations = {
        "distinct_values": "count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return (
        review_table.selectExpr(
            f"posexplode(array({comma_join(map(quoted, review_table.columns))})) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            expr("sum(count) AS filled_rows"),
            *(
                expr(f"if({is_randomized}, NULL, {agg_expr}) AS {name}")
                for name, agg_expr in aggregations.items()
            ),
        )
        .selectExpr(
            "place + 1 AS column_no",
            f"{column_names}[place] AS column_name",
            "filled_rows",
            *aggregations,
        )
    )


def append_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the old and new keys of the converted regular payments as the next export, and return the crosswalk.

    The export is appended twice to show that the append is idempotent.
    """
    tables = TableCatalog(spark, data_dir)
    rules = tables.rules("carriers", "codes")
    rekey_options = DeliveryOptions(
        steps=Step.ENFORCE_CODES | Step.REPAIR_CARRIERS | Step.REKEY
    )
    store, conversion, max_delivered_id = run_concurrently(
        spark,
        lambda: create_store(tables, "crosswalk"),
        lambda: export.convert_selection(
            tables.segments, rules, REGULAR_PAYMENTS, rekey_options
        ),
        lambda: tables.delivery_lines.selectExpr("coalesce(max(export_id), 0)").first()[
            0
        ],
    )
    export_id = max(store.mark(HIGHEST_EXPORT_ID), max_delivered_id) + 1
    for _ in range(2):
        export.append_crosswalk(store, conversion, rules, export_id, STANDARD_PATH)
    return store.read(CROSSWALK)


def export_case_report(
    spark: SparkSession, data_dir: str, all_cases: bool = True
) -> DataFrame:
    """Write a report matching orders to test cases for every export in the crosswalk, and return the matches."""
    tables = TableCatalog(spark, data_dir)
    store = create_store(tables)
    export.write_case_reports(
        store, tables.crosswalk, extract_cases(tables.sheet_rows), all_cases
    )
    return store.read(CASE_REPORTS).select(
        "entry_id",
        *CASE_KEY,
        "export_id",
        "new_key",
        "voat",
        "voat_listed",
        "nr",
        "dekas",
        "beschreibung",
        "projekt",
    )


def split_deliveries_by_carrier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the whole store as per-carrier deliveries of at most 1,000 orders, and summarize each file."""
    tables = TableCatalog(spark, data_dir)
    folder = output or generate_scratch_path(spark, "by-carrier")
    bulk_export.split_by_carrier(
        tables.segments, tables.rules("carriers"), DeliveryOptions(), folder
    )
    return build_delivery_digests(
        read_text_folder(spark, folder, bulk_export.CARRIER_DELIVERY),
        bulk_export.CARRIER_DELIVERY,
    )


def recount_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sequence numbers, totals, lengths and trailers of the delivered files after manual edits."""
    tables = TableCatalog(spark, data_dir)
    return recompute_line_counters(tables.delivery_lines, tables.mapping)


def mask_outbox_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox deliveries with the real pension references in their cessation notes pseudonymized."""
    tables = TableCatalog(spark, data_dir)
    pseudonyms = assign_pension_pseudonyms(
        extract_pension_references(tables.segments, tables.layout)
    )
    return with_masked_notes(tables.outbox_lines, tables.mapping, pseudonyms)


def export_source_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each stored run as a source file, and read its lines back as hex-encoded bytes."""
    folder = output or generate_scratch_path(spark, "source-files")
    bulk_export.export_source_files(TableCatalog(spark, data_dir).segments, folder)
    return read_text_folder(spark, folder, ["run_id"]).selectExpr(
        "run_id", "line_no", "hex(bytes) AS line_hex"
    )


def assemble_single_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each stored run and outbox delivery as part files, concatenate them, and return per-file statistics."""
    tables = TableCatalog(spark, data_dir)
    folder = output or generate_scratch_path(spark, "single-files")

    def export_and_assemble(
        kind: str, write_parts: Callable[..., None], df: DataFrame
    ) -> DataFrame:
        write_parts(df, f"{folder}/{kind}_parts", least_parts=2)
        if failure := assembly.assemble_files(
            spark, f"{folder}/{kind}_parts", f"{folder}/{kind}"
        ).first():
            raise OSError(f"{failure.file} was not joined: {failure.fault}")
        source_id = "bigint(regexp_extract(file, '=(-?[0-9]+)')) AS source_id"
        return assembly.verify_files(spark, f"{folder}/{kind}").selectExpr(
            f"'{kind}' AS kind", source_id, *FILE_STATS_COLUMNS
        )

    source_stats, delivery_stats = run_concurrently(
        spark,
        lambda: export_and_assemble(
            "source", bulk_export.export_source_files, tables.segments
        ),
        lambda: export_and_assemble(
            "delivery", bulk_export.export_outbox, tables.outbox_lines
        ),
    )
    return source_stats.union(delivery_stats)


def _create_store_with_cases(tables: TableCatalog) -> tuple[Store, ConversionRules]:
    store = create_store(tables)
    rules, _ = run_concurrently(
        tables.spark,
        lambda: tables.rules("carriers", "codes", "addresses"),
        lambda: loading.import_test_cases(store, tables.sheet_rows),
    )
    return store, rules
