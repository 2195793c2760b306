"""Export selected records as a test delivery, along with its sidecar files.

For a delivery `out/name.txt`, the folder `out` also gets the review table `name_testdaten.csv`, the case report
`name_testfallbeschreibungen.csv`, and the receipt `name_export.json`, which identifies the request that produced them.
"""

import json
from collections.abc import Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row

from ordermill.config.options import (
    ConversionRules,
    DeliveryOptions,
    Selection,
    Step,
    ViewQuery,
)
from ordermill.config.rows import ConfigError
from ordermill.functions.sql import literal, quoted
from ordermill.jobs.saved_views import open_views
from ordermill.operators.carriers import summarize_deliveries
from ordermill.operators.cases import CASE_CELLS, CASE_KEY, case_report
from ordermill.operators.conversion import (
    DELIVERY_ORDER,
    convert_orders,
    number_orders,
    format_order_lines,
    result_to_records,
    build_selected_records,
    select_with_shared_scan,
    with_delivery_columns,
)
from ordermill.operators.envelope import add_header_and_trailer
from ordermill.operators.mapping import target_value
from ordermill.session import run_concurrently
from ordermill.sources.filesystem import HadoopFolder, generate_folder_name
from ordermill.sources.scratch import checkpointed
from ordermill.sources.single_files import concat_parts
from ordermill.sources.store import (
    CASE_REPORTS,
    CROSSWALK,
    EXPORTS,
    HIGHEST_ENTRY_ID,
    HIGHEST_EXPORT_ID,
    TEST_CASES,
    Store,
)
from ordermill.sources.tables import create_local_df
from ordermill.sources.text_files import (
    read_manifest_parts,
    write_csv,
    write_text_files,
)
from ordermill.sources.warehouse import Transaction

# Suffixes appended to a delivery's file stem to name its sidecar files.
REVIEW_TABLE = "_testdaten.csv"
CASE_REPORT = "_testfallbeschreibungen.csv"
RECEIPT = "_export.json"
REPORT_COLUMNS = ("new_key", "voat", "voat_listed", *CASE_KEY, *CASE_CELLS)


class EmptySelectionError(ValueError):
    """Raised when a selection matches no orders."""


@dataclass(frozen=True)
class Export:
    """A request to write a delivery to `file_path`, as a folder of part files or as a `single_file`.

    If `export_id` is omitted, the next available ID is assigned.
    """

    file_path: str
    selection: Selection | ViewQuery
    options: DeliveryOptions = DeliveryOptions()
    export_id: int | None = None
    review_table: bool = True
    single_file: bool = False

    @property
    def file_stem(self) -> str:
        return PurePosixPath(self.file_path).stem

    def beside(self, suffix: str) -> str:
        """Return the path of the sidecar file with the given suffix."""
        return (
            self.file_path.removesuffix(PurePosixPath(self.file_path).suffix) + suffix
        )


@dataclass(frozen=True)
class Conversion:
    """The result of converting a selection, with a `digest` of its source values.

    `orders` contains the `fields` of every tag present in at least one order, plus `seq` and the original keys for the
    crosswalk.
    """

    orders: DataFrame
    fields: list[str]
    order_count: int
    total: int
    dominant_panr: str
    digest: int


def convert_selection(
    segments_df: DataFrame,
    rules: ConversionRules,
    selection: Selection,
    options: DeliveryOptions,
    records_df: DataFrame | None = None,
) -> Conversion:
    """Convert the selected records into one delivery without writing it. Pass `records_df` if already loaded."""
    records_df = (
        build_selected_records(segments_df, rules, selection)
        if records_df is None
        else records_df
    )
    return _convert(records_df, rules, options, selection)


def export_delivery(
    store: Store,
    rules: ConversionRules,
    export: Export,
    segments_df: DataFrame | None = None,
) -> int:
    """Write a delivery, its review table and, if it is rekeyed, its crosswalk entries and case report.

    Records are read from the store unless `segments_df` is given. The log entry is committed last, together with the
    crosswalk, so an interrupted export is safe to retry. Returns the export ID.

    Exports are idempotent: a request with the same path, selection, options, rules, test cases and selected values
    writes nothing and returns the existing ID. Any other request for a path that is already in use is rejected.
    """
    with _Attempt(store, rules, export) as attempt:
        attempt.write(segments_df)
        return attempt.commit()


def export_deliveries(
    store: Store,
    rules: ConversionRules,
    exports: Sequence[Export],
    segments_df: DataFrame | None = None,
) -> None:
    """Run several exports like `export_delivery`, writing concurrently and committing sequentially.

    Empty selections are skipped. Similar selections share one scan of the segments; see `select_with_shared_scan`.
    """
    segments_df = store.segments() if segments_df is None else segments_df

    def write_unless_empty(
        attempt: _Attempt, records_df: DataFrame | None
    ) -> _Attempt | None:
        with suppress(EmptySelectionError):
            attempt.write(segments_df, records_df)
            return attempt
        return None

    with ExitStack() as stack:
        attempts = [
            stack.enter_context(_Attempt(store, rules, export)) for export in exports
        ]
        selected_dfs = select_with_shared_scan(
            segments_df, rules, [export.selection for export in exports]
        )
        write_tasks = (
            partial(write_unless_empty, attempt, records_df)
            for attempt, records_df in zip(attempts, selected_dfs)
        )
        for attempt in filter(None, run_concurrently(store.spark, *write_tasks)):
            attempt.commit()


def save_review_table(conversion: Conversion, folder: str) -> DataFrame:
    """Write only the orders' target fields to a new Parquet folder and return a DataFrame that reads from it."""
    review_df = conversion.orders.selectExpr(*conversion.fields)
    review_df.write.parquet(folder)
    return review_df.sparkSession.read.schema(review_df.schema).parquet(folder)


def append_crosswalk(
    store: Store,
    conversion: Conversion,
    rules: ConversionRules,
    export_id: int,
    file_path: str,
) -> None:
    """Append the old and new keys of each converted order to the crosswalk, unless it already has this export."""
    with store.transaction() as txn:
        if store.read(CROSSWALK).filter(f"export_id = {export_id}").isEmpty():
            txn.append(
                CROSSWALK,
                _build_crosswalk_entries(txn, conversion, rules, export_id, file_path),
            )


def write_case_reports(
    store: Store, crosswalk_df: DataFrame, cases_df: DataFrame, all_cases: bool = False
) -> None:
    """Regenerate the case reports of all exports in a crosswalk. Required after the test case catalogue changes."""
    with store.transaction() as txn:
        txn.replace(CASE_REPORTS, case_report(crosswalk_df, cases_df, all_cases))


class _Attempt:
    """A single export attempt. Files are staged in a folder next to the delivery and moved into place when complete."""

    def __init__(self, store: Store, rules: ConversionRules, export: Export):
        if rules.carriers is None:
            raise ConfigError("a delivery's header needs the carriers")
        self._store, self._rules = store, rules
        self._export = replace(
            export, file_path=HadoopFolder(store.spark, export.file_path).location
        )
        parent, _, self._name = self._export.file_path.rpartition("/")
        self._folder = HadoopFolder(store.spark, f"{parent}/")
        self._draft = f"draft_{generate_folder_name(0)}"
        self._outputs = [
            export.file_stem + REVIEW_TABLE,
            export.file_stem + CASE_REPORT,
            self._name,
        ]
        self._cases = store.read(TEST_CASES)
        self._conversion = self._fingerprint = self._logged_id = None

    def __enter__(self) -> "_Attempt":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove_if_own(self._draft)

    def write(
        self, segments_df: DataFrame | None, records_df: DataFrame | None = None
    ) -> None:
        """Convert the selection and, unless this request is already logged, stage the delivery and review table."""
        records_digest, cases_digest = run_concurrently(
            self._store.spark,
            lambda: self._read(
                self._store.segments() if segments_df is None else segments_df,
                records_df,
            ),
            lambda: self._cases.selectExpr(
                "count(*)", f"bit_xor({_row_hash(self._cases.columns)})"
            ).first(),
        )
        export = self._export
        request = (
            replace(export, selection=str(export.selection), export_id=None),
            self._rules,
        )
        self._fingerprint = sha256(
            repr((*request, records_digest, *cases_digest)).encode()
        ).hexdigest()
        self._logged_id = self._find_in_log()
        if self._logged_id is not None:
            return
        self._refuse_foreign_files()
        if export.review_table or Step.REKEY in export.options.steps:
            self._conversion = replace(
                self._conversion, orders=checkpointed(self._conversion.orders)
            )
        write_tasks = (
            [self._write_delivery, self._write_review_table]
            if export.review_table
            else [self._write_delivery]
        )
        run_concurrently(self._store.spark, *write_tasks)

    def commit(self) -> int:
        """Write the crosswalk entries and case report, publish the staged files and log the export."""
        if self._logged_id is not None:
            return self._logged_id
        store, export = self._store, self._export
        with store.transaction() as txn:
            if self._find_in_log() is not None:
                raise FileExistsError(
                    f"another job has logged {export.file_path} in the meantime"
                )
            export_id = (
                store.mark(HIGHEST_EXPORT_ID) + 1
                if export.export_id is None
                else export.export_id
            )
            txn.raise_mark(HIGHEST_EXPORT_ID, export_id)
            if Step.REKEY in export.options.steps:
                crosswalk_df = _build_crosswalk_entries(
                    txn, self._conversion, self._rules, export_id, export.file_path
                )
                write_tasks = partial(txn.append, CROSSWALK, crosswalk_df), partial(
                    self._write_case_report, txn, crosswalk_df
                )
                run_concurrently(store.spark, *write_tasks)
            log_entry = (
                export_id,
                str(export.selection),
                export.file_stem,
                export.file_path,
                self._fingerprint,
            )
            log_schema = "export_id bigint, selection string, file_stem string, file_path string, fingerprint string"
            txn.append(
                EXPORTS,
                create_local_df(store.spark, [log_entry], log_schema).selectExpr(
                    "*", "now() AS written_at"
                ),
            )
            self._publish()
        return export_id

    def _read(self, segments_df: DataFrame, records_df: DataFrame | None) -> int:
        """Convert the selection and return its digest.

        If the export is already logged and `records_df` is given, only the digest is computed.
        """
        if records_df is None or self._log_entry() is None:
            self._conversion = self._convert(segments_df, records_df)
            return self._conversion.digest
        (digest,) = records_df.selectExpr(
            f"bit_xor({_row_hash(records_df.columns)})"
        ).first()
        if digest is None:
            raise EmptySelectionError(f"no record matches {self._export.selection}")
        return digest

    def _convert(
        self, segments_df: DataFrame, records_df: DataFrame | None
    ) -> Conversion:
        selection = self._export.selection
        rules = self._rules
        options = self._export.options
        if isinstance(selection, Selection):
            return convert_selection(segments_df, rules, selection, options, records_df)
        open_views(self._store, segments_df, only_in=selection.text)
        return _convert(
            result_to_records(self._store.spark.sql(selection.text), rules),
            rules,
            options,
            selection,
        )

    def _log_entry(self) -> Row | None:
        export = self._export
        predicate = f"export_id = {literal(export.export_id)} OR file_path = {literal(export.file_path)}"
        return self._store.read(EXPORTS).filter(predicate).first()

    def _find_in_log(self) -> int | None:
        """Return the logged export ID of this request, if any. Raise if its ID or path belongs to another request."""
        log_entry = self._log_entry()
        if log_entry and log_entry.fingerprint != self._fingerprint:
            raise FileExistsError(
                f"export {log_entry.export_id} is already {log_entry.file_path}, made of other records, rules or options"
            )
        return log_entry.export_id if log_entry else None

    def _refuse_foreign_files(self) -> None:
        """Raise if output files already exist, unless they come from an interrupted attempt at the same request."""
        receipt_name = self._export.file_stem + RECEIPT
        if self._folder.exists(receipt_name):
            is_available = (
                json.loads(self._folder.read_text(receipt_name))["fingerprint"]
                == self._fingerprint
            )
        else:
            is_available = not any(map(self._folder.exists, self._outputs))
        if not is_available:
            raise FileExistsError(
                f"{self._export.file_path} or a file beside it is already taken"
            )

    def _write_delivery(self) -> None:
        spark = self._store.spark
        conversion = self._conversion
        carriers = self._rules.carriers
        sender = carriers.by_panr[carriers.listed_or_fallback(conversion.dominant_panr)]
        summary_df = create_local_df(
            spark,
            [
                (
                    sender.company_no,
                    sender.short_name,
                    conversion.order_count,
                    conversion.total,
                )
            ],
            "company_no string, short_name string, orders bigint, total bigint",
        )
        lines_df = add_header_and_trailer(
            format_order_lines(conversion.orders, self._rules, ["seq"]),
            summary_df,
            [],
            self._export.options,
        )
        path = self._draft_of(self._name)
        parts_path = f"{path}.parts" if self._export.single_file else path
        write_text_files(lines_df, parts_path, [], conversion.order_count + 1)
        if self._export.single_file:
            parts_df = read_manifest_parts(spark, parts_path).selectExpr(
                "*", f"{literal(self._name)} AS file"
            )
            staging_path = self._folder.path(self._draft)
            if (
                error := concat_parts(parts_df, staging_path, staging_path)
                .first()
                .fault
            ):
                raise OSError(f"cannot join {parts_path}: {error}")

    def _write_review_table(self) -> None:
        path = self._draft_of(self._export.file_stem + REVIEW_TABLE)
        write_csv(self._conversion.orders, path, ["seq"], self._conversion.fields)

    def _write_case_report(self, txn: Transaction, crosswalk_df: DataFrame) -> None:
        report_df = checkpointed(
            case_report(crosswalk_df, self._cases, self._export.options.all_cases)
        )
        path = self._draft_of(self._export.file_stem + CASE_REPORT)
        run_concurrently(
            self._store.spark,
            lambda: txn.append(CASE_REPORTS, report_df),
            lambda: write_csv(report_df, path, ["entry_id", *CASE_KEY], REPORT_COLUMNS),
        )

    def _publish(self) -> None:
        """Write the receipt to reserve the path, then move the staged files into place.

        Files that already exist have the same content and are skipped.
        """
        self._refuse_foreign_files()
        receipt_name = self._export.file_stem + RECEIPT
        conversion = self._conversion
        if not self._folder.exists(receipt_name):
            metadata = {
                "fingerprint": self._fingerprint,
                "orders": conversion.order_count,
                "total": conversion.total,
            }
            self._folder.publish_text(receipt_name, json.dumps(metadata))
        for name in self._outputs:
            if self._folder.exists(f"{self._draft}/{name}") and not self._folder.exists(
                name
            ):
                self._folder.publish(f"{self._draft}/{name}", name)

    def _draft_of(self, name: str) -> str:
        return self._folder.path(f"{self._draft}/{name}")


def _convert(
    records_df: DataFrame,
    rules: ConversionRules,
    options: DeliveryOptions,
    selection: Selection | ViewQuery,
) -> Conversion:
    enriched_df = checkpointed(with_delivery_columns(records_df, rules, options))
    tag_aggs = {f"has_{tag}": ("bool_or", f"has_{tag}") for tag in rules.triggers}
    summary = summarize_deliveries(
        enriched_df, digest=("bit_xor", _row_hash(records_df.columns)), **tag_aggs
    ).first()
    if not summary.orders:
        raise EmptySelectionError(f"no record matches {selection}")
    fields = [
        quoted(rule.column)
        for rule in rules.targets.values()
        if summary[f"has_{rule.tag}"]
    ]
    numbered_df = number_orders(
        enriched_df.drop(*tag_aggs), order=DELIVERY_ORDER, keys=enriched_df
    )
    converted_df = convert_orders(numbered_df, rules, options, summary.dominant_panr)
    orders_df = converted_df.selectExpr("seq", "panr_old", "prnr_old", *fields)
    return Conversion(
        orders_df,
        fields,
        summary.orders,
        summary.total,
        summary.dominant_panr,
        summary.digest,
    )


def _row_hash(columns: Sequence[str]) -> str:
    """Build a row hash expression that also accounts for which columns are null."""
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in map(quoted, columns))})"


def _build_crosswalk_entries(
    txn: Transaction,
    conversion: Conversion,
    rules: ConversionRules,
    export_id: int,
    file_path: str,
) -> DataFrame:
    """Build one crosswalk entry per order and reserve the entry IDs in the transaction."""
    last_entry_id = txn.commit.marks.get(HIGHEST_ENTRY_ID, 0)
    txn.raise_mark(HIGHEST_ENTRY_ID, last_entry_id + conversion.order_count)
    txn.raise_mark(HIGHEST_EXPORT_ID, export_id)
    return conversion.orders.selectExpr(
        f"{last_entry_id} + seq AS entry_id",
        f"{export_id}L AS export_id",
        "seq",
        f"{literal(file_path)} AS file_path",
        "prnr_old",
        f"{target_value(rules, 'FT.prnr')} AS prnr_new",
        "panr_old",
        f"{target_value(rules, 'FT.panr')} AS panr_new",
        f"{target_value(rules, 'FT.voat')} AS voat",
    )
