"""Load record files into a store, convert them into test deliveries, and look after the store."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.config.options import (
    REGULAR_PAYMENTS,
    DeliveryOptions,
    Selection,
    Step,
    ViewQuery,
)
from ordermill.config.rows import ConfigError
from ordermill.functions.sql import is_in
from ordermill.jobs import (
    assembly,
    bulk_export,
    export,
    loading,
    maintenance,
    replay,
    saved_views,
)
from ordermill.operators import views
from ordermill.plans.catalogue import all_queries
from ordermill.session import build_session
from ordermill.sources.arrivals import ReadinessPolicy
from ordermill.sources.inbox import open_inbox
from ordermill.sources.store import LAYOUT, TABLES, Store
from ordermill.sources.tables import SCHEMAS, TableCatalog
from ordermill.sources.text_files import CSV_OPTIONS

# Exit code when deleted rows are removed from the store but their files remain on disk.
EXIT_CLEANUP_REQUIRED = 3
# Exit code when files could not be assembled or do not match their manifest.
EXIT_FAULTY_FILES = 4

_DEFAULTS = DeliveryOptions()
_STEPS = {step.name.lower().replace("_", "-"): step for step in Step}
_TABLES = {table.name: table for table in TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        ConfigError,
        export.EmptySelectionError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files in a folder, one new run per file."""
    layout = TableCatalog(spark, args.config).layout
    readiness = _readiness(args)
    custom_readiness = None if readiness == ReadinessPolicy() else readiness
    print(
        f"{loading.load_folder(spark, args.inbox, layout, args.store, args.strict, custom_readiness)} new runs"
    )


def _watch_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep loading the files that arrive in a folder, each once it is complete."""
    store = Store(spark, args.store)
    layout = TableCatalog(spark, args.config).layout
    for count in filter(
        None,
        loading.watch_folder(store, args.inbox, layout, args.pause, _readiness(args)),
    ):
        print(f"{count} new runs", flush=True)


def _readiness(args: argparse.Namespace) -> ReadinessPolicy:
    return ReadinessPolicy(args.quiet, args.marker, tuple(args.ignore))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Complete the stored records from their quarantined lines, after the layout has gained tags."""
    added, recovered, failed = replay.replay_rejects(
        spark, args.store, TableCatalog(spark, args.config).layout
    )
    print(
        f"{added} segments added, {recovered} lines recovered, {failed} stopped at a later fault"
    )


def _save_views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the views of a Parquet table of definitions with the store, and list those that are refused."""
    definitions_df = spark.read.schema(SCHEMAS["view_definitions"]).parquet(
        args.definitions
    )
    rejected_df = saved_views.save_views(
        Store(spark, args.store),
        definitions_df,
        TableCatalog(spark, args.config).layout,
    )
    for view_no, name, reason in rejected_df.collect():
        print(f"view {view_no}, {name}, is refused: {reason}")


def _import_cases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the test cases in a Parquet table of sheet rows to the catalogue."""
    loading.import_test_cases(
        Store(spark, args.store),
        spark.read.schema(SCHEMAS["sheet_rows"]).parquet(args.sheets),
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export selected stored records as a test delivery."""
    keys = spark.read.parquet(args.keys) if args.keys else None
    where = args.where or ("true" if args.keys else REGULAR_PAYMENTS.where)
    where = f"{is_in('run_id', args.runs)} AND ({where})" if args.runs else where
    _export(
        spark,
        args,
        Selection(
            where,
            not args.last_segment_only,
            args.limit,
            args.tags and tuple(args.tags),
            keys,
        ),
    )


def _convert_select(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the result of a SELECT on the saved views as a test delivery."""
    _export(spark, args, ViewQuery(args.sql))


def _export(
    spark: SparkSession, args: argparse.Namespace, selection: Selection | ViewQuery
) -> None:
    store = Store(spark, args.store)
    rules = TableCatalog(spark, args.config).rules("carriers", "codes", "addresses")
    request = export.Export(
        args.path, selection, _options(args), single_file=args.single_file
    )
    print(
        f"export {export.export_delivery(store, rules, request, store.segments(args.runs))}: {args.path}"
    )


def _convert_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert each file in a folder straight into a delivery, keeping keys and addresses."""
    rules = TableCatalog(spark, args.config).rules("carriers", "codes")
    bulk_export.convert_files(
        open_inbox(spark, args.inbox), rules, _options(args), args.output
    )
    _assemble(spark, args)


def _export_sources(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write stored runs back as source files."""
    bulk_export.export_source_files(
        Store(spark, args.store).segments(args.runs), args.output
    )
    _assemble(spark, args)


def _assemble(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the parts of an export into one file per run or delivery, with a manifest of sizes and checksums."""
    if args.join_into:
        _exit_on_faulty_files(
            assembly.assemble_files(spark, args.output, args.join_into)
        )


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check joined files against their manifest."""
    mismatched_df = assembly.verify_files(spark, args.folder).filter("NOT is_intact")
    _exit_on_faulty_files(
        mismatched_df.selectExpr("file", "if(sha256 IS NULL, 'missing', 'changed')")
    )


def _exit_on_faulty_files(errors_df: DataFrame) -> None:
    count = 0
    for count, (file, error) in enumerate(errors_df.toLocalIterator(), start=1):
        print(f"{file}: {error}")
    if count:
        sys.exit(EXIT_FAULTY_FILES)


def _select(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SELECT on the segment tables, the saved views and views given here."""
    store = Store(spark, args.store)
    layout = TableCatalog(spark, args.config).layout
    segments = store.segments(args.runs)
    if store.shards(LAYOUT):
        saved_views.open_views(store, segments, only_in=args.sql)
    views.register_segment_tables(segments, layout)
    views.register_views(segments, layout, {name: tags for name, *tags in args.view})
    _output_result(
        (
            spark.sql(args.sql)
            if args.all_columns
            else views.query_views(spark, args.sql, layout)
        ),
        args,
    )


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read one of the store's tables, such as the register of runs or the case reports."""
    _output_result(
        Store(spark, args.store).read(_TABLES[args.name]).filter(args.where), args
    )


def _delete_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete runs from the store."""
    _exit_on_undeleted_folders(
        maintenance.delete_runs(
            Store(spark, args.store), maintenance.ALL if args.all else args.ids
        )
    )


def _delete_entries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete entries from the crosswalk."""
    entry_ids = maintenance.ALL if args.all else args.ids
    _exit_on_undeleted_folders(
        maintenance.delete_crosswalk_entries(Store(spark, args.store), entry_ids)
    )


def _exit_on_undeleted_folders(folders: list[str]) -> None:
    if folders:
        print(
            "The deleted rows are out of the store, but remain on disk until you remove:",
            file=sys.stderr,
        )
        print(*folders, sep="\n")
        sys.exit(EXIT_CLEANUP_REQUIRED)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of many small loads, and list the folders that are obsolete now."""
    store = Store(spark, args.store)
    for table in TABLES:
        store.compact(table)
    _obsolete(spark, args)


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of earlier jobs that the store no longer needs, for you to remove."""
    for folder in Store(spark, args.store).obsolete_folders():
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    query = all_queries()[args.name]
    if args.files and "output" not in inspect.signature(query).parameters:
        raise ConfigError(f"{args.name} writes no files of its own")
    _output_result(
        query(spark, args.tables, **({"output": args.files} if args.files else {})),
        args,
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if not args.output:
        result_df.show(truncate=False)
    elif args.csv:
        result_df.write.options(**CSV_OPTIONS).csv(args.output)
    else:
        result_df.write.parquet(args.output)


def _options(args: argparse.Namespace) -> DeliveryOptions:
    steps = Step.ALL
    for name in args.skip:
        steps &= ~_STEPS[name]
    return DeliveryOptions(
        file_date=args.file_date,
        base_month=args.base_month,
        shipment_no=args.shipment_no,
        delivery_no=args.delivery_no,
        steps=steps,
        rekey_by_birth=args.rekey_by_birth,
        all_cases=args.all_cases,
        seed=args.seed,
    )


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _build_parser() -> argparse.ArgumentParser:
    store, config, inbox, runs, ids, result, delivery = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument("--store", required=True, help="location of the store")
    config.add_argument(
        "--config", required=True, help="folder with the configuration tables"
    )
    inbox.add_argument("inbox", help="folder with source files")
    runs.add_argument("--runs", type=int, nargs="+", help="read only these runs")
    ids_group = ids.add_mutually_exclusive_group(required=True)
    ids_group.add_argument("--ids", type=int, nargs="+")
    ids_group.add_argument("--all", action="store_true")
    result.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    result.add_argument(
        "--csv", action="store_true", help="write CSV rather than Parquet"
    )
    delivery.add_argument(
        "--file-date",
        type=date.fromisoformat,
        default=date.today(),
        metavar="YYYY-MM-DD",
    )
    delivery.add_argument(
        "--base-month", type=_parse_month, required=True, metavar="YYYY-MM"
    )
    delivery.add_argument("--shipment-no", type=int, default=_DEFAULTS.shipment_no)
    delivery.add_argument("--delivery-no", type=int, default=_DEFAULTS.delivery_no)
    delivery.add_argument(
        "--skip", choices=_STEPS, action="append", default=[], help="leave a step out"
    )
    delivery.add_argument(
        "--rekey-by-birth",
        action="store_true",
        help="put real birth dates in new pension numbers",
    )
    delivery.add_argument(
        "--all-cases",
        action="store_true",
        help="report test cases of any transaction type",
    )
    delivery.add_argument("--seed", type=int, default=_DEFAULTS.seed)

    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    readiness, concat = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    readiness.add_argument(
        "--quiet",
        type=float,
        default=0,
        metavar="SECONDS",
        help="time a file must stay unchanged",
    )
    readiness.add_argument(
        "--marker",
        metavar="SUFFIX",
        help="ending of the file that announces a complete one",
    )
    readiness.add_argument(
        "--ignore",
        nargs="+",
        default=[],
        metavar="SUFFIX",
        help="endings of unfinished files",
    )
    concat.add_argument(
        "--join-into",
        metavar="FOLDER",
        help="also join the parts into one file each, in this folder",
    )
    load = add_command("load", _load, inbox, store, config, readiness)
    load.add_argument("--strict", action="store_true", help="fail on an unknown tag")
    watch = add_command("watch", _watch_folder, inbox, store, config, readiness)
    watch.add_argument(
        "--pause",
        type=float,
        default=60,
        metavar="SECONDS",
        help="time between looks at the folder",
    )
    add_command("replay", _replay, store, config)
    add_command("save-views", _save_views, store, config).add_argument("definitions")
    add_command("import-cases", _import_cases, store).add_argument("sheets")
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "path",
        help="where to write the delivery; review table and case report go beside it",
    )
    target.add_argument(
        "--single-file",
        action="store_true",
        help="join the delivery's parts into one file",
    )
    add_command(
        "convert-select", _convert_select, target, store, config, runs, delivery
    ).add_argument("sql")
    convert = add_command("convert", _convert, target, store, config, runs, delivery)
    convert.add_argument(
        "--where",
        help=f"SQL condition (default without --keys: {REGULAR_PAYMENTS.where})",
    )
    convert.add_argument(
        "--keys",
        help="Parquet table with the run_id and ds_id of the records to deliver",
    )
    convert.add_argument("--limit", type=int, help="deliver only the first orders")
    convert.add_argument("--tags", nargs="+", help="convert only FT and these segments")
    convert.add_argument(
        "--last-segment-only",
        action="store_true",
        help="do not let repeated segments multiply",
    )
    convert_files = add_command(
        "convert-files", _convert_files, inbox, config, delivery, concat
    )
    convert_files.add_argument("output", help="a new folder")
    add_command("export-sources", _export_sources, store, runs, concat).add_argument(
        "output", help="a new folder"
    )
    assemble = add_command("assemble", _assemble)
    assemble.add_argument(
        "output", metavar="export", help="the folder that an export wrote"
    )
    assemble.add_argument("join_into", metavar="folder", help="where the files go")
    add_command("verify", _verify).add_argument(
        "folder", help="a folder of joined files"
    )
    select = add_command("select", _select, store, config, runs, result)
    select.add_argument("sql")
    select.add_argument(
        "--view", nargs="+", action="append", default=[], metavar=("NAME", "TAG")
    )
    select.add_argument(
        "--all-columns",
        action="store_true",
        help="keep technical columns and view names",
    )
    table = add_command("table", _table, store, result)
    table.add_argument("name", choices=_TABLES)
    table.add_argument("--where", default="true", help="SQL condition")
    add_command("delete-runs", _delete_runs, store, ids)
    add_command("delete-entries", _delete_entries, store, ids)
    add_command("compact", _compact, store)
    add_command("obsolete", _obsolete, store)
    query = add_command("query", _query, result)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("tables", help="folder with the input tables")
    query.add_argument(
        "--files",
        help="folder for what the query writes, such as a delivery or a quarantine",
    )
    return parser
