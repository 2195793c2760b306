"""Load source lines and test cases into the store."""

import logging
import math
import time
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.config.layout import Layout
from ordermill.functions.sql import comma_join, alias_columns
from ordermill.jobs.maintenance import remove_rows
from ordermill.operators.cases import (
    classify_rows,
    get_imported_cases,
    get_rejected_rows,
)
from ordermill.operators.decoding import (
    RECORD_KEY,
    deduplicate_lines,
    extract_decode_errors,
    explode_segments,
    split_lines,
    with_decode_errors,
)
from ordermill.operators.ordering import running_sums
from ordermill.operators.records import record_texts
from ordermill.operators.skew import lookup_join
from ordermill.session import run_concurrently
from ordermill.sources.arrivals import InboxWatcher, ReadinessPolicy
from ordermill.sources.inbox import FILE_NAME_EXPR, Inbox, open_inbox
from ordermill.sources.run_shards import get_last_shard_per_level
from ordermill.sources.scratch import checkpointed
from ordermill.sources.store import (
    DELETED_ARRIVALS,
    HIGHEST_RUN_ID,
    INTAKE_TABLES,
    REJECTED_SHEET_ROWS,
    REJECTS,
    RUN_TABLES,
    RUNS,
    SEGMENTS,
    TEST_CASES,
    Store,
)
from ordermill.sources.warehouse import Transaction

RUNS_PER_COMMIT = 100_000
LOADS_PER_COMPACTION = 50

_log = logging.getLogger(__name__)


def load_folder(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    store_location: str,
    strict: bool = False,
    readiness: ReadinessPolicy | None = None,
) -> int:
    """Load the files in `folder` into the store at `store_location` and return the number of new runs.

    If `readiness` is set, load only complete files. Unless the policy uses marker files, this waits for its quiet period.
    """
    store = Store(spark, store_location)
    if readiness is None:
        return load_inbox(store, open_inbox(spark, folder), layout, strict)
    watcher = InboxWatcher(spark, folder, readiness)
    if not readiness.marker_suffix:
        watcher.look()
        time.sleep(readiness.quiet_seconds)
    return load_inbox(store, watcher.look(), layout, strict)


def watch_folder(
    store: Store,
    folder: str,
    layout: Layout,
    pause_seconds: float,
    readiness: ReadinessPolicy = ReadinessPolicy(),
) -> Iterator[int]:
    """Poll a folder, load the fully transferred files, and yield the number of new runs after each poll.

    If a file changes while it is being read, its batch fails and the next poll retries the batch without it. A file
    whose run was deleted is not reloaded unless it changes.
    """
    watcher = InboxWatcher(store.spark, folder, readiness)
    while True:
        inbox = watcher.look()
        last_run_id = store.mark(HIGHEST_RUN_ID)
        try:
            loaded_count = load_inbox(store, inbox, layout, reload_deleted=False)
        except (PySparkException, Py4JJavaError):
            if not watcher.has_changed(inbox):
                raise
            _log.warning(
                "a file in %s changed while it was being loaded, and waits for a later look",
                folder,
            )
            loaded_count = store.read(RUNS).filter(f"run_id > {last_run_id}").count()
        compact_if_needed(store)
        yield loaded_count
        time.sleep(pause_seconds)


def compact_if_needed(store: Store) -> None:
    """Compact the shards that have accumulated small files from many loads or deletes."""
    for table in INTAKE_TABLES:
        if store.batch_count(table) >= LOADS_PER_COMPACTION:
            store.compact(table, LOADS_PER_COMPACTION)


def load_inbox(
    store: Store,
    inbox: Inbox,
    layout: Layout,
    strict: bool = False,
    runs_per_commit: int = RUNS_PER_COMMIT,
    reload_deleted: bool = True,
) -> int:
    """Load each pending file as a new run, in arrival order, and return the number of new runs.

    Runs are loaded in batches of `runs_per_commit`. Each batch commits its run metadata, segments and rejected lines
    atomically. Registered arrivals are skipped, so a restart creates no duplicates; a redelivered file counts as a new
    arrival and gets a new run. With `strict`, a line with an unknown tag fails its batch and aborts the load.

    A loose file that was previously loaded mid-transfer does not create a new run; see `reload_grown_files`.
    Unattended jobs disable `reload_deleted` to also skip arrivals whose runs have been deleted.
    """
    # A delete moves an arrival from RUNS to DELETED_ARRIVALS. Reading in this order guarantees it is seen in one of them.
    registered_files = store.read(RUNS).select(*DELETED_ARRIVALS.columns)
    pending_files = inbox.unregistered(
        registered_files
        if reload_deleted
        else registered_files.union(store.read(DELETED_ARRIVALS))
    )
    if inbox.loose:
        pending_files = checkpointed(pending_files)
        if pending_files.isEmpty():
            return 0
        pending_files = pending_files.join(
            reload_grown_files(store, inbox, pending_files, layout, strict),
            "file_id",
            "left_anti",
        )
    last_run_id = _get_max_run_id(store)
    new_runs = checkpointed(
        running_sums(
            pending_files, [], ["arrived_at", "file_id"], inbox.files, place="1"
        ).selectExpr(f"{last_run_id} + place AS run_id", "* EXCEPT (place)")
    )
    max_run_id = last_run_id + new_runs.count()
    for lower_bound in range(last_run_id, max_run_id, runs_per_commit):
        batch_runs = new_runs.filter(
            f"run_id > {lower_bound} AND run_id <= {lower_bound + runs_per_commit}"
        )
        with store.transaction() as txn:
            if txn.commit.marks.get(HIGHEST_RUN_ID, 0) > lower_bound:
                raise FileExistsError("another job has loaded runs in the meantime")
            txn.raise_mark(
                HIGHEST_RUN_ID, min(lower_bound + runs_per_commit, max_run_id)
            )
            _append_files(txn, inbox, batch_runs, layout, strict)
    return max_run_id - last_run_id


def reload_grown_files(
    store: Store,
    inbox: Inbox,
    pending_files: DataFrame,
    layout: Layout,
    strict: bool = False,
) -> DataFrame:
    """Reload runs whose files have grown, keeping their ids. Return the matching `pending_files` with their `run_id`.

    A transfer can stall for longer than any quiet period. A file continues the latest run from the same path if its
    size has increased and every stored line of that run is a prefix of the file's line with the same number. Loading
    it as a new run would store and deliver its first records twice. The runs are replaced in a single commit.
    """
    latest_runs = (
        store.read(RUNS)
        .groupBy("file_path")
        .agg(expr("max(struct(run_id, file_size)) AS run"))
    )
    grown_files = pending_files.join(latest_runs, "file_path").filter(
        "size > run.file_size"
    )
    grown_files = checkpointed(grown_files.select("run.run_id", *pending_files.columns))
    if grown_files.isEmpty():
        return grown_files

    run_ids = grown_files.select("run_id")
    segments, rejects = (
        lookup_join(
            store.around(table, run_ids), run_ids, ["run_id"], ["ds_id"], "left_semi"
        )
        for table in (SEGMENTS, REJECTS)
    )
    stored_lines = record_texts(segments).union(rejects.select(*RECORD_KEY, "line"))
    line_pairs = stored_lines.join(
        inbox.lines(grown_files.drop("file_path", "arrived_at")),
        list(RECORD_KEY),
        "left",
    )
    rewritten_run_ids = (
        line_pairs.filter("line IS NULL OR NOT startswith(line, text)")
        .select("run_id")
        .distinct()
    )
    files_to_reload = checkpointed(
        grown_files.join(rewritten_run_ids, "run_id", "left_anti")
    )
    if reload_count := files_to_reload.count():
        with store.transaction() as txn:
            remove_rows(store, txn, RUN_TABLES, files_to_reload.select("run_id"))
            _append_files(txn, inbox, files_to_reload, layout, strict)
        _log.warning(
            "%d runs were loaded before their files had fully arrived, and are complete now",
            reload_count,
        )
    return files_to_reload


def load_registered_runs(
    store: Store,
    lines: DataFrame,
    layout: Layout,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> None:
    """Decode and store the runs in `lines` that have no stored segments yet.

    Whole runs are committed in batches of about `runs_per_commit`, so a restart reprocesses at most one batch.
    """
    stored_run_ids = store.around(SEGMENTS, lines).select("run_id").distinct()
    pending_run_ids = checkpointed(
        lines.select("run_id").distinct().join(stored_run_ids, "run_id", "left_anti")
    )
    for predicate in _build_batch_predicates(pending_run_ids, runs_per_commit):
        new_lines = lookup_join(
            lines.filter(predicate), pending_run_ids, ["run_id"], ["ds_id"], "left_semi"
        )
        with store.transaction() as txn:
            _append_lines(
                txn, deduplicate_lines(new_lines.select(*RECORD_KEY, "line")), layout
            )


def import_test_cases(store: Store, sheet_rows: DataFrame) -> None:
    """Append the cases from all sheets to the test case table, and rows with too many cells to a rejects table."""
    classified_rows = classify_rows(sheet_rows)
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.append(TEST_CASES, get_imported_cases(classified_rows)),
            lambda: txn.append(REJECTED_SHEET_ROWS, get_rejected_rows(classified_rows)),
        )


def summarize_runs(store: Store) -> DataFrame:
    """Return run metadata with line, segment, character and reject counts for each registered or stored run."""
    line_aggs = [expr("count(*) AS segments"), expr("sum(length(raw)) AS chars")]
    line_stats = store.segments().groupBy(*RECORD_KEY).agg(*line_aggs)
    rejects = store.read(REJECTS).selectExpr("run_id", "true AS rejected")
    run_aggs = {
        "line_count": "count(ds_id)",
        "segment_count": "sum(segments)",
        "char_count": "sum(chars)",
        "rejected_lines": "count(rejected)",
    }
    run_stats = (
        line_stats.unionByName(rejects, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*map(expr, alias_columns(run_aggs)))
    )
    return store.read(RUNS).join(run_stats, "run_id", "full").fillna(0, list(run_aggs))


def _append_files(
    change: Transaction, inbox: Inbox, files: DataFrame, layout: Layout, strict: bool
) -> None:
    """Append the run metadata and contents of the given inbox files, each under its `run_id`."""
    run_metadata = files.selectExpr(
        "*", f"{FILE_NAME_EXPR} AS file_name", "size AS file_size", "now() AS loaded_at"
    )
    lines = inbox.lines(files.drop("file_path", "arrived_at"))
    tasks = partial(_append_lines, change, lines, layout, strict), partial(
        change.append, RUNS, run_metadata
    )
    run_concurrently(files.sparkSession, *tasks)


def _append_lines(
    change: Transaction, lines: DataFrame, layout: Layout, strict: bool = False
) -> None:
    """Parse each line once and append its segments. Rebuild invalid lines from their parts and append them as rejects."""
    parsed_lines = with_decode_errors(split_lines(lines, layout), layout, strict)
    decoded_lines = checkpointed(
        parsed_lines.select(*RECORD_KEY, "raws", "tags", "rest", "fault")
    )
    invalid_lines = decoded_lines.filter("fault IS NOT NULL").selectExpr(
        "*", "concat_ws('', raws, rest) AS line"
    )
    run_concurrently(
        lines.sparkSession,
        lambda: change.append(SEGMENTS, explode_segments(decoded_lines, layout)),
        lambda: change.append(
            REJECTS, extract_decode_errors(invalid_lines, layout, [*RECORD_KEY, "line"])
        ),
    )


def _get_max_run_id(store: Store) -> int:
    """Return the highest run id ever registered, also checking the segments in case the run metadata was lost."""
    max_run_id = store.mark(HIGHEST_RUN_ID)
    if shards := store.shards(SEGMENTS):
        max_run_id = max(
            max_run_id,
            store.read(SEGMENTS, get_last_shard_per_level(shards))
            .selectExpr("max(run_id)")
            .first()[0],
        )
    return max_run_id


def _build_batch_predicates(
    pending_run_ids: DataFrame, runs_per_commit: int
) -> list[str]:
    """Return `run_id` range predicates that split the pending runs into batches of similar size."""
    run_count, min_id, max_id = pending_run_ids.selectExpr(
        "count(*)", "min(run_id)", "max(run_id)"
    ).first()
    if not run_count:
        return []
    batch_count = math.ceil(run_count / runs_per_commit)
    boundaries = []
    if batch_count > 1:
        quantiles = comma_join(f"{i / batch_count}D" for i in range(1, batch_count))
        boundaries = pending_run_ids.selectExpr(
            f"percentile_approx(run_id, array({quantiles}))"
        ).first()[0]
    return [
        f"run_id > {low} AND run_id <= {high}"
        for low, high in pairwise(sorted({min_id - 1, *boundaries, max_id}))
    ]
