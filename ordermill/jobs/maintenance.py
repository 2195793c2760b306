"""Delete runs and crosswalk entries from the store.

A delete rewrites the affected partitions and removes the old ones if this process wrote them. Each delete function
returns the obsolete folders it could not remove. The deleted rows remain readable on disk until those are cleaned up.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from ordermill.functions.sql import is_in
from ordermill.operators.skew import lookup_join
from ordermill.session import run_concurrently
from ordermill.sources.run_shards import is_of_one_run
from ordermill.sources.scratch import checkpointed
from ordermill.sources.store import CROSSWALK, DELETED_ARRIVALS, RUN_TABLES, RUNS, Store
from ordermill.sources.tables import create_local_df
from ordermill.sources.warehouse import Table, Transaction

ALL = "*"

# The ids to delete: a single id, an iterable or DataFrame of ids, `ALL`, or None for a no-op.
Ids = int | Iterable[int] | DataFrame | Literal["*"] | None


def delete_runs(store: Store, run_ids: Ids) -> list[str]:
    """Delete runs from the segments, rejects and runs tables. Their ids are never reused.

    The same commit records their source files, so that a job watching the inbox does not reload them.
    """
    if run_ids is not None:
        with store.transaction() as txn:
            ids_df = _ids_to_df(store, "run_id", run_ids)
            run_concurrently(
                store.spark,
                lambda: _delete_by_ids(store, txn, RUN_TABLES, ids_df),
                lambda: _record_deleted_files(store, txn, ids_df),
            )
    return store.obsolete_folders(RUN_TABLES)


def delete_crosswalk_entries(store: Store, entry_ids: Ids) -> list[str]:
    """Delete entries from the crosswalk. The remaining entries keep their ids."""
    if entry_ids is not None:
        with store.transaction() as txn:
            _delete_by_ids(
                store, txn, [CROSSWALK], _ids_to_df(store, "entry_id", entry_ids)
            )
    return store.obsolete_folders([CROSSWALK])


def get_latest_loads(runs: DataFrame) -> DataFrame:
    """Return the most recently loaded `run_id` and the number of earlier runs (`replaced_runs`) for each file name."""
    return (
        runs.filter("file_name IS NOT NULL")
        .groupBy("file_name")
        .agg(
            expr("max_by(run_id, struct(loaded_at, run_id)) AS run_id"),
            expr("count(*) - 1 AS replaced_runs"),
        )
    )


def delete_superseded_runs(store: Store) -> list[str]:
    """Delete all but the latest run for each file name. Unregistered runs and runs without a file name are kept."""
    runs = store.read(RUNS)
    return delete_runs(
        store,
        runs.filter("file_name IS NOT NULL").join(
            get_latest_loads(runs), "run_id", "left_anti"
        ),
    )


def find_duplicate_entries(crosswalk: DataFrame) -> DataFrame:
    """Return the entries with the same export id and sequence number as an earlier entry."""
    first_entries = crosswalk.groupBy("export_id", "seq").agg(
        expr("min(entry_id) AS entry_id")
    )
    return crosswalk.join(first_entries, "entry_id", "left_anti")


def remove_rows(
    store: Store, txn: Transaction, tables: Sequence[Table], ids_df: DataFrame
) -> None:
    """Delete the rows matching `ids_df` within a transaction by rewriting the affected partitions.

    A shard dedicated to a single deleted run is dropped without being read.
    """
    id_count = ids_df.count()

    def remove_from_table(table: Table) -> None:
        def join_ids(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return lookup_join(
                df, ids_df, ids_df.columns, table.columns, how, at_most=id_count
            )

        shards = table.shards_of(ids_df, among=store.shards(table))
        single_run_shards = set(filter(is_of_one_run, shards))
        txn.clear(table, single_run_shards)
        if (
            shards > single_run_shards
            and (
                detached_rows := detach_partitions(
                    store, txn, table, shards - single_run_shards, join_ids
                )
            )
            is not None
        ):
            txn.append(table, join_ids(detached_rows, "left_anti"))

    run_concurrently(
        store.spark, *(partial(remove_from_table, table) for table in tables)
    )


def detach_partitions(
    store: Store,
    txn: Transaction,
    table: Table,
    shards: set[int],
    row_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame | None:
    """Detach the partitions in `shards` that contain a row matched by `row_filter`.

    Return all rows of those partitions, so the caller can append the ones to keep, or None if no partition matches.
    Partitions that other loads wrote to the same shards are unaffected.
    """
    df = store.partitions(table, shards)
    affected_batches = (
        row_filter(df).groupBy("batch").agg(collect_set("shard")).collect()
    )
    for batch, batch_shards in affected_batches:
        txn.clear(table, set(batch_shards), batch)
    is_detached = is_in(
        "concat(batch, '/', shard)",
        (
            f"{batch}/{shard}"
            for batch, batch_shards in affected_batches
            for shard in batch_shards
        ),
    )
    return (
        df.filter(is_detached).selectExpr(*table.columns) if affected_batches else None
    )


def _ids_to_df(store: Store, id_column: str, ids: Ids) -> DataFrame | None:
    """Convert ids to a DataFrame with the single column `id_column`, or return None for `ALL`."""
    if isinstance(ids, DataFrame):
        return checkpointed(ids.select(id_column).distinct())
    if not isinstance(ids, str):
        return create_local_df(
            store.spark,
            zip([ids] if isinstance(ids, int) else ids),
            f"{id_column} bigint",
        )
    if ids != ALL:
        raise ValueError(f"expected ids or {ALL!r}, got {ids!r}")
    return None


def _delete_by_ids(
    store: Store, txn: Transaction, tables: Sequence[Table], ids_df: DataFrame | None
) -> None:
    """Delete the rows matching `ids_df`, or all rows if it is None. Missing ids are ignored, so retries are safe."""
    if ids_df is None:
        for table in tables:
            txn.clear(table)
    else:
        remove_rows(store, txn, tables, ids_df)


def _record_deleted_files(
    store: Store, txn: Transaction, ids_df: DataFrame | None
) -> None:
    """Record the source files of deleted runs. Runs migrated from another store have no inbox file and are skipped."""
    runs = store.read(RUNS) if ids_df is None else store.around(RUNS, ids_df)
    arrivals = runs.filter("file_path IS NOT NULL")
    if not arrivals.isEmpty():
        txn.append(
            DELETED_ARRIVALS,
            (
                arrivals
                if ids_df is None
                else arrivals.join(ids_df, "run_id", "left_semi")
            ),
        )
