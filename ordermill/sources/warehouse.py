"""Parquet tables with atomic multi-table commits.

Parquet has no transactions, but a load or a delete touches several tables and can be interrupted at any point.
Every write therefore goes to a new `batch` partition, which becomes visible once a small commit file references it.
Deletes and updates rewrite the affected `shard` partitions.

Partitions made obsolete by a commit are deleted if this process wrote them. The library never deletes files left
by an earlier process; `obsolete_folders` lists them for manual cleanup.

Concurrency control is optimistic: if two jobs overlap, the later commit fails and its job can be retried.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.functions.sql import is_in
from ordermill.sources.filesystem import (
    HadoopFolder,
    parse_folder_number,
    generate_folder_name,
    escape_glob,
)
from ordermill.sources.tables import create_local_df

UNSHARDED = "0"

_COMMITS_DIR = "_commits"
_COMMIT_DIGITS = 8

# Table name -> batch -> shard numbers.
Partitions = dict[str, dict[str, list[int]]]


@dataclass(frozen=True)
class Table:
    """A table definition. `shard` is an integer SQL expression that assigns rows to shards, the unit of rewriting."""

    name: str
    schema: str
    shard: str = UNSHARDED
    split_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def typed_columns(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in StructType.fromDDL(self.schema)
        ]

    def shards_of(
        self, rows: DataFrame, among: Collection[int] | None = None
    ) -> set[int]:
        """Return the shards that may contain `rows`. If `among` is given, filter to it before collecting."""
        shards = self.possible_shards(rows).filter(
            "true" if among is None else is_in("shard", among)
        )
        return {row.shard for row in shards.distinct().collect()}

    def possible_shards(self, rows: DataFrame) -> DataFrame:
        """Return each row's candidate `shard` values. Only the columns used by the shard expression are required."""
        return rows.selectExpr(f"bigint({self.shard}) AS shard")

    def with_shards(self, rows: DataFrame) -> DataFrame:
        """Add the `shard` partition column."""
        return rows.selectExpr("*", f"bigint({self.shard}) AS shard")


@dataclass
class Commit:
    """A snapshot of the live partitions, the high-water marks that survive deletes, and partially cleared batches."""

    number: int = 0
    live: Partitions = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    thinned: list[str] = field(default_factory=list)


class Warehouse:
    """A set of tables under one root folder, which must be new, empty, or an existing warehouse."""

    def __init__(self, spark: SparkSession, location: str, tables: Sequence[Table]):
        self.spark = spark
        self._folder = HadoopFolder(spark, location)
        self.location = self._folder.location
        self._tables = tables
        if not self._folder.exists(_COMMITS_DIR):
            if self._folder.names():
                raise FileExistsError(
                    f"{location} holds other files and cannot become a store"
                )
            self._folder.create(_COMMITS_DIR)
        self._commit = Commit()

    def read(self, table: Table, shards: Collection[int] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally pruned to the given shards."""
        return self.partitions(table, shards).selectExpr(*table.columns)

    def partitions(
        self, table: Table, shards: Collection[int] | None = None
    ) -> DataFrame:
        """Like `read`, but include the `batch` and `shard` partition columns."""
        live_batches = self._latest().live.get(table.name, {})
        base_path = f"{self.location}/{table.name}"
        paths = [
            escape_glob(f"{base_path}/batch={batch}/shard={shard}")
            for batch in live_batches
            for shard in live_batches[batch]
            if shards is None or shard in shards
        ]
        schema = f"{table.schema}, batch string, shard bigint"
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def shards(self, table: Table) -> set[int]:
        return {
            shard
            for shards in self._latest().live.get(table.name, {}).values()
            for shard in shards
        }

    def batch_count(self, table: Table) -> int:
        return len(self._latest().live.get(table.name, {}))

    def mark(self, name: str) -> int:
        return self._latest().marks.get(name, 0)

    def obsolete_folders(self, tables: Sequence[Table] | None = None) -> list[str]:
        """List the folders that are no longer referenced. Deleted rows stay on disk until these are removed."""
        return [
            f"{self.location}/{path}" for path in self._obsolete(tables or self._tables)
        ]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits atomically when the block exits, and is discarded if the block raises."""
        previous = self._latest()
        txn = Transaction(self, replace(deepcopy(previous), number=previous.number + 1))
        yield txn
        if (txn.commit.live, txn.commit.marks) != (previous.live, previous.marks):
            self._folder.publish_text(
                _get_commit_path(txn.commit.number), json.dumps(asdict(txn.commit))
            )
            self._commit = txn.commit
        for path in self._obsolete(self._tables):
            self._folder.remove_if_own(path)

    def compact(self, table: Table, min_batches: int = 2) -> None:
        """Rewrite shards that span at least `min_batches` batches into fewer, larger files."""
        with self.transaction() as txn:
            batch_counts = Counter(
                chain.from_iterable(txn.commit.live.get(table.name, {}).values())
            )
            if fragmented_shards := {
                shard for shard, count in batch_counts.items() if count >= min_batches
            }:
                txn.replace(
                    table, self.read(table, fragmented_shards), fragmented_shards
                )

    def write_batch(self, table: Table, batch: str, rows: DataFrame) -> list[int]:
        """Write `rows` as an uncommitted batch and return the shards written."""
        batch_path = f"{table.name}/batch={batch}"
        partition_cols = ["shard", *table.split_by]
        rows = table.with_shards(rows.selectExpr(*table.typed_columns))
        # With AQE, rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        # Without AQE, the hint would send an entire partition to a single task.
        if (
            table.shard != UNSHARDED
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            rows = rows.hint("rebalance", *partition_cols)
        writer = rows.sortWithinPartitions(
            *partition_cols, *table.sort_by
        ).write.partitionBy(*partition_cols)
        writer.parquet(f"{self.location}/{batch_path}")
        return sorted(
            int(shard) for shard in self._folder.partition_values(batch_path, "shard")
        )

    def _latest(self) -> Commit:
        def is_uncommitted(number: int) -> bool:
            return not self._folder.exists(_get_commit_path(number))

        if not is_uncommitted(self._commit.number + 1):
            latest = (
                bisect_left(
                    range(10**_COMMIT_DIGITS),
                    True,
                    lo=self._commit.number + 1,
                    key=is_uncommitted,
                )
                - 1
            )
            self._commit = Commit(
                **json.loads(self._folder.read_text(_get_commit_path(latest)))
            )
        return self._commit

    def _obsolete(self, tables: Sequence[Table]) -> list[str]:
        commit, paths = self._latest(), []
        for table in tables:
            live_batches = commit.live.get(table.name, {})
            for batch in self._folder.partition_values(table.name, "batch"):
                batch_path = f"{table.name}/batch={batch}"
                if batch in live_batches and batch in commit.thinned:
                    shards = self._folder.partition_values(batch_path, "shard")
                    paths += [
                        f"{batch_path}/shard={shard}"
                        for shard in shards
                        if int(shard) not in live_batches[batch]
                    ]
                # A batch name includes its target commit number. Until that commit exists, the writer may be running.
                elif (
                    batch not in live_batches
                    and parse_folder_number(batch) <= commit.number
                ):
                    paths.append(batch_path)
        return paths


class Transaction:
    """Uncommitted changes to a warehouse. Different tables may be modified from different threads."""

    def __init__(self, warehouse: Warehouse, commit: Commit):
        self._warehouse = warehouse
        self.commit = commit

    def append(self, table: Table, rows: DataFrame) -> None:
        batch = generate_folder_name(self.commit.number)
        if shards := self._warehouse.write_batch(table, batch, rows):
            self.commit.live.setdefault(table.name, {})[batch] = shards

    def replace(
        self, table: Table, rows: DataFrame, shards: Collection[int] | None = None
    ) -> None:
        """Overwrite the given shards, or the whole table, with `rows`."""
        self.clear(table, shards)
        self.append(table, rows)

    def clear(
        self,
        table: Table,
        shards: Collection[int] | None = None,
        only_batch: str | None = None,
    ) -> None:
        """Delete the rows in the given shards (all by default), optionally from a single batch."""
        live_batches = self.commit.live.get(table.name, {})
        for batch, batch_shards in (
            [(only_batch, live_batches[only_batch])]
            if only_batch
            else list(live_batches.items())
        ):
            live_batches[batch] = (
                []
                if shards is None
                else [shard for shard in batch_shards if shard not in shards]
            )
            if not live_batches[batch]:
                del live_batches[batch]
                if batch in self.commit.thinned:
                    self.commit.thinned.remove(batch)
            elif (
                live_batches[batch] != batch_shards and batch not in self.commit.thinned
            ):
                self.commit.thinned.append(batch)

    def raise_mark(self, name: str, value: int | None) -> None:
        """Advance the named high-water mark so that IDs are never reused."""
        if value is not None:
            self.commit.marks[name] = max(value, self.commit.marks.get(name, value))


def _get_commit_path(number: int) -> str:
    return f"{_COMMITS_DIR}/{number:0{_COMMIT_DIGITS}d}.json"
