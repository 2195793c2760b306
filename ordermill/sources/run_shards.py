"""Assignment of runs to shards. Deleting a run rewrites all other runs in its shard.

Most files are small, so by default (level 0) 1,000 consecutive run ids share the shard `floor(run_id / 1000)`. Ranges
too large for one shard are split into shards of 100, 10 or 1 ids (levels 1 to 3). A run much larger than the others in
the same write always gets its own shard. At levels 1 to 3, the shard number is the level followed by the first run id,
zero-padded to 17 digits.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from ordermill.functions.sql import array_of, is_in
from ordermill.operators.skew import lookup_join
from ordermill.sources.scratch import checkpointed
from ordermill.sources.warehouse import Table

# Number of run ids per shard, indexed by level.
IDS_PER_SHARD_BY_LEVEL = (1_000, 100, 10, 1)
SHARD_LEVEL_STRIDE = 10**17
SHARD_BYTES = 1 << 30
KEY_BYTES = 20
# A run is large at LARGE_SHARE of all bytes and LARGE_FACTOR times the median size of the COMPARED_RUNS largest runs.
LARGE_SHARE = 0.05
LARGE_FACTOR = 10
COMPARED_RUNS = 1_000


@dataclass(frozen=True)
class RunShardedTable(Table):
    """A table with `run_id` and `ds_id`, sharded by run size as estimated from the column named by `text`."""

    shard: str = f"floor(run_id / {IDS_PER_SHARD_BY_LEVEL[0]}BD)"
    text: str = "raw"

    def possible_shards(self, rows: DataFrame) -> DataFrame:
        """Return the candidate shards for the given runs at every level."""
        levels_df = rows.selectExpr(
            "run_id",
            f"explode(sequence(0, {len(IDS_PER_SHARD_BY_LEVEL) - 1})) AS level",
        )
        return levels_df.selectExpr(f"{self._shard_at_level} AS shard")

    def with_shards(self, rows: DataFrame) -> DataFrame:
        size_agg = expr(
            f"sum({KEY_BYTES}L + coalesce(octet_length({self.text}), 0)) AS bytes"
        )
        # The rollup adds a grand total row, which is the only one with a null run_id.
        top_run_sizes = dict(
            rows.rollup("run_id")
            .agg(size_agg)
            .orderBy(desc("bytes"))
            .take(COMPARED_RUNS + 1)
        )
        total_bytes = top_run_sizes.pop(None, 0)
        single_run_level = len(IDS_PER_SHARD_BY_LEVEL) - 1
        large_threshold = max(
            LARGE_SHARE * total_bytes,
            LARGE_FACTOR * median_low(top_run_sizes.values() or [0]),
        )
        if total_bytes <= SHARD_BYTES:
            is_large = is_in(
                "run_id",
                (
                    run_id
                    for run_id, size in top_run_sizes.items()
                    if size >= large_threshold
                ),
            )
            with_level_df = rows.selectExpr(
                "*", f"if({is_large}, {single_run_level}, 0) AS level"
            )
            return with_level_df.selectExpr(
                *rows.columns, f"{self._shard_at_level} AS shard"
            )

        small_bytes_expr = f"sum(if(bytes < {large_threshold}D, bytes, 0))"
        when_clauses = " ".join(
            f"WHEN {small_bytes_expr} OVER (PARTITION BY floor(run_id / {id_count}BD)) <= {SHARD_BYTES} THEN {level}"
            for level, id_count in enumerate(IDS_PER_SHARD_BY_LEVEL[:single_run_level])
        )
        level_expr = f"CASE WHEN bytes >= {large_threshold}D THEN {single_run_level} {when_clauses} ELSE {single_run_level} END"
        levels_df = (
            rows.groupBy("run_id")
            .agg(size_agg)
            .selectExpr("run_id", f"{level_expr} AS level")
            .filter("level > 0")
        )
        with_level_df = lookup_join(
            rows, checkpointed(levels_df), ["run_id"], ["ds_id"], "left"
        )
        return with_level_df.selectExpr(
            *rows.columns, f"{self._shard_at_level} AS shard"
        )

    @property
    def _shard_at_level(self) -> str:
        subshard_expr = f"level * {SHARD_LEVEL_STRIDE}L + run_id - run_id % {array_of(IDS_PER_SHARD_BY_LEVEL)}[level]"
        return f"if(level > 0 AND run_id >= 0 AND run_id < {SHARD_LEVEL_STRIDE}, {subshard_expr}, bigint({self.shard}))"


def get_shards_for_runs(run_ids: Iterable[int]) -> set[int]:
    """Return the candidate shards for the given run ids. Driver-side equivalent of `RunShardedTable.shards_of`."""
    return {
        (
            level * SHARD_LEVEL_STRIDE + run_id - run_id % id_count
            if level
            else run_id // id_count
        )
        for run_id in run_ids
        for level, id_count in enumerate(
            IDS_PER_SHARD_BY_LEVEL
            if 0 <= run_id < SHARD_LEVEL_STRIDE
            else IDS_PER_SHARD_BY_LEVEL[:1]
        )
    }


def is_of_one_run(shard: int) -> bool:
    return shard // SHARD_LEVEL_STRIDE == len(IDS_PER_SHARD_BY_LEVEL) - 1


def get_last_shard_per_level(shards: Iterable[int]) -> set[int]:
    """Return the highest shard at each level. One of them contains the highest run id."""
    return set(
        {
            max(shard // SHARD_LEVEL_STRIDE, 0): shard for shard in sorted(shards)
        }.values()
    )
