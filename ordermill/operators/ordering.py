"""Skew-resistant running sums and previous-value lookups over ordered groups of any size.

A plain window function sends each group to a single task, but here a group may be a run with a third of the data, or
a delivery with all of it. The rows are therefore range-partitioned into evenly sized slices, using bounds sampled from
the keys, and one shuffle assigns each slice to its own task. The window is evaluated per slice, and a group that spans
a bound carries its partial aggregate over to the following slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ordermill.functions.sql import array_of, comma_join, literal, alias_columns, quoted
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import checkpointed

SAMPLED_KEYS_PER_SLICE = 100
LEAST_ROWS_PER_SLICE = 1_000
# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the bits above.
ROW_BITS = 33


def running_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    keys: DataFrame | None = None,
    **sums: str,
) -> DataFrame:
    """Slice the rows and apply `Sliced.running_sums`. Pass `seq="1"` to number the rows from 1."""
    return Sliced.cut(rows, group_by, order, keys).running_sums(**sums).result()


def previous_values(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    keys: DataFrame | None = None,
    **values: str,
) -> DataFrame:
    """Slice the rows and apply `Sliced.previous_values`."""
    return Sliced.cut(rows, group_by, order, keys).previous_values(**values).result()


def with_sequential_row_number(rows: DataFrame, name: str) -> DataFrame:
    """Number rows from 1 in the output order of their plan, for example after a sort, without shuffling them."""
    checkpointed_df = checkpointed(
        rows.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_sizes = dict(
        checkpointed_df.groupBy(expr(f"shiftright(_id, {ROW_BITS})")).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number = (
        f"{array_of(offsets)}[int(shiftright(_id, {ROW_BITS}))] + _id % {1 << ROW_BITS}"
    )
    return checkpointed_df.selectExpr(
        *map(quoted, rows.columns), f"{row_number} AS {name}"
    )


@dataclass(frozen=True)
class Sliced:
    """Rows with their range partition ID in `_slice`. Chained window scans share a single shuffle."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    bounds: str
    count: int
    is_shuffled: bool = False

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        group_by: Sequence[str],
        order: Sequence[str],
        keys: DataFrame | None = None,
        count: int | None = None,
    ) -> "Sliced":
        """Assign rows to slices by ranges of `group_by` and `order`.

        An empty `group_by` puts all rows in one group. `order` must be unique within a group.

        `keys` is a cheap-to-read DataFrame distributed like `rows`, with the `group_by` columns and a prefix of `order`.
        It only affects how balanced the slices are. If omitted, `rows` is checkpointed and sampled instead.
        Every slice but the first starts at one of the keys. `count` is the number of slices, by default derived from
        the number of keys.
        """
        if keys is None:
            rows = keys = checkpointed(rows)
        spark, num_keys = rows.sparkSession, keys.count()
        target_slices = max(
            num_keys // LEAST_ROWS_PER_SLICE, spark.sparkContext.defaultParallelism
        )
        count = count or min(target_slices, get_shuffle_partitions(spark))
        key = f"struct({_sort_key_struct(group_by)} AS whose, {_sort_key_struct(list(takewhile(keys.columns.__contains__, order)))} AS place)"
        sample_df = keys.sample(
            fraction=min(1.0, SAMPLED_KEYS_PER_SLICE * count / max(num_keys, 1)), seed=0
        )
        quantiles = f"filter(keys, (key, i) -> i > 0 AND bigint(i) * {count} % size(keys) < {count})"
        sorted_keys_df = sample_df.selectExpr(
            f"sort_array(collect_list({key})) AS keys"
        )
        kind = literal(sorted_keys_df.schema[0].dataType.json())
        # JSON serialisation can lose precision, so sort the bounds after the round trip.
        bounds_json_expr = f"transform(sort_array(from_json(to_json({quantiles}), {kind})), bound -> to_json(bound))"
        (bounds,) = sorted_keys_df.selectExpr(bounds_json_expr).first()
        return cls(
            _with_slice(rows, key, bounds, kind),
            group_by,
            order,
            _parse_bounds(bounds, kind),
            count,
        )

    def running_sums(self, **sums: str) -> "Sliced":
        """Add a column per keyword with the running sum of its expression in the group, including the current row."""
        return self._scan(
            sums,
            last_row="CURRENT ROW",
            gather=lambda value: f"sum({value})",
            summarize=lambda value: f"sum({value})",
            combine=lambda carried, local: f"coalesce({carried}, 0) + coalesce({local}, 0)",
        )

    def previous_values(self, **values: str) -> "Sliced":
        """Add a column per keyword with the last non-null value of its expression in the group's preceding rows."""
        return self._scan(
            values,
            last_row="1 PRECEDING",
            gather=lambda value: f"last({value}, true)",
            summarize=lambda value: f"max_by({value}, if({value} IS NULL, NULL, struct({comma_join(self.order)})))",
            combine=lambda carried, local: f"coalesce({local}, {carried})",
        )

    def result(self) -> DataFrame:
        return self.rows.drop("_slice")

    def _scan(
        self,
        values: Mapping[str, str],
        last_row: str,
        gather: Callable[[str], str],
        summarize: Callable[[str], str],
        combine: Callable[[str, str], str],
    ) -> "Sliced":
        """Compute a cumulative window aggregate across slices.

        `gather` builds the window function, `summarize` builds the per-slice aggregate, and `combine` merges the
        carry-over from earlier slices with the window result of the current slice.
        """
        group_key = _sort_key_struct(self.by or [f"int(_slice div {self.count})"])
        group_window = "OVER (PARTITION BY _group ORDER BY _slice)"
        last_target_slice = f"coalesce(_next_slice, {_find_last_slice('_group', self.bounds, self.count)})"
        # Only the group at a slice's upper bound can continue past it, so there are fewer carry-overs than slices.
        carryover_df = (
            self.rows.filter(
                f"get({self.bounds}, _slice).whose = {group_key}" if self.by else "true"
            )
            .groupBy("_slice", expr(f"{group_key} AS _group"))
            .agg(
                *(
                    expr(f"{summarize(value)} AS _in_{name}")
                    for name, value in values.items()
                )
            )
            .selectExpr(
                "_slice",
                "_group",
                f"lead(_slice) {group_window} AS _next_slice",
                *(
                    f"{gather(f'_in_{name}')} {group_window} AS _carried_{name}"
                    for name in values
                ),
            )
            .selectExpr(
                "*",
                f"explode(sequence(_slice + 1, greatest({last_target_slice}, _slice + 1))) AS _into",
            )
            .drop("_slice")
        )

        slice_window = (
            f"OVER (PARTITION BY {comma_join(['_slice', *self.by])} ORDER BY {comma_join(self.order)} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {last_row})"
        )
        local_exprs = {
            f"_local_{name}": f"{gather(value)} {slice_window}"
            for name, value in values.items()
        }
        result_exprs = {
            name: combine(f"_carried_{name}", f"_local_{name}") for name in values
        }
        # Give each slice its own task. Hash partitioning would give some tasks several slices and others none.
        partitioned_df = (
            self.rows
            if self.is_shuffled
            else self.rows.repartitionById(max(self.count, 2), "_slice")
        )
        result_df = (
            partitioned_df.selectExpr("*", *alias_columns(local_exprs))
            .join(
                broadcast(carryover_df),
                expr(f"struct(_into, _group) = struct(_slice, {group_key})"),
                "left",
            )
            .selectExpr(*map(quoted, self.rows.columns), *alias_columns(result_exprs))
        )
        return replace(self, rows=result_df, is_shuffled=True)


def _sort_key_struct(columns: Sequence[str]) -> str:
    """Return SQL for a struct with the same sort order as the columns, or a constant struct if there are none."""
    return f"struct({comma_join(f'{name} AS c{i}' for i, name in enumerate(columns or ['0']))})"


def _parse_bounds(bounds: Sequence[str], kind: str) -> str:
    """Return SQL that parses JSON-encoded bounds into a constant array of data type `kind`."""
    return f"from_json({literal('[' + comma_join(bounds) + ']')}, {kind})"


def _with_slice(
    rows: DataFrame, key: str, bounds: Sequence[str], kind: str
) -> DataFrame:
    """Add `_slice`, the number of bounds less than or equal to the row's key.

    The binary search is unrolled into one projection per step, each with only the bounds reachable at that step, so
    Spark can use codegen; a fold would be interpreted. The generator blocks pushdown of filters on `_slice`, whose
    expressions would double in size at each step.
    """
    search_df = rows.selectExpr("*", f"{key} AS _sought", "0 AS _branch")
    for step in (1 << power for power in reversed(range(len(bounds).bit_length()))):
        bound = f"get({_parse_bounds(bounds[step - 1 :: 2 * step], kind)}, _branch)"
        search_df = search_df.withColumn(
            "_branch", expr(f"2 * _branch + if({bound} <= _sought, 1, 0)")
        )
    return search_df.selectExpr(
        "* EXCEPT (_sought, _branch)", "explode(array(_branch)) AS _slice"
    )


def _find_last_slice(group_key: str, bounds: str, count: int) -> str:
    """Return SQL that finds a group's last slice by binary search: the number of bounds in or before the group."""
    steps = array_of(1 << power for power in reversed(range(count.bit_length())))
    return f"aggregate({steps}, 0, (low, step) -> if(get({bounds}, low + step - 1).whose <= {group_key}, low + step, low))"
