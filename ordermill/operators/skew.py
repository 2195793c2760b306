"""Skew-aware joins, for data where one key (e.g. a huge run or a placeholder pension) holds a large share of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ordermill.functions.sql import comma_join, alias_columns, is_in, quoted
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import checkpointed
from ordermill.sources.tables import create_local_df

SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 8
MIN_SAMPLED_ROWS_PER_SALT = 10
MAX_BROADCAST_BYTES = 32 << 20
SLOT_BYTES = 8


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join a narrow lookup table (e.g. one row per run) by broadcast if `is_broadcastable`, else with `salted_join`.

    Pass an empty `salt_cols` to skip salting when `fact_df` has no hot keys.
    """
    if is_broadcastable(lookup_df, at_most):
        return fact_df.join(broadcast(lookup_df), list(on), how)
    return (
        salted_join(fact_df, lookup_df, on, salt_cols, how)
        if salt_cols
        else shuffle_join(fact_df, lookup_df, on, how)
    )


def shuffle_join(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for when both sides grow with the input and neither is safe to broadcast.

    Without the hint, Spark collects any side it estimates to be small on the driver. That estimate is based on
    compressed file sizes, ignores rows added by an explode or a Python function, and persists across checkpoints.
    """
    return rows.join(other_df.hint("merge"), list(on), how)


def is_broadcastable(rows: DataFrame, at_most: int | None = None) -> bool:
    """Return whether the DataFrame fits within `MAX_BROADCAST_BYTES`.

    Runs a job to measure the size, unless the schema is fixed-width and `at_most` gives a maximum row count.
    """
    fixed_bytes = SLOT_BYTES * (len(rows.columns) + 1)
    variable_sizes = [
        size_expr
        for field in rows.schema
        if (size_expr := _variable_size_expr(quoted(field.name), field.dataType))
    ]
    if at_most is not None and not variable_sizes:
        return at_most * fixed_bytes <= MAX_BROADCAST_BYTES
    size_expr = " + ".join([f"{fixed_bytes}L", *variable_sizes])
    return (rows.selectExpr(f"sum({size_expr})").first()[0] or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    fact_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a `shuffle_join`, salting the hot keys of `fact_df` to distribute them across tasks.

    Hot keys are detected by sampling, which does not affect the result. See `join_with_salts` for the arguments.
    """
    return join_with_salts(
        fact_df, other_df, on, salt_cols, find_hot_keys(fact_df, on), how
    )


def join_with_salts(
    fact_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    salt_counts: dict[int, int],
    how: str = "inner",
) -> DataFrame:
    """Run a salted `shuffle_join`, using the `salt_counts` that `find_hot_keys` returned for `fact_df`.

    Hot-key rows are salted by hashing `salt_cols`, which should distinguish rows within a key. Only the matching rows
    of `other_df` are replicated, once per salt. `how` must be an inner, left, left semi or left anti join, and the
    join keys must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the copied side"
        )
    if not salt_counts:
        return shuffle_join(fact_df, other_df, on, how)
    salted_df = assign_salt(fact_df, on, salt_cols, salt_counts)
    replicated_df = replicate_for_salts(other_df, on, salt_counts)
    return shuffle_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Add one column per keyword argument, aggregated over each group of `group_cols`, which must be non-null.

    A window needs one shuffle, whereas grouping and joining back needs two. Hot keys would overload a window task,
    so their rows get the aggregates through a join instead. See `lookup_join` for `salt_cols`.
    """
    window_exprs = alias_columns(
        {
            name: f"{agg_expr} OVER (PARTITION BY {comma_join(group_cols)})"
            for name, agg_expr in aggregates.items()
        }
    )
    if not (hot_keys := find_hot_keys(rows, group_cols)):
        return rows.selectExpr("*", *window_exprs)
    is_hot = expr(is_in(f"xxhash64({comma_join(group_cols)})", hot_keys))
    hot_aggregates_df = checkpointed(
        rows.filter(is_hot)
        .groupBy(*group_cols)
        .agg(*map(expr, alias_columns(aggregates)))
    )
    hot_rows_df = lookup_join(
        rows.filter(is_hot), hot_aggregates_df, group_cols, salt_cols
    )
    return rows.filter(~is_hot).selectExpr("*", *window_exprs).unionByName(hot_rows_df)


def find_hot_keys(fact_df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return the salt count by key hash for every key with more rows than one salt bucket should hold.

    Each bucket targets an equal share of all rows, so there are at most `SALTS_PER_TASK` hot keys per shuffle
    partition.
    """
    num_buckets = SALTS_PER_TASK * get_shuffle_partitions(fact_df.sparkSession)
    # The rollup's grand total row, the only one with a null hash, gives the sample size.
    key_counts = dict(
        fact_df.sample(fraction=SAMPLE_FRACTION, seed=0)
        .selectExpr(f"xxhash64({comma_join(on)}) AS key")
        .rollup("key")
        .count()
        .filter(f"count > {MIN_SAMPLED_ROWS_PER_SALT}")
        .orderBy(desc("count"))
        .take(num_buckets + 1)
    )
    rows_per_salt = max(
        key_counts.pop(None, 0) // num_buckets, MIN_SAMPLED_ROWS_PER_SALT
    )
    return {
        key: -(-count // rows_per_salt)
        for key, count in key_counts.items()
        if count > rows_per_salt
    }


def assign_salt(
    rows: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    salt_counts: dict[int, int],
) -> DataFrame:
    """Add a `_salt` column, hashed from `salt_cols` for the keys in `salt_counts` and 0 for all other keys."""
    return _with_salt(
        rows,
        on,
        salt_counts,
        f"int(pmod(xxhash64({comma_join(salt_cols)}), coalesce(_salts, 1)))",
    )


def replicate_for_salts(
    rows: DataFrame, on: Sequence[str], salt_counts: dict[int, int]
) -> DataFrame:
    """Replicate each row once per `_salt` value that `assign_salt` can produce for its key."""
    return _with_salt(
        rows, on, salt_counts, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )


def _with_salt(
    rows: DataFrame, on: Sequence[str], salt_counts: dict[int, int], salt_expr: str
) -> DataFrame:
    hot_keys_df = create_local_df(
        rows.sparkSession, salt_counts.items(), "_hot_key bigint, _salts int"
    )
    joined_df = rows.join(
        broadcast(hot_keys_df), expr(f"_hot_key = xxhash64({comma_join(on)})"), "left"
    )
    return joined_df.selectExpr(*map(quoted, rows.columns), f"{salt_expr} AS _salt")


def _variable_size_expr(column: str, kind: DataType) -> str | None:
    """Return SQL that estimates a value's size in bytes beyond its fixed row slot, or None for fixed-width types."""
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({column}), 0)"
    if isinstance(kind, ArrayType | MapType | StructType):
        # Scale up the JSON length: a number can take just two JSON characters but occupies a full slot in a row.
        return f"coalesce(octet_length(to_json({column})), 0) * {SLOT_BYTES // 2}L"
    return None
