"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def assert_matches_sql(
    result: pa.Table,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    whole: bool = True,
) -> None:
    """Assert that the result matches the SQL output. If `whole` is false, compare only the columns the SQL returns."""
    expected = connection.sql(sql)
    if whole:
        assert result.column_names == expected.columns
    assert_same_rows(
        zip(*(result[name].to_pylist() for name in expected.columns)),
        expected.fetchall(),
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
