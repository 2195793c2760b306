"""Helpers for loading the sample tables and writing Parquet tables for tests."""

import os
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.sources.tables import SCHEMAS

CONFIG_TABLES = (
    "source_layout",
    "field_mapping",
    "code_tables",
    "address_pool",
    "carriers",
    "view_definitions",
)


def get_sample_folder(scale: str = "sf0.001") -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@cache
def sample_rows(table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(get_sample_folder() / f"{table}.parquet").to_pylist()
    ]


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all tables and return the folder path. Omitted config tables use the samples; omitted data tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        schema = pq.read_schema(get_sample_folder() / f"{table}.parquet")
        table_rows = rows.get(
            table, sample_rows(table) if table in CONFIG_TABLES else []
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection
