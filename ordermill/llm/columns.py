"""Helpers for joining per-document results back to documents that may have arbitrary other columns.

Results are keyed on both ID and text. A result therefore matches every duplicate of its row, including rows with a
null ID, but never a different text with the same ID.
"""

from pyspark.sql import DataFrame

from ordermill.functions.sql import quoted
from ordermill.operators.skew import lookup_join

DOCUMENT_KEY = ("doc_id", "row_hash")
ROW_HASH = "xxhash64(bigint(doc_id), text)"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{ROW_HASH} AS row_hash", "text"
    )


def attach_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, a materialized DataFrame with at most one row per `DOCUMENT_KEY`, onto the documents."""
    return _join_on_document_key(docs, results, "left")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the documents listed in `excluded_keys`, a materialized DataFrame of the `DOCUMENT_KEY` columns."""
    return _join_on_document_key(docs, excluded_keys, "left_anti")


def _join_on_document_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    id_key, hash_key = join_keys = [
        unique_column_name(docs, "id_key"),
        unique_column_name(docs, "hash_key"),
    ]

    def with_join_keys(df: DataFrame, columns: list[str], hash_expr: str) -> DataFrame:
        # The hash distinguishes a null ID from ID 0.
        key_exprs = (
            f"coalesce(bigint(doc_id), 0) AS {id_key}",
            f"{hash_expr} AS {hash_key}",
        )
        return df.selectExpr(*map(quoted, columns), *key_exprs)

    keyed_results = with_join_keys(
        results, results.drop(*DOCUMENT_KEY).columns, "row_hash"
    )
    return lookup_join(
        with_join_keys(docs, docs.columns, ROW_HASH), keyed_results, join_keys, [], how
    ).drop(*join_keys)
