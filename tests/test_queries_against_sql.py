"""Cross-check each query's result, or its deterministic columns, against independent DuckDB SQL."""

import pytest
from ordermill.plans.crosscheck import SQL_FOLDER, load_crosscheck_sql
from tests.support.comparing import assert_matches_sql

FULL_CROSSCHECK_SQL = load_crosscheck_sql()
PARTIAL_CROSSCHECK_SQL = load_crosscheck_sql(SQL_FOLDER / "partial")


@pytest.mark.parametrize("query", FULL_CROSSCHECK_SQL)
def test_result_matches_sql(query, result_of, duck):
    assert_matches_sql(result_of(query), duck, FULL_CROSSCHECK_SQL[query])


@pytest.mark.parametrize("query", PARTIAL_CROSSCHECK_SQL)
def test_deterministic_columns_match_sql(query, result_of, duck):
    assert_matches_sql(
        result_of(query), duck, PARTIAL_CROSSCHECK_SQL[query], whole=False
    )
