"""Helpers for safely embedding Python values and identifiers in SQL expressions."""

from collections.abc import Iterable, Mapping

NULL_TEXT = "CAST(NULL AS STRING)"


def literal(value: str | int | None) -> str:
    """Render a SQL literal. Strings are escaped, including against Spark's `${...}` variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
            + "'"
        )
    return str(value)


def quoted(name: str) -> str:
    """Quote a column or table name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Return `expression AS name` for each entry."""
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def array_of(values: Iterable[str | int]) -> str:
    return f"array({comma_join(map(literal, values))})"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate, or `false` if `values` is empty."""
    literals = comma_join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR. The result is false if `conditions` is empty."""
    return f"({' OR '.join(conditions) or 'false'})"


def case_when(
    expression: str, branches: Mapping[str | int, str], default: str = "NULL"
) -> str:
    """Build a CASE expression that selects the branch whose key equals `expression`, or else `default`."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {branch}" for key, branch in branches.items()
    )
    return (
        f"CASE {expression} {when_clauses} ELSE {default} END" if branches else default
    )
