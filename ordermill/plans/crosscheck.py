"""DuckDB reference SQL for the expected query results, written independently of the Spark implementation.

`sql/<query>.sql` defines a query's full result. `sql/partial/<query>.sql` covers only the deterministic columns of a
query whose other columns are sampled, estimated or predicted. `sql/shared` holds reusable CTEs: a file that starts
with `-- uses: a, b as c` can read CTE `a` as table `a` and CTE `b` as table `c`, as can any CTEs that follow them.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_crosscheck_sql(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Load each SQL file in a directory as a self-contained statement, keyed by file stem."""
    return {
        path.stem: prepend_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(sql_dir.glob("*.sql"))
    }


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        dependencies = ", ".join(re.findall(r"-- uses: (.*)", sql))
        for name, alias in re.findall(r"(\w+)(?: as (\w+))?", dependencies):
            if (alias or name) not in ctes:
                cte_sql = (SQL_FOLDER / "shared" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                collect_dependencies(cte_sql)
                ctes[alias or name] = cte_sql

    collect_dependencies(query)
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)" if ctes else query
