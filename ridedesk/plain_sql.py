"""Reference implementations of the jobs in single-node SQL (DuckDB), used as a test oracle.

Each statement is a file in a ``sql`` directory next to the code it describes. A line of the form
``-- uses: a, b`` makes the named statements available to it as common table expressions.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all statements, including both job queries and shared CTEs."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load a statement as a self-contained query over views named after the tables."""
    sql_by_name: dict[str, str] = {}
    sql_files = _find_sql_files()

    def load_with_dependencies(statement_name: str) -> None:
        sql = sql_files[statement_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            load_with_dependencies(dependency)
        sql_by_name.setdefault(statement_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
