"""Reference implementations of the queries in plain DuckDB SQL over the source tables, not optimised for scale.

The statements are in the `sql` directories next to the queries, and the tests compare each query with its reference
statement. A statement declares its dependencies on other statements with a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)


def resolve_sql(name: str, sql_dirs: Sequence[Path] = SQL_FOLDERS) -> str:
    """Return the named statement as a self-contained query, with its dependencies prepended as CTEs."""
    paths = {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = paths[statement_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        sql_by_name.setdefault(statement_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
