"""Reference SQL definitions of the job outputs.

Each package keeps these queries in its ``sql`` directory. They are written for DuckDB, for clarity rather than speed,
and assume each job's default settings. Jobs never run them; the tests compare each job with its reference query.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Check whether the job has a reference SQL definition."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return a job's complete reference query, which reads from views named after the input tables."""
    return prepend_sql_definitions(f"SELECT * FROM {name}", name)


def prepend_sql_definitions(statement: str, *names: str) -> str:
    """Prepend the named definitions and their ``-- uses:`` dependencies to ``statement`` as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = _SQL_FILES[name].read_text()
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(name, sql)

    for name in names:
        add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\n{statement}"
    )
