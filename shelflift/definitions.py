"""Reference SQL definitions for validating job results on another engine.

Each job whose result can be expressed exactly has a ``.sql`` file next to its module, written in the DuckDB dialect
with the job's default options. Dense tables, and the reports built on them, are defined over the dates in
``history_days.sql``. A file declares dependencies on other files with a ``-- uses: first, second`` line.
The jobs themselves never run this SQL.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
    )
    return list(dict.fromkeys(ordered_deps))


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def get_sql_definition(name: str) -> str:
    """Return a self-contained query over the source tables, with dependencies inlined as CTEs."""
    sql = _load_sql_files()[name]
    ctes = [
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(sql)
    ]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"
