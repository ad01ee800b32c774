"""DuckDB reference queries used to specify and test job results.

Each statement is stored in ``sql/<name>.sql`` next to its job and references input tables by name.
A ``-- uses: a, b`` directive declares dependencies on other statements, which are included as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL statement exists for the named result."""
    return name in _SQL_FILES


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_dependencies(dependency.strip(), sql_by_name)
    sql_by_name.setdefault(name, sql)
    return sql_by_name


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
