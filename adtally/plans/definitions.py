"""DuckDB reference queries for plans with exact results, using default settings and views of the input tables.

The SQL favors clarity over performance, and the tests compare the plans against it. A file can depend
on other definitions in ``sql`` or ``sql/shared`` by listing them in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def list_defined_plans() -> list[str]:
    """Return the sorted names of the plans that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for a definition and its transitive dependencies, keyed by name in dependency order."""
    file = _SQL_DIR / f"{name}.sql"
    sql = (
        (file if file.is_file() else _SHARED_SQL_DIR / file.name)
        .read_text(encoding="utf-8")
        .strip()
    )
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {name: sql}
