"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They share no code with the Spark
plans, so tests can use them as an independent oracle. A statement declares its dependencies with
a ``-- uses: a, b`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_definition(name: str) -> str:
    """Return the SQL definition of ``name``, including its dependencies."""
    return with_dependencies(_read_statement(name))


def with_dependencies(statement: str) -> str:
    """Prefix ``statement`` with its transitive dependencies as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_statement(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_statement(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
