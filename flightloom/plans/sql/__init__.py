"""DuckDB SQL reference implementations of the named queries, run on the input tables to test the Spark code.

The statements favor readability over performance. Each declares its dependencies in a `-- uses:` line.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

DEPENDENCY_PREFIX = "-- uses:"


def load_statement(name: str) -> str:
    """Load `<name>.sql` as a self-contained statement with its dependencies inlined."""
    return completed(_read_sql_file(name))


def completed(sql: str) -> str:
    """Prepend the statement's direct and transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_file(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> Iterator[str]:
    for line in sql.splitlines():
        if line.startswith(DEPENDENCY_PREFIX):
            for name in line.removeprefix(DEPENDENCY_PREFIX).replace(",", " ").split():
                yield from _resolve_dependencies(_read_sql_file(name))
                yield name
