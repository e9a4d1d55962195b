"""Reference implementations of the queries in DuckDB SQL.

The statements read the landing tables as views of the same names. They favour readability over
speed and share no logic with the Spark code, which the tests compare against them.
"""

from __future__ import annotations

from importlib.resources import files

_DEFINITIONS = "definitions"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    names = (
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in names} - {_DEFINITIONS})


def load_statement(query_name: str) -> str:
    """Load a query's SQL statement, including the shared definitions it needs to run."""
    return with_definitions(_read(query_name))


def with_definitions(select_sql: str) -> str:
    """Prepend the shared definitions, such as ``sound`` and ``exportable``, to a SELECT."""
    return f"{_read(_DEFINITIONS)}SELECT * FROM (\n{select_sql})"


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()
