"""DuckDB SQL reference implementations of selected queries, run against views of the tables."""

from __future__ import annotations

from importlib.resources import files


def load_sql(query_name: str) -> str:
    return files(__name__).joinpath(f"{query_name}.sql").read_text()
