"""Registry of the built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jetloom.queries import archives, loading, publishing, record, streams, studies

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (archives, publishing, record, loading, studies, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "tables" in inspect.signature(function).parameters
}
