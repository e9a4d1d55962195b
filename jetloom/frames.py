"""Small DataFrame helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SETTINGS_ROWS = 10_000


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group and aggregate, with keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


class Measure(NamedTuple):
    """A per-row expression and its aggregate (sum, min or max), which also merges partial results."""

    combine: str
    value: str


def build_agg_exprs(measures: Mapping[str, Measure]) -> list[str]:
    """Build an aliased aggregate expression for each measure."""
    return [
        f"{agg_func}({value}) AS {name}" for name, (agg_func, value) in measures.items()
    ]


def evaluate_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference. Wrapping the expression in a generator blocks this predicate pushdown.
    """
    wrapped_df = df.withColumn(name, F.expr(f"array({expression})"))
    return wrapped_df.withColumn(name, F.expr(f"explode_outer({name})"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame that can be read without launching a Spark task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_settings(df: DataFrame) -> list[Row]:
    """Collect a settings table to the driver, raising ``ValueError`` if it is implausibly large."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a table of settings may have at most {MAX_SETTINGS_ROWS:,} rows"
        )
    return rows
