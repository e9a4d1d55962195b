"""Add derived columns to a DataFrame via temporary columns that avoid name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetloom.session import fits_broadcast
from jetloom.storage.workspace import checkpoint

_ROW_OVERHEAD_BYTES = 96
_MIN_SALT_BUCKETS = 64


class LookupTable:
    """A narrow table with unique keys, checkpointed to shared storage and sized for broadcast."""

    def __init__(self, df: DataFrame):
        self.frame = checkpoint(df)
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
        self.rows, total_bytes = self.frame.select(
            F.count("*"), F.sum(row_bytes)
        ).first()
        self.fits_broadcast = fits_broadcast(df.sparkSession, total_bytes or 0)


class ProjectionBuilder:
    """Wraps a DataFrame and tracks its temporary columns, which ``finish`` drops."""

    def __init__(self, rows: DataFrame):
        self.frame = rows
        self._taken = {name.lower() for name in rows.columns}
        self._working: list[str] = []

    def let(self, expr: Column) -> Column:
        """Evaluate an expression once per row and return it as a temporary column.

        Catalyst inlines projected expressions into filters and lambdas, where they are re-evaluated
        for every reference or array element. Passing the value through a generator prevents this.
        """
        name = self._new_name()
        wrapped = self.frame.withColumn(name, F.array(expr))
        self.frame = wrapped.withColumn(name, F.explode_outer(name))
        return F.col(name)

    def look_up(
        self, lookup: LookupTable, spread_by: Column | None = None, **keys: Column
    ) -> Column:
        """Left join ``lookup`` on ``keys`` (null-safe) and return the match as a struct, or null.

        Pass ``spread_by`` if the join keys may be skewed. A table too large to broadcast is then
        salted: each row is replicated for the hashes of ``spread_by`` that occur with its key.
        """
        name = self._new_name()
        lookup_df = lookup.frame
        if spread_by is not None and not lookup.fits_broadcast:
            n_partitions = int(
                self.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            salt = F.pmod(F.xxhash64(spread_by), max(_MIN_SALT_BUCKETS, n_partitions))
            lookup_df = self._salted(lookup_df, keys, salt)
            keys = {**keys, "_salt": salt}
        struct_df = lookup_df.select(F.struct("*").alias(name))
        join_conditions = [
            expr.eqNullSafe(F.col(name)[key]) for key, expr in keys.items()
        ]
        struct_df = (
            F.broadcast(struct_df) if lookup.fits_broadcast else struct_df.hint("merge")
        )
        self.frame = self.frame.join(struct_df, join_conditions, "left")
        return F.col(name)

    def repeat(self, n_copies: Column) -> None:
        """Replicate each row ``n_copies`` times. A count of zero drops the row."""
        copies = F.explode(F.array_repeat(F.lit(True), n_copies))
        self.frame = self.frame.withColumn(self._new_name(), copies)

    def finish(self, where: Column | None = None, **results: Column) -> DataFrame:
        """Apply the optional filter, add the result columns and drop the temporary columns."""
        df = self.frame if where is None else self.frame.filter(where)
        return (df.withColumns(results) if results else df).drop(*self._working)

    def _salted(
        self, lookup_df: DataFrame, keys: dict[str, Column], salt: Column
    ) -> DataFrame:
        key_columns = [expr.alias(f"_wanted_{key}") for key, expr in keys.items()]
        salted_keys = self.frame.select(*key_columns, salt.alias("_salt")).distinct()
        join_conditions = [
            F.col(f"_wanted_{key}").eqNullSafe(F.col(key)) for key in keys
        ]
        return salted_keys.join(lookup_df.hint("merge"), join_conditions).select(
            *lookup_df.columns, "_salt"
        )

    def _new_name(self) -> str:
        name = f"_work{len(self._working)}"
        while name in self._taken:
            name += "_"
        self._working.append(name)
        return name
