"""Run NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Call ``mapInArrow`` with this package pickled by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return df.mapInArrow(func, schema)


def to_ndarray(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equally shaped lists to an ndarray with rows on axis 0.

    Nulls become NaN.
    """
    shape = [len(column)]
    while pa.types.is_list(column.type):
        shape.append(len(column[0]))
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).reshape(shape)


def to_list_column(values: np.ndarray) -> pa.Array:
    """Convert an ndarray to an Arrow column with one list level for each axis after the first."""
    column = pa.array(values.reshape(-1))
    for axis in range(values.ndim - 1, 0, -1):
        n_lists = int(np.prod(values.shape[:axis]))
        offsets = pa.array(np.arange(n_lists + 1) * values.shape[axis], pa.int32())
        column = pa.ListArray.from_arrays(offsets, column)
    return column
