"""Open a file from a record's data folder inside a task, regardless of its name or contents."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import ExitStack
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from jetloom.batches import Batches
from jetloom.schema import ROW_KEY
from jetloom.storage.paths import get_task_filesystem


class ShardFile(ExitStack):
    """An open shard file. A directory or non-Parquet file has no columns and ``jets`` is None."""

    def __init__(self, folder_uri: str, name: str):
        super().__init__()
        filesystem, folder = get_task_filesystem(folder_uri)
        self._name, self._file = name, None
        if filesystem.get_file_info(path := f"{folder}/{name}").is_file:
            self._file = _try_open_parquet(
                self.enter_context(filesystem.open_input_file(path))
            )
        self.jets = self._file and self._file.metadata.num_rows
        file_columns = self._file.schema_arrow.names if self._file else ()
        self._spelling = {column.lower(): column for column in file_columns}

    def lacks(self, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` missing from the file. Matching is case-insensitive, as in Spark."""
        return [column for column in columns if column.lower() not in self._spelling]

    def rows(
        self,
        schema: pa.Schema,
        part_index: int = 0,
        num_parts: int = 1,
        size: int = 4096,
    ) -> Batches:
        """Read every ``num_parts``-th row group, starting at ``part_index``.

        Yields batches of at most ``size`` rows. ``schema`` must begin with ``shard_file`` and
        ``shard_row``. Missing columns are filled with nulls.
        """
        file_columns = [
            self._spelling.get(column.lower())
            for column in schema.names[len(ROW_KEY) :]
        ]
        row_groups = range(self._file.num_row_groups if self._file else 0)
        offsets = [
            0,
            *accumulate(self._file.metadata.row_group(i).num_rows for i in row_groups),
        ]
        for row_group in row_groups[part_index::num_parts]:
            start = offsets[row_group]
            for batch in self._file.iter_batches(
                size, [row_group], list(filter(None, file_columns))
            ):
                row_keys = [
                    pa.repeat(self._name, len(batch)),
                    np.arange(start, start + len(batch)),
                ]
                values = [
                    batch[column] if column else pa.nulls(len(batch))
                    for column in file_columns
                ]
                yield pa.record_batch(row_keys + values, schema.names).cast(schema)
                start += len(batch)


def _try_open_parquet(file: pa.NativeFile) -> pq.ParquetFile | None:
    """Open a Parquet file, or return None if it is not valid Parquet.

    PyArrow reports a corrupt footer as an ``OSError``; any other ``OSError`` is re-raised.
    """
    try:
        return pq.ParquetFile(file)
    except pa.ArrowInvalid:
        return None
    except OSError as error:
        if "deserialize thrift" not in str(error):
            raise
        return None
