"""Open a source file inside a task as named arrays that support reading row ranges.

Source files are HDF5, which needs ``h5py`` on the executors. NumPy's ``.npz`` with the same
dataset names works without it. The format is detected from the file's magic bytes.
"""

from __future__ import annotations

import math
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
from numpy.lib import format as npy

# Datasets read from a source file. The jet images are never read.
CONSTITUENT_BLOCK = "jetConstituentList"
JET_BLOCK = "jets"
CONSTITUENT_NAMES = "particleFeatureNames"
JET_NAMES = "jetFeatureNames"


@contextmanager
def open_datasets(file: BinaryIO) -> Iterator[Mapping]:
    """Yield the file's datasets by name. Each has a ``shape`` and reads rows lazily when sliced."""
    is_zip = file.read(2) == b"PK"
    file.seek(0)
    if is_zip:
        with zipfile.ZipFile(file) as archive:
            members = archive.namelist()
            yield {
                member.removesuffix(".npy"): _ZippedArray(archive, member)
                for member in members
            }
        return
    try:
        import h5py
    except ImportError as error:
        raise ImportError(
            "reading HDF5 source files needs h5py on every executor"
        ) from error
    with h5py.File(file, "r") as datasets:
        yield datasets


class _ZippedArray:
    """Lazy row reader for an ``.npz`` member, since ``numpy.load`` reads the entire array."""

    def __init__(self, archive: zipfile.ZipFile, member: str):
        self._archive, self._member = archive, member

    @property
    def shape(self) -> tuple[int, ...]:
        with self._archive.open(self._member) as stream:
            return self._read_header(stream)[0]

    def __getitem__(self, rows: slice) -> np.ndarray:
        with self._archive.open(self._member) as stream:
            (num_rows, *row_shape), dtype = self._read_header(stream)
            start, stop, _ = rows.indices(num_rows)
            row_bytes = dtype.itemsize * math.prod(row_shape)
            stream.seek(stream.tell() + start * row_bytes)
            content = stream.read((stop - start) * row_bytes)
        return np.frombuffer(content, dtype).reshape(stop - start, *row_shape)

    def _read_header(self, stream: BinaryIO) -> tuple[tuple[int, ...], np.dtype]:
        npy.read_magic(stream)
        shape, column_major, dtype = npy.read_array_header_1_0(stream)
        if column_major:
            raise ValueError(f"{self._member} is not stored row by row")
        return shape, dtype
