"""Read the unpacked source files in ``<raw>/train`` and ``<raw>/val`` across the cluster."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jetloom.batches import Batches, map_batches, to_list_column
from jetloom.errors import require_present
from jetloom.frames import aggregate
from jetloom.schema import ARCHIVES, FILE_KEY, SOURCE_FILE_GLOB
from jetloom.sources import containers
from jetloom.storage.paths import SharedPath, get_task_filesystem
from jetloom.storage.stamps import fingerprint_folder

PART_BYTES = 128 * 1024**2

_JETS_PER_BATCH = 1024
_FILE_KEY_SCHEMA = "archive_dir string, file_name string"


class SourceFolder(NamedTuple):
    """A source folder's contents as DataFrames matching the landing tables of the same names."""

    raw_jets: DataFrame
    raw_files: DataFrame


def source_version(spark: SparkSession, raw_dir: str) -> str:
    """Return a fingerprint of both archives, to detect file changes when resuming an export."""
    return repr(
        [
            fingerprint_folder(SharedPath(spark, raw_dir) / archive)
            for archive in ARCHIVES
        ]
    )


def read_source_folder(
    spark: SparkSession, raw_dir: str, part_bytes: int = PART_BYTES
) -> SourceFolder:
    """Read source files as one row per jet (both blocks) and one row per file (both name lists).

    ``source_row`` is a jet's row index in its file. Small files share a task, and large files are
    split across tasks of about ``part_bytes`` each. Raises if an archive has no source files.
    """
    raw_path = SharedPath(spark, raw_dir)
    existing_archives = [
        archive for archive in ARCHIVES if (raw_path / archive).exists()
    ]
    require_present(ARCHIVES, existing_archives, f"folder in {raw_path} for archive")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", SOURCE_FILE_GLOB)
        .load([str(raw_path / archive) for archive in ARCHIVES])
        .selectExpr(
            "split_part(path, '/', -2) AS archive_dir",
            "split_part(path, '/', -1) AS file_name",
            "length",
        )
    )
    archive_sizes = dict(aggregate(files, ["archive_dir"], "sum(length)").collect())
    require_present(ARCHIVES, archive_sizes, f"source files in {raw_path} for archive")

    num_tasks = max(
        spark.sparkContext.defaultParallelism, sum(archive_sizes.values()) // part_bytes
    )
    parts = files.selectExpr(*FILE_KEY, f"length DIV {part_bytes} + 1 AS parts")
    parts = parts.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    return SourceFolder(
        raw_jets=map_batches(
            parts.repartition(num_tasks),
            partial(_read_parts, raw_path.uri),
            f"{_FILE_KEY_SCHEMA}, source_row bigint, constituents array<array<double>>, jets array<double>",
        ),
        raw_files=map_batches(
            files.select(*FILE_KEY),
            partial(_read_names, raw_path.uri),
            f"{_FILE_KEY_SCHEMA}, constituent_names array<binary>, jet_names array<binary>",
        ),
    )


def _iter_file_datasets(raw_uri: str, batches: Batches):
    """Yield each row of ``batches`` with the open datasets of the file it references."""
    filesystem, raw_dir = get_task_filesystem(raw_uri)
    for batch in batches:
        for row in batch.to_pylist():
            path = f"{raw_dir}/{row['archive_dir']}/{row['file_name']}"
            with filesystem.open_input_file(path) as file, containers.open_datasets(
                file
            ) as datasets:
                yield row, datasets


def _read_parts(raw_uri: str, parts: Batches) -> Batches:
    for part, datasets in _iter_file_datasets(raw_uri, parts):
        constituents = datasets[containers.CONSTITUENT_BLOCK]
        jet_values = datasets[containers.JET_BLOCK]
        num_jets = constituents.shape[0]
        if jet_values.shape[0] != num_jets:
            raise ValueError(f"the two blocks of {part['file_name']} differ in length")
        part_start, part_end = (
            num_jets * i // part["parts"] for i in (part["part"], part["part"] + 1)
        )
        for start in range(part_start, part_end, _JETS_PER_BATCH):
            stop = min(start + _JETS_PER_BATCH, part_end)
            yield pa.record_batch(
                {
                    **{
                        column: pa.repeat(part[column], stop - start)
                        for column in FILE_KEY
                    },
                    "source_row": np.arange(start, stop),
                    "constituents": to_list_column(
                        np.asarray(constituents[start:stop], np.float64)
                    ),
                    "jets": to_list_column(
                        np.asarray(jet_values[start:stop], np.float64)
                    ),
                }
            )


def _read_names(raw_uri: str, files: Batches) -> Batches:
    dataset_by_column = {
        "constituent_names": containers.CONSTITUENT_NAMES,
        "jet_names": containers.JET_NAMES,
    }
    for file, datasets in _iter_file_datasets(raw_uri, files):
        row = {column: [file[column]] for column in FILE_KEY}
        for column, dataset in dataset_by_column.items():
            names = datasets[dataset][:].tolist() if dataset in datasets else None
            row[column] = pa.array([names], pa.list_(pa.binary()))
        yield pa.record_batch(row)
