"""Export model input as ``.npy`` file pairs that a trainer can read sequentially without Spark.

A version folder holds ``<split>-<number>-x.npy`` and ``-y.npy``, ``scales.json`` and a quarantine.
A version is committed only once its manifest exists, which lists the number of pairs per split.
"""

from __future__ import annotations

import math
import shutil
from collections.abc import Iterator
from functools import partial
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark.sql import DataFrame, SparkSession

from jetloom.batches import Batches, map_batches, to_list_column, to_ndarray
from jetloom.functions import sql
from jetloom.operators import scales as scaling
from jetloom.operators.ordering import running_totals
from jetloom.operators.sharding import ShardPlan, shard_number_expr
from jetloom.plans.feature_cache import index_and_fit
from jetloom.schema import DEFAULT_CONFIG, QUARANTINE, ROW_KEY, SPLITS, LoaderConfig
from jetloom.session import at_most, limit_codegen_method_size, tasks_for
from jetloom.storage.paths import SharedPath, get_task_filesystem, generate_unique_token
from jetloom.storage.versions import (
    commit_version,
    get_current_version,
    find_latest_version,
    new_version_folder,
)

FILE_BYTES = 64 * 1024**2

_FILE_NAME_TEMPLATE = "%s-%09d-%s.npy"
_REJECTED_SCHEMA = "shard_file string, shard_row bigint, reason string"
_FILE_COUNTS_SCHEMA = "split string, file_no int, jets bigint"
_FLOAT_DTYPE = np.dtype(np.float32)
# Bytes of ``x`` a task holds in memory at a time, regardless of file size.
_BATCH_BYTES = 1024**2
_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def export_arrays(
    record: DataFrame,
    folder: str,
    config: LoaderConfig = DEFAULT_CONFIG,
    file_bytes: int = FILE_BYTES,
    strict: bool = False,
) -> SharedPath:
    """Write the normalised splits in record order to a new version of ``folder``; return its path.

    Jets are shuffled once, before padding, into one partition per file pair. Each ``x`` file is
    about ``file_bytes`` in size. Invalid rows are quarantined, or raise with ``strict``.
    """
    root = SharedPath(record.sparkSession, folder)
    index, scales = index_and_fit(record, config, strict)
    jet_shape = config.slots, len(config.features)
    per_file = _max_jets_for_bytes(file_bytes, jet_shape)
    per_batch = _max_jets_for_bytes(_BATCH_BYTES, jet_shape)
    plans = [ShardPlan(split, index.sizes[split], per_file) for split in SPLITS]
    n_pairs = sum(plan.shards for plan in plans)
    partition_id_expr = f"coalesce({shard_number_expr(plans)}, pmod(hash(shard_file, shard_row), {n_pairs})) AS _task"
    partitioned = (
        index.numbered()
        .selectExpr("*", partition_id_expr)
        .repartitionById(n_pairs, "_task")
    )
    rows = scaling.build_model_input(
        partitioned.sortWithinPartitions("pos"),
        scales,
        config,
        ["pos", *ROW_KEY],
        "pos IS NOT NULL",
    )

    version = new_version_folder(root, find_latest_version(root))
    (version / "scales.json").write_json(scaling.serialize_scales(scales))
    rejected = map_batches(
        rows, partial(_write_array_pair, version.uri, per_file), _REJECTED_SCHEMA
    )
    with limit_codegen_method_size(root.spark), at_most(
        root.spark, _BATCH_ROWS_CONF, per_batch
    ):
        rejected.write.parquet(str(version / QUARANTINE))
    commit_version(version, {"pairs": {plan.split: plan.shards for plan in plans}})
    return version


def read_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Read all jets of the latest committed version, deriving positions from the files alone."""
    version = get_current_version(SharedPath(spark, folder))
    pair_counts = version.manifest["pairs"]
    uri = version.folder.uri
    splits = sql.array(
        f"struct('{split}', {count})" for split, count in pair_counts.items()
    )
    pairs = spark.sql(f"SELECT inline({splits}) AS (split, count)")
    pairs = pairs.selectExpr("split", "explode(sequence(0, count - 1)) AS file_no")
    n_partitions = tasks_for(spark, sum(pair_counts.values()), per_task=2)
    jet_counts = map_batches(
        pairs.repartition(n_partitions), partial(_count_jets, uri), _FILE_COUNTS_SCHEMA
    )
    return map_batches(
        running_totals(
            jet_counts, ["split"], ["file_no"], {"start": "jets"}
        ).repartition(n_partitions),
        partial(_read_array_pairs, uri),
        "split string, pos bigint, file_no int, file_row bigint, x array<array<float>>,"
        " y array<float>",
    )


def read_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record location and reason for each row the latest committed version rejected."""
    version = get_current_version(SharedPath(spark, folder))
    return spark.read.schema(_REJECTED_SCHEMA).parquet(str(version.folder / QUARANTINE))


def _max_jets_for_bytes(size_bytes: int, jet_shape: tuple[int, ...]) -> int:
    return max(1, size_bytes // (_FLOAT_DTYPE.itemsize * math.prod(jet_shape)))


def _write_array_pair(folder_uri: str, per_file: int, batches: Batches) -> Batches:
    """Write a partition's jets and yield its rejected rows. A retried task overwrites its files.

    The file header includes the jet count, so values are buffered on local disk until it is known.
    """
    with TemporaryFile() as x_buffer, TemporaryFile() as y_buffer:
        buffers, first_jet, count = {"x": x_buffer, "y": y_buffer}, None, 0
        for batch in batches:
            yield batch.select([*ROW_KEY, "reason"]).filter(batch["pos"].is_null())
            if len(jets := batch.filter(batch["pos"].is_valid())):
                first_jet, count = first_jet or jets[:1].to_pylist()[0], count + len(
                    jets
                )
                for name in buffers:
                    buffers[name].write(to_ndarray(jets[name]))
        for name in buffers:
            file_name = _FILE_NAME_TEMPLATE % (
                first_jet["split"],
                first_jet["pos"] // per_file,
                name,
            )
            _write_npy_file(
                folder_uri,
                file_name,
                (count, *np.shape(first_jet[name])),
                buffers[name],
            )


def _write_npy_file(
    folder_uri: str, file_name: str, shape: tuple[int, ...], buffer: BinaryIO
) -> None:
    filesystem, folder = get_task_filesystem(folder_uri)
    header = {"descr": _FLOAT_DTYPE.str, "fortran_order": False, "shape": shape}
    temp_path = f"{folder}/_{generate_unique_token()}"
    with filesystem.open_output_stream(temp_path) as file:
        npy.write_array_header_1_0(file, header)
        buffer.seek(0)
        shutil.copyfileobj(buffer, file, _BATCH_BYTES)
    filesystem.move(temp_path, f"{folder}/{file_name}")


def _open_npy_file(folder_uri: str, pair: dict, name: str) -> pa.NativeFile:
    filesystem, folder = get_task_filesystem(folder_uri)
    return filesystem.open_input_file(
        f"{folder}/{_FILE_NAME_TEMPLATE % (pair['split'], pair['file_no'], name)}"
    )


def _read_shape(file: pa.NativeFile) -> tuple[int, ...]:
    npy.read_magic(file)
    return npy.read_array_header_1_0(file)[0]


def _read_jet_batches(
    file: pa.NativeFile, shape: tuple[int, ...], per_batch: int
) -> Iterator[np.ndarray]:
    """Yield the array data after the file header, ``per_batch`` jets at a time."""
    for start in range(0, shape[0], per_batch):
        batch_shape = min(per_batch, shape[0] - start), *shape[1:]
        yield np.frombuffer(
            file.read(_FLOAT_DTYPE.itemsize * math.prod(batch_shape)), _FLOAT_DTYPE
        ).reshape(batch_shape)


def _count_jets(folder_uri: str, batches: Batches) -> Batches:
    for batch in batches:
        counts = []
        for pair in batch.to_pylist():
            with _open_npy_file(folder_uri, pair, "y") as file:
                counts.append(_read_shape(file)[0])
        yield batch.append_column("jets", pa.array(counts))


def _read_array_pairs(folder_uri: str, batches: Batches) -> Batches:
    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        with _open_npy_file(folder_uri, pair, "x") as x_file, _open_npy_file(
            folder_uri, pair, "y"
        ) as y_file:
            yield from _read_array_pair(pair, x_file, y_file)


def _read_array_pair(
    pair: dict, x_file: pa.NativeFile, y_file: pa.NativeFile
) -> Batches:
    x_shape = _read_shape(x_file)
    y_shape = _read_shape(y_file)
    per_batch = _max_jets_for_bytes(_BATCH_BYTES, x_shape[1:])
    readers = _read_jet_batches(x_file, x_shape, per_batch), _read_jet_batches(
        y_file, y_shape, per_batch
    )
    for batch_idx, (x, y) in enumerate(zip(*readers, strict=True)):
        row_numbers = batch_idx * per_batch + np.arange(len(x))
        yield pa.record_batch(
            {
                "split": pa.repeat(pair["split"], len(row_numbers)),
                "pos": pair["start"] + row_numbers,
                "file_no": np.full(len(row_numbers), pair["file_no"], np.int32),
                "file_row": row_numbers,
                "x": to_list_column(x),
                "y": to_list_column(y),
            }
        )
